"""Master-data changes: defaults, id assignment, updates, upserts, deletes.

Parquet tables have no UPDATE, DELETE or MERGE, so every change is a
transform that returns the new table; callers write it to a new folder and
the previous version stays readable.  Change feeds are applied "in order" by
reducing each key's changes with order-aware aggregates (``max_by`` and
friends) rather than by replaying rows one at a time, so each feed is one
partially-aggregated shuffle however often a key repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import to_qty, wall_time
from stockflow.model import DEFAULT_STOCK_UM, MASTER_TABLES, QTY, TABLES, references_to
from stockflow.sources.tables import Warehouse

# Columns filled with the batch time when a new row omits them.
TIMESTAMP_DEFAULTS = ("create_date", "modify_date", "receive_date", "ship_date", "transaction_datetime")


def apply_defaults(rows: DataFrame, table: str, now) -> DataFrame:
    """Fill columns that new rows omit with their defaults.

    Only *absent* columns are filled: timestamps with the batch time ``now``
    and a goods unit with PCS; an explicit NULL stays NULL.  The active flag
    has no default.  Extra columns of ``rows`` are kept after the table's own.
    """
    spec = TABLES[table]
    present = set(rows.columns)
    fills: dict[str, Column] = {}
    for name, dtype in spec.columns:
        if name in present:
            continue
        if name in TIMESTAMP_DEFAULTS:
            fills[name] = wall_time(now)
        elif table == "goods" and name == "stock_um":
            fills[name] = F.lit(DEFAULT_STOCK_UM)
        else:
            fills[name] = F.lit(None).cast(dtype)
    out = rows.withColumns(fills) if fills else rows
    extra = [c for c in rows.columns if c not in spec.column_names]
    return out.select(*spec.column_names, *extra)


def number_rows(df: DataFrame, order: list[str], start: Column | int, name: str = "id") -> DataFrame:
    """Number rows ``start`` + 1, + 2, ... in ``order``, without gaps.

    Rows are range-partitioned by the order key and sorted inside each
    partition; each row's number is its position in its partition plus the
    row count of all earlier partitions.  Only the per-partition counts (one
    row per partition) meet in one place, never the rows themselves.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_pid", "_off")
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (base + F.col("_off") + F.col("_pos") + 1).cast("long"))
        .drop("_pid", "_pos", "_off")
    )


def new_customer_names(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Names in the feed that no stored customer holds: (name, first_change_id, first_changed_at)."""
    feed = updates.filter(F.col("name").isNotNull())
    firsts = feed.groupBy("name").agg(
        F.min("change_id").alias("first_change_id"),
        F.min_by("changed_at", "change_id").alias("first_changed_at"),
    )
    return firsts.join(customers.select("name"), "name", "left_anti")


def assign_customer_ids(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """New names numbered after the highest stored id, in order of first appearance."""
    top = customers.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return number_rows(new_customer_names(customers, updates), ["first_change_id"], top)


UPSERT_COLUMNS = ("contact_first_name", "contact_last_name", "contact_phone_number", "address", "active_flag")


def upsert_customers(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the customer feed: overwrite matching names, insert the rest.

    The last change of a name (highest change_id) decides the five columns,
    NULLs included, for every customer holding that name; id, name and
    create_date stay.  New names get ids after the current maximum in
    order of their first change and take that change's time as create_date.
    """
    feed = updates.filter(F.col("name").isNotNull())
    last = feed.groupBy("name").agg(
        F.max_by(F.struct(*UPSERT_COLUMNS), "change_id").alias("_last")
    )
    cols = TABLES["customers"].column_names
    existing = customers.join(last, "name", "left").select(
        *[
            F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
            if c in UPSERT_COLUMNS
            else F.col(c)
            for c in cols
        ]
    )
    fresh = assign_customer_ids(customers, updates).join(last, "name")
    inserted = fresh.select(
        "id",
        "name",
        *[F.col(f"_last.{c}").alias(c) for c in UPSERT_COLUMNS[:4]],
        F.col("first_changed_at").alias("create_date"),
        F.col("_last.active_flag").alias("active_flag"),
    )
    return existing.unionByName(inserted).select(*cols)


GOODS_EDIT_COLUMNS = ("name", "description", "stock_um", "weight")


def apply_goods_updates(goods: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply item edits in change order; a NULL field leaves the value.

    Each field takes its last non-null value in the item's changes, and
    modify_date becomes the time of the item's last change.  Edits of
    unknown items are ignored.
    """
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("change_id"), F.col(c).alias("v")))).alias(f"_{c}")
        for c in GOODS_EDIT_COLUMNS
    ]
    per_item = updates.groupBy(F.col("goods_id").alias("id")).agg(
        F.max_by("changed_at", "change_id").alias("_changed_at"), *aggs
    )
    joined = goods.join(per_item, "id", "left")
    out = []
    for c in TABLES["goods"].column_names:
        if c in GOODS_EDIT_COLUMNS:
            out.append(F.coalesce(F.col(f"_{c}.v"), F.col(c)).alias(c))
        elif c == "modify_date":
            out.append(F.coalesce(F.col("_changed_at"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def _requests(requests: DataFrame, table: str, mode: str) -> DataFrame:
    return requests.filter((F.col("table_name") == table) & (F.col("mode") == mode))


def soft_delete(target: DataFrame, requests: DataFrame, table: str) -> DataFrame:
    """Clear the active flag of rows named by soft delete requests.

    Only rows flagged 1 change; every other value, and every row, stays.
    """
    named = _requests(requests, table, "soft").select(F.col("row_id").alias("id")).distinct().withColumn(
        "_named", F.lit(True)
    )
    return target.join(named, "id", "left").withColumn(
        "active_flag",
        F.when(F.col("_named") & (F.col("active_flag") == 1), F.lit(0)).otherwise(F.col("active_flag")),
    ).select(*target.columns)


def soft_delete_where(wh: Warehouse, table: str, where: Column) -> DataFrame:
    """Clear the active flag of the active rows a predicate selects.

    The predicate is evaluated over the table's view of active rows, so for
    goods it may use the owner's ``customer_name`` (and ``goods_name``).
    Inactive rows are never matched; no row is removed and the owner's own
    flag is not touched.  Returns the new table.
    """
    from stockflow.operators import reports

    views = {
        "customers": reports.current_customers,
        "employees": reports.current_employees,
        "locations": reports.current_locations,
        "goods": reports.current_goods,
    }
    hit = views[table](wh).filter(where).select("id").distinct().withColumn("_hit", F.lit(True))
    target = wh.table(table)
    return (
        target.join(hit, "id", "left")
        .withColumn("active_flag", F.when(F.col("_hit").isNotNull(), F.lit(0)).otherwise(F.col("active_flag")))
        .select(*target.columns)
    )


def referenced_ids(wh: Warehouse, table: str) -> DataFrame:
    """Distinct ids of ``table`` that some row of another table points at."""
    parts = [
        wh.table(child).select(F.col(col).alias("id")).filter(F.col("id").isNotNull())
        for child, col in references_to(table)
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def hard_delete_outcomes(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Per requested existing row: removed unless another table references it."""
    parts = []
    for table in MASTER_TABLES:
        asked = _requests(requests, table, "hard").select(F.col("row_id").alias("id")).distinct()
        existing = asked.join(wh.table(table).select("id"), "id", "left_semi")
        refs = referenced_ids(wh, table).withColumn("_ref", F.lit(True))
        parts.append(
            existing.join(refs, "id", "left").select(
                F.lit(table).alias("table_name"),
                F.col("id").alias("row_id"),
                F.col("_ref").isNull().alias("removed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def delete_request_outcomes(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Outcome of every delete request, each applied on the state left by earlier ones.

    A hard delete is blocked while another table references the row.  The
    only reference that can disappear during the run is an item's reference
    to its owner, when the item itself is hard-deleted; so an item's deletion
    time is found first, and an owner becomes free after its last item is
    gone.  Everything is joins and grouped minima, with no row-by-row replay.
    """
    valid = F.col("table_name").isin(*MASTER_TABLES) & F.col("mode").isin("soft", "hard")
    req = requests.select("request_id", "table_name", "row_id", "mode", valid.alias("_valid"))

    def static_refs(table: str) -> DataFrame:
        links = [(c, col) for c, col in references_to(table) if not (table == "customers" and c == "goods")]
        parts = [wh.table(c).select(F.col(col).alias("row_id")).filter(F.col("row_id").isNotNull()) for c, col in links]
        return reduce(DataFrame.unionByName, parts).distinct().withColumn("_static", F.lit(True))

    def first_hard_delete(table: str, free_after: DataFrame | None) -> DataFrame:
        """Earliest hard request that finds the row unreferenced: (row_id, deleted_at)."""
        rows = wh.table(table).select(F.col("id").alias("row_id"))
        hard = _requests(req.filter("_valid"), table, "hard").select("request_id", "row_id")
        cand = hard.join(rows, "row_id", "left_semi").join(static_refs(table), "row_id", "left_anti")
        if free_after is not None:
            # Owners with items are free only after their last item is gone;
            # owners without items (no row in ``free_after``) are free at once.
            cand = cand.join(free_after, "row_id", "left").filter(
                F.col("_owns_items").isNull()
                | (~F.col("_keeps_items") & (F.col("request_id") > F.col("_free_after")))
            )
        return cand.groupBy("row_id").agg(F.min("request_id").alias("deleted_at"))

    deleted = {}
    for table in ("goods", "employees", "locations"):
        deleted[table] = first_hard_delete(table, None)
    # An owner is free of item references after its last item is deleted;
    # an item that is never deleted keeps it referenced for good.
    owned = wh.goods.select(F.col("id").alias("goods_id"), F.col("customer_id").alias("row_id")).filter(
        F.col("row_id").isNotNull()
    )
    item_gone = owned.join(deleted["goods"].withColumnRenamed("row_id", "goods_id"), "goods_id", "left")
    free_after = item_gone.groupBy("row_id").agg(
        F.lit(True).alias("_owns_items"),
        (F.count(F.when(F.col("deleted_at").isNull(), 1)) > 0).alias("_keeps_items"),
        F.max("deleted_at").alias("_free_after"),
    )
    deleted["customers"] = first_hard_delete("customers", free_after)

    parts = []
    for table in MASTER_TABLES:
        rows = wh.table(table).select(F.col("id").alias("row_id")).distinct().withColumn("_exists", F.lit(True))
        r = (
            req.filter(F.col("_valid") & (F.col("table_name") == table))
            .join(rows, "row_id", "left")
            .join(deleted[table], "row_id", "left")
        )
        present = F.col("_exists").isNotNull() & (F.col("deleted_at").isNull() | (F.col("request_id") <= F.col("deleted_at")))
        outcome = (
            F.when(~present, F.lit("not_found"))
            .when(F.col("mode") == "soft", F.lit("soft_deleted"))
            .when(F.col("request_id") == F.col("deleted_at"), F.lit("deleted"))
            .otherwise(F.lit("blocked"))
        )
        parts.append(r.select("request_id", "table_name", "row_id", "mode", outcome.alias("outcome")))
    invalid = req.filter(~F.col("_valid")).select(
        "request_id", "table_name", "row_id", "mode", F.lit("invalid").alias("outcome")
    )
    return reduce(DataFrame.unionByName, parts + [invalid])


def apply_outcomes(wh: Warehouse, outcomes: DataFrame) -> Warehouse:
    """The master tables after the decided soft and hard deletes."""
    for table in MASTER_TABLES:
        mine = outcomes.filter(F.col("table_name") == table)
        gone = mine.filter(F.col("outcome") == "deleted").select(F.col("row_id").alias("id")).distinct()
        soft = mine.filter(F.col("outcome") == "soft_deleted").select(F.col("row_id").alias("id")).distinct()
        df = wh.table(table).join(gone, "id", "left_anti")
        df = df.join(soft.withColumn("_soft", F.lit(True)), "id", "left").withColumn(
            "active_flag", F.when(F.col("_soft").isNotNull(), F.lit(0)).otherwise(F.col("active_flag"))
        ).drop("_soft")
        wh = wh.with_table(table, df.select(*TABLES[table].column_names))
    return wh


def insert_missing_balances(balances: DataFrame, valid: DataFrame) -> DataFrame:
    """Add a zero row for every credited bin/item pair that has no row yet."""
    targets = (
        valid.filter(F.col("type").isin("IN", "MOVE"))
        .select(F.col("to_location_id").alias("location_id"), "goods_id")
        .distinct()
    )
    missing = targets.join(balances.select("location_id", "goods_id"), ["location_id", "goods_id"], "left_anti")
    return balances.unionByName(missing.withColumn("quantity", F.lit(0).cast(QTY)))


def adjust_balances(balances: DataFrame, legs: DataFrame) -> DataFrame:
    """Add summed leg amounts to existing balance rows; other pairs are ignored."""
    deltas = legs.groupBy("location_id", "goods_id").agg(F.sum("delta").alias("_d"))
    return balances.join(deltas, ["location_id", "goods_id"], "left").select(
        "location_id", "goods_id", to_qty(F.col("quantity") + F.coalesce(F.col("_d"), F.lit(0))).alias("quantity")
    )


def adjust_totals(goods: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored totals plus IN minus OUT of the given movements; modify_date kept."""
    q = F.col("quantity")
    flows = valid.groupBy("goods_id").agg(
        F.sum(F.when(F.col("type") == "IN", q).when(F.col("type") == "OUT", -q).otherwise(F.lit(0))).alias("_net")
    )
    return goods.join(flows, goods["id"] == flows["goods_id"], "left").select(
        goods["id"],
        to_qty(goods["total_quantity"] + F.coalesce(F.col("_net"), F.lit(0))).alias("total_quantity"),
        goods["modify_date"],
    )


def rebuild_goods_totals(goods: DataFrame, balances: DataFrame) -> DataFrame:
    """Set each stored total to the sum of the item's balances (0 without any)."""
    sums = balances.groupBy("goods_id").agg(F.sum("quantity").alias("_s"))
    j = goods.join(sums, goods["id"] == sums["goods_id"], "left")
    new_total = to_qty(F.coalesce(F.col("_s"), F.lit(0)))
    return j.select(
        goods["id"],
        goods["total_quantity"].alias("old_total"),
        new_total.alias("new_total"),
        (~goods["total_quantity"].eqNullSafe(new_total)).alias("changed"),
        *[goods[c] for c in TABLES["goods"].column_names if c != "id"],
    )


def assign_ids(existing: DataFrame, rows: DataFrame, order_by: list[str], key: str = "id") -> DataFrame:
    """Give rows without an id the next free ids, in ``order_by`` order.

    Numbering starts after the highest stored (or supplied) id; supplied ids
    are kept as they are.
    """
    supplied = rows.filter(F.col(key).isNotNull())
    missing = rows.filter(F.col(key).isNull()).drop(key)
    top = (
        existing.select(key)
        .unionByName(supplied.select(key))
        .agg(F.coalesce(F.max(key), F.lit(0)))
        .first()[0]
    )
    numbered = number_rows(missing, order_by, top, key)
    return supplied.unionByName(numbered.select(*rows.columns))


def _claim(rows: DataFrame, stored: DataFrame, column: str, rule: str) -> DataFrame:
    """Add ``rule`` to rows whose value is stored already, or held by an earlier row without faults."""
    held = stored.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_stored", F.lit(True))
    rows = rows.join(held, column, "left")
    first = rows.where("size(rules) = 0 AND _stored IS NULL").groupBy(column).agg(F.min("_place").alias("_first"))
    rows = rows.join(first, column, "left")
    taken = F.coalesce(F.col("_stored") | (F.col("_place") > F.col("_first")), F.lit(False))
    added = F.when(taken, F.array_append("rules", F.lit(rule))).otherwise(F.col("rules"))
    return rows.withColumn("rules", added).drop("_stored", "_first")


def append_rows(
    wh: Warehouse, table: str, rows: DataFrame, now, on_error: str = "quarantine", order_by: list[str] | None = None
):
    """Insert rows into a table: defaults, every table rule, then new ids.

    Rows are taken in ``order_by`` order (default: their first non-id column).
    An id or a name belongs to the stored row that has it, or else to the
    first row without other faults; a rejected row holds nothing.  Accepted
    rows without an id are numbered without gaps after the highest id.

    Returns ``(warehouse, rejects)``.  With ``on_error='fail'`` any reject
    raises and nothing is inserted, as a single multi-row INSERT would; with
    ``'quarantine'`` the valid rows go in and the rest come back with the
    rules they broke.  Balances have no id: repeated ones are all rejected.
    """
    from stockflow.operators.checks import RULE_ORDER, incoming_rules, split_valid

    spec, stored = TABLES[table], wh.table(table)
    filled = apply_defaults(rows, table, now).select(*spec.column_names)
    if spec.key == ("id",):
        placed = number_rows(filled, order_by or [c for c in rows.columns if c != "id"][:1], 0, "_place")
        # Places stand in for ids, which rows may lack or share.
        faults = incoming_rules(wh, table, placed.withColumn("id", F.col("_place")).drop("_place"))
        faults = faults.select(F.col("id").alias("_place"), F.array_remove("rules", "unique_name").alias("rules"))
        checked = _claim(placed.join(faults, "_place"), stored, "id", "primary_key")
        if spec.unique_name:
            checked = _claim(checked, stored, "name", "unique_name")
        ordered = F.filter(F.array(*map(F.lit, RULE_ORDER)), lambda r: F.array_contains("rules", r))
        checked = checked.withColumn("rules", ordered).checkpoint()
        rejects = checked.where("size(rules) > 0").select(*spec.column_names, "rules")
        valid = assign_ids(stored, checked.where("size(rules) = 0").drop("rules"), ["_place"]).select(*spec.column_names)
    else:
        valid, rejects = split_valid(wh, table, filled)
    if on_error == "fail" and not rejects.isEmpty():
        raise ValueError(f"rows rejected by the rules of {table}")
    return wh.with_table(table, stored.unionByName(valid)), rejects


def update_rows(target: DataFrame, changes: DataFrame, key: list[str], now=None) -> tuple[DataFrame, DataFrame]:
    """Keyed update: matched rows take the changed columns; others stay.

    Columns of ``changes`` other than the key overwrite the target's, NULLs
    included.  Keys changed more than once in one batch are ambiguous and
    are not applied; they come back as the second result.  When the target
    has a ``modify_date`` and ``now`` is given, updated rows are stamped.
    """
    counts = changes.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    single = changes.join(counts.filter("_n = 1").drop("_n"), key, "left_semi")
    ambiguous = changes.join(counts.filter("_n > 1").drop("_n"), key, "left_semi")
    cols = [c for c in changes.columns if c not in key]
    incoming = single.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
    j = target.join(incoming, key, "left")
    out = []
    for c in target.columns:
        if c in cols:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "modify_date" and now is not None:
            out.append(F.when(F.col("_hit"), wall_time(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out), ambiguous


def upsert_rows(
    target: DataFrame,
    rows: DataFrame,
    key: list[str],
    order_by: str,
    columns: list[str],
    table: str | None = None,
    now=None,
) -> DataFrame:
    """Insert new keys or overwrite ``columns`` of existing ones.

    The last row per key in ``order_by`` wins and overwrites the listed
    columns even with NULL (a match marker tells a deliberate NULL from no
    match), which can reactivate a soft-deleted row.  New keys get the
    table's defaults and fresh ids when ``table`` is given.
    """
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), order_by).alias("_last"))
    existing = target.join(last, key, "left").select(
        *[
            F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in target.columns
        ]
    )
    fresh = last.join(target.select(*key).distinct(), key, "left_anti").select(
        *key, *[F.col(f"_last.{c}").alias(c) for c in columns]
    )
    if table is not None:
        fresh = apply_defaults(fresh, table, now).select(*target.columns)
        if "id" in target.columns and "id" not in key:
            fresh = assign_ids(target, fresh, list(key))
    return existing.unionByName(fresh.select(*target.columns))


def upsert_by_name(
    target: DataFrame, rows: DataFrame, columns: list[str], order: str, changed_at: str, inserted: dict[str, Column] | None = None
) -> DataFrame:
    """Apply ``rows`` in ``order``: overwrite every row with the name, or insert one.

    ``columns`` are overwritten, NULLs included, and ``modify_date`` becomes
    the time of the name's last change.  New names are numbered after the
    highest id in order of their first change, whose time is their
    ``create_date``; ``inserted`` gives values of other columns.  A missing
    name matches nothing, so each such row is inserted.
    """
    unnamed = F.when(F.col("name").isNull(), F.col(order)).alias("_unnamed")
    changes = rows.groupBy("name", unnamed).agg(
        F.max_by(F.struct(*columns, F.col(changed_at).alias("modify_date")), order).alias("_last"),
        F.min(order).alias("_first"),
        F.min_by(changed_at, order).alias("create_date"),
    )
    taken = [*columns, *({"modify_date"} & set(target.columns))]
    existing = target.join(changes.where("name is not null").select("name", "_last"), "name", "left").select(
        *(F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in taken else F.col(c) for c in target.columns)
    )
    top = target.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    fresh = number_rows(changes.join(target.select("name"), "name", "left_anti"), ["_first"], top)
    fresh = fresh.withColumns({**{c: F.col(f"_last.{c}") for c in taken}, **(inserted or {})})
    return existing.unionByName(fresh.select(target.columns))


def insert_missing(target: DataFrame, rows: DataFrame, key: list[str], order_by: str | None = None) -> DataFrame:
    """Insert only rows whose key is absent; the first row per key wins."""
    cols = target.columns
    if order_by is not None:
        rows = rows.groupBy(*key).agg(F.min_by(F.struct(*cols), order_by).alias("_r")).select("_r.*")
    else:
        rows = rows.dropDuplicates(key)
    new = rows.select(*cols).join(target.select(*key).distinct(), key, "left_anti")
    return target.unionByName(new)
