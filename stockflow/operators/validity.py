"""Static validity of movements and opening-stock rows.

A movement is statically valid when it could be posted at all, regardless of
stock: its type is exactly IN, MOVE or OUT, its quantity is positive, its item
and employee exist, the fields its type needs are present and every non-null
reference points at an existing row.  Inactive masters are allowed.

Repeated ids in the feed are redelivered copies of one movement, so every
result here has one row per distinct id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import any_null, broken, rule_list
from stockflow.model import INVENTORY_TRANSACTIONS, MOVEMENT_TYPES
from stockflow.session import fresh_dir
from stockflow.sources.tables import Warehouse

MOVEMENT_COLUMNS = INVENTORY_TRANSACTIONS.column_names
# Movements of one partition when redelivered copies are dropped.
PARTITION_ROWS = 500_000


def dedupe_movements(moves: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per movement id.

    Copies of an id are identical, so a distinct over the given columns is
    exact.  Hash-partitioning by id first makes it one shuffle followed by a
    hash aggregate (``dropDuplicates`` would keep string columns in sort-based
    aggregation buffers), and leaves the result partitioned by id for the
    joins that follow.  Select the needed columns before calling: a distinct
    cannot drop columns after the fact.

    A task holds the distinct rows of its partition in memory, so a large feed
    is cut into more partitions: about ``PARTITION_ROWS`` rows each.  They are
    never fewer than a shuffle has by default, or else a join on id would
    shuffle everything again.  ``rows`` is the number of rows, or a bound on it,
    where the caller knows one.
    """
    parts = -(-(moves.count() if rows is None else rows) // PARTITION_ROWS)
    if parts <= 1:
        return moves.repartition("id").distinct()
    spark = moves.sparkSession
    least = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return moves.repartition(max(parts, least), "id").distinct()


def field_rules() -> list[tuple[str, Column]]:
    """The four type-dependent field rules as (column, is_broken).

    Each rule reads "exempt type, or the field is present".  The type
    compares exactly; a NULL or unknown type is exempt from none.
    """
    t = F.col("type")

    def exempt(*types: str) -> Column:
        return F.coalesce(t.isin(*types), F.lit(False))

    return [
        ("goods_receipt_id", ~(exempt("OUT", "MOVE") | F.col("goods_receipt_id").isNotNull())),
        ("packing_list_id", ~(exempt("IN", "MOVE") | F.col("packing_list_id").isNotNull())),
        ("from_location_id", ~(exempt("IN") | F.col("from_location_id").isNotNull())),
        ("to_location_id", ~(exempt("OUT") | F.col("to_location_id").isNotNull())),
    ]


def _references(child: DataFrame, references, *columns: str) -> DataFrame:
    """``columns`` of ``child`` with one row ``(column, parent, ref)`` per non-null reference."""
    entries = F.array(
        *(F.struct(F.lit(r.column).alias("column"), F.lit(r.parent).alias("parent"), F.col(r.column).alias("ref")) for r in references)
    )
    return child.select(*columns, F.inline(entries)).where("ref IS NOT NULL")


def unknown_references(child: DataFrame, references, wh: Warehouse) -> DataFrame:
    """Each distinct ``(parent, ref)`` that ``child`` refers to and the parent table lacks.

    All references are looked up together, each id once, whatever the number of
    rows that have it.  The result, small in any sound table, is written, so
    that joins with it take no shuffle as long as it is small.
    """
    spark = child.sparkSession
    parents = [wh.table(p).select(F.lit(p).alias("parent"), F.col("id").alias("ref")) for p in sorted({r.parent for r in references})]
    refs = _references(child, references).select("parent", "ref").distinct()
    unknown = refs.join(reduce(DataFrame.unionByName, parents), ["parent", "ref"], "left_anti")
    path = fresh_dir(spark, "unknown-references")
    unknown.write.parquet(path)
    return spark.read.schema(unknown.schema).parquet(path)


def missing_references(child: DataFrame, key: str, references, wh: Warehouse) -> DataFrame:
    """Rows ``(key, column)`` for every non-null reference with no parent row."""
    unknown = unknown_references(child, references, wh)
    return _references(child, references, key).join(unknown, ["parent", "ref"]).select(key, "column")


def _with_rules(rows: DataFrame, unknown: Column, columns: list[str]) -> DataFrame:
    """``columns`` with the broken ``rules`` and ``valid``; ``unknown`` tells whether a reference has no parent row."""
    rules = [
        ("not_null", any_null(*INVENTORY_TRANSACTIONS.required)),
        ("domain", broken(F.col("type").isin(*MOVEMENT_TYPES))),
        ("range", broken(F.col("quantity") > 0)),
        ("movement_fields", reduce(lambda a, b: a | b, [c for _, c in field_rules()])),
        ("foreign_key", unknown),
    ]
    # Told from the conditions, so that a filter needn't build the list of every row.
    valid = ~reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for _, c in rules])
    return rows.select(*columns, rule_list(*rules).alias("rules"), valid.alias("valid"))


def _with_references(moves: DataFrame, unknown: DataFrame) -> DataFrame:
    """Movements with their rules, given their :func:`unknown_references`."""
    out, flags = moves, []
    for ref in INVENTORY_TRANSACTIONS.references:
        missing = f"_unknown_{ref.column}"
        ids = unknown.where(F.col("parent") == ref.parent).select(F.col("ref").alias(missing))
        out = out.join(ids, F.col(ref.column) == F.col(missing), "left")
        flags.append(F.col(missing).isNotNull())
    return _with_rules(out, reduce(lambda a, b: a | b, flags), moves.columns)


def check_movements(wh: Warehouse, moves: DataFrame, unknown: DataFrame | None = None) -> DataFrame:
    """Every row of the feed, copies included, with the rules it breaks.

    Adds ``rules`` (in the order not_null, domain, range, movement_fields,
    foreign_key; each at most once) and ``valid`` (no rule broken).  The rows
    stay where they are, so what needs only some of them can filter before it
    shuffles.  ``unknown`` are the feed's :func:`unknown_references`, where the
    caller has them.
    """
    return _with_references(moves, unknown_references(moves, INVENTORY_TRANSACTIONS.references, wh) if unknown is None else unknown)


def movement_rules(wh: Warehouse, moves: DataFrame | None = None, keep_comment: bool = True) -> DataFrame:
    """Every distinct movement with the rules it breaks (see :func:`check_movements`).

    The free-text comment is carried only when asked for, since it is by far
    the widest column and no rule reads it.
    """
    moves = wh.inventory_transactions if moves is None else moves
    if not keep_comment:
        moves = moves.drop("comment")
    return _with_references(dedupe_movements(moves), unknown_references(moves, INVENTORY_TRANSACTIONS.references, wh))


def valid_movements(wh: Warehouse, moves: DataFrame | None = None, keep_comment: bool = False) -> DataFrame:
    """Distinct, statically valid movements (without the comment unless asked)."""
    cols = [c for c in MOVEMENT_COLUMNS if keep_comment or c != "comment"]
    return movement_rules(wh, moves, keep_comment).filter(F.col("valid")).select(*cols)


def opening_rules(wh: Warehouse) -> DataFrame:
    """Every opening-stock row with the rules it breaks.

    Rules, in order: range (quantity below 0), foreign_key (unknown bin or
    item), primary_key (the bin/item pair occurs more than once; every copy
    breaks it).  Repeated rows are kept, one output row per input row.
    """
    gl = wh.goods_locations
    pair_counts = gl.groupBy("location_id", "goods_id").agg(F.count(F.lit(1)).alias("_copies"))
    loc_ids = wh.locations.select(F.col("id").alias("location_id"), F.lit(True).alias("_loc_ok")).dropDuplicates(["location_id"])
    goods_ids = wh.goods.select(F.col("id").alias("goods_id"), F.lit(True).alias("_goods_ok")).dropDuplicates(["goods_id"])
    out = (
        gl.join(pair_counts, ["location_id", "goods_id"], "left")
        .join(loc_ids, "location_id", "left")
        .join(goods_ids, "goods_id", "left")
        .withColumn(
            "rules",
            rule_list(
                ("range", broken(F.col("quantity") >= 0)),
                ("foreign_key", F.col("_loc_ok").isNull() | F.col("_goods_ok").isNull()),
                ("primary_key", F.col("_copies") > 1),
            ),
        )
        .withColumn("accepted", F.size("rules") == 0)
    )
    return out.select("location_id", "goods_id", "quantity", "accepted", "rules")


def opening_balances(wh: Warehouse) -> DataFrame:
    """Valid opening balances: quantity >= 0, known ids, pair occurring once."""
    return opening_rules(wh).filter(F.col("accepted")).select("location_id", "goods_id", "quantity")


def movement_rules_by_lookup(wh: Warehouse, moves: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """The same rules as :func:`movement_rules`, from left joins to parent keys.

    Works on streaming DataFrames (stream-static left joins need no state)
    and on rows that are already one per id.  Adds ``rules`` and ``valid``.
    References named in ``skip`` are left to the caller (a stateful stream
    that already knows which items exist, for example).
    """
    out = moves
    flags = []
    for i, ref in enumerate(INVENTORY_TRANSACTIONS.references):
        if ref.column in skip:
            continue
        marker = f"_has_{i}"
        parent = wh.table(ref.parent).select(F.col("id").alias(f"_ref_{i}")).filter(F.col(f"_ref_{i}").isNotNull())
        parent = parent.dropDuplicates([f"_ref_{i}"]).withColumn(marker, F.lit(True))
        out = out.join(parent, out[ref.column] == parent[f"_ref_{i}"], "left").drop(f"_ref_{i}")
        flags.append(F.col(ref.column).isNotNull() & F.col(marker).isNull())
    return _with_rules(out, reduce(lambda a, b: a | b, flags), moves.columns)
