"""Reports over the warehouse: views of active rows, lookups, and summaries.

All reports are joins and grouped aggregates.  Dimension tables that do not
grow with the data (employees, locations) stay under Spark's broadcast size
threshold, so joins to them run map-side; growing tables (customers, goods,
documents) are joined by shuffle, with adaptive execution splitting skewed
keys at run time.  None of these reports apply a row cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import to_qty
from stockflow.functions.prefix import id_chunks, prior_max
from stockflow.operators.validity import dedupe_movements
from stockflow.sources.tables import Warehouse

# Bins listed by the stock-by-bin lookup.
DEFAULT_BINS = ("A01-01", "A01-02")


def _active(df: DataFrame) -> DataFrame:
    return df.filter(F.col("active_flag") == 1)


def current_customers(wh: Warehouse) -> DataFrame:
    """Active customers: every column except the flag."""
    return _active(wh.customers).drop("active_flag")


def current_employees(wh: Warehouse) -> DataFrame:
    return _active(wh.employees).select("id", "first_name", "last_name", "job_title", "create_date")


def current_locations(wh: Warehouse) -> DataFrame:
    return _active(wh.locations).select("id", "name", "description", "create_date")


def current_goods(wh: Warehouse) -> DataFrame:
    """Active items with their owner's name, whatever the owner's own flag."""
    g = _active(wh.goods).alias("g")
    c = wh.customers.alias("c")
    return g.join(c, F.col("g.customer_id") == F.col("c.id"), "inner").select(
        F.col("g.customer_id"),
        F.col("c.name").alias("customer_name"),
        F.col("g.id"),
        F.col("g.name").alias("goods_name"),
        F.col("g.description"),
        F.col("g.total_quantity"),
        F.col("g.stock_um"),
        F.col("g.weight"),
        F.col("g.create_date"),
        F.col("g.modify_date"),
    )


def register_current_views(wh: Warehouse) -> None:
    """Register the four views of active rows for ``spark.sql``."""
    current_customers(wh).createOrReplaceTempView("current_customers")
    current_employees(wh).createOrReplaceTempView("current_employees")
    current_locations(wh).createOrReplaceTempView("current_locations")
    current_goods(wh).createOrReplaceTempView("current_goods")


def customers_by_names(wh: Warehouse, names: DataFrame) -> DataFrame:
    """Full customer rows, active or not, whose name is in ``names.name``."""
    wanted = names.select("name").filter(F.col("name").isNotNull()).distinct()
    return wh.customers.join(wanted, "name", "left_semi").select(*wh.customers.columns)


def customer_by_name(wh: Warehouse, name: str) -> DataFrame:
    """All columns of the customers holding exactly this name, active or not."""
    return wh.customers.filter(F.col("name") == name)


def customer_contact(wh: Warehouse, name: str | None = None) -> DataFrame:
    """Contact details of every customer, or of those with exactly this name."""
    c = wh.customers if name is None else wh.customers.filter(F.col("name") == name)
    return c.select("id", "name", "contact_first_name", "contact_last_name", "contact_phone_number")


def customer_goods(wh: Warehouse, customer_name: str | None = None) -> DataFrame:
    """Every customer's items with the stored total (or one customer's, by exact name)."""
    c = wh.customers if customer_name is None else wh.customers.filter(F.col("name") == customer_name)
    c = c.alias("c")
    g = wh.goods.alias("g")
    return c.join(g, F.col("c.id") == F.col("g.customer_id"), "inner").select(
        F.col("c.id").alias("customer_id"),
        F.col("c.name").alias("customer_name"),
        F.col("g.id").alias("goods_id"),
        F.col("g.name").alias("goods_name"),
        F.col("g.total_quantity"),
    )


def _balances_named(wh: Warehouse, balances: DataFrame | None = None) -> DataFrame:
    b = (wh.goods_locations if balances is None else balances).alias("b")
    g = wh.goods.alias("g")
    loc = wh.locations.alias("l")
    return b.join(g, F.col("g.id") == F.col("b.goods_id"), "inner").join(
        loc, F.col("l.id") == F.col("b.location_id"), "inner"
    )


def item_locations(wh: Warehouse, goods_name: str | None = None) -> DataFrame:
    """Where items are stored: one row per joined balance row."""
    j = _balances_named(wh)
    if goods_name is not None:
        j = j.filter(F.col("g.name") == goods_name)
    return j.select(
        F.col("g.name").alias("goods_name"),
        F.col("g.description"),
        F.col("l.name").alias("location_name"),
        F.col("b.quantity"),
    )


def location_contents(wh: Warehouse, location_names=DEFAULT_BINS) -> DataFrame:
    """What the named bins hold, zero balances included."""
    j = _balances_named(wh).filter(F.col("l.name").isin(*location_names))
    return j.select(
        F.col("l.name").alias("location_name"),
        F.col("g.name").alias("goods_name"),
        F.col("g.description"),
        F.col("b.quantity"),
    )


def receipt_lines(wh: Warehouse) -> DataFrame:
    """Each IN movement with its receipt, customer, inspector and item."""
    m = dedupe_movements(wh.inventory_transactions).filter(F.col("type") == "IN").alias("m")
    r = wh.goods_receipts.alias("r")
    c = wh.customers.alias("c")
    e = wh.employees.alias("e")
    g = wh.goods.alias("g")
    j = (
        m.join(r, F.col("r.id") == F.col("m.goods_receipt_id"))
        .join(c, F.col("c.id") == F.col("r.customer_id"))
        .join(e, F.col("e.id") == F.col("r.inspector_id"))
        .join(g, F.col("g.id") == F.col("m.goods_id"))
    )
    return j.select(
        F.col("m.id").alias("movement_id"),
        F.col("r.id").alias("goods_receipt_id"),
        F.col("c.name").alias("customer_name"),
        F.concat(F.col("e.first_name"), F.lit(" "), F.col("e.last_name")).alias("inspector_name"),
        F.col("r.pallet_count"),
        F.col("r.receive_date"),
        F.col("g.name").alias("goods_name"),
        F.col("m.quantity"),
        F.col("r.comment").alias("receipt_comment"),
        F.col("m.comment").alias("movement_comment"),
    )


def packing_list_lines(wh: Warehouse) -> DataFrame:
    """Each OUT movement with its packing list, customer and item."""
    m = dedupe_movements(wh.inventory_transactions).filter(F.col("type") == "OUT").alias("m")
    p = wh.packing_lists.alias("p")
    c = wh.customers.alias("c")
    g = wh.goods.alias("g")
    j = (
        m.join(p, F.col("p.id") == F.col("m.packing_list_id"))
        .join(c, F.col("c.id") == F.col("p.customer_id"))
        .join(g, F.col("g.id") == F.col("m.goods_id"))
    )
    return j.select(
        F.col("m.id").alias("movement_id"),
        F.col("p.id").alias("packing_list_id"),
        F.col("c.name").alias("customer_name"),
        F.col("p.pallet_count"),
        F.col("p.ship_date"),
        F.col("g.name").alias("goods_name"),
        F.col("m.quantity"),
        F.col("p.comment").alias("packing_list_comment"),
        F.col("m.comment").alias("movement_comment"),
    )


def transaction_history(wh: Warehouse, goods_name: str | None = None) -> DataFrame:
    """Readable movement history with item, employee and bin names."""
    m = dedupe_movements(wh.inventory_transactions.drop("comment")).alias("m")
    g = wh.goods.alias("g")
    e = wh.employees.alias("e")
    lf = wh.locations.select(F.col("id").alias("_fid"), F.col("name").alias("from_location_name"))
    lt = wh.locations.select(F.col("id").alias("_tid"), F.col("name").alias("to_location_name"))
    j = (
        m.join(g, F.col("g.id") == F.col("m.goods_id"))
        .join(e, F.col("e.id") == F.col("m.employee_id"))
        .join(lf, F.col("_fid") == F.col("m.from_location_id"), "left")
        .join(lt, F.col("_tid") == F.col("m.to_location_id"), "left")
    )
    if goods_name is not None:
        j = j.filter(F.col("g.name") == goods_name)
    return j.select(
        F.col("m.id"),
        F.col("m.type"),
        F.col("m.transaction_datetime"),
        F.col("g.name").alias("goods_name"),
        F.concat(F.col("e.first_name"), F.lit(" "), F.col("e.last_name")).alias("employee_name"),
        "from_location_name",
        "to_location_name",
        F.col("m.quantity"),
    )


def stock_reconciliation(wh: Warehouse) -> DataFrame:
    """Stored item totals against the sum of their balance rows as they stand."""
    g = wh.goods.select(F.col("id").alias("_gid"), "name", "total_quantity")
    b = wh.goods_locations.select(F.col("goods_id").alias("_gid"), F.col("quantity"))
    return (
        g.join(b, "_gid", "left")
        .groupBy("name", "total_quantity")
        .agg(to_qty(F.sum("quantity")).alias("calculated_total"))
    )


def _movement_employees(wh: Warehouse) -> DataFrame:
    return dedupe_movements(wh.inventory_transactions.select("id", "employee_id"))


def employee_transaction_count(wh: Warehouse, first: str | None = None, last: str | None = None) -> DataFrame:
    """Movements per employee name pair; namesakes merge, as the by-name report does."""
    counts = _movement_employees(wh).groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n"))
    e = wh.employees
    if first is not None:
        e = e.filter(F.col("first_name") == first)
    if last is not None:
        e = e.filter(F.col("last_name") == last)
    return (
        e.join(counts, e["id"] == counts["employee_id"], "inner")
        .groupBy("first_name", "last_name")
        .agg(F.sum("_n").cast("long").alias("transactions_count"))
    )


def employee_activity(wh: Warehouse) -> DataFrame:
    """Movements per employee id, zeros included; namesakes stay separate."""
    counts = _movement_employees(wh).groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n"))
    e = wh.employees
    return e.join(counts, e["id"] == counts["employee_id"], "left").select(
        e["id"].alias("employee_id"),
        "first_name",
        "last_name",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("transactions_count"),
    )


def inspector_receipt_count(wh: Warehouse) -> DataFrame:
    """Receipts inspected and pallets received per employee."""
    r = wh.goods_receipts.groupBy("inspector_id").agg(
        F.count(F.lit(1)).alias("_r"), F.sum("pallet_count").alias("_p")
    )
    e = wh.employees
    return e.join(r, e["id"] == r["inspector_id"], "left").select(
        e["id"].alias("employee_id"),
        "first_name",
        "last_name",
        F.coalesce(F.col("_r"), F.lit(0)).cast("long").alias("receipts"),
        F.coalesce(F.col("_p"), F.lit(0)).cast("long").alias("pallets"),
    )


def item_movement_summary(valid: DataFrame) -> DataFrame:
    """Per item and type: count, quantity and first/last business time."""
    return valid.groupBy("goods_id", "type").agg(
        F.count(F.lit(1)).alias("movements"),
        to_qty(F.sum("quantity")).alias("quantity"),
        F.min("transaction_datetime").alias("first_at"),
        F.max("transaction_datetime").alias("last_at"),
    )


def location_activity(wh: Warehouse, legs: DataFrame) -> DataFrame:
    """Per bin, inbound and outbound legs and quantities; zeros when idle."""
    d = F.col("delta")
    per_bin = legs.groupBy("location_id").agg(
        F.count(F.when(d > 0, 1)).alias("inbound_legs"),
        F.sum(F.when(d > 0, d)).alias("_in"),
        F.count(F.when(d < 0, 1)).alias("outbound_legs"),
        F.sum(F.when(d < 0, -d)).alias("_out"),
    )
    loc = wh.locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))
    return loc.join(per_bin, "location_id", "left").select(
        "location_id",
        "location_name",
        F.coalesce(F.col("inbound_legs"), F.lit(0)).cast("long").alias("inbound_legs"),
        to_qty(F.coalesce(F.col("_in"), F.lit(0))).alias("inbound_quantity"),
        F.coalesce(F.col("outbound_legs"), F.lit(0)).cast("long").alias("outbound_legs"),
        to_qty(F.coalesce(F.col("_out"), F.lit(0))).alias("outbound_quantity"),
    )


WEIGHT_KG = "DECIMAL(38,6)"


def customer_stock_positions(wh: Warehouse, balances: DataFrame) -> DataFrame:
    """Stock held per customer and unit from the given balances, with weight.

    Balances are first summed per item, so the customer-level count of items
    is a plain count rather than a distinct count.
    """
    g = wh.goods.select(F.col("id").alias("goods_id"), "customer_id", "stock_um", "weight")
    c = wh.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    per_item = (
        balances.join(g, "goods_id")
        .groupBy("goods_id", "customer_id", "stock_um")
        .agg(F.sum("quantity").alias("_q"), F.sum(F.col("quantity") * F.col("weight")).alias("_w"))
    )
    return (
        per_item.join(c, "customer_id")
        .groupBy("customer_id", "customer_name", "stock_um")
        .agg(
            F.count(F.lit(1)).alias("items"),
            to_qty(F.sum("_q")).alias("quantity"),
            F.sum("_w").cast(WEIGHT_KG).alias("weight_kg"),
        )
    )


def empty_locations(wh: Warehouse, balances: DataFrame) -> DataFrame:
    """Active bins with no positive balance."""
    stocked = balances.filter(F.col("quantity") > 0).select(F.col("location_id").alias("id"))
    return _active(wh.locations).select("id", "name").join(stocked, "id", "left_anti")


def location_weight_load(wh: Warehouse, balances: DataFrame) -> DataFrame:
    """Weight stored per bin: positive balances times unit weight."""
    g = wh.goods.select(F.col("id").alias("goods_id"), "weight")
    q = F.col("quantity")
    return (
        balances.join(g, "goods_id")
        .groupBy("location_id")
        .agg(
            F.count(F.when(q > 0, 1)).cast("long").alias("items"),
            F.coalesce(F.sum(F.when(q > 0, q * F.col("weight"))), F.lit(0)).cast(WEIGHT_KG).alias("weight_kg"),
        )
    )


def document_owner_mismatch(wh: Warehouse) -> DataFrame:
    """Movements whose receipt or packing list belongs to another customer than the item's owner."""
    document = F.when(F.col("type") == "IN", F.col("goods_receipt_id")).when(F.col("type") == "OUT", F.col("packing_list_id"))
    named = wh.inventory_transactions.select("id", "type", "goods_id", document.alias("document_id")).where("document_id IS NOT NULL")
    m = dedupe_movements(named)
    g = wh.goods.select(F.col("id").alias("goods_id"), F.col("customer_id").alias("owner_customer_id"))
    r = wh.goods_receipts.select(F.col("id").alias("document_id"), F.col("customer_id").alias("document_customer_id"))
    p = wh.packing_lists.select(F.col("id").alias("document_id"), F.col("customer_id").alias("document_customer_id"))
    ins = m.filter(F.col("type") == "IN").join(r, "document_id")
    outs = m.filter(F.col("type") == "OUT").join(p, "document_id")
    docs = ins.unionByName(outs).join(g, "goods_id")
    return docs.filter(F.col("document_customer_id") != F.col("owner_customer_id")).select(
        "id", "type", "document_id", "document_customer_id", "owner_customer_id"
    )


def inactive_master_activity(wh: Warehouse, valid: DataFrame) -> DataFrame:
    """Valid movements touching a soft-deleted item, employee or bin."""
    inactive = F.coalesce(F.col("active_flag") != 1, F.lit(True))
    bad_goods = wh.goods.filter(inactive).select(F.col("id").alias("goods_id"))
    bad_emp = wh.employees.filter(inactive).select(F.col("id").alias("employee_id"))
    bad_loc = wh.locations.filter(inactive).select(F.col("id").alias("location_id"))
    v = valid.select("id", "type", "goods_id", "employee_id", "from_location_id", "to_location_id")
    goods_hits = v.join(bad_goods, "goods_id", "left_semi").select("id", F.lit("inactive_goods").alias("reason"))
    emp_hits = v.join(bad_emp, "employee_id", "left_semi").select("id", F.lit("inactive_employee").alias("reason"))
    used = v.select(
        "id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("type") != "IN", F.col("from_location_id")),
                    F.when(F.col("type") != "OUT", F.col("to_location_id")),
                )
            )
        ).alias("location_id"),
    )
    loc_hits = (
        used.join(bad_loc, "location_id", "left_semi").select("id", F.lit("inactive_location").alias("reason")).distinct()
    )
    return goods_hits.unionByName(emp_hits).unionByName(loc_hits)


def monthly_movement_volume(wh: Warehouse, valid: DataFrame) -> DataFrame:
    """Movements and quantity per business month, type and unit."""
    g = wh.goods.select(F.col("id").alias("goods_id"), "stock_um")
    return (
        valid.join(g, "goods_id", "left")
        .withColumn("month", F.trunc(F.col("transaction_datetime").cast("date"), "month"))
        .groupBy("month", "type", "stock_um")
        .agg(F.count(F.lit(1)).alias("movements"), to_qty(F.sum("quantity")).alias("quantity"))
    )


def name_fold(c):
    """A name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^[\s\p{Z}\x85]+|[\s\p{Z}\x85]+$", ""))


def near_duplicate_names(wh: Warehouse) -> DataFrame:
    """Customer and item names that differ only by case or surrounding blanks."""
    names = (
        wh.customers.select(F.lit("customers").alias("table_name"), "name")
        .unionByName(wh.goods.select(F.lit("goods").alias("table_name"), "name"))
        .unionByName(wh.customer_updates.select(F.lit("customers").alias("table_name"), "name"))
        .filter(F.col("name").isNotNull())
        .distinct()
    )
    return (
        names.withColumn("fold", name_fold(F.col("name")))
        .groupBy("table_name", "fold")
        .agg(F.array_sort(F.collect_list("name")).alias("names"))
        .filter(F.size("names") >= 2)
    )


def namesake_employees(wh: Warehouse) -> DataFrame:
    """Employees sharing an exact first and last name."""
    return (
        wh.employees.groupBy("first_name", "last_name")
        .agg(F.count(F.lit(1)).alias("employees"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("employees") >= 2)
    )


def late_movements(wh: Warehouse) -> DataFrame:
    """Movements recorded after a later-dated movement of the same item.

    The lag is the latest business time among the item's earlier-recorded
    (smaller id) movements minus the movement's own time, in whole seconds.
    The running maximum is split into id-range chunks, so a very busy item
    is scanned by many tasks.
    """
    feed = wh.inventory_transactions
    m = dedupe_movements(feed.select("id", "goods_id", "transaction_datetime"))
    chunk = id_chunks(feed, hot_key="goods_id")
    with_prior = prior_max(m, ["goods_id"], ["id"], "transaction_datetime", "_prior", chunk)
    return with_prior.filter(F.col("_prior") > F.col("transaction_datetime")).select(
        "id",
        "goods_id",
        "transaction_datetime",
        F.timestamp_diff("SECOND", F.col("transaction_datetime"), F.col("_prior")).cast("long").alias("lag_seconds"),
    )
