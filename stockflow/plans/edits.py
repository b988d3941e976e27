"""Bulk inserts, keyed edits and upserts of master rows.

Each job checks the incoming rows against the stored tables and each other,
writes the new table and the rows it refused below ``out`` (a fresh folder
under the checkpoint root by default), and returns the result read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import any_null, rule_list, wall_time
from stockflow.model import FLAG_VALUES, QTY, STOCK_UNITS, TABLES
from stockflow.operators.changes import GOODS_EDIT_COLUMNS, number_rows, upsert_by_name, upsert_rows
from stockflow.operators.checks import phone_too_short
from stockflow.operators.history import customer_versions
from stockflow.session import fresh_dir
from stockflow.sources.tables import scan_table

BATCH_TIME = "2026-01-01 00:00:00"

APPEND_CUSTOMERS_SQL = """
WITH l AS (
  SELECT *,
    name IS NULL OR contact_phone_number IS NULL OR address IS NULL OR active_flag IS NULL AS missing,
    coalesce(length(contact_phone_number) < 10, false) AS short,
    coalesce(active_flag NOT IN (0, 1), false) AS flag,
    coalesce(name IN (SELECT name FROM customers WHERE name IS NOT NULL), false) AS stored
  FROM new_customers
),
f AS (SELECT name, min(line_id) AS line FROM l WHERE NOT (missing OR short OR flag OR stored) GROUP BY name),
r AS (
  SELECT l.*, CASE WHEN missing THEN ['not_null'] ELSE [] END || CASE WHEN short THEN ['phone_length'] ELSE [] END
    || CASE WHEN flag THEN ['domain'] ELSE [] END
    || CASE WHEN stored OR l.line_id > f.line THEN ['unique_name'] ELSE [] END AS rules
  FROM l LEFT JOIN f ON f.name = l.name
)
SELECT line_id, name, rules, len(rules) = 0 AS accepted,
  CASE WHEN len(rules) = 0 THEN (SELECT coalesce(max(id), 0) FROM customers)
    + row_number() OVER (PARTITION BY len(rules) = 0 ORDER BY line_id) END AS id,
  CASE WHEN len(rules) = 0 THEN TIMESTAMP '2026-01-01 00:00:00' END AS create_date
FROM r
"""

UPDATE_GOODS_BY_KEY_SQL = """
WITH e AS (
  SELECT *, list_contains(set_columns, 'name') AS sn, list_contains(set_columns, 'description') AS sd,
    list_contains(set_columns, 'stock_um') AS su, list_contains(set_columns, 'weight') AS sw
  FROM goods_edits WHERE goods_id IN (SELECT id FROM goods)
    AND list_has_any(set_columns, ['name', 'description', 'stock_um', 'weight'])
),
taken AS (SELECT name, id FROM goods UNION SELECT name, goods_id FROM e WHERE sn),
o AS (
  SELECT e.*, CASE
    WHEN (SELECT count(*) FROM e e2 WHERE e2.goods_id = e.goods_id) > 1 THEN 'ambiguous'
    WHEN (sn AND (name IS NULL OR EXISTS (SELECT 1 FROM taken t WHERE t.name = e.name AND t.id <> e.goods_id)))
      OR (su AND coalesce(stock_um NOT IN ('PCS', 'KG', 'MTR', 'LTR', 'BOX'), true))
      OR (sw AND coalesce(weight <= 0, true)) THEN 'invalid'
    ELSE 'applied' END AS outcome
  FROM e
),
one AS (SELECT DISTINCT ON (goods_id) * FROM o)
SELECT g.id, coalesce(outcome, 'unedited') AS outcome,
  CASE WHEN outcome = 'applied' AND sn THEN one.name ELSE g.name END AS name,
  CASE WHEN outcome = 'applied' AND sd THEN one.description ELSE g.description END AS description,
  CASE WHEN outcome = 'applied' AND su THEN one.stock_um ELSE g.stock_um END AS stock_um,
  CASE WHEN outcome = 'applied' AND sw THEN one.weight ELSE g.weight END AS weight,
  CASE WHEN outcome = 'applied' THEN one.edited_at ELSE g.modify_date END AS modify_date
FROM goods g LEFT JOIN one ON one.goods_id = g.id
"""


def append_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert the lines of ``new_customers``; one row per line with the rules it breaks.

    A name may be held by one customer only: the stored one, or else the first
    line without other faults.  Accepted lines are numbered after the highest
    stored id in line order.  Writes ``customers`` and ``rejects``.
    """
    out = out or fresh_dir(spark, "customers-append")
    customers, lines = scan_table(spark, root, "customers"), scan_table(spark, root, "new_customers")
    names = customers.select("name").where("name is not null").distinct().withColumn("_stored", F.lit(True))
    faults = [
        ("not_null", any_null("name", "contact_phone_number", "address", "active_flag")),
        ("phone_length", phone_too_short()),
        ("domain", ~F.col("active_flag").isin(*FLAG_VALUES)),
    ]
    checked = lines.withColumn("_faults", rule_list(*faults)).join(names, "name", "left")
    first = checked.where("size(_faults) = 0 AND _stored IS NULL").groupBy("name").agg(F.min("line_id").alias("_first"))
    taken = F.when(F.col("_stored") | (F.col("line_id") > F.col("_first")), F.array(F.lit("unique_name")))
    rules = F.concat("_faults", F.coalesce(taken, F.array().cast("array<string>")))
    checked.join(first, "name", "left").select(*lines.columns, rules.alias("rules")).write.parquet(f"{out}/checked")

    checked = spark.read.parquet(f"{out}/checked")
    top = customers.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    accepted = number_rows(checked.where("size(rules) = 0"), ["line_id"], top).withColumn("create_date", wall_time(BATCH_TIME))
    accepted.write.parquet(f"{out}/accepted")
    accepted = spark.read.parquet(f"{out}/accepted")
    rejects = checked.where("size(rules) > 0")
    rejects.write.parquet(f"{out}/rejects")
    customers.unionByName(accepted.select(customers.columns)).write.parquet(f"{out}/customers")
    return accepted.unionByName(rejects, allowMissingColumns=True).select(
        "line_id", "id", "name", "create_date", (F.size("rules") == 0).alias("accepted"), "rules"
    )


def _held_by_another(edits: DataFrame, names: DataFrame, marker: str) -> DataFrame:
    """Mark edits whose name occurs in ``names`` (name, id) with another item's id."""
    holders = names.where("name is not null").groupBy("name").agg(F.min("id").alias("_least"), F.max("id").alias("_most"))
    another = (F.col("_least") != F.col("goods_id")) | (F.col("_most") != F.col("goods_id"))
    return edits.join(holders, "name", "left").withColumn(marker, F.coalesce(another, F.lit(False))).drop("_least", "_most")


def update_goods_by_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply ``goods_edits``: each sets the columns it lists, to null if it says so.

    Items with several edits are left alone and their edits returned as
    ambiguous, since nothing says which one is meant.  A name must not be held
    or wanted by another item.  Writes ``goods``, ``ambiguous`` and
    ``invalid``; returns every item with the outcome of its edit.
    """
    out = out or fresh_dir(spark, "goods-edits")
    goods, edits = scan_table(spark, root, "goods"), scan_table(spark, root, "goods_edits")

    def sets(column: str) -> Column:
        return F.array_contains("set_columns", column)

    edits = edits.where(F.arrays_overlap("set_columns", F.array(*map(F.lit, GOODS_EDIT_COLUMNS))))
    edits = edits.join(goods.select(F.col("id").alias("goods_id")).distinct(), "goods_id", "left_semi")
    counts = edits.groupBy("goods_id").agg(F.count(F.lit(1)).alias("_edits"))
    checked = _held_by_another(edits.join(counts, "goods_id"), goods.select("name", "id"), "_held")
    checked = _held_by_another(checked, edits.where(sets("name")).select("name", F.col("goods_id").alias("id")), "_wanted")
    reasons = rule_list(
        ("not_null", (sets("name") & F.col("name").isNull()) | (sets("stock_um") & F.col("stock_um").isNull()) | (sets("weight") & F.col("weight").isNull())),
        ("domain", sets("stock_um") & ~F.col("stock_um").isin(*STOCK_UNITS)),
        ("range", sets("weight") & (F.col("weight") <= 0)),
        ("unique_name", sets("name") & (F.col("_held") | F.col("_wanted"))),
    )
    outcome = F.when(F.col("_edits") > 1, "ambiguous").when(F.size("reasons") > 0, "invalid").otherwise("applied")
    checked = checked.withColumn("reasons", reasons).withColumn("outcome", outcome)
    checked.select(*edits.columns, "reasons", "outcome").write.parquet(f"{out}/checked")

    checked = spark.read.parquet(f"{out}/checked")
    checked.where("outcome = 'ambiguous'").drop("reasons", "outcome").write.parquet(f"{out}/ambiguous")
    checked.where("outcome = 'invalid'").drop("outcome").write.parquet(f"{out}/invalid")
    # An item's edits share their outcome, and only single ones are applied.
    edit = checked.groupBy(F.col("goods_id").alias("id")).agg(
        F.first("outcome").alias("outcome"), F.first(F.struct("set_columns", *GOODS_EDIT_COLUMNS, "edited_at")).alias("_edit")
    )
    applied = F.col("outcome") == "applied"
    new = {c: F.when(applied & F.array_contains("_edit.set_columns", c), F.col(f"_edit.{c}")).otherwise(F.col(c)) for c in GOODS_EDIT_COLUMNS}
    new["modify_date"] = F.when(applied, F.col("_edit.edited_at")).otherwise(F.col("modify_date"))
    edited = goods.join(edit, "id", "left").select(
        *(new[c].alias(c) if c in new else F.col(c) for c in goods.columns), F.coalesce("outcome", F.lit("unedited")).alias("outcome")
    )
    edited.write.parquet(f"{out}/edited")
    edited = spark.read.parquet(f"{out}/edited")
    edited.select(goods.columns).write.parquet(f"{out}/goods")
    return edited.select("id", *GOODS_EDIT_COLUMNS, "modify_date", "outcome")


def _written(spark: SparkSession, table: str, rows: DataFrame, out: str) -> DataFrame:
    rows.write.parquet(f"{out}/{table}")
    return spark.read.schema(TABLES[table].ddl).parquet(f"{out}/{table}")


def upsert_goods(spark: SparkSession, root: str, rows: DataFrame, out: str | None = None) -> DataFrame:
    """Insert items or overwrite those that hold the name, in order of ``change_id``.

    ``rows`` has ``change_id, changed_at, name, customer_id, description,
    stock_um, weight, active_flag``.  Writes ``goods`` and ``rejects``.
    """
    out = out or fresh_dir(spark, "goods-upsert")
    owners = scan_table(spark, root, "customers").select(F.col("id").alias("customer_id")).distinct().withColumn("_owner", F.lit(True))
    reasons = rule_list(
        ("not_null", F.col("stock_um").isNull()),
        ("domain", ~F.col("stock_um").isin(*STOCK_UNITS)),
        ("range", F.col("weight") <= 0),
        ("foreign_key", F.col("_owner").isNull()),
    )
    rows.join(owners, "customer_id", "left").select(*rows.columns, reasons.alias("reasons")).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("size(reasons) > 0").write.parquet(f"{out}/rejects")
    columns = ["customer_id", "description", "stock_um", "weight", "active_flag"]
    new = upsert_by_name(
        scan_table(spark, root, "goods"), checked.where("size(reasons) = 0"), columns, "change_id", "changed_at", {"total_quantity": F.lit(0).cast(QTY)}
    )
    return _written(spark, "goods", new, out)


def upsert_locations(spark: SparkSession, root: str, rows: DataFrame, out: str | None = None) -> DataFrame:
    """Insert locations or overwrite those that hold the name, in order of ``request_id``.

    ``rows`` has ``request_id, requested_at, name, description, active_flag``.
    """
    out = out or fresh_dir(spark, "locations-upsert")
    new = upsert_by_name(scan_table(spark, root, "locations"), rows, ["description", "active_flag"], "request_id", "requested_at")
    return _written(spark, "locations", new, out)


def upsert_employees(spark: SparkSession, root: str, rows: DataFrame, now: str, out: str | None = None) -> DataFrame:
    """Insert employees under their own ids, or overwrite those with the same id.

    ``rows`` has ``id, first_name, last_name, job_title, active_flag``, one row
    per id; names may repeat, so they don't identify anybody.
    """
    out = out or fresh_dir(spark, "employees-upsert")
    columns = ["first_name", "last_name", "job_title", "active_flag"]
    new = upsert_rows(scan_table(spark, root, "employees"), rows, ["id"], "id", columns, "employees", now)
    return _written(spark, "employees", new, out)


def customer_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep every version of each customer through upserts and soft deletes, for audits; writes the table."""
    out = out or fresh_dir(spark, "customer-history")
    customers, updates, requests = (scan_table(spark, root, t) for t in ("customers", "customer_updates", "delete_requests"))
    customer_versions(customers, updates, requests).write.parquet(f"{out}/customer_history")
    return spark.read.parquet(f"{out}/customer_history")
