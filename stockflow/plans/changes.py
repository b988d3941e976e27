"""Master-data change jobs: feeds, deletes, balance and total adjustments.

Jobs that change a table write the new version to a new folder below
``out`` (a fresh folder under the checkpoint root by default) and return the
result read back, so the previous version stays readable and a rerun never
overwrites its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.model import MASTER_TABLES, TABLES
from stockflow.operators import changes as M
from stockflow.operators import ledger as L
from stockflow.operators.validity import opening_balances, valid_movements
from stockflow.plans.ledger import LEGS_SQL, STOCK_FROM_LEDGER_SQL, VALID_MOVEMENTS_SQL
from stockflow.session import fresh_dir
from stockflow.sources.sinks import write_clustered
from stockflow.sources.tables import load_warehouse

ASSIGN_CUSTOMER_IDS_SQL = """
WITH n AS (
  SELECT name, min(change_id) AS first_change_id FROM customer_updates
  WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM customers WHERE name IS NOT NULL)
  GROUP BY name
)
SELECT name, first_change_id,
       (SELECT coalesce(max(id), 0) FROM customers) + row_number() OVER (ORDER BY first_change_id) AS id
FROM n
"""

UPSERT_CUSTOMERS_SQL = """
WITH f AS (SELECT * FROM customer_updates WHERE name IS NOT NULL),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY change_id DESC) AS rn FROM f) WHERE rn = 1
),
firsts AS (SELECT name, min(change_id) AS fc, arg_min(changed_at, change_id) AS fa FROM f GROUP BY name),
ids AS (
  SELECT name, fa, (SELECT coalesce(max(id), 0) FROM customers) + row_number() OVER (ORDER BY fc) AS id
  FROM firsts WHERE name NOT IN (SELECT name FROM customers WHERE name IS NOT NULL)
)
SELECT c.id, c.name,
  CASE WHEN l.name IS NULL THEN c.contact_first_name ELSE l.contact_first_name END AS contact_first_name,
  CASE WHEN l.name IS NULL THEN c.contact_last_name ELSE l.contact_last_name END AS contact_last_name,
  CASE WHEN l.name IS NULL THEN c.contact_phone_number ELSE l.contact_phone_number END AS contact_phone_number,
  CASE WHEN l.name IS NULL THEN c.address ELSE l.address END AS address,
  c.create_date,
  CASE WHEN l.name IS NULL THEN c.active_flag ELSE l.active_flag END AS active_flag
FROM customers c LEFT JOIN last l ON l.name = c.name
UNION ALL
SELECT ids.id, ids.name, l.contact_first_name, l.contact_last_name, l.contact_phone_number, l.address, ids.fa,
       l.active_flag
FROM ids JOIN last l ON l.name = ids.name
"""

APPLY_GOODS_UPDATES_SQL = """
WITH a AS (
  SELECT goods_id,
    arg_max(changed_at, change_id) AS ch,
    arg_max(name, change_id) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(description, change_id) FILTER (WHERE description IS NOT NULL) AS description,
    arg_max(stock_um, change_id) FILTER (WHERE stock_um IS NOT NULL) AS stock_um,
    arg_max(weight, change_id) FILTER (WHERE weight IS NOT NULL) AS weight
  FROM goods_updates GROUP BY goods_id
)
SELECT g.id, coalesce(a.name, g.name) AS name, coalesce(a.description, g.description) AS description,
       coalesce(a.stock_um, g.stock_um) AS stock_um, coalesce(a.weight, g.weight) AS weight,
       coalesce(a.ch, g.modify_date) AS modify_date
FROM goods g LEFT JOIN a ON a.goods_id = g.id
"""


def _soft_sql(table: str) -> str:
    return (
        f"SELECT t.id, CASE WHEN t.active_flag = 1 AND t.id IN (SELECT row_id FROM delete_requests "
        f"WHERE table_name = '{table}' AND mode = 'soft') THEN 0 ELSE t.active_flag END AS active_flag FROM {table} t"
    )


SOFT_DELETE_CUSTOMERS_SQL = _soft_sql("customers")
SOFT_DELETE_EMPLOYEES_SQL = _soft_sql("employees")
SOFT_DELETE_LOCATIONS_SQL = _soft_sql("locations")
SOFT_DELETE_GOODS_SQL = _soft_sql("goods")

HARD_DELETE_ROWS_SQL = """
WITH r AS (
  SELECT DISTINCT table_name, row_id FROM delete_requests
  WHERE mode = 'hard' AND table_name IN ('customers', 'employees', 'locations', 'goods')
),
refs AS (
  SELECT 'customers' AS t, customer_id AS id FROM goods
  UNION ALL SELECT 'customers', customer_id FROM goods_receipts
  UNION ALL SELECT 'customers', customer_id FROM packing_lists
  UNION ALL SELECT 'employees', inspector_id FROM goods_receipts
  UNION ALL SELECT 'employees', employee_id FROM inventory_transactions
  UNION ALL SELECT 'locations', location_id FROM goods_locations
  UNION ALL SELECT 'locations', from_location_id FROM inventory_transactions
  UNION ALL SELECT 'locations', to_location_id FROM inventory_transactions
  UNION ALL SELECT 'goods', goods_id FROM goods_locations
  UNION ALL SELECT 'goods', goods_id FROM inventory_transactions
),
ex AS (
  SELECT 'customers' AS t, id FROM customers UNION ALL SELECT 'employees', id FROM employees
  UNION ALL SELECT 'locations', id FROM locations UNION ALL SELECT 'goods', id FROM goods
)
SELECT r.table_name, r.row_id,
       NOT EXISTS (SELECT 1 FROM refs WHERE refs.t = r.table_name AND refs.id = r.row_id) AS removed
FROM r WHERE EXISTS (SELECT 1 FROM ex WHERE ex.t = r.table_name AND ex.id = r.row_id)
"""

INSERT_MISSING_BALANCES_SQL = f"""
WITH t AS (SELECT DISTINCT to_location_id AS location_id, goods_id FROM ({VALID_MOVEMENTS_SQL})
           WHERE type IN ('IN', 'MOVE'))
SELECT location_id, goods_id, quantity FROM goods_locations
UNION ALL
SELECT t.location_id, t.goods_id, CAST(0 AS DECIMAL(18,3)) FROM t
WHERE NOT EXISTS (SELECT 1 FROM goods_locations b WHERE b.location_id = t.location_id AND b.goods_id = t.goods_id)
"""

ADJUST_BALANCES_SQL = f"""
WITH d AS (SELECT location_id, goods_id, sum(delta) AS s FROM ({LEGS_SQL}) GROUP BY 1, 2)
SELECT b.location_id, b.goods_id, CAST(b.quantity + coalesce(d.s, 0) AS DECIMAL(18,3)) AS quantity
FROM goods_locations b LEFT JOIN d ON d.location_id = b.location_id AND d.goods_id = b.goods_id
"""

ADJUST_TOTALS_SQL = f"""
WITH f AS (
  SELECT goods_id, sum(CASE WHEN type = 'IN' THEN quantity WHEN type = 'OUT' THEN -quantity ELSE 0 END) AS n
  FROM ({VALID_MOVEMENTS_SQL}) GROUP BY 1
)
SELECT g.id, CAST(g.total_quantity + coalesce(f.n, 0) AS DECIMAL(18,3)) AS total_quantity, g.modify_date
FROM goods g LEFT JOIN f ON f.goods_id = g.id
"""

REBUILD_GOODS_TOTALS_SQL = f"""
WITH s AS (SELECT goods_id, sum(quantity) AS s FROM ({STOCK_FROM_LEDGER_SQL}) GROUP BY 1)
SELECT g.id, g.total_quantity AS old_total, CAST(coalesce(s.s, 0) AS DECIMAL(18,3)) AS new_total,
       g.total_quantity IS DISTINCT FROM CAST(coalesce(s.s, 0) AS DECIMAL(18,3)) AS changed
FROM goods g LEFT JOIN s ON s.goods_id = g.id
"""

WRITE_NAME_SORTED_MASTERS_SQL = "SELECT * FROM goods"


def _wh(spark, root):
    return load_warehouse(spark, root)


def _write_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def assign_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the feed's new company names, after the highest stored id."""
    wh = _wh(spark, root)
    return M.assign_customer_ids(wh.customers, wh.customer_updates).select("name", "first_change_id", "id")


def upsert_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the customer feed and write the new customers table."""
    wh = _wh(spark, root)
    path = f"{out or fresh_dir(spark, 'customers-upsert')}/customers"
    return _write_back(spark, M.upsert_customers(wh.customers, wh.customer_updates), path)


def apply_goods_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the item edit feed and write the new goods table."""
    wh = _wh(spark, root)
    path = f"{out or fresh_dir(spark, 'goods-updates')}/goods"
    new = _write_back(spark, M.apply_goods_updates(wh.goods, wh.goods_updates), path)
    return new.select("id", "name", "description", "stock_um", "weight", "modify_date")


def _soft(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    wh = _wh(spark, root)
    path = f"{out or fresh_dir(spark, f'{table}-soft-delete')}/{table}"
    return _write_back(spark, M.soft_delete(wh.table(table), wh.delete_requests, table), path).select(
        "id", "active_flag"
    )


def soft_delete_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _soft(spark, root, "customers", out)


def soft_delete_employees(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _soft(spark, root, "employees", out)


def soft_delete_locations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _soft(spark, root, "locations", out)


def soft_delete_goods(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _soft(spark, root, "goods", out)


def hard_delete_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove unreferenced rows named by hard delete requests; keep the rest."""
    wh = _wh(spark, root)
    out = out or fresh_dir(spark, "hard-delete")
    M.hard_delete_outcomes(wh, wh.delete_requests).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    for table in MASTER_TABLES:
        gone = outcomes.filter((F.col("table_name") == table) & F.col("removed")).select(F.col("row_id").alias("id"))
        wh.table(table).join(gone, "id", "left_anti").write.parquet(f"{out}/{table}")
    outcomes.filter(~F.col("removed")).write.parquet(f"{out}/blocked")
    return outcomes


def apply_delete_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Carry out soft and hard deletes in request order; write tables and blocked requests."""
    wh = _wh(spark, root)
    out = out or fresh_dir(spark, "delete-requests")
    M.delete_request_outcomes(wh, wh.delete_requests).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    after = M.apply_outcomes(wh, outcomes)
    for table in MASTER_TABLES:
        after.table(table).write.parquet(f"{out}/{table}")
    outcomes.filter(F.col("outcome") == "blocked").write.parquet(f"{out}/blocked")
    return outcomes.select("request_id", "outcome")


def insert_missing_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance table plus a zero row for each credited pair without one."""
    wh = _wh(spark, root)
    return M.insert_missing_balances(wh.goods_locations, valid_movements(wh))


def adjust_balances(spark: SparkSession, root: str) -> DataFrame:
    """Existing balance rows plus the summed legs of valid movements."""
    wh = _wh(spark, root)
    return M.adjust_balances(wh.goods_locations, L.movement_legs(valid_movements(wh)))


def adjust_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored item totals plus IN minus OUT of valid movements."""
    wh = _wh(spark, root)
    return M.adjust_totals(wh.goods, valid_movements(wh))


def rebuild_goods_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair stored totals from rebuilt balances and write the goods table."""
    wh = _wh(spark, root)
    out = out or fresh_dir(spark, "goods-totals")
    rebuilt = L.stock_from_ledger(opening_balances(wh), L.movement_legs(valid_movements(wh)))
    M.rebuild_goods_totals(wh.goods, rebuilt).write.parquet(f"{out}/_rebuilt")
    res = spark.read.parquet(f"{out}/_rebuilt")
    cols = [F.col("new_total").alias(c) if c == "total_quantity" else F.col(c) for c in TABLES["goods"].column_names]
    res.select(*cols).write.parquet(f"{out}/goods")
    return res.select("id", "old_total", "new_total", "changed")


def write_name_sorted_masters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the four masters range-ordered by lookup name; return goods read back.

    Raises if a table read back does not hold as many rows as were written.
    """
    wh = _wh(spark, root)
    out = out or fresh_dir(spark, "sorted-masters")
    for table in MASTER_TABLES:
        spec = TABLES[table]
        path = write_clustered(wh.table(table), f"{out}/{table}", spec.lookup)
        written = spark.read.schema(spec.ddl).parquet(path).count()
        expected = wh.table(table).count()
        if written != expected:
            raise RuntimeError(f"{table}: wrote {expected} rows but read back {written}")
    return spark.read.schema(TABLES["goods"].ddl).parquet(f"{out}/goods")

