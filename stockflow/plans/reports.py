"""Report jobs over the warehouse tables.

Each function takes a session and the folder of the warehouse tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import ledger as L
from stockflow.operators import reports as R
from stockflow.operators.validity import dedupe_movements, opening_balances, valid_movements
from stockflow.plans.ledger import LEGS_SQL, STOCK_FROM_LEDGER_SQL, VALID_MOVEMENTS_SQL
from stockflow.session import fresh_dir
from stockflow.sources.tables import load_warehouse

CURRENT_CUSTOMERS_SQL = """
SELECT id, name, contact_first_name, contact_last_name, contact_phone_number, address, create_date
FROM customers WHERE active_flag = 1
"""
CURRENT_EMPLOYEES_SQL = "SELECT id, first_name, last_name, job_title, create_date FROM employees WHERE active_flag = 1"
CURRENT_LOCATIONS_SQL = "SELECT id, name, description, create_date FROM locations WHERE active_flag = 1"
CURRENT_GOODS_SQL = """
SELECT g.customer_id, c.name AS customer_name, g.id, g.name AS goods_name, g.description, g.total_quantity,
       g.stock_um, g.weight, g.create_date, g.modify_date
FROM goods g JOIN customers c ON g.customer_id = c.id WHERE g.active_flag = 1
"""
CUSTOMER_BY_NAME_SQL = """
SELECT * FROM customers WHERE name IN (SELECT name FROM customer_updates WHERE name IS NOT NULL)
"""
CUSTOMER_CONTACT_SQL = "SELECT id, name, contact_first_name, contact_last_name, contact_phone_number FROM customers"
CUSTOMER_GOODS_SQL = """
SELECT c.id AS customer_id, c.name AS customer_name, g.id AS goods_id, g.name AS goods_name, g.total_quantity
FROM customers c JOIN goods g ON c.id = g.customer_id
"""
ITEM_LOCATIONS_SQL = """
SELECT g.name AS goods_name, g.description, l.name AS location_name, b.quantity
FROM goods_locations b JOIN goods g ON g.id = b.goods_id JOIN locations l ON l.id = b.location_id
"""
LOCATION_CONTENTS_SQL = """
SELECT l.name AS location_name, g.name AS goods_name, g.description, b.quantity
FROM goods_locations b JOIN goods g ON g.id = b.goods_id JOIN locations l ON l.id = b.location_id
WHERE l.name IN ('A01-01', 'A01-02')
"""
RECEIPT_LINES_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_transactions WHERE type = 'IN')
SELECT m.id AS movement_id, r.id AS goods_receipt_id, c.name AS customer_name,
       e.first_name || ' ' || e.last_name AS inspector_name, r.pallet_count, r.receive_date,
       g.name AS goods_name, m.quantity, r.comment AS receipt_comment, m.comment AS movement_comment
FROM m JOIN goods_receipts r ON r.id = m.goods_receipt_id JOIN customers c ON c.id = r.customer_id
JOIN employees e ON e.id = r.inspector_id JOIN goods g ON g.id = m.goods_id
"""
PACKING_LIST_LINES_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_transactions WHERE type = 'OUT')
SELECT m.id AS movement_id, p.id AS packing_list_id, c.name AS customer_name, p.pallet_count, p.ship_date,
       g.name AS goods_name, m.quantity, p.comment AS packing_list_comment, m.comment AS movement_comment
FROM m JOIN packing_lists p ON p.id = m.packing_list_id JOIN customers c ON c.id = p.customer_id
JOIN goods g ON g.id = m.goods_id
"""
TRANSACTION_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_transactions)
SELECT m.id, m.type, m.transaction_datetime, g.name AS goods_name,
       e.first_name || ' ' || e.last_name AS employee_name,
       lf.name AS from_location_name, lt.name AS to_location_name, m.quantity
FROM m JOIN goods g ON g.id = m.goods_id JOIN employees e ON e.id = m.employee_id
LEFT JOIN locations lf ON lf.id = m.from_location_id LEFT JOIN locations lt ON lt.id = m.to_location_id
"""
STOCK_RECONCILIATION_SQL = """
SELECT g.name, g.total_quantity, CAST(sum(b.quantity) AS DECIMAL(18,3)) AS calculated_total
FROM goods g LEFT JOIN goods_locations b ON g.id = b.goods_id
GROUP BY g.name, g.total_quantity
"""
EMPLOYEE_TRANSACTION_COUNT_SQL = """
WITH m AS (SELECT DISTINCT id, employee_id FROM inventory_transactions)
SELECT e.first_name, e.last_name, count(m.id) AS transactions_count
FROM employees e JOIN m ON e.id = m.employee_id GROUP BY e.first_name, e.last_name
"""
EMPLOYEE_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT id, employee_id FROM inventory_transactions)
SELECT e.id AS employee_id, e.first_name, e.last_name, count(m.id) AS transactions_count
FROM employees e LEFT JOIN m ON e.id = m.employee_id GROUP BY e.id, e.first_name, e.last_name
"""
INSPECTOR_RECEIPT_COUNT_SQL = """
SELECT e.id AS employee_id, e.first_name, e.last_name, count(r.id) AS receipts,
       CAST(coalesce(sum(r.pallet_count), 0) AS BIGINT) AS pallets
FROM employees e LEFT JOIN goods_receipts r ON r.inspector_id = e.id
GROUP BY e.id, e.first_name, e.last_name
"""
ITEM_MOVEMENT_SUMMARY_SQL = f"""
SELECT goods_id, type, count(*) AS movements, CAST(sum(quantity) AS DECIMAL(18,3)) AS quantity,
       min(transaction_datetime) AS first_at, max(transaction_datetime) AS last_at
FROM ({VALID_MOVEMENTS_SQL}) GROUP BY goods_id, type
"""
LOCATION_ACTIVITY_SQL = f"""
WITH l AS ({LEGS_SQL})
SELECT loc.id AS location_id, loc.name AS location_name,
       count(l.id) FILTER (WHERE l.delta > 0) AS inbound_legs,
       CAST(coalesce(sum(l.delta) FILTER (WHERE l.delta > 0), 0) AS DECIMAL(18,3)) AS inbound_quantity,
       count(l.id) FILTER (WHERE l.delta < 0) AS outbound_legs,
       CAST(coalesce(-sum(l.delta) FILTER (WHERE l.delta < 0), 0) AS DECIMAL(18,3)) AS outbound_quantity
FROM locations loc LEFT JOIN l ON l.location_id = loc.id
GROUP BY loc.id, loc.name
"""
CUSTOMER_STOCK_POSITIONS_SQL = f"""
WITH b AS ({STOCK_FROM_LEDGER_SQL})
SELECT c.id AS customer_id, c.name AS customer_name, g.stock_um, count(DISTINCT g.id) AS items,
       CAST(sum(b.quantity) AS DECIMAL(18,3)) AS quantity,
       CAST(sum(b.quantity * g.weight) AS DECIMAL(38,6)) AS weight_kg
FROM b JOIN goods g ON g.id = b.goods_id JOIN customers c ON c.id = g.customer_id
GROUP BY c.id, c.name, g.stock_um
"""
EMPTY_LOCATIONS_SQL = f"""
WITH b AS ({STOCK_FROM_LEDGER_SQL})
SELECT id, name FROM locations
WHERE active_flag = 1 AND id NOT IN (SELECT location_id FROM b WHERE quantity > 0)
"""
LOCATION_WEIGHT_LOAD_SQL = f"""
WITH b AS ({STOCK_FROM_LEDGER_SQL})
SELECT b.location_id, count(*) FILTER (WHERE b.quantity > 0) AS items,
       CAST(coalesce(sum(b.quantity * g.weight) FILTER (WHERE b.quantity > 0), 0) AS DECIMAL(38,6)) AS weight_kg
FROM b JOIN goods g ON g.id = b.goods_id GROUP BY b.location_id
"""
DOCUMENT_OWNER_MISMATCH_SQL = """
WITH m AS (SELECT DISTINCT id, type, goods_id, goods_receipt_id, packing_list_id FROM inventory_transactions)
SELECT m.id, m.type, r.id AS document_id, r.customer_id AS document_customer_id, g.customer_id AS owner_customer_id
FROM m JOIN goods_receipts r ON r.id = m.goods_receipt_id JOIN goods g ON g.id = m.goods_id
WHERE m.type = 'IN' AND r.customer_id <> g.customer_id
UNION ALL
SELECT m.id, m.type, p.id, p.customer_id, g.customer_id
FROM m JOIN packing_lists p ON p.id = m.packing_list_id JOIN goods g ON g.id = m.goods_id
WHERE m.type = 'OUT' AND p.customer_id <> g.customer_id
"""
INACTIVE_MASTER_ACTIVITY_SQL = f"""
WITH v AS ({VALID_MOVEMENTS_SQL})
SELECT v.id, 'inactive_goods' AS reason FROM v JOIN goods g ON g.id = v.goods_id
WHERE g.active_flag IS DISTINCT FROM 1
UNION ALL
SELECT v.id, 'inactive_employee' FROM v JOIN employees e ON e.id = v.employee_id
WHERE e.active_flag IS DISTINCT FROM 1
UNION ALL
SELECT DISTINCT v.id, 'inactive_location' FROM v JOIN locations l
  ON (l.id = v.from_location_id AND v.type <> 'IN') OR (l.id = v.to_location_id AND v.type <> 'OUT')
WHERE l.active_flag IS DISTINCT FROM 1
"""
MONTHLY_MOVEMENT_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', v.transaction_datetime) AS DATE) AS month, v.type, g.stock_um,
       count(*) AS movements, CAST(sum(v.quantity) AS DECIMAL(18,3)) AS quantity
FROM ({VALID_MOVEMENTS_SQL}) v LEFT JOIN goods g ON g.id = v.goods_id
GROUP BY 1, 2, 3
"""
NEAR_DUPLICATE_NAMES_SQL = r"""
WITH n AS (
  SELECT DISTINCT table_name, name FROM (
    SELECT 'customers' AS table_name, name FROM customers
    UNION ALL SELECT 'goods', name FROM goods
    UNION ALL SELECT 'customers', name FROM customer_updates
  ) WHERE name IS NOT NULL
)
SELECT table_name, lower(regexp_replace(name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS fold, list_sort(list(name)) AS names
FROM n GROUP BY 1, 2 HAVING count(*) >= 2
"""
NAMESAKE_EMPLOYEES_SQL = """
SELECT first_name, last_name, count(*) AS employees, list_sort(list(id)) AS ids
FROM employees GROUP BY first_name, last_name HAVING count(*) >= 2
"""
LATE_MOVEMENTS_SQL = """
WITH m AS (SELECT DISTINCT id, goods_id, transaction_datetime FROM inventory_transactions),
p AS (
  SELECT id, goods_id, transaction_datetime,
         max(transaction_datetime) OVER (PARTITION BY goods_id ORDER BY id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM m
)
SELECT id, goods_id, transaction_datetime,
       CAST(floor(date_diff('microsecond', transaction_datetime, prior) / 1000000) AS BIGINT) AS lag_seconds
FROM p WHERE prior > transaction_datetime
"""
DEDUPE_MOVEMENT_FEED_SQL = "SELECT DISTINCT * FROM inventory_transactions"


def _wh(spark, root):
    return load_warehouse(spark, root)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Active customers; also registered as the view ``current_customers``."""
    df = R.current_customers(_wh(spark, root))
    df.createOrReplaceTempView("current_customers")
    return df


def current_employees(spark: SparkSession, root: str) -> DataFrame:
    """Active employees; also registered as the view ``current_employees``."""
    df = R.current_employees(_wh(spark, root))
    df.createOrReplaceTempView("current_employees")
    return df


def current_locations(spark: SparkSession, root: str) -> DataFrame:
    """Active bins; also registered as the view ``current_locations``."""
    df = R.current_locations(_wh(spark, root))
    df.createOrReplaceTempView("current_locations")
    return df


def current_goods(spark: SparkSession, root: str) -> DataFrame:
    """Active items with owner names; also registered as ``current_goods``."""
    df = R.current_goods(_wh(spark, root))
    df.createOrReplaceTempView("current_goods")
    return df


def customer_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Full customer rows for every name that appears in the change feed."""
    wh = _wh(spark, root)
    return R.customers_by_names(wh, wh.customer_updates)


def customer_contact(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_contact(_wh(spark, root))


def customer_goods(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_goods(_wh(spark, root))


def item_locations(spark: SparkSession, root: str) -> DataFrame:
    return R.item_locations(_wh(spark, root))


def location_contents(spark: SparkSession, root: str) -> DataFrame:
    return R.location_contents(_wh(spark, root))


def receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.receipt_lines(_wh(spark, root))


def packing_list_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.packing_list_lines(_wh(spark, root))


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    return R.transaction_history(_wh(spark, root))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return R.stock_reconciliation(_wh(spark, root))


def employee_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    return R.employee_transaction_count(_wh(spark, root))


def employee_activity(spark: SparkSession, root: str) -> DataFrame:
    return R.employee_activity(_wh(spark, root))


def inspector_receipt_count(spark: SparkSession, root: str) -> DataFrame:
    return R.inspector_receipt_count(_wh(spark, root))


def item_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.item_movement_summary(valid_movements(_wh(spark, root)))


def location_activity(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.location_activity(wh, L.movement_legs(valid_movements(wh)))


def _rebuilt(wh):
    return L.stock_from_ledger(opening_balances(wh), L.movement_legs(valid_movements(wh)))


def customer_stock_positions(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.customer_stock_positions(wh, _rebuilt(wh))


def empty_locations(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.empty_locations(wh, _rebuilt(wh))


def location_weight_load(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.location_weight_load(wh, _rebuilt(wh))


def document_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return R.document_owner_mismatch(_wh(spark, root))


def inactive_master_activity(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.inactive_master_activity(wh, valid_movements(wh))


def monthly_movement_volume(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.monthly_movement_volume(wh, valid_movements(wh))


def near_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    return R.near_duplicate_names(_wh(spark, root))


def namesake_employees(spark: SparkSession, root: str) -> DataFrame:
    return R.namesake_employees(_wh(spark, root))


def late_movements(spark: SparkSession, root: str) -> DataFrame:
    return R.late_movements(_wh(spark, root))


def dedupe_movement_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feed with one row per movement id and return it read back."""
    path = out or fresh_dir(spark, "movements-dedup")
    dedupe_movements(_wh(spark, root).inventory_transactions).write.parquet(path)
    return spark.read.parquet(path)
