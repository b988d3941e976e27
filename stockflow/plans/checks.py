"""Data quality jobs and validated loads.

Each function takes a session and the folder of the warehouse tables.  Loads
write the accepted rows as the new table and the rejects with their rules
below ``out`` (a new folder under the checkpoint root when not given), and
return one row per input row read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.model import TABLES, WAREHOUSE_TABLES
from stockflow.operators import checks as C
from stockflow.operators.validity import opening_rules
from stockflow.session import fresh_dir
from stockflow.sources.tables import Warehouse, load_warehouse


def _key_sql(table: str) -> str:
    key = TABLES[table].key
    parts = [f"coalesce(CAST({k} AS VARCHAR), 'null')" for k in key]
    return " || '/' || ".join(parts)


CHECK_NOT_NULL_SQL = "\nUNION\n".join(
    f"SELECT '{t.name}' AS table_name, {_key_sql(t.name)} AS row_key, 'not_null:{c}' AS rule "
    f"FROM {t.name} WHERE {c} IS NULL"
    for t in WAREHOUSE_TABLES
    for c in t.required
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, {_key_sql(t.name)} AS row_key, 'primary_key' AS rule, count(*) AS count "
    f"FROM {t.name} GROUP BY {', '.join(t.key)} "
    f"HAVING count(*) > 1 OR {' OR '.join(f'{k} IS NULL' for k in t.key)}"
    for t in WAREHOUSE_TABLES
)

CHECK_UNIQUE_NAMES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, {_key_sql(t.name)} AS row_key, 'unique_name' AS rule, name FROM {t.name} "
    f"WHERE name IN (SELECT name FROM {t.name} WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)"
    for t in WAREHOUSE_TABLES
    if t.unique_name
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{t.name}' AS table_name, {_key_sql(t.name)} AS row_key, 'foreign_key:{r.column}' AS rule "
    f"FROM {t.name} WHERE {r.column} IS NOT NULL "
    f"AND {r.column} NOT IN (SELECT id FROM {r.parent} WHERE id IS NOT NULL)"
    for t in WAREHOUSE_TABLES
    for r in t.references
)

CHECK_PHONE_LENGTH_SQL = f"""
SELECT 'customers' AS table_name, {_key_sql('customers')} AS row_key, 'phone_length' AS rule, contact_phone_number
FROM customers WHERE length(contact_phone_number) < 10
"""

CHECK_DOMAINS_SQL = "\nUNION\n".join(
    [
        f"SELECT '{t.name}' AS table_name, {_key_sql(t.name)} AS row_key, 'domain:active_flag' AS rule "
        f"FROM {t.name} WHERE active_flag NOT IN (0, 1)"
        for t in WAREHOUSE_TABLES
        if t.has_flag
    ]
    + [
        f"SELECT 'goods', {_key_sql('goods')}, 'domain:stock_um' FROM goods "
        "WHERE stock_um NOT IN ('PCS', 'KG', 'MTR', 'LTR', 'BOX')",
        f"SELECT 'inventory_transactions', {_key_sql('inventory_transactions')}, 'domain:type' "
        "FROM inventory_transactions WHERE type NOT IN ('IN', 'OUT', 'MOVE')",
    ]
)

CHECK_RANGES_SQL = f"""
SELECT 'goods' AS table_name, {_key_sql('goods')} AS row_key, 'range:total_quantity' AS rule
FROM goods WHERE total_quantity < 0
UNION SELECT 'goods', {_key_sql('goods')}, 'range:weight' FROM goods WHERE weight <= 0
UNION SELECT 'goods_locations', {_key_sql('goods_locations')}, 'range:quantity' FROM goods_locations WHERE quantity < 0
UNION SELECT 'inventory_transactions', {_key_sql('inventory_transactions')}, 'range:quantity'
FROM inventory_transactions WHERE quantity <= 0
"""

CHECK_MOVEMENT_FIELDS_SQL = """
SELECT id, 'movement_fields:goods_receipt_id' AS rule FROM inventory_transactions
WHERE NOT (coalesce(type IN ('OUT', 'MOVE'), false) OR goods_receipt_id IS NOT NULL)
UNION SELECT id, 'movement_fields:packing_list_id' FROM inventory_transactions
WHERE NOT (coalesce(type IN ('IN', 'MOVE'), false) OR packing_list_id IS NOT NULL)
UNION SELECT id, 'movement_fields:from_location_id' FROM inventory_transactions
WHERE NOT (coalesce(type = 'IN', false) OR from_location_id IS NOT NULL)
UNION SELECT id, 'movement_fields:to_location_id' FROM inventory_transactions
WHERE NOT (coalesce(type = 'OUT', false) OR to_location_id IS NOT NULL)
"""

CHECK_PARTICIPATION_SQL = """
SELECT 'customers' AS table_name, CAST(id AS VARCHAR) AS row_key, 'customer_without_receipt' AS rule FROM customers
WHERE id NOT IN (SELECT customer_id FROM goods_receipts WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'goods_receipts', CAST(id AS VARCHAR), 'receipt_without_line' FROM goods_receipts
WHERE id NOT IN (SELECT goods_receipt_id FROM inventory_transactions WHERE goods_receipt_id IS NOT NULL)
UNION ALL SELECT 'packing_lists', CAST(id AS VARCHAR), 'packing_list_without_line' FROM packing_lists
WHERE id NOT IN (SELECT packing_list_id FROM inventory_transactions WHERE packing_list_id IS NOT NULL)
UNION ALL SELECT 'goods', CAST(id AS VARCHAR), 'goods_without_movement' FROM goods
WHERE id NOT IN (SELECT goods_id FROM inventory_transactions WHERE goods_id IS NOT NULL)
"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT table_name, rule, count(*) AS violations FROM (
  SELECT table_name, rule FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_PRIMARY_KEYS_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_UNIQUE_NAMES_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_PHONE_LENGTH_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_DOMAINS_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_RANGES_SQL})
  UNION ALL SELECT 'inventory_transactions', rule FROM ({CHECK_MOVEMENT_FIELDS_SQL})
) GROUP BY table_name, rule
"""


def _rules_sql(table: str, items: list[tuple[str, str]]) -> str:
    cases = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in items)
    return (
        f"SELECT id, len(r) = 0 AS accepted, r AS rules FROM ("
        f"SELECT t.id, list_filter([{cases}], lambda x: x IS NOT NULL) AS r FROM {table} t)"
    )


def _null_any(table: str) -> str:
    return " OR ".join(f"t.{c} IS NULL" for c in TABLES[table].required)


def _dup(table: str) -> str:
    return (
        f"t.name IN (SELECT name FROM {table} WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)"
    )


LOAD_CUSTOMERS_SQL = _rules_sql(
    "customers",
    [
        ("not_null", _null_any("customers")),
        ("phone_length", "length(t.contact_phone_number) < 10"),
        ("domain", "t.active_flag NOT IN (0, 1)"),
        ("unique_name", _dup("customers")),
    ],
)
LOAD_EMPLOYEES_SQL = _rules_sql(
    "employees", [("not_null", _null_any("employees")), ("domain", "t.active_flag NOT IN (0, 1)")]
)
LOAD_LOCATIONS_SQL = _rules_sql(
    "locations",
    [
        ("not_null", _null_any("locations")),
        ("domain", "t.active_flag NOT IN (0, 1)"),
        ("unique_name", _dup("locations")),
    ],
)
LOAD_GOODS_SQL = _rules_sql(
    "goods",
    [
        ("not_null", _null_any("goods")),
        (
            "domain",
            "coalesce(t.stock_um NOT IN ('PCS', 'KG', 'MTR', 'LTR', 'BOX'), false) "
            "OR coalesce(t.active_flag NOT IN (0, 1), false)",
        ),
        ("range", "coalesce(t.total_quantity < 0, false) OR coalesce(t.weight <= 0, false)"),
        ("unique_name", _dup("goods")),
        ("foreign_key", "t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT id FROM customers)"),
    ],
)
RECORD_GOODS_RECEIPTS_SQL = _rules_sql(
    "goods_receipts",
    [
        ("not_null", _null_any("goods_receipts")),
        (
            "foreign_key",
            "(t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT id FROM customers)) "
            "OR (t.inspector_id IS NOT NULL AND t.inspector_id NOT IN (SELECT id FROM employees))",
        ),
    ],
)
RECORD_PACKING_LISTS_SQL = _rules_sql(
    "packing_lists",
    [
        ("not_null", _null_any("packing_lists")),
        ("foreign_key", "t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT id FROM customers)"),
    ],
)
LOAD_OPENING_STOCK_SQL = """
SELECT location_id, goods_id, quantity, len(r) = 0 AS accepted, r AS rules FROM (
  SELECT t.location_id, t.goods_id, t.quantity, list_filter([
    CASE WHEN t.quantity < 0 THEN 'range' END,
    CASE WHEN t.location_id NOT IN (SELECT id FROM locations) OR t.goods_id NOT IN (SELECT id FROM goods)
         THEN 'foreign_key' END,
    CASE WHEN (SELECT count(*) FROM goods_locations g2
               WHERE g2.location_id = t.location_id AND g2.goods_id = t.goods_id) > 1 THEN 'primary_key' END
  ], lambda x: x IS NOT NULL) AS r FROM goods_locations t)
"""


def _wh(spark, root):
    return load_warehouse(spark, root)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return C.check_not_null(_wh(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.check_primary_keys(_wh(spark, root))


def check_unique_names(spark: SparkSession, root: str) -> DataFrame:
    return C.check_unique_names(_wh(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.check_foreign_keys(_wh(spark, root))


def check_phone_length(spark: SparkSession, root: str) -> DataFrame:
    return C.check_phone_length(_wh(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return C.check_domains(_wh(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return C.check_ranges(_wh(spark, root))


def check_movement_fields(spark: SparkSession, root: str) -> DataFrame:
    return C.check_movement_fields(_wh(spark, root))


def check_participation(spark: SparkSession, root: str) -> DataFrame:
    return C.check_participation(_wh(spark, root))


def data_quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly check: writes every violation row, then the per-rule summary."""
    out = out or fresh_dir(spark, "quality")
    C.all_violations(_wh(spark, root)).write.parquet(f"{out}/violations")
    detail = spark.read.parquet(f"{out}/violations")
    C.summarize_violations(detail).write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def load_table(wh: Warehouse, table: str, out: str) -> DataFrame:
    """Check a table's rows against ``wh``; write those accepted and, with their rules, the rejects.

    Returns every row with ``accepted`` and ``rules``.
    """
    spark = wh.table(table).sparkSession
    rules = opening_rules(wh) if table == "goods_locations" else C.row_rules(wh, table)
    rules.write.parquet(f"{out}/_checked/{table}")
    checked = spark.read.parquet(f"{out}/_checked/{table}")
    cols = TABLES[table].column_names
    checked.filter(F.col("accepted")).select(*cols).write.parquet(f"{out}/{table}")
    checked.filter(~F.col("accepted")).select(*cols, "rules").write.parquet(f"{out}/{table}_rejects")
    return checked


def _load(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    checked = load_table(_wh(spark, root), table, out or fresh_dir(spark, f"load-{table}"))
    return checked.select("id", "accepted", "rules")


def load_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, "customers", out)


def load_employees(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, "employees", out)


def load_locations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, "locations", out)


def load_goods(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, "goods", out)


def record_goods_receipts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append inbound headers that pass their checks; headers stay even if lines fail."""
    return _load(spark, root, "goods_receipts", out)


def record_packing_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append outbound headers that pass their checks."""
    return _load(spark, root, "packing_lists", out)


def load_opening_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Place opening stock in bins; bad snapshot rows go to quarantine."""
    checked = load_table(_wh(spark, root), "goods_locations", out or fresh_dir(spark, "load-opening"))
    return checked.select("location_id", "goods_id", "quantity", "accepted", "rules")
