"""Integrity checks and validated loading of the warehouse tables.

Parquet enforces no keys, references or value rules, so each rule becomes a
table-wide job.  Violation reports share one shape: ``table_name``,
``row_key`` (the id as text, or ``location_id/goods_id`` for balances) and
``rule``.  A rule whose condition is NULL passes; missing values are reported
by the not-null rule only.  Repeated movement rows are redelivered copies and
report once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import any_null, broken, row_key, rule_list
from stockflow.model import (
    FLAG_VALUES,
    MIN_PHONE_LENGTH,
    MOVEMENT_TYPES,
    STOCK_UNITS,
    TABLES,
    WAREHOUSE_TABLES,
)
from stockflow.operators.validity import field_rules, missing_references, movement_rules_by_lookup
from stockflow.sources.tables import Warehouse

VIOLATION_COLUMNS = ["table_name", "row_key", "rule"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _explode_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One violation row per (row, broken rule) of ``df``."""
    return df.select(
        F.lit(table).alias("table_name"),
        row_key(table).alias("row_key"),
        F.explode(rule_list(*rules)).alias("rule"),
    )


def check_not_null(wh: Warehouse) -> DataFrame:
    """Every missing value in a required column, rule ``not_null:<column>``."""
    parts = [
        _explode_rules(wh.table(t.name), t.name, [(f"not_null:{c}", F.col(c).isNull()) for c in t.required])
        for t in WAREHOUSE_TABLES
    ]
    return _union(parts).distinct()


def check_primary_keys(wh: Warehouse) -> DataFrame:
    """Key values that are null or held by more than one row, with their count."""
    parts = []
    for t in WAREHOUSE_TABLES:
        keys = list(t.key)
        counted = wh.table(t.name).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
        parts.append(
            counted.filter((F.col("count") > 1) | any_null(*keys)).select(
                F.lit(t.name).alias("table_name"),
                row_key(t.name).alias("row_key"),
                F.lit("primary_key").alias("rule"),
                "count",
            )
        )
    return _union(parts)


def _named_tables() -> list[str]:
    return [t.name for t in WAREHOUSE_TABLES if t.unique_name]


def duplicate_names(df: DataFrame) -> DataFrame:
    """Non-null names held by at least two rows (exact comparison)."""
    return (
        df.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("name", F.lit(True).alias("_dup"))
    )


def check_unique_names(wh: Warehouse) -> DataFrame:
    """Rows whose name also appears on another row of the same table."""
    parts = []
    for name in _named_tables():
        df = wh.table(name)
        parts.append(
            df.join(duplicate_names(df).drop("_dup"), "name", "left_semi").select(
                F.lit(name).alias("table_name"),
                row_key(name).alias("row_key"),
                F.lit("unique_name").alias("rule"),
                "name",
            )
        )
    return _union(parts)


def missing_reference_rows(wh: Warehouse, table: str) -> DataFrame:
    """(row_key, column) for each non-null reference of ``table`` without a parent."""
    references = TABLES[table].references
    child = wh.table(table).select(row_key(table).alias("row_key"), *{r.column for r in references})
    return missing_references(child, "row_key", references, wh)


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Every non-null reference pointing at no parent row; inactive parents count."""
    parts = [
        missing_reference_rows(wh, t.name).select(
            F.lit(t.name).alias("table_name"),
            "row_key",
            F.concat(F.lit("foreign_key:"), F.col("column")).alias("rule"),
        )
        for t in WAREHOUSE_TABLES
        if t.references
    ]
    return _union(parts).distinct()


def phone_too_short() -> Column:
    return F.length("contact_phone_number") < MIN_PHONE_LENGTH


def check_phone_length(wh: Warehouse) -> DataFrame:
    """Customers whose non-null phone has fewer than ten characters."""
    return wh.customers.filter(phone_too_short()).select(
        F.lit("customers").alias("table_name"),
        row_key("customers").alias("row_key"),
        F.lit("phone_length").alias("rule"),
        "contact_phone_number",
    )


def _flag_broken() -> Column:
    return broken(F.col("active_flag").isin(*FLAG_VALUES))


def _unit_broken() -> Column:
    return broken(F.col("stock_um").isin(*STOCK_UNITS))


def check_domains(wh: Warehouse) -> DataFrame:
    """Flags outside 0/1, unknown units and unknown movement types (exact)."""
    parts = [
        _explode_rules(wh.table(t.name), t.name, [("domain:active_flag", _flag_broken())])
        for t in WAREHOUSE_TABLES
        if t.has_flag
    ]
    parts.append(_explode_rules(wh.goods, "goods", [("domain:stock_um", _unit_broken())]))
    parts.append(
        _explode_rules(
            wh.inventory_transactions,
            "inventory_transactions",
            [("domain:type", broken(F.col("type").isin(*MOVEMENT_TYPES)))],
        )
    )
    return _union(parts).distinct()


def check_ranges(wh: Warehouse) -> DataFrame:
    """Negative totals and balances; non-positive weights and movement quantities."""
    parts = [
        _explode_rules(
            wh.goods,
            "goods",
            [
                ("range:total_quantity", broken(F.col("total_quantity") >= 0)),
                ("range:weight", broken(F.col("weight") > 0)),
            ],
        ),
        _explode_rules(wh.goods_locations, "goods_locations", [("range:quantity", broken(F.col("quantity") >= 0))]),
        _explode_rules(
            wh.inventory_transactions, "inventory_transactions", [("range:quantity", broken(F.col("quantity") > 0))]
        ),
    ]
    return _union(parts).distinct()


def check_movement_fields(wh: Warehouse) -> DataFrame:
    """Movements missing a field their type requires: (id, rule)."""
    rules = [(f"movement_fields:{c}", cond) for c, cond in field_rules()]
    return (
        wh.inventory_transactions.select("id", F.explode(rule_list(*rules)).alias("rule")).distinct()
    )


def check_participation(wh: Warehouse) -> DataFrame:
    """Customers without receipts, documents without lines, items without movements."""
    m = wh.inventory_transactions

    def unreferenced(parent: DataFrame, table: str, child: DataFrame, column: str, rule: str) -> DataFrame:
        # Each id once: a busy item's movements would otherwise all be sorted in one task.
        refs = child.select(F.col(column).alias("id")).filter(F.col("id").isNotNull()).distinct()
        return parent.select("id").join(refs, "id", "left_anti").select(
            F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.lit(rule).alias("rule")
        )

    return _union(
        [
            unreferenced(wh.customers, "customers", wh.goods_receipts, "customer_id", "customer_without_receipt"),
            unreferenced(wh.goods_receipts, "goods_receipts", m, "goods_receipt_id", "receipt_without_line"),
            unreferenced(wh.packing_lists, "packing_lists", m, "packing_list_id", "packing_list_without_line"),
            unreferenced(wh.goods, "goods", m, "goods_id", "goods_without_movement"),
        ]
    )


def all_violations(wh: Warehouse) -> DataFrame:
    """Every rule break of the nightly check, one row per reported break."""
    return _union(
        [
            check_not_null(wh),
            check_primary_keys(wh).select(*VIOLATION_COLUMNS),
            check_unique_names(wh).select(*VIOLATION_COLUMNS),
            check_foreign_keys(wh),
            check_phone_length(wh).select(*VIOLATION_COLUMNS),
            check_domains(wh),
            check_ranges(wh),
            check_movement_fields(wh).select(
                F.lit("inventory_transactions").alias("table_name"), row_key("inventory_transactions").alias("row_key"), "rule"
            ),
        ]
    )


def summarize_violations(violations: DataFrame) -> DataFrame:
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


# --- Validated loading ---------------------------------------------------------


def row_rules(wh: Warehouse, table: str, rows: DataFrame | None = None) -> DataFrame:
    """Incoming rows of a master or header table with the rules each breaks.

    Rules, in this order where they apply: not_null, phone_length, domain,
    range, unique_name, foreign_key.  Each appears at most once.  Uniqueness
    is judged among the incoming rows themselves; references against the
    stored parent tables.
    """
    spec = TABLES[table]
    df = wh.table(table) if rows is None else rows
    rules: list[tuple[str, Column]] = [("not_null", any_null(*spec.required))]
    if table == "customers":
        rules.append(("phone_length", F.coalesce(phone_too_short(), F.lit(False))))
    domain = F.lit(False)
    if spec.has_flag:
        domain = domain | _flag_broken()
    if table == "goods":
        domain = domain | _unit_broken()
    if spec.has_flag or table == "goods":
        rules.append(("domain", domain))
    if table == "goods":
        rules.append(("range", broken(F.col("total_quantity") >= 0) | broken(F.col("weight") > 0)))
    if spec.unique_name:
        df = df.join(duplicate_names(df), "name", "left")
        rules.append(("unique_name", F.coalesce(F.col("_dup"), F.lit(False))))
    if spec.references:
        bad = missing_reference_rows(wh.with_table(table, df.select(*spec.column_names)), table)
        bad = bad.select(F.col("row_key").alias("_bad_key")).distinct().withColumn("_fk", F.lit(True))
        df = df.join(bad, row_key(table) == F.col("_bad_key"), "left")
        rules.append(("foreign_key", F.coalesce(F.col("_fk"), F.lit(False))))
    out = df.withColumn("rules", rule_list(*rules)).withColumn("accepted", F.size("rules") == 0)
    return out.select(*spec.column_names, "accepted", "rules")


# Order in which rule names are listed for an incoming row.
RULE_ORDER = (
    "not_null",
    "phone_length",
    "domain",
    "range",
    "movement_fields",
    "unique_name",
    "primary_key",
    "foreign_key",
)


def split_valid(wh: Warehouse, table: str, rows: DataFrame, replace: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split incoming rows of a table into valid rows and rejects with their rules.

    Every rule of the table is checked against the incoming rows *and* the
    stored table: a name or key already stored is a conflict, and so is one
    repeated among the incoming rows.  With ``replace`` an incoming row
    replaces its stored version (same key), so it does not conflict with it.
    References are checked against the stored parent tables.  Rejects list
    every rule they break, in :data:`RULE_ORDER`.
    """
    spec = TABLES[table]
    key = list(spec.key)
    checked = incoming_rules(wh, table, rows)
    stored = wh.table(table)
    if replace:
        stored = stored.join(rows.select(*key), key, "left_anti")
    df = checked
    extra = []
    if spec.unique_name:
        taken = stored.select("name").filter(F.col("name").isNotNull()).distinct().withColumn("_taken", F.lit(True))
        df = df.join(taken, "name", "left")
        extra.append(F.when(F.col("_taken").isNotNull(), F.lit("unique_name")))
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_in"))
    df = df.join(counts, key, "left")
    conflict = any_null(*key) | (F.col("_n_in") > 1)
    if not replace:
        stored_keys = stored.select(*key).distinct().withColumn("_stored", F.lit(True))
        df = df.join(stored_keys, key, "left")
        conflict = conflict | F.col("_stored").isNotNull()
    extra.append(F.when(conflict, F.lit("primary_key")))
    found = F.array_distinct(F.array_compact(F.concat(F.col("rules"), F.array(*extra))))
    ordered = F.filter(F.array(*[F.lit(r) for r in RULE_ORDER]), lambda r: F.array_contains(found, r))
    out = df.withColumn("rules", ordered).select(*spec.column_names, "rules")
    valid = out.filter(F.size("rules") == 0).select(*spec.column_names)
    rejects = out.filter(F.size("rules") > 0)
    return valid, rejects


def incoming_rules(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Incoming rows of any table with the rules they break, one output row per incoming row."""
    return movement_rules_by_lookup(wh, rows) if table == "inventory_transactions" else row_rules(wh, table, rows)
