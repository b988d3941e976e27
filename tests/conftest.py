"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

WAREHOUSE_TABLES = [
    "customers",
    "employees",
    "locations",
    "goods",
    "goods_locations",
    "goods_receipts",
    "packing_lists",
    "inventory_transactions",
    "customer_updates",
    "goods_updates",
    "delete_requests",
    "new_customers",
    "goods_edits",
]


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stockflow-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stockflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in WAREHOUSE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda r: repr(r))


def sql_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(root)
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in res), key=lambda r: repr(r))


def assert_same(df, root: str, sql: str):
    """The Spark result equals the SQL result as a multiset of rows."""
    cols = df.columns
    got = rows_of(df)
    want = sql_rows(root, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want


def write_warehouse(spark, tables: dict) -> str:
    """Write small hand-built tables (missing ones empty) to a new folder."""
    from stockflow.model import TABLES

    folder = tempfile.mkdtemp(prefix="stockflow-wh-")
    for name, spec in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, spec.ddl).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
