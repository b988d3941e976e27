"""Scanning the warehouse tables with their declared schemas.

Each table is one Parquet dataset ``<root>/<table>.parquet``.  Reading with
the declared schema means no inference pass and stable types; Catalyst then
prunes columns and pushes filters into the scan for every query built on top.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockflow.model import TABLES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table under ``root`` with its declared column types."""
    spec = TABLES[table]
    return spark.read.schema(spec.ddl).parquet(table_path(root, table))


@dataclass(frozen=True)
class Warehouse:
    """An immutable bundle of the warehouse tables (and change feeds).

    Changes never mutate a bundle; they return a new one with ``replace``.
    """

    customers: DataFrame
    employees: DataFrame
    locations: DataFrame
    goods: DataFrame
    goods_locations: DataFrame
    goods_receipts: DataFrame
    packing_lists: DataFrame
    inventory_transactions: DataFrame
    customer_updates: DataFrame | None = None
    goods_updates: DataFrame | None = None
    delete_requests: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Warehouse":
        return replace(self, **{name: df})

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if getattr(self, f.name) is not None]

    def register_views(self) -> None:
        """Expose every table as a temporary view for ``spark.sql``."""
        for name in self.names():
            self.table(name).createOrReplaceTempView(name)


def load_warehouse(spark: SparkSession, root: str, feeds: bool = True) -> Warehouse:
    """Lazily scan all tables under ``root``; nothing is read until an action.

    The eight warehouse tables must exist.  The change feeds are optional: a
    feed that is absent is left as ``None``.
    """
    names = [f.name for f in fields(Warehouse)]
    tables = {n: scan_table(spark, root, n) for n in names[:8]}
    if feeds:
        for n in names[8:]:
            try:
                tables[n] = scan_table(spark, root, n)
            except AnalysisException:
                tables[n] = None
    return Warehouse(**tables)
