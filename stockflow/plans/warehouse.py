"""Build the whole warehouse from its raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import to_qty
from stockflow.model import TABLES
from stockflow.plans.checks import load_table
from stockflow.plans.posting import reconcile_totals, write_posting
from stockflow.session import fresh_dir
from stockflow.sources.tables import load_warehouse

# Parents before the tables that refer to them.
LOAD_ORDER = ("customers", "employees", "locations", "goods", "goods_receipts", "packing_lists", "goods_locations")


def build_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load masters, headers and opening stock, then post the movement feed.

    A rejected row counts as absent for every table after it, so it takes what
    refers to it with it: a rejected customer its items, those their stock and
    movements.  Returns the closing balances with each item's owner.

    Writes below ``out`` each table's accepted rows, its rejects with the rules
    they break (``<table>_rejects``), the posting's tables (``posting/ledger``,
    ``balances``, ``totals``, ``rejects``, ``quarantine``) and
    ``reconciliation``, which compares item totals with balances.
    """
    out = out or fresh_dir(spark, "warehouse")
    wh = load_warehouse(spark, root, feeds=False)
    for table in LOAD_ORDER:
        load_table(wh, table, out)
        wh = wh.with_table(table, spark.read.schema(TABLES[table].ddl).parquet(f"{out}/{table}"))
    posted = write_posting(spark, wh, f"{out}/posting", opening=wh.goods_locations)
    reconcile_totals(posted).write.parquet(f"{out}/reconciliation")
    owners = wh.goods.select(F.col("id").alias("goods_id"), "customer_id")
    return posted.balances.join(owners, "goods_id").select(
        "location_id", "goods_id", "customer_id", to_qty(F.col("quantity")).alias("quantity")
    )
