"""A posted ledger stored by month, with balance snapshots in between.

Stock as of any time is then one snapshot plus the movements since, however
long the ledger is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import to_qty, wall_time
from stockflow.model import INVENTORY_TRANSACTIONS
from stockflow.operators.ledger import movement_legs, stock_from_ledger

LEDGER, SNAPSHOTS = "ledger_by_month", "snapshots"
SCHEMAS = {
    LEDGER: f"{INVENTORY_TRANSACTIONS.ddl}, month int",
    SNAPSHOTS: "location_id bigint, goods_id bigint, quantity decimal(18,3), month int",
}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}")


def _month(time: str | Column) -> Column:
    """Months since the year 0."""
    return (F.year(time) * 12 + F.month(time) - 1).cast("int")


def write_monthly_ledger(opening: DataFrame, ledger: DataFrame, out: str, every: int = 6) -> None:
    """Store accepted movements by the month of their business time, and balances every few months.

    A snapshot holds what each bin held when its month began, zeros included;
    bins without opening stock appear after their first movement.  Movements are
    not shuffled: each task adds a file to the months that it reads, which are
    few where the ledger is in the order of time.
    """
    spark = ledger.sparkSession
    dated = ledger.withColumn("month", _month("transaction_datetime"))
    dated.write.partitionBy("month").parquet(f"{out}/{LEDGER}")
    ledger = _read(spark, out, LEDGER)

    first, last = ledger.agg(F.min("month"), F.max("month")).first()
    if first is None:
        first = last = 0
    # Snapshots stand at the first month and every few months from there; a change counts from the next one on.
    steps = (last - first) // every
    legs = movement_legs(ledger).withColumn("step", (F.floor((_month("transaction_datetime") - first) / every) + 1).cast("int"))
    changes = opening.select("location_id", "goods_id", F.lit(0).alias("step"), F.col("quantity").alias("delta")).unionByName(
        legs.where(F.col("step") <= steps).select("location_id", "goods_id", "step", "delta")
    )
    changes = changes.groupBy("location_id", "goods_id", "step").agg(F.sum("delta").alias("delta"))
    bins = Window.partitionBy("location_id", "goods_id").orderBy("step")
    until = F.coalesce(F.lead("step").over(bins) - 1, F.lit(steps))
    balances = changes.select("location_id", "goods_id", "step", to_qty(F.sum("delta").over(bins)).alias("quantity"), until.alias("until"))
    held = balances.select("location_id", "goods_id", "quantity", F.explode(F.sequence("step", "until")).alias("step"))
    snapshots = held.select("location_id", "goods_id", "quantity", (F.lit(first) + F.col("step") * every).alias("month"))
    snapshots.repartition("month", F.pmod(F.xxhash64("goods_id"), F.lit(16))).write.partitionBy("month").parquet(f"{out}/{SNAPSHOTS}")


def stock_at(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Every bin balance at a business time, from the last snapshot before it and the movements since."""
    moves, balances = _read(spark, folder, LEDGER), _read(spark, folder, SNAPSHOTS)
    month = int(as_of[:4]) * 12 + int(as_of[5:7]) - 1
    # Reads the names of the snapshots' folders only.
    known = [r["month"] for r in balances.select("month").distinct().collect()]
    start = max((m for m in known if m <= month), default=min(known, default=0))
    since = moves.where((F.col("month") >= start) & (F.col("month") <= month) & (F.col("transaction_datetime") <= wall_time(as_of)))
    return stock_from_ledger(balances.where(F.col("month") == start), movement_legs(since))
