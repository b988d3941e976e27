"""Rows that need a join are told from those that can stay where they are."""

from collections import Counter

from pyspark.sql import functions as F

from stockflow.functions.lookup import split_by_ids
from stockflow.operators.corrections import corrected_ledger


def test_split_keeps_every_row_and_misses_no_id(spark):
    rows = spark.range(5000).select(F.when(F.col("id") > 2, F.col("id") * 4096).alias("id"), F.col("id").alias("n"))
    found, others = split_by_ids(rows, spark.range(0, 5000, 50).select((F.col("id") * 4096).alias("id")))
    found, others = ([r["n"] for r in part.collect()] for part in (found, others))
    assert sorted(found + others) == list(range(5000))
    assert {0, 1, 2, *range(50, 5000, 50)} <= set(found)
    assert len(found) < 150


def test_movements_without_a_correction_are_not_shuffled(spark):
    ledger = spark.range(0, 1000, 1, 1).select("id", F.lit(3).cast("decimal(18,3)").alias("quantity"))
    outcomes = spark.createDataFrame([(7, -3, True), (8, 2, True), (9, -3, False)], "id long, change long, applied boolean")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = corrected_ledger(ledger, outcomes).select("id", "quantity", F.spark_partition_id().alias("at")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["id"]: r["quantity"] for r in got} == {i: 5 if i == 8 else 3 for i in range(1000) if i != 7}
    assert max(Counter(r["at"] for r in got).values()) > 900
