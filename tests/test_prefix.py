"""Chunked running sums and maxima equal plain windows, hot keys included.

The rows are made up for the test: one key holds most of them.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockflow.functions.prefix import hot_keys, id_chunks, prior_max, running_sum

row = st.tuples(st.integers(0, 3), st.integers(-50, 50))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60), hot=st.integers(20, 80), chunks=st.sampled_from([1, 3, 16]))
def test_chunked_equals_plain_window(spark, rows, hot, chunks):
    data = [(i * 7 + 1, k, Decimal(v)) for i, (k, v) in enumerate(rows)]
    data += [(10_000 + i * 3, 9, Decimal(i % 11 - 5)) for i in range(hot)]
    df = spark.createDataFrame(data, "id bigint, k bigint, v decimal(18,3)")
    chunk = id_chunks(df, chunks=chunks, hot_key="k")
    w_sum = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_max = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = {
        r["id"]: (r["s"], r["m"])
        for r in df.select("id", F.sum("v").over(w_sum).alias("s"), F.max("v").over(w_max).alias("m")).collect()
    }
    sums = {r["id"]: r["s"] for r in running_sum(df, ["k"], ["id"], "v", "s", chunk).collect()}
    maxes = {r["id"]: r["m"] for r in prior_max(df, ["k"], ["id"], "v", "m", chunk).collect()}
    assert {i: (sums[i], maxes[i]) for i in want} == want


def test_hot_keys_are_bounded(spark):
    df = spark.createDataFrame([(i, 1 if i % 2 else i) for i in range(400)], "id bigint, k bigint")
    assert hot_keys(df, "k", 8) == [1]
    assert len(hot_keys(df, "k", 4)) < 4
