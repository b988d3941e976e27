"""Running sums and running maxima that split hot keys across tasks.

A window partitioned by a key puts every row of that key in one task; a bin
or item holding a third of the feed would then be sorted and scanned by one
task.  Here each key's rows are cut into chunks by ranges of the ordering id
(a chunk number that never decreases as the id grows).  Each chunk is
windowed on its own, in parallel, and the total (or maximum) of all earlier
chunks of the same key is added from a small per-chunk table.  The result is
exactly the plain window's result.  The input is shuffled once by (key,
chunk); the per-chunk totals, the join and the window all reuse that
exchange, so the input is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunk_count(df: DataFrame) -> int:
    """Chunks per key: a few per shuffle partition, so one key spans many tasks."""
    return max(1, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def id_chunks(df: DataFrame, order: str = "id", chunks: int | None = None, hot_key: str | None = None) -> Column:
    """A chunk number that never decreases with ``order``, over its whole range.

    Only the smallest and largest id are collected (two numbers).  With
    ``hot_key``, only rows whose key is hot (see :func:`hot_keys`) are cut
    into chunks; every other key keeps a single chunk and is windowed as
    usual.
    """
    chunks = chunks or chunk_count(df)
    lo, hi, total = df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if lo is None:
        return F.lit(0)
    width = (float(hi) - float(lo) + 1.0) / chunks
    chunk = F.floor((F.col(order) - F.lit(lo)).cast("double") / F.lit(width)).cast("int")
    if hot_key is None:
        return chunk
    hot = hot_keys(df, hot_key, chunks, total)
    if not hot:
        return F.lit(0)
    return F.when(F.col(hot_key).isin(*hot), chunk).otherwise(F.lit(0))


def hot_keys(df: DataFrame, key: str, parts: int, total: int | None = None) -> list:
    """Keys holding more than 1/``parts`` of the rows.

    Fewer than ``parts`` keys can pass that bar, so the list has a proven
    size bound however large the table grows.  The counts are aggregated on
    the map side before the shuffle.
    """
    total = df.count() if total is None else total
    if total == 0:
        return []
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[key] for r in counts.filter(F.col("_n") * F.lit(parts) > F.lit(total)).select(key).collect()]


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    chunk: Column,
) -> DataFrame:
    """``out`` = sum of ``value`` over the key's rows up to and including this one."""
    part = [*keys, "_chunk"]
    c = df.withColumn("_chunk", chunk).repartition(*part)
    totals = c.groupBy(*part).agg(F.sum(value).alias("_chunk_total"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_chunk_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        c.join(offsets, part, "left")
        .withColumn(out, F.col("_offset") + F.sum(value).over(inside))
        .drop("_chunk", "_offset")
    )


def prior_max(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    chunk: Column,
) -> DataFrame:
    """``out`` = max of ``value`` over the key's rows strictly before this one."""
    part = [*keys, "_chunk"]
    c = df.withColumn("_chunk", chunk).repartition(*part)
    maxima = c.groupBy(*part).agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select(*part, F.max("_chunk_max").over(earlier).alias("_offset"))
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        c.join(offsets, part, "left")
        .withColumn(out, F.greatest(F.col("_offset"), F.max(value).over(inside)))
        .drop("_chunk", "_offset")
    )
