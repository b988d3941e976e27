"""Find the few rows of a large table that have one of many ids, without shuffling the table.

Each id sets one bit of a table of fixed size, which every task gets.  A row
whose bit is not set has none of the ids for sure and can stay where it is; the
others, among them some that share a bit by chance, are few enough to join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only words of 64 bits with a bit set are kept: a million at most, however many ids there are.
BITS = 1 << 26


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may have an ``id`` of ``ids``, and rows that surely have none; those without an id are among the first."""
    place = F.pmod(F.xxhash64("id"), F.lit(BITS))
    word, bit = F.shiftright(place, 6).alias("_word"), place.bitwiseAND(F.lit(63)).cast("int")
    words = ids.select(word, bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    found = F.col("id").isNull() | F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)
