"""Mine hard negatives: rows of another label that score nearly as high as a positive.

1. Anchors meet all rows in blocks, and each block returns an anchor's best
   rows of its own label.  The best of those are its positives, and their
   scores set the windows in which negatives count.
2. The blocks meet again; each returns only the first negatives of each
   window, so what is shuffled doesn't grow with the pairs.
3. Scores are packed into (anchor, descending score, id) keys and shuffled so
   that each anchor's rows arrive in that order.  One pass opens a window at
   each positive and emits negatives as they come; it holds a few counters,
   never an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.storage import saved

ROW_BLOCK, ANCHOR_BLOCK = 65_536, 16_384
# Blocks of rows at least, so that small tables are searched by several tasks.
LEAST_BLOCKS = 12
SCORES_AT_ONCE = 1 << 22
# Doubles add up integers exactly below this.
EXACT = 2.0**53
POSITIVE, NEGATIVE = 0, 1
KEY = np.dtype([("anchor", ">u8"), ("below", ">u8"), ("kind", "u1"), ("id", ">u8")])
SIGN = np.uint64(1 << 63)
RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack_keys(anchor: np.ndarray, score: np.ndarray, kind: int, ids: np.ndarray) -> pa.Array:
    """Byte strings that sort by anchor, falling score, positives first, and id."""
    keys = np.empty(len(ids), KEY)
    keys["anchor"], keys["id"] = anchor.view(np.uint64) ^ SIGN, ids.view(np.uint64) ^ SIGN
    keys["below"], keys["kind"] = ~(score.view(np.uint64) ^ SIGN), kind
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def unpack_key(key: bytes) -> tuple[int, int, int, int]:
    """``(anchor, score, kind, id)`` of a packed key."""
    anchor, below, kind, id_ = np.frombuffer(key, KEY)[0].item()
    flip = 1 << 63
    return anchor - flip, flip - 1 - below, kind, id_ - flip


def _scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The anchor and the score of packed keys."""
    for keys in columns:
        fields = [unpack_key(key)[:2] for key in keys.to_pylist()]
        yield pa.StructArray.from_arrays([pa.array([f[i] for f in fields], pa.int64()) for i in (0, 1)], ["id", "score"])


def integer_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, which must fit 64 bits."""
    if anchors.shape[1] * max(np.abs(anchors).max(initial=0), 1) * np.abs(rows).max(initial=0) < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _meetings(pick):
    """Apply ``pick`` to the scores of each block of rows (block, asks, id, label, vector, reach)."""

    def score(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).combine_chunks()
        asks = table["asks"].to_numpy()
        if asks.all() or not asks.any():
            return
        anchors, others = table.filter(pa.array(asks)).combine_chunks(), table.filter(pa.array(~asks)).sort_by("id").combine_chunks()
        ids, labels, vectors = others["id"].to_numpy(), others["label"].to_numpy(), _vectors(others["vector"].chunk(0))
        asking, wanted, questions = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _vectors(anchors["vector"].chunk(0))
        reach = anchors["reach"].to_pylist()
        some = max(1, SCORES_AT_ONCE // len(ids))
        for at in range(0, len(asking), some):
            scores = integer_scores(questions[at : at + some], vectors)
            keys = []
            for i, row in enumerate(scores, at):
                kind, chosen = pick(row, labels == wanted[i], ids != asking[i], reach[i])
                keys.append(pack_keys(np.full(len(chosen), asking[i]), row[chosen], kind, ids[chosen]))
            yield pa.record_batch({"key": pa.concat_arrays(keys)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            keys = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a and keys[a] != block:
                    if rows:
                        yield from score(rows)
                    block, rows = keys[a], []
                rows.append(batch.slice(a, b - a))
        if rows:
            yield from score(rows)

    return run


def _highest(scores: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` highest of the rows ``among``, first rows first among equals."""
    if len(among) > n:
        least = np.partition(scores[among], len(among) - n)[len(among) - n]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:n]]


def _pick_positives(n: int):
    return lambda scores, same, other, reach: (POSITIVE, _highest(scores, np.flatnonzero(same & other), n))


def _pick_negatives(n: int, least: int, most: int):
    def pick(scores, same, other, reach):
        chosen = []
        for positive in set(reach):
            inside = ~same & (scores >= -(-least * positive // 100)) & (scores <= most * positive // 100)
            chosen.append(_highest(scores, np.flatnonzero(inside), n))
        return NEGATIVE, np.unique(np.concatenate(chosen)) if chosen else np.empty(0, np.int64)

    return pick


def _open_windows(n: int, least: int, most: int):
    """Emit (anchor, positive, rank, negative, scores) from keys in their order."""

    def run(rows: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, ...]]:
        current, windows = None, []
        for key, _ in rows:
            anchor, score, kind, id_ = unpack_key(key)
            if anchor != current:
                current, windows = anchor, []
            if kind == POSITIVE:
                windows.append([id_, score, 0])
                continue
            for window in windows:
                positive, reached, count = window
                if count < n and least * reached <= 100 * score <= most * reached:
                    window[2] += 1
                    yield anchor, positive, count + 1, id_, reached, score

    return run


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels within reach.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of the results, exact as long as it fits 64 bits.  An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  Its negatives for a positive are the first ``negatives``
    rows of other labels whose score lies between ``least`` and ``most``
    percent of the positive's.  Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without an id or label, and vectors that are null,
    not finite or of another length than most, take no part.  Of rows with the
    same id one counts.  Anchors without positives or negatives have no rows.
    """
    spark = vectors.sparkSession
    numbers = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{label_col}`").cast("long").alias("label"),
        numbers.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    lengths = rows.groupBy(F.size("vector").alias("dim")).agg(F.countDistinct("id").alias("n"), F.count_if("asks").alias("asking"))
    dim, count, asking = lengths.orderBy(F.desc("n"), "dim").first() or (0, 0, 0)
    one = F.min(F.struct("label", "vector", "asks")).alias("row")
    whole = F.transform("row.vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")
    rows = rows.where(F.size("vector") == dim).groupBy("id").agg(one)
    rows = saved(rows.select("id", "row.label", whole, "row.asks"), "vectors")

    row_blocks, anchor_blocks = max(LEAST_BLOCKS, -(-count // ROW_BLOCK)), max(1, -(-asking // ANCHOR_BLOCK))
    mine = F.pmod(F.xxhash64("id"), F.lit(row_blocks)), F.pmod(F.xxhash64("id"), F.lit(anchor_blocks))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def meet(anchors: DataFrame, pick) -> DataFrame:
        """Score the anchors (with the scores that their windows need as ``reach``) against all rows."""
        every = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))), F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
        reach = F.lit(None).cast("array<long>").alias("reach")
        others = rows.select(mine[0].alias("own"), every[0].alias("block"), "id", "label", "vector", reach)
        asked = anchors.select(mine[1].alias("own"), every[1].alias("block"), "id", "label", "vector", "reach")
        both = others.withColumn("block", F.col("own") * anchor_blocks + F.col("block")).withColumn("asks", F.lit(False))
        both = both.union(asked.withColumn("block", F.col("block") * anchor_blocks + F.col("own")).withColumn("asks", F.lit(True)))
        return both.repartition(parts, "block").sortWithinPartitions("block").mapInArrow(_meetings(pick), "key binary")

    anchors = rows.where("asks")
    met = meet(anchors.withColumn("reach", F.array().cast("array<long>")), _pick_positives(positives))
    order = Window.partitionBy(F.substring("key", 1, 8)).orderBy("key")
    best = saved(met.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives).select("key"), "positives")
    reach = best.select(F.arrow_udf(_scores, "struct<id: long, score: long>")("key").alias("of")).groupBy("of.id").agg(F.collect_list("of.score").alias("reach"))
    near = meet(anchors.join(reach, "id"), _pick_negatives(negatives, least, most))

    keys = best.union(near).rdd.map(lambda row: (bytes(row[0]), None))
    sorted_ = keys.repartitionAndSortWithinPartitions(parts, lambda key: crc32(key[:8]))
    return spark.createDataFrame(sorted_.mapPartitions(_open_windows(negatives, least, most)), RESULT_SCHEMA, verifySchema=False)
