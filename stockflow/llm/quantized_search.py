"""Nearest vectors by inner product, through randomly rotated one-bit codes.

Each vector is turned by random rotations and kept as one sign bit per rotated
dimension, with correction scalars: its length, how much of its direction the
signs give back, and how much they add at right angles to it.  Packed bits and
scalars estimate inner products with a query, and a bound on each estimate's
error tells which vectors may be among the nearest.  Only those are measured
exactly.

Queries and vectors meet in blocks of bounded size, and each pair of blocks
returns no more than the wanted neighbours of each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK, QUERY_BLOCK = 16_384, 65_536
ROTATIONS = 4
QUERY_BITS = 6
# Standard deviations that the error bound allows; beyond 4 lies one estimate in some thirty thousand.
DEVIATIONS = 4.0


class Codes:
    """One-bit codes of non-zero vectors, and estimated inner products with a query."""

    def __init__(self, vectors: np.ndarray):
        dim = vectors.shape[1]
        rng = np.random.default_rng(dim)
        self.turn = np.hstack([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(ROTATIONS)])
        self.length = np.linalg.norm(vectors, axis=1)
        turned = (vectors / self.length[:, None]) @ self.turn
        signs = turned > 0
        self.bits = np.ascontiguousarray(self._pack(signs).T)
        self.ones = signs.sum(axis=1)
        self.along = np.abs(turned).sum(axis=1)
        decoded = np.where(signs, 1.0, -1.0) @ self.turn.T
        across = np.sqrt(np.maximum((decoded**2).sum(axis=1) - self.along**2, 0))
        self.deviation = across / self.along / np.sqrt(max(dim - 1, 1))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
        return np.packbits(padded, axis=1).view(np.uint64)

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with ``query``, and bounds on their errors."""
        length = np.linalg.norm(query)
        turned = query / length @ self.turn
        # The query keeps a few bits per dimension, one plane of packed bits each.
        low = turned.min()
        step = (turned.max() - low) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = self._pack((levels >> np.arange(QUERY_BITS)[:, None]) & 1 > 0)
        under_ones = np.zeros(len(self.ones), np.int64)
        for power, plane in enumerate(planes):
            for bits, word in zip(self.bits, plane, strict=True):
                under_ones += np.bitwise_count(bits & word).astype(np.int64) << power
        signed = 2 * (low * self.ones + step * under_ones) - (low * len(levels) + step * levels.sum())
        scale = self.length * length
        return signed / self.along * scale, DEVIATIONS * self.deviation * scale


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` nearest other vectors of each query: ``(query id, ids, scores)``."""
    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    codes = Codes(vectors)
    for query_id, query in zip(query_ids, queries, strict=True):
        estimates, errors = codes.estimate(query)
        highest = np.where(ids == query_id, -np.inf, estimates + errors)
        estimates = np.where(ids == query_id, -np.inf, estimates)
        likely = np.argpartition(-estimates, k - 1)[:k] if len(ids) > k else np.arange(len(ids))
        # Row by row, so that equal vectors score exactly alike in every block.
        reached = (vectors[likely] * query).sum(axis=1).min()
        hopeful = highest >= reached
        hopeful[likely] = True
        hopeful = np.flatnonzero(hopeful & (ids != query_id))
        scores = (vectors[hopeful] * query).sum(axis=1)
        best = np.lexsort([ids[hopeful], -scores])[:k]
        yield int(query_id), ids[hopeful[best]], scores[best]


def _search_blocks(k: int):
    """Search the rows (block, is_query, id, vector) of each block; a partition holds whole blocks."""

    def found(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        asks = table["is_query"].to_numpy()
        ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return
        for query_id, near, scores in nearest_in_block(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k):
            yield pa.record_batch([pa.repeat(pa.scalar(query_id, pa.int64()), len(near)), near, scores], names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            keys = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a and keys[a] != block:
                    if rows:
                        yield from found(rows)
                    block, rows = keys[a], []
                rows.append(batch.slice(a, b - a))
        if rows:
            yield from found(rows)

    return run


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``is_query`` selects.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the
    smaller id; ``score`` is the inner product of the original vectors.  A row
    isn't its own neighbour.  Rows without an id and vectors that are null,
    zero, not finite or of another length than most take no part.  Of rows
    with the same id one vector counts.
    """
    numbers = F.col(f"`{vector_col}`").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), numbers.alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & usable)
    lengths = rows.groupBy(F.size("vector").alias("dim")).agg(F.countDistinct("id").alias("n"), F.count_if("is_query").alias("asking"))
    most = lengths.orderBy(F.desc("n"), "dim").first()
    dim, count, asking = most or (0, 0, 0)
    rows = rows.where(F.size("vector") == dim).groupBy("id").agg(F.min("vector").alias("vector"), F.first("is_query").alias("asks"))

    vector_blocks, query_blocks = -(-count // VECTOR_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1
    own = F.xxhash64("id")
    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("other")
    every_vector_block = F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))).alias("other")
    candidates = rows.select(F.pmod(own, F.lit(vector_blocks)).alias("mine"), every_query_block, "id", "vector")
    queries = rows.where("asks").select(F.pmod(own, F.lit(query_blocks)).alias("mine"), every_vector_block, "id", "vector")
    block = F.col("mine") * query_blocks + F.col("other"), F.col("other") * query_blocks + F.col("mine")
    met = candidates.select(block[0].alias("block"), F.lit(False).alias("is_query"), "id", "vector").union(
        queries.select(block[1].alias("block"), F.lit(True).alias("is_query"), "id", "vector")
    )
    found = met.repartition("block").sortWithinPartitions("block")
    found = found.mapInArrow(_search_blocks(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
