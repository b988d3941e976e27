"""Pack tokenized documents into training sequences by best-fit decreasing.

Every document's ids, with an end mark, are first cut into full windows; the
rest of each is placed, longest first, into the open sequence that it fills
best.  A segment tree over remaining capacities finds that sequence.  Pieces
are pooled by the ten thousand, so padding stays small and a pool fits one
task at any size of corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.llm.text import text_slices
from stockflow.llm.vocabulary import ByteLevelTokens

POOL_DOCUMENTS = 32_768
END_ID = 0


def _cut(vocabulary: str, window: int):
    """Pieces (id, start, length, ids_crc32, doc_tokens) of the rows (id, text)."""
    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteLevelTokens(vocabulary, match_added=True)
        for batch in batches:
            for at, to, _ in text_slices(batch.column(1)):
                rows = []
                for i in range(at, to):
                    ids = tokens.ids(batch.column(1)[i].as_py() or "")
                    ids = np.append(ids, END_ID).astype("<u4")
                    doc = batch.column(0)[i].as_py()
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        rows.append((doc, start, len(piece), crc32(piece.tobytes()), len(ids)))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return run


class BestFit:
    """Open sequences by remaining capacity, under a segment tree.

    ``count[leaves + c]`` says how many sequences have room for exactly ``c``
    more tokens; inner nodes hold sums.  The tightest sequence that takes a
    piece is the first non-empty leaf from the piece's length on.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        self.window, self.sequences = window, 0

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least capacity in use that is at least ``length``."""
        node = length + self.leaves
        if self.count[node]:
            return length
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the piece and the piece's offset there."""
        room = self._tightest(length)
        if room is None:
            sequence, room = self.sequences, self.window
            self.sequences += 1
        else:
            sequence = self.open[room].pop()
            self._add(room, -1)
        if room > length:
            self.open[room - length].append(sequence)
            self._add(room - length, 1)
        return sequence, self.window - room


def _pack(window: int, pools: int):
    """Give each piece of a pool its sequence; a partition holds whole pools, longest pieces first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, bins = None, None
        for batch in batches:
            placed = []
            for key, length in zip(batch["pool"].to_pylist(), batch["length"].to_pylist(), strict=True):
                if key != pool:
                    pool, bins = key, BestFit(window)
                sequence, offset = bins.place(length)
                placed.append((sequence * pools + key, offset))
            columns = [pa.array(c, pa.int64()) for c in zip(*placed, strict=True)] if placed else [pa.array([], pa.int64())] * 2
            yield pa.record_batch([*batch.columns[1:], *columns], names=[*batch.schema.names[1:], "sequence_id", "offset"])

    return run


def pack_documents(
    docs: DataFrame, vocabulary_path: str | None = None, window: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    A document is its ids under the byte-level BPE file ``vocabulary_path``
    (default: ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR), then id 0; a
    null or empty text is that mark alone.  Returns one row per piece:
    ``id_col``, ``start`` and ``length`` in its document, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Rows with
    equal or null ids are packed as documents of their own.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    pools = -(-docs.count() // POOL_DOCUMENTS) or 1
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = saved(docs.mapInArrow(_cut(vocabulary, window), schema), "pieces")
    pool = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(pools)).alias("pool")
    pooled = pieces.select(pool, "*").repartition("pool").sortWithinPartitions("pool", F.desc("length"), "id", "start", "ids_crc32")
    packed = pooled.mapInArrow(_pack(window, pools), f"{schema}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
