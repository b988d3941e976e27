"""Find benchmark passages in training documents through full-text indexes.

Documents are cut into shards of a few megabytes.  Each shard gets an
FM-index over its words: the word before each suffix, in the order of the
suffixes, kept as a wavelet matrix of packed bits.  A phrase is found from its
last word to its first, with two rank lookups per word, however long the
shard is.  Where it occurs follows from sampled suffix positions.  Indexes are
a table, so a new benchmark is searched without reading a text again.

Benchmark phrases are searched in blocks of bounded size, which every shard's
task gets whole; benchmark items are joined to the phrases found by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.llm.text import Texts, gram_starts, sequence_hashes, split_words, text_slices

SHARD_BYTES = 8 << 20
SAMPLE_EVERY = 16
# Ten words of a phrase take 80 bytes, so a block takes some 16 MB.
BLOCK_PHRASES = 200_000
LOCATED_AT_ONCE = 1 << 20
# A word is a run of digits, letters and whatever lies beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the text from there on, by prefix doubling.

    0 ends a text; each end differs from the others and the last symbol is
    one.  Only suffixes that are still alike are sorted again.
    """
    ends = symbols == 0
    first = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
    order = np.argsort(first, kind="stable")
    rank = np.empty(len(order), np.int64)
    alike, known = np.arange(len(order)), 1
    keys = first[order]
    while len(alike):
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        at = np.flatnonzero(new)
        sizes = np.diff(np.concatenate([at, [len(keys)]]))
        rank[order[alike]] = np.repeat(alike[at], sizes)
        alike = alike[np.repeat(sizes > 1, sizes)]
        where = order[alike]
        keys = (rank[where] << 32) | rank[where + known]
        again = np.argsort(keys)
        order[alike], keys = where[again], keys[again]
        known *= 2
    return order


class WordIndex:
    """An FM-index over the words of consecutive texts.

    ``lengths``: words per text; ``words``: sorted distinct word hashes, word
    ``i`` being symbol ``i + 1``; ``planes``: the wavelet matrix, one row of
    bits per binary digit of a symbol; ``sampled`` marks the suffixes whose
    position is among ``positions``.
    """

    def __init__(self, lengths: np.ndarray, words: np.ndarray, planes: np.ndarray, sampled: np.ndarray, positions: np.ndarray):
        self.lengths, self.words, self.positions = lengths, words, positions
        self.size = int(lengths.sum()) + len(lengths)
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.bits = np.vstack([planes, sampled])
        counts = np.bitwise_count(self.bits).astype(np.int64)
        self.before = np.cumsum(counts, axis=1) - counts
        self.zeros = self.size - counts.sum(axis=1)
        every = np.arange(len(words) + 1)
        self.shift = np.zeros(len(every), np.int64)
        begin = self.step(every, np.zeros(len(every), np.int64))
        sizes = self.step(every, np.full(len(every), self.size)) - begin
        self.shift = np.cumsum(sizes) - sizes - begin

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        # One more word than needed, so that a rank can be asked at the very end.
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        found = np.packbits(bits, bitorder="little")
        packed[: len(found)] = found
        return packed.view(np.uint64)

    @classmethod
    def of(cls, texts: Texts) -> WordIndex:
        words = split_words(texts, lower=True, between=BETWEEN)
        lengths = np.diff(words.first)
        known, ids = np.unique(words.hash, return_inverse=True)
        symbols = np.zeros(len(ids) + len(lengths), np.int64)
        offsets = np.arange(len(ids)) - np.repeat(words.first[:-1], lengths)
        places = np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)
        symbols[places] = ids + 1
        order = suffix_order(symbols)
        at_sample = np.zeros(len(symbols), bool)
        at_sample[places[offsets % SAMPLE_EVERY == 0]] = True
        sampled = at_sample[order]
        previous, planes = symbols[order - 1].astype(np.int32), []
        for digit in range(int(len(known)).bit_length() - 1, -1, -1):
            bit = (previous >> digit) & 1 > 0
            planes.append(cls._packed(bit))
            previous = np.concatenate([previous[~bit], previous[bit]])
        planes = np.array(planes, np.uint64).reshape(len(planes), len(symbols) // 64 + 1)
        return cls(lengths, known, planes, cls._packed(sampled), order[sampled].astype(np.uint32))

    def _ones(self, plane: int, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[plane, at >> 6] + np.bitwise_count(self.bits[plane, at >> 6] & below)

    def step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes that start with each symbol, followed by one before ``at``, end."""
        digits = len(self.bits) - 1
        for plane in range(digits):
            ones = self._ones(plane, at)
            at = np.where((symbols >> (digits - 1 - plane)) & 1, self.zeros[plane] + ones, at - ones)
        return at + self.shift[symbols]

    def _step_back(self, at: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that are one word longer."""
        symbols = np.zeros(len(at), np.int64)
        for plane in range(len(self.bits) - 1):
            bit = (self.bits[plane, at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
            ones = self._ones(plane, at)
            at = np.where(bit, self.zeros[plane] + ones, at - ones)
            symbols = symbols << 1 | bit.astype(np.int64)
        return at + self.shift[symbols]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurring phrases and the range of rows of each: ``(phrase, low, high)``.

        Row ``i`` of ``phrases`` holds the word hashes of a phrase from its last
        word to its first.
        """
        found = np.flatnonzero(lengths > 0) if len(self.words) else np.empty(0, np.int64)
        low, high = np.zeros(len(found), np.int64), np.full(len(found), self.size)
        for k in range(phrases.shape[1]):
            going = np.flatnonzero(lengths[found] > k)
            word = phrases[found[going], k]
            symbol = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            known = self.words[symbol] == word if len(self.words) else np.zeros(len(word), bool)
            high[going[~known]] = low[going[~known]]
            going, symbol = going[known], symbol[known] + 1
            low[going], high[going] = self.step(symbol, low[going]), self.step(symbol, high[going])
            some = high > low
            found, low, high = found[some], low[some], high[some]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row, walking back to the next sampled one."""
        result, open_, back = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        plane = len(self.bits) - 1
        while len(open_):
            sampled = (self.bits[plane, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1) > 0
            result[open_[sampled]] = self.positions[self._ones(plane, rows[sampled])].astype(np.int64) + back
            open_, rows, back = open_[~sampled], self._step_back(rows[~sampled]), back + 1
        return result


INDEX_SCHEMA = (
    "shard long, doc_id array<long>, n_words array<long>, words binary, planes binary, sampled binary, positions binary"
)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard of the rows (id, text)."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, to, texts in text_slices(batch.column(1), SHARD_BYTES):
            index = WordIndex.of(texts)
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int64()),
                    "doc_id": pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), batch.column(0)[at:to]),
                    "n_words": pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), pa.array(index.lengths)),
                    "words": [index.words.tobytes()],
                    "planes": [index.bits[:-1].tobytes()],
                    "sampled": [index.bits[-1].tobytes()],
                    "positions": [index.positions.tobytes()],
                }
            )
            shard += 1


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Full-text indexes of all documents, one row per shard.

    Write the result and read it back before searching it.  Null texts have no
    words.  A text longer than a shard gets one of its own.
    """
    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(_index, INDEX_SCHEMA)


def _phrases(size: int):
    """The phrases (phrase, words, item_id) of the rows (item_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, texts in text_slices(batch.column(1)):
                words = split_words(texts, lower=True, between=BETWEEN)
                starts, first = gram_starts(words, size)
                lengths = np.diff(words.first)
                short = np.flatnonzero((lengths > 0) & (lengths < size))
                begin = np.concatenate([starts, words.first[short]])
                end = np.concatenate([starts + size, words.first[short + 1]])
                item = np.concatenate([np.repeat(np.arange(to - at), np.diff(first)), short])
                yield pa.record_batch(
                    {
                        "phrase": sequence_hashes(words, begin, end).view(np.int64),
                        "words": pa.array([words.hash[a:b][::-1].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary()),
                        "item_id": batch.column(0)[at:to].take(pa.array(item)),
                    }
                )

    return run


def _search(block, size: int):
    """What each document (shard, place) holds of the phrases in ``block``: hit spans of words, and the phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, phrases, lengths = block.value
        for batch in batches:
            for row in range(batch.num_rows):
                yield from found(load(batch, row), batch["shard"][row].as_py(), names, phrases, lengths)

    def load(batch: pa.RecordBatch, row: int) -> WordIndex:
        def numbers(column: str, kind) -> np.ndarray:
            return np.frombuffer(batch[column][row].as_buffer(), kind)

        n_words = batch["n_words"][row].values.to_numpy()
        sampled = numbers("sampled", np.uint64)
        planes = numbers("planes", np.uint64).reshape(-1, len(sampled))
        return WordIndex(n_words, numbers("words", np.uint64), planes, sampled, numbers("positions", np.uint32))

    def found(index: WordIndex, shard: int, names: np.ndarray, phrases: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
        which, low, high = index.find(phrases, lengths)
        change = np.zeros(index.size + 1, np.int64)
        held = [np.empty((0, 2), np.int64)]
        counts = high - low
        upto = np.cumsum(counts)
        for begin in range(0, int(counts.sum()), LOCATED_AT_ONCE):
            nth = np.arange(begin, min(begin + LOCATED_AT_ONCE, int(upto[-1])))
            of = np.searchsorted(upto, nth, "right")
            start = index.locate(nth - upto[of] + high[of])
            change += np.bincount(start, minlength=len(change))
            change -= np.bincount(start + lengths[which[of]], minlength=len(change))
            place = np.searchsorted(index.starts, start, "right") - 1
            held.append(np.unique(np.stack([place, which[of]], axis=1), axis=0))
        hit = np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)
        edges = np.diff(hit)
        begin, end = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
        if not len(begin):
            return
        place = np.searchsorted(index.starts, begin, "right") - 1
        docs, first = np.unique(place, return_index=True)
        held = np.unique(np.concatenate(held), axis=0)
        cuts = np.searchsorted(held[:, 0], docs)
        spans = pa.StructArray.from_arrays([pa.array(x - index.starts[place]) for x in (begin, end)], ["start", "end"])
        yield pa.record_batch(
            {
                "shard": pa.array(np.full(len(docs), shard)),
                "place": pa.array(docs),
                "spans": pa.ListArray.from_arrays(pa.array([*first, len(place)], pa.int32()), spans),
                "phrases": pa.ListArray.from_arrays(pa.array([*cuts, len(held)], pa.int32()), pa.array(names[held[:, 1]])),
            }
        )

    return run


FOUND_SCHEMA = "shard long, place long, spans array<struct<start: long, end: long>>, phrases array<long>"


def _merged(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Join overlapping and touching spans of each list."""
    for column in lists:
        rows = []
        for spans in column.to_pylist():
            merged: list[dict] = []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            rows.append(merged)
        yield pa.array(rows, column.type)


def _block(spark: SparkSession, phrases: DataFrame, size: int):
    """Send the phrases of one block to all tasks: their names, words from last to first, and lengths."""
    table = phrases.select("phrase", "words").toArrow()
    lengths = pc.binary_length(table["words"]).to_numpy() // 8
    words = np.zeros((len(lengths), size), np.uint64)
    words[np.arange(size) < lengths[:, None]] = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
    return spark.sparkContext.broadcast((table["phrase"].to_numpy(), words, lengths))


def search_benchmark(indexes: DataFrame, benchmark: DataFrame, phrase_words: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Where the documents of ``indexes`` repeat passages of benchmark texts.

    A passage is ``phrase_words`` consecutive words of an item; an item of
    fewer words is one passage.  Words are runs of digits, letters and
    characters beyond ASCII, and A-Z count as a-z.  Returns one row per
    document: ``doc_id``, ``n_words``, ``spans`` (the word ranges to remove,
    from ``start`` up to ``end``) and ``items``, the ids of the items whose
    passages occur.  Items without words are never found; an item without an
    id marks words but isn't listed.  Both lists may be empty, never null.
    """
    spark = indexes.sparkSession
    items = benchmark.select(F.col(f"`{id_col}`").alias("item_id"), F.col(f"`{text_col}`"))
    item_type = items.schema["item_id"].dataType.simpleString()
    phrases = saved(items.mapInArrow(_phrases(phrase_words), f"phrase long, words binary, item_id {item_type}"), "phrases")
    distinct = phrases.groupBy("phrase").agg(F.first("words").alias("words"))
    blocks = -(-distinct.count() // BLOCK_PHRASES)
    found = [
        indexes.mapInArrow(
            _search(_block(spark, distinct.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == b), phrase_words), phrase_words), FOUND_SCHEMA
        )
        for b in range(blocks)
    ]
    found = saved(reduce(DataFrame.unionByName, found, spark.createDataFrame([], FOUND_SCHEMA)), "found")

    key = ["shard", "place"]
    spans = found.groupBy(*key).agg(F.arrow_udf(_merged, "array<struct<start: long, end: long>>")(F.flatten(F.collect_list("spans"))).alias("spans"))
    owners = phrases.where("item_id is not null").select("phrase", "item_id").distinct()
    named = found.select(*key, F.explode("phrases").alias("phrase")).join(owners, "phrase")
    named = named.groupBy(*key).agg(F.collect_set("item_id").alias("items"))
    docs = indexes.select("shard", F.posexplode(F.arrays_zip("doc_id", "n_words")).alias("place", "doc"))
    result = docs.select("shard", F.col("place").cast("long").alias("place"), "doc.*").join(spans, key, "left").join(named, key, "left")
    return result.select(
        "doc_id",
        "n_words",
        *(F.coalesce(c, F.array().cast(result.schema[c].dataType)).alias(c) for c in ("spans", "items")),
    )


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = 10) -> DataFrame:
    """Index the documents and search them for the passages of ``benchmark``; see :func:`search_benchmark`."""
    return search_benchmark(saved(index_documents(docs), "word-index"), benchmark, phrase_words)
