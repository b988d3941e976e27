"""Align the tokens of two tokenizers, and tell which links are usual.

1. Both tokenizers encode every text.  Token ids are flattened to one column
   with each token's document, and running sums of token bytes within a
   document say where its tokens end.
2. The ends of both are joined on (document, end).  Ends that both share cut a
   document into groups; between two neighbouring ends of either, one token of
   each side overlaps: that is a link.
3. Links are counted per document and slice of documents; Spark adds up how
   many documents hold each pair of ids linked.
4. Links are rated by these counts.  The most frequent pairs are sent to all
   tasks, a bounded number; rarer ones are joined by shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.llm.text import text_slices
from stockflow.llm.vocabulary import ByteLevelTokens

SLICE_BYTES = 2 << 20
# Pairs that every task gets, at 17 bytes each.
FREQUENT_PAIRS = 1_000_000

ALIGNED_SCHEMA = (
    "slice long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pair array<long>, pair_docs array<long>, n_pairs array<int>, linked array<int>, times array<int>"
)


class Side:
    """One tokenizer's tokens of many documents, flattened."""

    def __init__(self, ids: pa.ListArray, token_bytes: pa.Array):
        self.ids = ids.flatten()
        self.document = pc.list_parent_indices(ids).cast(pa.int64())
        self.first = ids.offsets.to_numpy()
        self.bytes = token_bytes.take(self.ids)
        self.end = self.bytes.buffers()[1]

    def texts(self) -> pa.Array:
        """The joined token bytes of each document."""
        ends = np.frombuffer(self.end, np.int64)[: len(self.ids) + 1] if len(self.ids) else np.zeros(1, np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.first) - 1, [None, pa.py_buffer(ends[self.first]), self.bytes.buffers()[2]])

    def ends(self, name: str) -> pa.Table:
        """Keys (document, bytes up to the end of a token) with the token's place as ``name``."""
        sums = np.concatenate([[0], pc.cumulative_sum(pc.binary_length(self.bytes)).to_numpy()])
        document = self.document.to_numpy()
        within = sums[1:] - sums[self.first[document]]
        return pa.table({"key": (document << 32) | within, name: np.arange(len(within))})


def link_tokens(a: Side, b: Side) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Links ``(document, a, b)`` by token places, and which tokens of each side close a group.

    Both sides must cover the same bytes of each document.
    """
    ends = a.ends("a").join(b.ends("b"), "key", join_type="full outer", use_threads=False)
    ends = ends.take(np.argsort(ends["key"].to_numpy())).combine_chunks()
    shared = pc.and_(ends["a"].is_valid(), ends["b"].is_valid())
    closes = ends.filter(shared)
    last_a, last_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    last_a[closes["a"].to_numpy()] = last_b[closes["b"].to_numpy()] = True
    links = pa.table(
        {"document": ends["key"].to_numpy() >> 32, "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"])}
    )
    return links, last_a, last_b


def group_texts(a: Side, b: Side, last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``, with ``;`` at the end."""
    of_a, of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    # A group's ids of the one side stand before those of the other.
    in_a, in_b = np.bincount(of_a, minlength=last_a.sum()), np.bincount(of_b, minlength=last_b.sum())
    before_a, upto_b = np.cumsum(in_b) - in_b, np.cumsum(in_a)
    place_a, place_b = np.arange(len(of_a)) + before_a[of_a], np.arange(len(of_b)) + upto_b[of_b]
    highest = max(pc.max(a.ids).as_py() or 0, pc.max(b.ids).as_py() or 0) + 1
    names = pa.array(np.arange(highest)).cast(pa.string())
    pieces = pa.concat_arrays([pc.binary_join_element_wise(names, mark, "") for mark in ",|;"]).cast(pa.large_string())
    which = np.empty(len(of_a) + len(of_b), np.int64)
    which[place_a] = a.ids.to_numpy() + np.where(last_a, highest, 0)
    which[place_b] = b.ids.to_numpy() + np.where(last_b, 2 * highest, 0)
    joined = pieces.take(pa.array(which))
    ends = np.frombuffer(joined.buffers()[1], np.int64)
    first = ends[a.first + b.first]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first), joined.buffers()[2]])


def _align(vocabulary: str, model: bytes):
    """One row per slice of the rows (id, text), see ``ALIGNED_SCHEMA``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        first, second = ByteLevelTokens(vocabulary, match_added=False), SentencePieceProcessor(model_proto=model)
        size = second.get_piece_size()
        pieces = second.id_to_piece(list(range(size)))
        words = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        bytes_a, bytes_b = (pa.array(x, pa.large_binary()) for x in (first.token_bytes, words))

        def sides(texts: list[str]) -> tuple[Side, Side]:
            of_a = [first.ids(" " + t) for t in texts]
            of_b = second.encode(texts, num_threads=1)
            return tuple(
                Side(
                    pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32),
                        np.concatenate([np.empty(0, np.int64), *(np.asarray(x, np.int64) for x in ids)]),
                    ),
                    known,
                )
                for ids, known in ((of_a, bytes_a), (of_b, bytes_b))
            )

        slice_ = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, to, _ in text_slices(batch.column(1), SLICE_BYTES):
                yield describe(slice_, batch.column(0)[at:to], batch.column(1)[at:to].fill_null("").to_pylist(), sides)
                slice_ += 1

    def describe(slice_: int, ids: pa.Array, texts: list[str], sides) -> pa.RecordBatch:
        places = [i for i, t in enumerate(texts) if t]
        a, b = sides([texts[i] for i in places])
        wanted = pa.array([f" {texts[i]}".encode() for i in places], pa.large_binary())
        whole = pc.and_(pc.equal(a.texts(), wanted), pc.equal(b.texts(), wanted)).to_numpy(zero_copy_only=False)
        if not whole.all():
            places = [i for i, ok in zip(places, whole, strict=True) if ok]
            a, b = sides([texts[i] for i in places])
        links, last_a, last_b = link_tokens(a, b)
        pair = (a.ids.to_numpy()[links["a"].to_numpy()] << 32) | b.ids.to_numpy()[links["b"].to_numpy()]
        held = pa.table({"document": links["document"], "pair": pair}).group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
        counts = held.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair").combine_chunks()
        held = held.sort_by("document").combine_chunks()

        def per_document(values) -> np.ndarray:
            result = np.zeros(len(texts), np.int64)
            result[places] = values
            return result

        def count(documents) -> np.ndarray:
            return np.bincount(documents, minlength=len(places))

        groups = [""] * len(texts)
        for place, text in zip(places, group_texts(a, b, last_a, last_b), strict=True):
            groups[place] = sha256(memoryview(text.as_buffer())[:-1]).hexdigest()
        values = {
            "doc_id": ids,
            "n_a": per_document(np.diff(a.first)),
            "n_b": per_document(np.diff(b.first)),
            "n_groups": per_document(count(a.document.to_numpy()[last_a])),
            "n_links": per_document(count(links["document"].to_numpy())),
            "groups_sha256": groups,
            "pair": counts["pair"].to_numpy(),
            "pair_docs": counts["count_all"].to_numpy(),
            "n_pairs": per_document(count(held["document"].to_numpy())).astype(np.int32),
            "linked": np.searchsorted(counts["pair"].to_numpy(), held["pair"].to_numpy()).astype(np.int32),
            "times": held["count_all"].to_numpy().astype(np.int32),
        }
        lists = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for k, v in values.items()}
        return pa.record_batch({"slice": pa.array([slice_], pa.int64())} | lists)

    return run


RATED_SCHEMA = (
    "slice long, place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string, rare array<struct<pair: long, times: long>>"
)


def _rate(frequent):
    """One row per document, with the links among ``frequent`` pairs rated and the others listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = frequent.value
        for batch in batches:
            for row in range(batch.num_rows):
                yield rated({name: batch[name][row].values for name in batch.schema.names[1:]}, batch["slice"][row].as_py(), known, counts, best)

    def rated(lists: dict[str, pa.Array], slice_: int, known: np.ndarray, counts: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
        pair = lists["pair"].to_numpy()
        at = np.minimum(np.searchsorted(known, pair), len(known) - 1) if len(known) else np.zeros(len(pair), np.int64)
        found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
        count, is_best = np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
        count[found], is_best[found] = counts[at[found]], best[at[found]]
        linked, times = lists["linked"].to_numpy(), lists["times"].to_numpy().astype(np.int64)
        first = np.concatenate([[0], np.cumsum(lists["n_pairs"].to_numpy())])

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[first[1:]] - sums[first[:-1]]

        rare = ~found[linked]
        upto = np.concatenate([[0], np.cumsum(rare)])[first]
        rest = pa.StructArray.from_arrays([pa.array(pair[linked[rare]]), pa.array(times[rare])], ["pair", "times"])
        kept = {name: lists[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        return pa.record_batch(
            {"slice": pa.array(np.full(len(first) - 1, slice_)), "place": pa.array(np.arange(len(first) - 1))}
            | kept
            | {
                "n_best": total(times * is_best[linked]),
                "count_sum": total(times * count[linked]),
                "groups_sha256": lists["groups_sha256"],
                "rare": pa.ListArray.from_arrays(pa.array(upto, pa.int32()), rest),
            }
        )

    return run


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, docs, best``: how many documents hold a pair linked, and whether no other pair of its first id has more.

    The first id is the upper half of ``pair``, the second the lower one.
    """
    pairs = aligned.select(F.inline(F.arrays_zip("pair", "pair_docs")))
    counts = saved(pairs.groupBy("pair").agg(F.sum("pair_docs").alias("docs")), "pair-counts")
    first_id = F.shiftright("pair", 32).alias("first_id")
    most = counts.groupBy(first_id).agg(F.max("docs").alias("most"))
    return counts.withColumn("first_id", first_id).join(most, "first_id").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links between the tokens of two tokenizers in every document.

    ``vocabulary`` is the text of a byte-level BPE file (A), which encodes a
    space and the text; ``model`` the content of a SentencePiece file (B),
    which adds that space itself.  Tokens are linked where their bytes
    overlap.  Per document: ``doc_id``; ``n_a`` and ``n_b``, its tokens;
    ``n_groups``, the pieces between places where tokens of both end;
    ``n_links``; ``n_best``, links whose pair of ids is linked in as many
    documents as any other pair of that A id; ``count_sum``, the sum of these
    numbers of documents over its links; ``groups_sha256``, the digest of its
    groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those whose tokens don't spell the text, have
    zeros and an empty string.  Rows with the same id count as documents each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`"))
    aligned = saved(texts.mapInArrow(_align(vocabulary, model), ALIGNED_SCHEMA), "aligned")
    counts = saved(pair_counts(aligned), "rated-pairs")
    top = counts.orderBy(F.desc("docs"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast((top["pair"].to_numpy(), top["docs"].to_numpy(), top["best"].to_numpy().astype(np.int64)))
    rated = aligned.mapInArrow(_rate(frequent), RATED_SCHEMA)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if len(top) < FREQUENT_PAIRS:
        return rated.select(columns)
    rated = saved(rated, "rated")
    more = rated.select("slice", "place", F.inline("rare")).join(counts, "pair").groupBy("slice", "place")
    more = more.agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("best"), F.sum(F.col("times") * F.col("docs")).alias("sum"))
    total = {"n_best": F.col("n_best") + F.coalesce("best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("sum", F.lit(0))}
    return rated.join(more, ["slice", "place"], "left").withColumns(total).select(columns)
