"""Remove long passages that an earlier document already has.

Seeds are winnowed anchors: of every ``threshold`` consecutive words, the
least hash among its short word runs.  Two passages that share ``threshold``
words share the anchor within, so documents are joined on anchors first, and
only text around shared anchors is looked at again.  There each anchor is
extended both ways to the threshold, at every offset; equal extensions are
found by their hash, whose least document comes from partial aggregation, so a
passage that a million documents share costs each of them one row per word
and never a pair.  Overlapping extensions merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.llm.text import Words, gram_starts, sequence_hashes, split_words, text_slices

ANCHOR_WORDS = 12


def _anchors(words: Words, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and anchor of each run of ``threshold`` words, and the first such run of each text."""
    size = min(ANCHOR_WORDS, threshold)
    starts = np.arange(max(len(words.hash) - size + 1, 0))
    least = sequence_hashes(words, starts, starts + size)
    span, left = 1, threshold - size + 1
    # Sliding minimum over `left` neighbours by doubling.
    while span < left:
        step = min(span, left - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    starts, first = gram_starts(words, threshold)
    return starts, least[starts].view(np.int64), first


def _describe(threshold: int):
    schema = pa.schema(
        [
            ("id", pa.int64()),
            ("n_words", pa.int64()),
            ("sequence", pa.binary()),
            ("sha256", pa.string()),
            ("anchors", pa.list_(pa.int64())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, shas, anchors = [], [], [], []
            for _, _, texts in text_slices(batch.column(1)):
                words = split_words(texts)
                _, least, first = _anchors(words, threshold)
                counts.extend(np.diff(words.first))
                for i in range(len(first) - 1):
                    joined = b" ".join(texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().split())
                    keys.append(blake2b(joined, digest_size=16).digest())
                    shas.append(sha256(joined).hexdigest())
                    anchors.append(np.unique(least[first[i] : first[i + 1]]))
            columns = [counts, keys, shas, anchors]
            yield pa.record_batch([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)

    return run


def _extend(threshold: int):
    """Hash every run of ``threshold`` words around the shared anchors of (id, text, anchors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column(2)
            for at, _, texts in text_slices(batch.column(1)):
                words = split_words(texts)
                starts, least, first = _anchors(words, threshold)
                hashes = sequence_hashes(words, starts, starts + threshold).view(np.int64)
                for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    near = np.flatnonzero(np.isin(least[a:b], shared[at + i].values.to_numpy()))
                    yield pa.record_batch(
                        [pa.array(hashes[a:b][near]), pa.repeat(batch.column(0)[at + i], len(near)), pa.array(near, pa.int32())],
                        names=["run", "id", "start"],
                    )

    return run


def repeated_runs(docs: DataFrame, threshold: int, described: DataFrame) -> DataFrame:
    """Runs of ``threshold`` words that also start in a document with a smaller id: ``id, starts``."""
    long = described.where(f"id is not null and n_words >= {int(threshold)}")
    # Of equal texts only the first is compared; the others repeat it whole.
    firsts = long.groupBy("sequence").agg(F.min("id").alias("id"), F.first("anchors").alias("anchors"))
    seeds = firsts.select("id", F.explode("anchors").alias("anchor"))
    shared = seeds.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
    # What is joined to texts grows with them, so it is never broadcast.
    seeds = seeds.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    runs = docs.join(seeds.hint("merge"), "id").select("id", "text", "anchors")
    runs = saved(runs.mapInArrow(_extend(threshold), "run long, id long, start int"), "runs")
    first = runs.groupBy("run").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("run", "a")
    return runs.join(first, "run").where("id > a").groupBy("id").agg(F.collect_set("start").alias("starts"))


def _cut(threshold: int):
    schema = pa.schema(
        [("id", pa.int64()), ("sequence", pa.binary()), ("spans", pa.list_(pa.list_(pa.int64()))), ("kept_text", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, starts in zip(*(c for c in batch.columns), strict=True):
                words = (text.as_py() or "").encode().split()
                starts = np.sort(starts.values.to_numpy())
                # A text that shares its id with another may be too short for the runs found there.
                starts = starts[starts + threshold <= len(words)]
                new = np.flatnonzero(np.diff(starts, prepend=-threshold - 1) > threshold)
                spans = [[int(starts[a]), int(starts[b - 1]) + threshold] for a, b in zip(new, [*new[1:], len(starts)], strict=True)]
                kept, at = [], 0
                for a, b in spans:
                    kept.extend(words[at:a])
                    at = b
                kept.extend(words[at:])
                sequence = blake2b(b" ".join(words), digest_size=16).digest()
                row = [[doc.as_py()], [sequence], [spans], [b" ".join(kept).decode()]]
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 50) -> DataFrame:
    """Cut out passages of ``threshold`` words or more that a document with a smaller id has.

    Words are compared exactly, on the texts as given.  Returns one row per
    document: ``id_col``; ``n_words``; ``spans``, the maximal repeats as
    [from, to) word positions; ``n_removed``, the words in them;
    ``kept_sha256`` of the other words joined by one space; and ``kept_text``,
    those words, for documents with a repeat, else null: the text stays as it
    is.  A null text counts as empty.  A row without an id has no repeats.
    Rows with the same id are one document: they aren't compared with each
    other, and runs found in one of them are cut from all.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = "id long, n_words long, sequence binary, sha256 string, anchors array<long>"
    described = saved(docs.mapInArrow(_describe(threshold), schema), "anchors")
    starts = repeated_runs(docs, threshold, described)
    cut = docs.join(starts.hint("merge"), "id").select("id", "text", "starts")
    cut = cut.mapInArrow(_cut(threshold), "id long, sequence binary, spans array<array<long>>, kept_text string")

    long = described.where(f"id is not null and n_words >= {int(threshold)}")
    first = long.groupBy("sequence").agg(F.min("id").alias("first_id"))
    whole = F.col("first_id") < F.col("id")
    rows = described.drop("anchors").join(first, "sequence", "left").withColumn("copied", F.coalesce(whole, F.lit(False)))
    rows = rows.join(cut.dropDuplicates(["id", "sequence"]), ["id", "sequence"], "left")
    all_words = F.array(F.array(F.lit(0).cast("long"), F.col("n_words")))
    spans = F.when(F.col("copied"), all_words).otherwise(F.coalesce("spans", F.array().cast("array<array<long>>")))
    kept = F.when(F.col("copied"), F.lit("")).otherwise(F.col("kept_text"))
    rows = rows.select(F.col("id").alias(id_col), "n_words", spans.alias("spans"), kept.alias("kept_text"), "sha256")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return rows.select(
        id_col,
        "n_words",
        "spans",
        removed.alias("n_removed"),
        F.when(F.col("kept_text").isNull(), F.col("sha256")).otherwise(F.sha2("kept_text", 256)).alias("kept_sha256"),
        "kept_text",
    )
