"""Topics learned from the words of a corpus, alike for all its languages.

Words are hashed into buckets and counted.  A document is described by how far
its counts lie from what a text of its length and language usually has, in
standard deviations, so that topics don't turn into languages or lengths.
These differences are clustered by direction (spherical k-means): a bounded
sample gives the starting centres, and passes over all documents give the
final ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.llm.text import Texts, split_words, text_slices

TOPICS = 8
BUCKETS = 512
NO_TOPIC = "(none)"
# Documents that give the starting centres and the topics' names, and the characters taken of each.
SAMPLE, SAMPLE_CHARACTERS = 1000, 10_000
STARTS, SAMPLE_PASSES, PASSES = 4, 20, 8
# Differences count up to so many standard deviations, in hundredths.
FARTHEST = 10


def word_usage(texts: Texts) -> np.ndarray:
    """The count of words in each bucket, a row of bytes for each text, scaled down where one exceeds 255."""
    words = split_words(texts, lower=True)
    counts = np.diff(words.first)
    cells = np.repeat(np.arange(len(counts)) * BUCKETS, counts) + (words.hash % np.uint64(BUCKETS)).astype(np.int64)
    found = np.bincount(cells, minlength=len(counts) * BUCKETS).reshape(-1, BUCKETS)
    most = found.max(axis=1, initial=0)
    for long in np.flatnonzero(most > 255):
        found[long] = np.rint(found[long] * (255 / most[long]))
    return found.astype(np.uint8)


class TopicModel:
    """What each language usually has, the topics' centres, and their names."""

    def __init__(self, languages: list[str | None], totals: np.ndarray):
        self.languages = {lang: i for i, lang in enumerate(languages)}
        # The last row serves languages that weren't there to learn from.
        totals = np.vstack([totals, totals.sum(axis=0)]) + 1
        self.usual = (totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)
        self.centres = np.zeros((0, BUCKETS), np.float32)
        self.names: list[str] = []

    def differences(self, langs: list[str | None], usage: np.ndarray) -> np.ndarray:
        """How each document's word usage differs from its language's, in whole hundredths of standard deviations."""
        usual = self.usual[[self.languages.get(lang, -1) for lang in langs]]
        usual *= np.maximum(usage.sum(axis=1, keepdims=True), 1)
        apart = (usage - usual) / np.sqrt(usual)
        return np.rint(100 * apart.clip(-FARTHEST, FARTHEST)).astype(np.int16)

    def nearest(self, differences: np.ndarray) -> np.ndarray:
        """The topic of each document; ties go to the first."""
        return (differences.astype(np.float32) @ self.centres.T).argmax(axis=1)


def _directions(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros(rows.shape, np.float32), where=length > 0)


def starting_centres(differences: np.ndarray, topics: int) -> np.ndarray:
    """The best of a few clusterings of a sample, largest topic first."""
    rows = _directions(differences.astype(np.float32))
    best, highest = np.zeros((0, BUCKETS), np.float32), -1.0
    for start in range(STARTS):
        rng = np.random.default_rng(start)
        centres = rows[[rng.integers(len(rows))]]
        while len(centres) < topics:
            # Documents unlike all centres so far are likelier to be the next one.
            apart = ((1 - (rows @ centres.T).max(axis=1)).clip(0) ** 2).astype(float)
            if apart.sum() < 1e-6:
                break
            centres = np.vstack([centres, rows[rng.choice(len(rows), p=apart / apart.sum())]])
        for _ in range(SAMPLE_PASSES):
            own = (rows @ centres.T).argmax(axis=1)
            centres = _directions(np.stack([rows[own == k].sum(axis=0) for k in range(len(centres))]))
        likeness = (rows @ centres.T).max(axis=1).sum()
        if likeness > highest:
            sizes = np.bincount((rows @ centres.T).argmax(axis=1), minlength=len(centres))
            best, highest = centres[np.argsort(-sizes, kind="stable")], likeness
    return best


def _totals(usage: DataFrame, groups: int, place: Callable[[list, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sums of the rows that ``place`` puts in each group; the last column counts them.

    They are whole numbers, so the order of tasks doesn't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((groups, BUCKETS + 1), np.int64)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["usage"].to_pylist()), np.uint8).reshape(-1, BUCKETS)
            own, rows = place(batch["lang"].to_pylist(), rows)
            for group in np.unique(own):
                mine = own == group
                sums[group, :-1] += rows[mine].sum(axis=0, dtype=np.int64)
                sums[group, -1] += mine.sum()
        found = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([pa.array(found), pa.array(list(sums[found]), pa.list_(pa.int64()))], names=["group", "sums"])

    parts = usage.mapInArrow(run, "group long, sums array<long>").select("group", F.posexplode("sums"))
    out = np.zeros((groups, BUCKETS + 1), np.int64)
    for group, place_, total in parts.groupBy("group", "pos").agg(F.sum("col")).collect():
        out[group, place_] = total
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, texts in text_slices(batch["text"]):
            usage = pa.array([row.tobytes() for row in word_usage(texts)], pa.binary())
            yield pa.record_batch([batch["lang"][at:to], usage], names=["lang", "usage"])


def _name_topics(texts: list[str], own: np.ndarray, topics: int) -> list[str]:
    """A number and the three words that most set a topic's sampled documents apart from the others."""
    words = [{w for w in text.lower().split() if len(w) > 3 and w.isalpha()} for text in texts]
    overall, names = Counter(w for found in words for w in found), []
    for topic in range(topics):
        inside = [found for found, k in zip(words, own, strict=True) if k == topic]
        counts = Counter(w for found in inside for w in found)
        others = max(len(words) - len(inside), 1)
        lead = {w: n / len(inside) - (overall[w] - n) / others for w, n in counts.items()}
        names.append(" ".join([str(topic + 1), *sorted(lead, key=lambda w: (-lead[w], w))[:3]]))
    return names


def learn_topics(docs: DataFrame, topics: int = TOPICS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> TopicModel:
    """Learn up to ``topics`` topics from all documents.

    Null languages count as a language of their own.  Texts that are null or
    have no word take no part; where no other is left, or where all documents
    of each language are alike, there are fewer topics or none.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    usage = saved(rows.select("lang", "text").mapInArrow(_describe, "lang string, usage binary"), "word-usage")
    languages = [r["lang"] for r in usage.select("lang").distinct().orderBy("lang").collect()]
    known = {lang: i for i, lang in enumerate(languages)}
    sums = _totals(usage, len(languages), lambda langs, found: (np.array([known[lang] for lang in langs], np.int64), found))
    model = TopicModel(languages, sums[:, :-1])

    # Hashes below a bound that leaves half as many again as wanted keep most documents out of the sort.
    draw, few = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40)), (1 << 40) * (1.5 * SAMPLE + 50) / max(sums[:, -1].sum(), 1)
    start = 1 + F.pmod(F.col("draw"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1)))
    part = F.substring("text", start, F.lit(SAMPLE_CHARACTERS)).alias("text")
    sample = rows.withColumn("draw", draw).where(F.col("draw") <= few).select("draw", "lang", part)
    sample = sample.orderBy("draw", "lang").limit(SAMPLE).collect()
    if not sample:
        return model
    texts = [r["text"].encode() for r in sample]
    found = word_usage(Texts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])))
    differences = model.differences([r["lang"] for r in sample], found)
    model.centres, before = starting_centres(differences, topics), None

    def place(langs: list, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = model.differences(langs, found)
        return model.nearest(apart), apart

    for _ in range(PASSES):
        sums = _totals(usage, len(model.centres), place)
        if before is not None and (sums == before).all():
            break
        before, model.centres = sums, _directions(sums[:, :-1].astype(np.float32))
    model.names = _name_topics([r["text"] for r in sample], model.nearest(differences), len(model.centres))
    return model


def topic_of(text: Column, lang: Column, model: TopicModel) -> Column:
    """The name of a text's topic; ``(none)`` if it is null or has no word, or if no topic was learned."""
    names = np.array([*model.names, NO_TOPIC], object)

    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, langs in columns:
            found = []
            for at, to, texts in text_slices(column):
                own = model.nearest(model.differences(langs[at:to].to_pylist(), word_usage(texts)))
                found.extend(names[own])
            yield pa.array(found, pa.string())

    if not model.names:
        return F.lit(NO_TOPIC)
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.arrow_udf(run, "string")(text, lang)).otherwise(F.lit(NO_TOPIC))
