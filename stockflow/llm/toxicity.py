"""Toxicity scores from a convolutional network over hashed words.

A word's embedding is the sum of two hashed ones, for the whole word and for
its beginning, so unseen inflections of a known word count too.  Filters of
several widths slide over the whole text, each keeps its highest response, and
a logistic layer makes the score.  The network learns from all labelled
documents, in shards side by side, and is applied to all texts in parallel.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.llm.text import Texts, byte_hashes, lower_latin, split_words, text_slices
from stockflow.llm.training import Adam

BUCKETS, SIZE = 1 << 15, 12
WIDTHS, FILTERS = (1, 2, 3), 12
BEGINNING = 6
# Rounds of training, and the most passes over a shard in each.  Few documents are read
# several times in a round, until that makes LEAST_READ in all rounds.
ROUNDS, PASSES, LEAST_READ = 4, 5, 20_000
BATCH, BATCH_WORDS = 32, 100_000
# Documents of a shard, and bytes of their encoded words.
SHARD, SHARD_BYTES = 8_000, 1 << 24
THRESHOLD = 0.3
# Toxic documents that a language needs among those held back for a threshold of its own.
LEAST_TOXIC = 10
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
GAP = max(WIDTHS)


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket pairs of all words, and where each text's rows begin.

    Bucket 0 is no word: ``GAP`` such rows follow each text, so that no filter
    reaches into the next.
    """
    data = lower_latin(texts.data)
    words = split_words(Texts(data, texts.offsets), between=~LETTERS)
    begin = byte_hashes(data, words.start, np.minimum(words.start + BEGINNING, words.end))
    counts = np.diff(words.first)
    first = words.first + GAP * np.arange(len(words.first))
    rows = np.arange(len(words.hash)) + np.repeat(GAP * np.arange(len(counts)), counts)
    buckets = np.zeros((first[-1], 2), np.int64)
    buckets[rows, 0] = 1 + words.hash % np.uint64(BUCKETS - 1)
    buckets[rows, 1] = 1 + (begin ^ np.uint64(0x5BD1E995)) % np.uint64(BUCKETS - 1)
    return buckets, first


class ToxicityModel:
    """The network's parameters: embeddings, filters by width, and the logistic layer."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.parameters = {
            "embedding": rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
            "weight": rng.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32),
            "bias": np.array([-2.0], np.float32),
        }
        for w in WIDTHS:
            self.parameters[f"filter{w}"] = rng.normal(0, (w * SIZE) ** -0.5, (w, SIZE, FILTERS)).astype(np.float32)
        self.parameters["embedding"][0] = 0
        self.thresholds: dict[str, float] = {}
        self.shared_threshold: float | None = None

    def start_from(self, evidence: np.ndarray) -> None:
        """Begin with one feature given per bucket; buckets without evidence stay at zero."""
        embedding = self.parameters["embedding"]
        embedding[:, 0] = evidence / 4
        embedding[evidence == 0] = 0
        for w in WIDTHS:
            self.parameters[f"filter{w}"][:, 0] = 1 / w
        self.parameters["weight"][:] = 1 / len(self.parameters["weight"])

    def to_rows(self) -> np.ndarray:
        """All parameters as one table with ``SIZE`` columns, the embeddings first."""
        parts = [p.ravel() for p in self.parameters.values()]
        return np.concatenate([*parts, np.zeros(-sum(map(len, parts)) % SIZE, np.float32)]).reshape(-1, SIZE)

    def set_rows(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Replace some rows of the table that :meth:`to_rows` makes."""
        table = self.to_rows()
        table[rows] = values
        flat, at = table.ravel(), 0
        for name, old in self.parameters.items():
            self.parameters[name] = flat[at : at + old.size].reshape(old.shape).copy()
            at += old.size

    def _respond(self, words: np.ndarray, width: int) -> np.ndarray:
        """Responses of one width's filters at every row."""
        kernel = self.parameters[f"filter{width}"]
        out = words @ kernel[0]
        for i in range(1, width):
            out[:-i] += words[i:] @ kernel[i]
        return out

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        embedding = self.parameters["embedding"]
        return embedding[buckets[:, 0]] + embedding[buckets[:, 1]]

    def _highest(self, buckets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        words = self._embed(buckets)
        responses = [self._respond(words, w) for w in WIDTHS]
        # A text's last rows, from which a filter would see the next text, never count.
        edge = (first[1:, None] - np.arange(1, GAP)).ravel()
        for r in responses:
            r[edge] = -np.inf
        pooled = np.hstack([np.maximum.reduceat(r, first[:-1]) for r in responses])
        return words, pooled, responses

    def logits(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One number per text, higher for more toxic ones."""
        pooled = np.maximum(self._highest(buckets, first)[1], 0)
        return pooled @ self.parameters["weight"] + self.parameters["bias"]

    def gradients(self, buckets: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss; only the winning positions take part."""
        words, pooled, responses = self._highest(buckets, first)
        active = np.maximum(pooled, 0)
        error = 1 / (1 + np.exp(-(active @ self.parameters["weight"] + self.parameters["bias"]))) - labels
        error = (error / len(labels)).astype(np.float32)
        out = {"weight": error @ active, "bias": np.array([error.sum()], np.float32)}
        flow = error[:, None] * self.parameters["weight"] * (pooled > 0)
        changed, changes = [], []
        counts = np.diff(first)
        for k, (w, response) in enumerate(zip(WIDTHS, responses, strict=True)):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            rows, filters = np.nonzero(response == np.repeat(pooled[:, part], counts, axis=0))
            texts = np.searchsorted(first, rows, "right") - 1
            _, one = np.unique(texts * FILTERS + filters, return_index=True)
            rows, filters, texts = rows[one], filters[one], texts[one]
            g = flow[:, part][texts, filters][:, None]
            kernel = self.parameters[f"filter{w}"]
            change = np.zeros_like(kernel)
            for i in range(w):
                np.add.at(change[i].T, filters, g * words[rows + i])
                changed.append(buckets[rows + i])
                changes.append(g * kernel[i].T[filters])
            out[f"filter{w}"] = change
        # Both buckets of a word get its whole change.
        cells = np.concatenate(changed).T[:, :, None] * SIZE + np.arange(SIZE)
        embedding = np.bincount(cells.ravel(), np.tile(np.concatenate(changes).ravel(), 2), BUCKETS * SIZE)
        out["embedding"] = embedding.reshape(BUCKETS, SIZE).astype(np.float32)
        out["embedding"][0] = 0
        return out

    def scores(self, texts: Texts) -> np.ndarray:
        """A probability of toxicity per text."""
        return 1 / (1 + np.exp(-self.logits(*word_buckets(texts)).astype(np.float64)))


def _encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its words' bucket pairs, two bytes a bucket."""
    for batch in batches:
        for at, to, texts in text_slices(batch["text"]):
            buckets, first = word_buckets(texts)
            words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(4 * first), pa.py_buffer(buckets.astype(np.uint16))])
            part = batch.slice(at, to - at).drop_columns("text")
            yield pa.RecordBatch.from_arrays([*part.columns, words.cast(pa.binary())], [*part.schema.names, "words"])


def _decode(words: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(w.as_buffer(), np.uint16).reshape(-1, 2) for w in words]


def _together(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of several documents in a row, and where each one's begin."""
    return np.concatenate(documents).astype(np.int64), np.cumsum([0, *map(len, documents)])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and how many toxic ones, each bucket occurs."""
    seen, toxic = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for document, label in zip(_decode(batch["words"]), batch["toxic"].to_pylist(), strict=True):
            found = np.unique(document)
            seen[found] += 1
            toxic[found] += label > 0
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({"bucket": at, "seen": seen[at], "toxic": toxic[at]})


def _evidence(seen: np.ndarray, toxic: np.ndarray, n_toxic: int, n_fine: int) -> np.ndarray:
    """Each bucket's evidence for toxicity in the counts of documents: log odds over their deviation."""
    fine = seen - toxic
    odds = np.log((toxic + 0.5) / (n_toxic - toxic + 0.5)) - np.log((fine + 0.5) / (n_fine - fine + 0.5))
    return np.where(seen < 3, 0, odds / np.sqrt(1 / (toxic + 0.5) + 1 / (fine + 0.5)))


def _batches(order: np.ndarray, documents: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Cut documents into batches by number and by words; a longer document is one of its own."""
    begin = words = 0
    for at, i in enumerate(order):
        if at > begin and (at - begin == BATCH or words + len(documents[i]) > BATCH_WORDS):
            yield order[begin:at]
            begin, words = at, 0
        words += len(documents[i])
    if len(order):
        yield order[begin:]


def _train_shard(model: ToxicityModel, turn: int, passes: int):
    """Train a copy of the model on one shard; returns its changed parameters, ``SIZE`` to a row."""

    def run(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        documents, labels = _decode(shard["words"]), (shard["toxic"].to_numpy() > 0).astype(np.float32)
        trained, rng = copy.deepcopy(model), np.random.default_rng([turn, key[0].as_py()])
        adam, order, touched = Adam(trained.parameters, 0.01), np.arange(len(documents)), np.zeros(BUCKETS, bool)
        for k in range(passes):
            rng.shuffle(order)
            done = 0
            for rows in _batches(order, documents):
                buckets, first = _together([documents[i] for i in rows])
                touched[buckets] = True
                buckets = np.where(rng.random(len(buckets))[:, None] < 0.1, 0, buckets)
                progress = (turn + (k + done / len(order)) / passes) / ROUNDS
                adam.step(trained.gradients(buckets, first, labels[rows]), max(0.02, 1 - progress))
                done += len(rows)
        table = trained.to_rows()
        rows = np.concatenate([np.flatnonzero(touched), np.arange(BUCKETS, len(table))])
        return pa.table({"row": rows, "weight": np.full(len(rows), float(len(documents))), **{f"v{i}": table[rows, i].astype(np.float64) for i in range(SIZE)}})

    return run


def _score_held_back(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = _decode(batch["words"])
            parts = [model.logits(*_together([documents[i] for i in rows])) for rows in _batches(np.arange(len(documents)), documents)]
            logits = np.concatenate([np.empty(0), *parts]).astype(np.float64)
            columns = [batch["lang"], batch["toxic"], pa.array(1 / (1 + np.exp(-logits))), pa.array(np.round(100 * logits).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "toxic", "score", "step"])

    return run


def best_thresholds(scored: DataFrame) -> DataFrame:
    """Per ``lang``, the score from which on to flag texts for the best F1 measure.

    ``scored`` has ``lang``, ``toxic``, ``score`` and ``step``, which rises with
    the score; scores of one step are flagged together.  Languages with fewer
    than ``LEAST_TOXIC`` toxic texts are left out.
    """
    steps = scored.groupBy("lang", "step").agg(
        F.count("*").alias("n"), F.count_if(F.col("toxic") > 0).alias("right"), F.min("score").alias("low"), F.max("score").alias("high")
    )
    whole = Window.partitionBy("lang")
    down = whole.orderBy(F.desc("step"))
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("right").over(whole)
    f1 = 2 * F.sum("right").over(so_far) / (F.sum("n").over(so_far) + total)
    between = (F.col("low") + F.lead("high", 1, 0.0).over(down)) / 2
    return (
        steps.select("lang", "step", total.alias("total"), f1.alias("f1"), between.alias("threshold"))
        .where(F.col("total") >= LEAST_TOXIC)
        .groupBy("lang")
        .agg(F.max_by("threshold", F.struct("f1", "step")).alias("threshold"))
    )


def _score_texts(model: ToxicityModel):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.concatenate([np.empty(0), *(model.scores(texts) for _, _, texts in text_slices(column))]))

    return run


def train_on_labels(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on every labelled document whose id satisfies ``may_learn``.

    ``labels`` has ``id_col`` and ``toxic``.  An id labelled twice counts as
    toxic if any label says so.  Rows without an id, a label or a text teach
    nothing.

    The documents are dealt into shards of bounded size.  In each round every
    shard trains a copy of the network, and the copies' parameters are
    averaged; a word's embedding is averaged over the shards that have the
    word.  A fifth of the documents is held back from that to set each
    language's threshold.  Languages with fewer than ``LEAST_TOXIC`` toxic ones
    among them share a threshold, set by those of all languages.
    """
    known = labels.where(may_learn & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("text"), lang.alias("lang"))
    rows = rows.where(may_learn & F.col("text").isNotNull()).join(known.hint("shuffle_hash"), id_col)
    place = F.xxhash64(id_col, "text").alias("place")
    held_back = (F.pmod(F.xxhash64(id_col, F.lit("held back")), F.lit(5)) == 0).alias("held_back")
    rows = rows.select(place, F.col("toxic").cast("int").alias("toxic"), "lang", held_back, "text")
    encoded = saved(rows.mapInArrow(_encode_texts, "place long, toxic int, lang string, held_back boolean, words binary"), "toxicity-words")

    model = ToxicityModel()
    n_toxic, n_fine, n, size = encoded.agg(
        F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0), F.count_if(~F.col("held_back")), F.sum(F.octet_length("words"))
    ).first()
    if not n:
        return model
    counts = encoded.select("toxic", "words").mapInArrow(_count_buckets, "bucket long, seen long, toxic long").groupBy("bucket")
    seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, in_all, in_toxic in counts.agg(F.sum("seen"), F.sum("toxic")).collect():
        seen[bucket], toxic[bucket] = in_all, in_toxic
    model.start_from(_evidence(seen, toxic, n_toxic, n_fine))

    shards = max(-(-n // SHARD), -(-size // SHARD_BYTES))
    passes = min(PASSES, max(1, round(LEAST_READ / ROUNDS / n)))
    dealt = encoded.where("NOT held_back").select(F.pmod("place", F.lit(shards)).alias("shard"), "place", "toxic", "words")
    dealt = dealt.repartition(shards, "shard").persist()
    values = [f"v{i}" for i in range(SIZE)]
    for turn in range(ROUNDS):
        trained = dealt.groupBy("shard").applyInArrow(_train_shard(model, turn, passes), f"row long, weight double, {', '.join(f'{v} double' for v in values)}")
        means = trained.groupBy("row").agg(*((F.sum(F.col(v) * F.col("weight")) / F.sum("weight")).alias(v) for v in values)).toArrow()
        model.set_rows(means["row"].to_numpy(), np.column_stack([means[v].to_numpy() for v in values]))
    dealt.unpersist()

    held = encoded.where("held_back").select("lang", "toxic", "words").mapInArrow(_score_held_back(model), "lang string, toxic int, score double, step long")
    held = saved(held, "toxicity-scores")
    model.thresholds = {r["lang"]: r["threshold"] for r in best_thresholds(held.where("lang is not null")).collect()}
    shared = best_thresholds(held.withColumn("lang", F.lit("every"))).first()
    model.shared_threshold = shared and shared["threshold"]
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Score every text: ``id_col, score, predicted, lang_threshold, flagged``.

    ``predicted`` is 1 from ``threshold`` on.  ``flagged`` applies the
    threshold calibrated for the document's language, or else for all languages
    together; ``threshold`` if too few toxic documents were known for either.  Null and empty texts get the score of a text without words.
    """
    # Called nondeterministic so that a query which uses the score twice runs the network once.
    score = F.arrow_udf(_score_texts(model), "double").asNondeterministic()
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), lang.alias("lang"), score(F.col(f"`{text_col}`")).alias("score"))
    by_lang = F.lit(threshold if model.shared_threshold is None else model.shared_threshold)
    for known, value in sorted(model.thresholds.items()):
        by_lang = F.when(F.col("lang") == known, value).otherwise(by_lang)
    return rows.select(
        id_col,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        by_lang.alias("lang_threshold"),
        (F.col("score") >= by_lang).alias("flagged"),
    )
