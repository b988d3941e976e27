"""Language identification by a recurrent network over bytes.

A gated recurrent network reads each text's bytes in both directions, in
windows, and labels every position with a language; a document's probabilities
are the mean over all its positions.  The network is trained in numpy by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.llm.text import Texts, text_slices
from stockflow.llm.training import Adam

HIDDEN, WINDOW = 8, 96
# Batches for up to so many languages; with more there are more.
BATCHES, BATCH, FEW_LANGUAGES = 300, 96, 16
# Sampled documents of each language, and of all together (but 20 of each); characters from a random place of each.
SAMPLE, SAMPLE_IN_ALL, SAMPLE_CHARACTERS = 1_500, 150_000, 400
UNDETERMINED = "und"
WAYS = ("forward", "backward")
# Windows run side by side.
TOGETHER = 4096


def windows(texts: Texts, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: bytes by (step, window), each window's length and its text.

    Windows come longest first, so that those still running at a step stand
    together.
    """
    lengths = np.diff(texts.offsets)
    counts = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start, length = texts.offsets[text] + at * size, np.minimum(size, lengths[text] - at * size)
    order = np.argsort(-length, kind="stable")
    start, length, text = start[order], length[order], text[order]
    padded = np.concatenate([texts.data, np.zeros(size, np.uint8)])
    return padded[start + np.arange(size)[:, None]], length, text


class LanguageModel:
    """A bidirectional gated recurrent network with a softmax layer at every position.

    Gates are ``(1 + tanh) / 2``: the first two inputs and matrices of each
    direction make the update and reset gates, the third the candidate state.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.parameters = {"out_bias": np.zeros((len(languages), 1))}
        for way in WAYS:
            self.parameters[f"{way}_bytes"] = rng.normal(0, 0.4, (3, 256, HIDDEN))
            self.parameters[f"{way}_states"] = rng.normal(0, HIDDEN**-0.5, (3, HIDDEN, HIDDEN))
            self.parameters[f"{way}_out"] = rng.normal(0, 0.3, (len(languages), HIDDEN))
        self.parameters = {k: v.astype(np.float32) for k, v in self.parameters.items()}

    def _run(self, way: str, steps: np.ndarray, running: np.ndarray, kept: list | None) -> np.ndarray:
        """One direction's states by (step, window); windows that don't reach a step have zeros there."""
        given, matrices = self.parameters[f"{way}_bytes"], self.parameters[f"{way}_states"]
        out = np.zeros((*steps.shape, HIDDEN), np.float32)
        hidden = np.zeros((steps.shape[1], HIDDEN), np.float32)
        for t in range(len(steps)) if way == "forward" else range(len(steps) - 1, -1, -1):
            n = running[t]
            before, now = hidden[:n], steps[t, :n].astype(np.intp)
            update, reset, candidate = (np.take(g, now, axis=0) for g in given)
            for gate, matrix in ((update, matrices[0]), (reset, matrices[1])):
                gate += before @ matrix
                np.tanh(gate, out=gate)
                gate += 1
                gate *= 0.5
            candidate += (reset * before) @ matrices[2]
            np.tanh(candidate, out=candidate)
            if kept is not None:
                kept.append((t, n, before.copy(), update, reset, candidate))
            change = candidate - before
            change *= update
            before += change
            out[t, :n] = before
        return out

    def _label(self, steps: np.ndarray, length: np.ndarray, kept: dict[str, list] | None = None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Language probabilities by (step, language, window), and each direction's states."""
        running = np.searchsorted(-length, -np.arange(len(steps)), "left")
        states = {way: self._run(way, steps, running, None if kept is None else kept.setdefault(way, [])) for way in WAYS}
        labels = np.empty((len(steps), len(self.languages), steps.shape[1]), np.float32)
        for t, label in enumerate(labels):
            np.matmul(self.parameters["forward_out"], states["forward"][t].T, out=label)
            label += self.parameters["backward_out"] @ states["backward"][t].T
            label += self.parameters["out_bias"]
            np.exp(label, out=label)
            label /= label.sum(axis=0)
        return labels, states

    def gradients(self, steps: np.ndarray, length: np.ndarray, langs: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all positions, by backpropagation through time."""
        kept: dict[str, list] = {}
        error, states = self._label(steps, length, kept)
        error[:, langs, np.arange(len(langs))] -= 1
        error *= ((np.arange(len(steps))[:, None] < length) / length.sum())[:, None].astype(np.float32)
        out = {"out_bias": error.sum(axis=(0, 2))[:, None]}
        for way in WAYS:
            out[f"{way}_out"] = (error @ states[way]).sum(axis=0)
            flow = error.transpose(0, 2, 1) @ self.parameters[f"{way}_out"]
            matrices = self.parameters[f"{way}_states"]
            of_bytes, of_states = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(matrices)
            back = np.zeros((steps.shape[1], HIDDEN), np.float32)
            for t, n, before, update, reset, candidate in reversed(kept[way]):
                grad = back[:n] + flow[t, :n]
                to_candidate = grad * update * (1 - candidate**2)
                through = to_candidate @ matrices[2].T
                # The slope of (1 + tanh) / 2 is twice gate times one less gate.
                to_update = 2 * grad * (candidate - before) * update * (1 - update)
                to_reset = 2 * through * before * reset * (1 - reset)
                seen = (steps[t, :n] == np.arange(256)[:, None]).astype(np.float32)
                of_bytes += seen @ np.hstack([to_update, to_reset, to_candidate])
                of_states[0] += before.T @ to_update
                of_states[1] += before.T @ to_reset
                of_states[2] += (reset * before).T @ to_candidate
                back[:n] = grad * (1 - update) + through * reset + to_update @ matrices[0].T + to_reset @ matrices[1].T
            out[f"{way}_bytes"] = of_bytes.reshape(256, 3, HIDDEN).transpose(1, 0, 2)
            out[f"{way}_states"] = of_states
        return out

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Mean language probabilities over all positions of each text; zeros for empty ones."""
        steps, length, text = windows(texts)
        total = np.zeros((len(texts.offsets) - 1, len(self.languages)))
        for at in range(0, len(length), TOGETHER):
            some = slice(at, at + TOGETHER)
            longest = length[some][0]
            labels, _ = self._label(np.ascontiguousarray(steps[:longest, some]), length[some])
            if length[some][-1] < longest:
                labels *= (np.arange(longest)[:, None] < length[some])[:, None]
            np.add.at(total, text[some], labels.sum(axis=0).T)
        return total / np.maximum(np.diff(texts.offsets), 1)[:, None]


def train(texts: list[str], langs: list[str], seed: int = 0) -> LanguageModel:
    """Fit a model to labelled texts."""
    languages = sorted(set(langs))
    model, rng = LanguageModel(languages, seed), np.random.default_rng(seed)
    if len(languages) < 2:
        return model
    encoded = [t.encode() for t in texts]
    steps, length, text = windows(Texts(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])))
    labels = np.array([languages.index(lang) for lang in langs])[text]
    # Every language is seen equally often.
    chance = (1 / np.bincount(labels, minlength=len(languages)))[labels]
    adam, batches = Adam(model.parameters, 0.02), BATCHES * -(-len(languages) // FEW_LANGUAGES)
    for batch in range(batches):
        rows = np.sort(rng.choice(len(labels), BATCH, p=chance / chance.sum()))
        adam.step(model.gradients(steps[:, rows], length[rows], labels[rows]), max(0.02, 1 - batch / batches))
    return model


def train_on_documents(docs: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on a bounded sample of the labelled documents that ``may_learn`` selects.

    Learns every label from up to ``SAMPLE`` documents, chosen by a hash of the
    id, and from ``SAMPLE_CHARACTERS`` of each at a place that hash decides too.
    With more than a hundred labels each has fewer documents, so that there
    are ``SAMPLE_IN_ALL`` in all; 20 of each at least.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"), may_learn.alias("may_learn"))
    rows = rows.where("may_learn and id is not null and lang is not null").select("id", "lang", F.xxhash64("id").alias("draw"))
    languages = saved(rows.groupBy("lang").count(), "languages")
    wanted = min(SAMPLE, max(20, SAMPLE_IN_ALL // max(1, languages.count())))
    # The network has a row for each label, so their counts fit a broadcast.  Hashes below a bound that leaves
    # half as many again as wanted keep a frequent language out of the shuffle.
    few = F.pmod("draw", F.lit(1 << 40)) <= (1 << 40) * (1.5 * wanted + 50) / F.col("count")
    rows = rows.join(F.broadcast(languages), "lang").where(few)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    chosen = rows.withColumn("place", place).where(F.col("place") <= wanted).select("id", "lang", "draw")

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text is not null")
    start = 1 + F.pmod(F.col("draw"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1)))
    parts = texts.join(F.broadcast(chosen), "id").select("id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARACTERS)).alias("text"))
    sample = parts.orderBy("id", "lang", "text").toPandas()
    return train(list(sample["text"]), list(sample["lang"]))


def _identify(model: LanguageModel):
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            best, scores = [], []
            for _, _, texts in text_slices(column):
                shares = model.probabilities(texts) if model.languages else np.zeros((len(texts.offsets) - 1, 1))
                best.extend(names[shares.argmax(axis=1)])
                scores.extend(shares.max(axis=1).clip(0, 1))
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return run


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` of a text: its likeliest learned language, and the mean probability of that.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned.
    """
    # Called nondeterministic so that a query which uses the result twice runs the network once.
    found = F.arrow_udf(_identify(model), "lang string, score double").asNondeterministic()(text)
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), found).otherwise(undetermined)
