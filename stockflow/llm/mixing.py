"""Mix sources, languages and topics to target shares of tokens.

Iterative proportional fitting rakes the token counts of all (source,
language, topic) cells until every margin has its target.  A cell's documents are sampled
with the product of three factors, one from each margin, or 1 if that is less.
Sources may be any number: their factors are found where their cells are, and
only the totals by language and topic pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.llm.topics import TopicModel, learn_topics, topic_of

MARGINS = ("source", "lang", "topic")
UNKNOWN = "(unknown)"
# Target shares follow actual shares to this power: below 1, small categories gain.
TEMPER = 0.7
KEEP = 0.6


def _fill(tokens: np.ndarray, weights: np.ndarray, group: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Shares of ``tokens``, in proportion to ``weights`` but at most 1, that give each group what it wants."""
    full = np.zeros(len(tokens), bool)
    while True:
        left = wanted - np.bincount(group, tokens * full, len(wanted))
        open_ = np.bincount(group, tokens * weights * ~full, len(wanted))
        factor = np.divide(left.clip(0), open_, out=np.zeros(len(wanted)), where=open_ > 0)
        share = factor[group] * weights
        over = ~full & (share >= 1)
        if not over.any():
            return np.where(full, 1.0, share)
        full |= over


def _fit_sources(names: list[list[str]], factors: list[np.ndarray], unit: float | None = None):
    """Fit each source's cells to what it wants, given the factors of languages and topics.

    Returns the cells' probabilities or, with ``unit``, the fitted tokens by
    language and topic, and those of them in cells not kept whole.  They are whole numbers of units, so that their sums
    don't depend on the order of tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = np.zeros([2, *(len(n) for n in names)], np.int64)
        for batch in batches:
            group = batch["cells"].value_parent_indices()
            *columns, tokens = batch["cells"].flatten().flatten()
            lang, topic = (pc.index_in(c, value_set=pa.array(n, pa.string())).to_numpy() for c, n in zip(columns, names, strict=True))
            tokens = tokens.to_numpy()
            share = _fill(tokens, factors[0][lang] * factors[1][topic], group.to_numpy(), batch["wanted"].to_numpy())
            if unit:
                units = np.rint(share * tokens / unit).astype(np.int64)
                np.add.at(fitted[0], (lang, topic), units)
                np.add.at(fitted[1], (lang, topic), units * (share < 1))
            else:
                yield pa.record_batch([batch["source"].take(group), *columns, pa.array(share)], names=[*MARGINS, "probability"])
        if unit:
            at = np.nonzero(fitted[0])
            columns = [*at, fitted[0][at], fitted[1][at]]
            yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["lang", "topic", "fitted", "partial"])

    return run


def _wanted_by_source(sources: DataFrame, targets: Mapping[str, float] | None, total: float) -> DataFrame:
    """Add the tokens ``wanted`` of each source: ``total`` by targets, but no more than it has."""
    if targets:
        given = sources.sparkSession.createDataFrame([(k, float(v)) for k, v in targets.items()], "source string, target double")
        sources = sources.join(given, "source", "left")
    else:
        sources = sources.withColumn("target", F.pow("has", F.lit(TEMPER)))
    # Decimals have the same sum in any order.
    target, rate = F.coalesce(F.col("target"), F.lit(0)).cast("decimal(28,12)"), 0.0
    while True:
        open_ = F.col("has") > target.cast("double") * rate
        whole, shared = sources.agg(F.sum(F.when(~open_, F.col("has"))), F.sum(F.when(open_, target))).first()
        higher = (total - (whole or 0)) / float(shared) if shared else 0.0
        if higher <= rate * (1 + 1e-12):
            return sources.withColumn("wanted", F.least(F.col("has").cast("double"), target.cast("double") * rate)).drop("target")
        rate = higher


def fit_margins(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], keep: float, rounds: int = 500) -> DataFrame:
    """Sampling probabilities of cells (source, lang, topic, tokens) that give every margin its target.

    A category whose target exceeds what it has is kept whole, and the others
    share its shortfall in proportion.
    """
    cell = F.struct("lang", "topic", "tokens")
    sources = cells.groupBy("source").agg(F.sum("tokens").alias("has"), F.sort_array(F.collect_list(cell)).alias("cells"))
    sources = saved(sources, "sources")
    table = sources.select(F.inline("cells")).groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).collect()
    total = keep * sum(r["tokens"] for r in table)
    names, wanted = [], []
    for margin in MARGINS[1:]:
        names.append(sorted({r[margin] for r in table}))
        has = np.array([sum(r["tokens"] for r in table if r[margin] == name) for name in names[-1]], float)
        given = targets.get(margin)
        target = np.array([given.get(name, 0.0) for name in names[-1]], float) if given else has**TEMPER
        weights = np.divide(target, has, out=np.zeros(len(has)), where=has > 0)
        wanted.append(has * _fill(has, weights, np.zeros(len(has), int), np.array([total])))
    sources = saved(_wanted_by_source(sources, targets.get("source"), total), "wanted")

    factors, before, unit = [np.ones(len(n)) for n in names], 0.0, max(total, 1) * 2**-60
    for _ in range(rounds):
        sums = sources.mapInArrow(_fit_sources(names, factors, unit), "lang long, topic long, fitted long, partial long")
        fitted, partial = np.zeros([2, *(len(n) for n in names)])
        for lang, topic, *units in sums.groupBy("lang", "topic").agg(F.sum("fitted"), F.sum("partial")).collect():
            fitted[lang, topic], partial[lang, topic] = (u * unit for u in units)
        if np.abs(fitted - before).sum() <= 1e-6 * total:
            break
        before, whole, old = fitted, fitted - partial, [f.copy() for f in factors]
        # Languages and topics are raked together before the sources are fitted again; only cells not kept whole can gain.
        for _ in range(100):
            for axis, want in enumerate(wanted):
                kept, rest = whole.sum(axis=1 - axis), partial.sum(axis=1 - axis)
                gain = np.divide(want - kept, rest, out=np.ones(len(want)), where=rest > 0)
                loss = np.divide(want, kept + rest, out=np.ones(len(want)), where=kept + rest > 0)
                ratio = np.where(want > kept + rest, gain, loss)
                factors[axis] = np.clip(factors[axis] * ratio, old[axis] / 10, old[axis] * 10).clip(0, 1e50)
                partial = partial * np.expand_dims(ratio, 1 - axis)
    schema = ", ".join(f"{m} string" for m in MARGINS) + ", probability double"
    return saved(sources.mapInArrow(_fit_sources(names, factors), schema), "chances")


def mixture(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    keep: float = KEEP,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    topics: TopicModel | None = None,
) -> DataFrame:
    """Add the sampling decision to every document.

    ``docs`` needs the columns ``source`` and ``lang``; topics are learned from
    the texts unless ``topics`` has them, whose names can then be given
    targets.  ``targets`` may give shares of tokens by margin and
    category; categories it leaves out get none, and a margin it leaves out
    follows its actual shares, tempered.  ``keep`` is the share of all tokens
    to sample.

    Returns ``document`` (the row as given), ``source, lang, topic`` as
    counted, ``tokens`` (UTF-8 bytes over four), ``probability`` and
    ``sampled``.  Null sources and languages are a category of their own; a
    null or empty text has no tokens and is never sampled.  Equal rows share
    one decision, which depends on id, text and ``seed`` alone.
    """
    topics = topics or learn_topics(docs, id_col=id_col, text_col=text_col)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
        F.coalesce(F.col("source").cast("string"), F.lit(UNKNOWN)).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
        topic_of(text, F.col("lang").cast("string"), topics).alias("topic"),
        F.ceil(F.octet_length(text) / 4).alias("tokens"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text), F.lit(1 << 40)) / float(1 << 40)).alias("draw"),
    )
    cells = rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    matched = rows.join(fit_margins(cells, targets or {}, keep), list(MARGINS), "left")
    sampled = (F.col("draw") < F.col("probability")) & (F.col("tokens") > 0)
    return matched.select("document", *MARGINS, "tokens", "probability", sampled.alias("sampled"))
