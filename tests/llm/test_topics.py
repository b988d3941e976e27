"""Topics learned from made-up texts whose subjects are known."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stockflow.llm import mixing, topics


def _docs(spark, n: int = 400):
    """Two languages with two subjects each, which share no word; texts have from 20 to 400 words."""
    rng = random.Random(3)
    words = {key: ["".join(rng.choices("abcdefghijklm", k=7)) for _ in range(40)] for key in ("x", "y", "x0", "x1", "y0", "y1")}
    rows = []
    for i in range(n):
        lang, subject = "xy"[i % 2], str(i // 2 % 2)
        length = rng.choice([20, 60, 400])
        text = " ".join(rng.choice(words[lang + subject if rng.random() < 0.4 else lang]) for _ in range(length))
        rows.append((i, text, lang, subject, "s"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, subject string, source string"), words


def test_subjects_are_found_in_each_language(spark):
    docs, words = _docs(spark)
    model = topics.learn_topics(docs, 4)
    found = docs.select("lang", "subject", topics.topic_of(F.col("text"), F.col("lang"), model).alias("topic")).collect()
    pairs = Counter((r["topic"], r["lang"], r["subject"]) for r in found)
    most = {}
    for (topic, *_), n in pairs.items():
        most[topic] = max(most.get(topic, 0), n)
    assert len(most) == 4 and sum(most.values()) > 0.97 * len(found)
    for name in model.names:
        _, lang, subject = max((n, *key[1:]) for key, n in pairs.items() if key[0] == name)
        assert set(name.split()[1:]) <= set(words[lang + subject])


def test_all_partitionings_give_the_same_topics(spark):
    docs, _ = _docs(spark, 200)
    one, other = (topics.learn_topics(docs.repartition(n), 3) for n in (1, 7))
    assert one.names == other.names and np.array_equal(one.centres, other.centres)


def test_learned_topics_can_be_given_targets(spark):
    """Two topics for four subjects: each has one of either language."""
    docs, _ = _docs(spark)
    model = topics.learn_topics(docs, 2)
    targets = {"topic": dict(zip(model.names, (0.7, 0.3), strict=True)), "lang": {"x": 0.5, "y": 0.5}}
    wanted = F.sum(F.col("tokens") * F.col("probability"))
    rows = dict(mixing.mixture(docs, targets, keep=0.2, topics=model).groupBy("topic").agg(wanted).collect())
    assert abs(rows[model.names[0]] / sum(rows.values()) - 0.7) < 0.01


def test_odd_texts(spark):
    schema = "doc_id long, text string, lang string, usage string"
    rows = [(1, None, "x", ""), (2, " \n", "x", ""), (None, "a few words", None, ""), (4, "word " * 300_000, "x", ""), (4, "word " * 300_000, "x", "")]
    docs = spark.createDataFrame(rows, schema)
    model = topics.learn_topics(docs)
    found = [r[0] for r in docs.select(topics.topic_of(F.col("text"), F.lit("unseen"), model)).collect()]
    assert found[:2] == [topics.NO_TOPIC] * 2 and found[3] == found[4]
    none = spark.createDataFrame([], schema)
    assert topics.learn_topics(none).names == [] and none.select(topics.topic_of(F.col("text"), F.col("lang"), topics.learn_topics(none))).count() == 0
