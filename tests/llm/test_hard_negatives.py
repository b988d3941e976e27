"""Hard negatives against a plain ranking of all rows.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, id string, block int"


@pytest.mark.parametrize("size", [1.0, 2.0**20])
def test_negatives_match_a_plain_ranking(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "ROW_BLOCK", 20)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(0.3, 0.4, size=(300, 8)) * size).round(2)
    vectors[40:90] = vectors[10]
    vectors[290:] = 0
    labels = rng.integers(0, 4, 300)
    labels[299] = 77
    rows = [(i - 50, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(1000, None, 1), (1001, [float("nan")] * 8, 1), (1002, [1.0, None] * 4, 1), (1003, [1.0] * 3, 1), (None, [1.0] * 8, 1), (1005, [1.0] * 8, None), rows[0]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()

    whole = np.floor(vectors * 256).astype(np.int64)
    want = []
    for a in range(0, 300, 10):
        scores = (whole @ whole[a]).tolist()
        order = sorted((i for i in range(300) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want += [(a - 50, p - 50, n, i - 50, scores[p], scores[i]) for n, i in enumerate(near[:3], 1)]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 100
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_keys_sort_by_anchor_falling_score_and_id():
    rows = [(-5, 9, 0, 4), (-5, 9, 1, 2), (-5, 8, 1, -3), (-5, 8, 1, 1), (-5, -7, 1, 0), (2, 100, 1, 0)]
    keys = [mining.pack_keys(np.array([a]), np.array([s]), k, np.array([i]))[0].as_py() for a, s, k, i in rows]
    assert sorted(keys) == keys and [mining.unpack_key(k) for k in keys] == rows
