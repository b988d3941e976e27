"""The corpus jobs over the tables of a folder."""

from __future__ import annotations

import re
from hashlib import sha256
from zlib import crc32

import pytest

from conftest import data_root
from stockflow.llm import queries


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{data_root('sf0.001')}/documents.parquet").collect()
    return {r["doc_id"]: r for r in rows}


def test_languages_are_learned_from_four_folds(spark, texts):
    rows = queries.document_languages(spark, data_root("sf0.001")).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: crc32(str(i).encode()) % 5 == 0 for i in texts}
    held = [r for r in rows if r["held_out"] and texts[r["doc_id"]]["lang"]]
    assert sum(r["lang_pred"] == texts[r["doc_id"]]["lang"] for r in held) > 0.8 * len(held)


def test_near_duplicates_by_four_words(spark, texts):
    rows = {r["doc_id"]: r for r in queries.near_duplicate_documents(spark, data_root("sf0.001")).collect()}
    sets = {}
    for doc, row in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = sorted((group[a], group[b]))[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in rows.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_contaminated_documents(spark, texts):
    rows = queries.contaminated_documents(spark, data_root("sf0.001")).collect()
    assert {r["doc_id"] for r in rows} == set(texts) and any(r["contaminated"] for r in rows)
    for r in rows:
        assert r["contaminated"] == (r["n_hit"] > 0) == (r["n_items"] > 0)
        assert r["n_items"] or r["items_sha256"] == sha256(b"").hexdigest()


def test_tokens_align_in_every_document(spark, texts):
    rows = {r["doc_id"]: r for r in queries.aligned_tokens(spark, data_root("sf0.001")).collect()}
    assert set(rows) == set(texts)
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] and r["n_best"] <= r["n_links"] <= max(r["count_sum"], 0) for r in rows.values())


def test_shards_hold_even_bytes(spark, texts):
    rows = queries.document_shards(spark, data_root("sf0.001")).toPandas()
    assert (rows["size"] == [len((texts[i]["text"] or "").encode()) + 16 for i in rows["doc_id"]]).all()
    assert set(rows["shard"]) <= set(range(40)) and all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
