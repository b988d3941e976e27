"""Benchmark passages found through full-text indexes, against a plain search.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from stockflow.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _tables() -> tuple[list, list]:
    rng = random.Random(8)
    known = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(known, k=rng.randint(8, 40)))) for i in range(25)]
    items += [(3, "a second text of item three with more than ten words in it"), (90, "Éclair"), (91, " .. "), (92, None), (None, items[0][1])]
    docs = [(i, " ".join(rng.choices(known, k=rng.randint(0, 60)))) for i in range(60)]
    for i, (_, text) in enumerate(items[:20]):
        words = text.split()
        cut = rng.randint(0, max(0, len(words) - 12))
        docs.append((100 + i, f"{' '.join(rng.choices(known, k=9))}, {'; '.join(words[cut : cut + 12]).upper()}! w1"))
    docs += [(200, items[2][1]), (200, items[2][1]), (201, None), (202, ""), (203, "éclair Éclair éCLAIR"), (None, items[4][1]), (204, "w1 " * 3000)]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_passages_match_a_plain_search(spark, monkeypatch, small):
    if small:
        for name, size in (("SHARD_BYTES", 700), ("BLOCK_PHRASES", 90), ("LOCATED_AT_ONCE", 5)):
            monkeypatch.setattr(decontamination, name, size)
    docs, items = _tables()
    phrases: dict[tuple, set] = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i : i + 10]), set()).add(item)
    want = []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if owners := phrases.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners - {None}
        want.append((doc or 0, len(words), sorted(hit), sorted(found)))
    # The last columns have names that the search uses itself.
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, shard long, spans string")
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, phrase long")
    got = decontamination.benchmark_passages(table, benchmark).collect()
    rows = [(r["doc_id"] or 0, r["n_words"], [i for s in r["spans"] for i in range(s["start"], s["end"])], sorted(r["items"])) for r in got]
    assert sorted(rows) == sorted(want)
    assert sum(bool(r[2]) for r in rows) > 20


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some")], "item_id string, text string")
    assert decontamination.benchmark_passages(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.benchmark_passages(docs, items.limit(0)).collect()] == [(1, 2, [], [])]
    assert decontamination.benchmark_passages(docs, items).first()["items"] == ["a"]


def test_suffixes_are_in_order():
    symbols = np.random.default_rng(2).integers(0, 4, 500)
    symbols[-1] = 0
    order = decontamination.suffix_order(symbols).tolist()
    ends = iter(range(-500, 0))
    plain = [next(ends) if s == 0 else int(s) for s in symbols]
    assert order == sorted(range(500), key=lambda i: plain[i:])
