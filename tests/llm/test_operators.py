"""Corpus operators on small rows, odd ones included, against brute force.

All texts, and the personal data in them, are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.llm import (
    fingerprint,
    language_id,
    mixing,
    near_dedup,
    packing,
    pseudonyms,
    quantized_search,
    sharding,
    substring_dedup,
    toxicity,
)
from stockflow.llm.vocabulary import ByteLevelTokens

# The last three columns have names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, score string, block string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)]


def _odd_texts() -> list[tuple[int | None, str | None]]:
    base, other = _words(1, 120), _words(2, 90)
    near = [*base[:60], "changed", *base[61:]]
    return [
        (1, " ".join(base)),
        (2, " ".join(near)),
        (3, "  ".join(base)),
        (4, " ".join([*other[:30], *base[20:85], *other[30:]])),
        (5, None),
        (6, ""),
        (7, " \n\t "),
        (8, "Two words"),
        (9, "two WORDS"),
        (10, " ".join(_words(3, 20_000))),
        (11, "ünï cödé 🙂 ###"),
        (12, " ".join(other)),
        (12, " ".join(other)),
        (None, " ".join(base)),
        (None, None),
    ]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i == 8 else "en", None if i == 9 else "web", 0, 7, "x", "y") for i, t in _odd_texts()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(odd, none):
    texts, sets = _odd_texts(), []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = {i: i for i, _ in texts if i is not None}
    for a, x in zip(texts, sets, strict=True):
        for b, y in zip(texts, sets, strict=True):
            if None not in (a[0], b[0]) and x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = sorted((group[a[0]], group[b[0]]))[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    got = near_dedup.near_duplicates(odd).collect()
    assert sorted((r[0] or 0, r[1]) for r in got) == sorted((i or 0, len(s)) for (i, _), s in zip(texts, sets, strict=True))
    assert all(r["component_id"] == group.get(r["doc_id"]) for r in got)
    assert near_dedup.near_duplicates(none).count() == 0


@pytest.mark.parametrize(("limit", "most"), [("BLOCK_SHINGLES", 300), ("BLOCK_DOCUMENTS", 3)])
def test_large_families_are_compared_across_blocks(spark, monkeypatch, limit, most):
    """A chain: each text is like its neighbours only, so no head is like them all."""
    monkeypatch.setattr(near_dedup, limit, most)
    words = _words(4, 400)
    rows = [(i, " ".join(words[6 * i : 6 * i + 100])) for i in range(40)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_repeats_match_brute_force(odd, none):
    seen: dict[tuple, int] = {}
    want = {}
    for doc, text in sorted((r for r in _odd_texts() if r[0] is not None), key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        cut = [False] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), doc) < doc:
                cut[i : i + 50] = [True] * 50
        want[doc] = (len(words), sum(cut), sha256(" ".join(w for w, c in zip(words, cut, strict=True) if not c).encode()).hexdigest())
    got = substring_dedup.remove_repeats(odd).collect()
    assert len(got) == len(_odd_texts())
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got if r["doc_id"] is not None} == want
    assert want[3][1] == 120 and want[4][1] >= 50
    assert substring_dedup.remove_repeats(none).count() == 0


def test_fingerprints(odd, none):
    rows = sorted(_odd_texts(), key=lambda r: (-(r[0] or -1), r[1] or ""))
    got = fingerprint.compare_edits(odd).collect()
    assert len(got) == len(rows)
    texts = [t or "" for _, t in rows]
    hashes = sorted(sha256(fingerprint.edited_text(a, b).encode()).hexdigest() for a, b in zip(texts, [*texts[1:], texts[0]], strict=True))
    assert sorted(r["edited_sha256"] for r in got) == hashes
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    assert fingerprint.compare_edits(none).count() == 0


@pytest.mark.parametrize("ranges", [1, 4])
def test_fingerprints_across_ranges(spark, monkeypatch, ranges):
    """Each document meets its neighbour wherever ranges part them; equal ids stay in order of their texts."""
    monkeypatch.setattr(fingerprint, "RANGE_DOCUMENTS", 5)
    monkeypatch.setattr(fingerprint, "RANGES_PER_PARTITION", ranges)
    rows = [(i // 2 if i > 90 else i, " ".join(_words(i, 12))) for i in range(120)]
    got = fingerprint.compare_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    want = []
    for (doc, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        edited = fingerprint.edited_text(text, following)
        own, other = fingerprint.fingerprint(text), fingerprint.fingerprint(edited)
        near = fingerprint.likeness(own, other), fingerprint.likeness(own, fingerprint.fingerprint(following))
        want.append((doc, len(text), sha256(edited.encode()).hexdigest(), own, other, *near))
    assert sorted(map(tuple, got)) == sorted(want)


def test_shards(odd, none, spark):
    rows = sharding.shard_by_bytes(odd, 3).toPandas()
    assert len(rows) == len(_odd_texts())
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    even = sharding.shard_by_bytes(spark.range(2000).selectExpr("id as doc_id", "repeat('x', int(id % 90)) as text"), 7).toPandas()
    loads = even.groupby("shard")["size"].sum()
    assert len(loads) == 7 and loads.max() - loads.min() <= 200
    assert sharding.shard_by_bytes(none, 3).count() == 0


def test_rebalancing_fills_a_new_shard_and_moves_little():
    sizes = np.random.default_rng(0).integers(50, 150, 1000)
    before = sharding.rebalance(sharding.first_map(9, 1000), sizes, 9)
    after = sharding.rebalance(before, sizes, 10)
    loads = np.bincount(after, sizes, 10)
    assert loads.max() - loads.min() < 150 and (before != after).mean() < 0.3


def test_a_stored_map_is_edited(spark, tmp_path):
    """One more shard takes rows mostly into itself; the map keeps every version."""
    path = str(tmp_path / "map")
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('x', int(id % 90)) as text")
    shards = {}
    for n in (7, 8, 5):
        rows = sharding.shard_by_bytes(docs, n, slots=500, map_path=path).toPandas().set_index("doc_id")
        loads = rows.groupby("shard")["size"].sum()
        assert len(loads) == n and loads.max() - loads.min() < 0.01 * loads.mean()
        shards[n] = rows["shard"]
    assert (shards[7] != shards[8]).mean() < 0.25
    assert (shards[8] != shards[5])[shards[8] < 5].mean() < 0.25
    assert sharding.read_map(spark, path)[0] == 4


def test_packing_covers_every_token_once(odd, none):
    rows = packing.pack_documents(odd).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 1024
    long = rows[rows["doc_id"] == 10].sort_values("start")
    assert long["length"].sum() == long["doc_tokens"].iloc[0] and long["start"].tolist() == [1024 * i for i in range(len(long))]
    assert rows[rows["doc_id"] == 5]["length"].tolist() == [1]
    assert packing.pack_documents(none).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    bins = packing.BestFit(10)
    assert [bins.place(n) for n in (7, 6, 5, 4, 3, 3)] == [(0, 0), (1, 0), (2, 0), (1, 6), (0, 7), (2, 5)]


def test_token_ids_equal_those_of_the_vocabulary_file():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's 12345  tokens\n\n\t here", "ñandú çédille 🙂 x", "", "a" * 300, " lead"]
    texts += ["long" + " \n" * 600_000 + "blank <|endoftext|>", "one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a <|endoftext| > b"]
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = Tokenizer.from_file(path)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ByteLevelTokens(vocabulary, match_added=True).ids(t).tolist() for t in texts] == want
    rows = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    pieces = pa.Table.from_batches(packing._cut(vocabulary, 2_000_000)([rows])).to_pylist()
    assert [r["ids_crc32"] for r in pieces] == [crc32(np.array([*ids, packing.END_ID], "<u4").tobytes()) for ids in want]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16)).round(3)
    vectors[100:130] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None] * 8), (1004, [1.0] * 3), (None, [1.0] * 16), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = quantized_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=7).collect()
    want = {}
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = sorted((-round(float(s), 9), i) for i, s in enumerate(scores) if i != q)[:7]
        want |= {(q, rank): i for rank, (_, i) in enumerate(best, 1)}
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in got}
    assert found.keys() == want.keys() and sum(found[k] == want[k] for k in want) >= 0.97 * len(want)
    assert quantized_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_pseudonyms_keep_formats_and_links(odd, none):
    key = b"k" * 32
    card = "4111 1111 1111 1111"
    text, kinds = pseudonyms.pseudonymize(key, f"Pay {card} or 4111111111111111, not 4111111111111112; born 1980-02-29.")
    first, second = re.search(r"Pay ([\d ]{19}) or (\d{16})", text).groups()
    assert kinds == ["card", "card", "date"] and first != card and first.replace(" ", "") == second
    assert pseudonyms.luhn_digit(second[:-1]) == second[-1] and "4111111111111112" in text
    again = pseudonyms.pseudonymize(key, f"{card} mail ann.lee@host.example.com")[0]
    assert again.startswith(first) and re.fullmatch(r"[a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com", again.split()[-1])
    assert pseudonyms.pseudonymize(key, "Section 4.2 of version 10.1, 300 pages") == ("Section 4.2 of version 10.1, 300 pages", [])
    step = pseudonyms.Permutation(key, "t", 500)
    assert sorted(map(step, range(500))) == list(range(500)) and all(step(i) != i for i in range(500))
    rows = pseudonyms.replace_personal_data(odd, key="k")
    assert rows.columns == [*odd.columns, "replaced"] and rows.select("text").exceptAll(odd.select("text")).count() == 0
    assert pseudonyms.replace_personal_data(none).count() == 0


def test_addresses_in_texts_without_digits():
    text, kinds = pseudonyms.pseudonymize(b"k" * 32, "Write to ann.lee@host.example.com")
    assert kinds == ["email"] and "ann.lee@host" not in text and text.endswith(".com")


def test_valid_numbers_inside_invalid_ones_and_rarer_forms():
    key = b"k" * 32
    for text, kind in [
        ("PO12 4111 1111 1111 1111", "card"),
        ("XX00 3782 822463 10005", "card"),
        ("3782-822463-10005", "card"),
        ("on 25-12-2023.", "date"),
        ("on 2023/12/25.", "date"),
        ("+1234 4111 1111 1111 1111", "card"),
    ]:
        new, kinds = pseudonyms.pseudonymize(key, text)
        assert kinds == [kind] and new != text and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)


def test_dates_with_the_day_first():
    key = b"k" * 32
    text, kinds = pseudonyms.pseudonymize(key, "25/12/2023 12/25/2023 2023-12-25 31/31/2023")
    day, month, year = text.split()[0].split("/")
    assert kinds == ["date"] * 3 and text.split()[1:] == [f"{month}/{day}/{year}", f"{year}-{month}-{day}", "31/31/2023"]
    written = [f"{d:02d}/{m:02d}/2023" for d in range(1, 29) for m in range(1, 29) if min(d, m) <= 12]
    assert len({pseudonyms.pseudonymize(key, w)[0] for w in written}) == len(written)


def test_account_numbers_before_other_groups():
    key, account, card = b"k" * 32, "ES91 2100 0418 4502 0005 1332", "4111 1111 1111 1111"
    new = pseudonyms.pseudonymize(key, account)[0]
    assert new != account and pseudonyms.iban_check("ES", new.replace(" ", "")[4:]) == new[2:4]
    assert pseudonyms.pseudonymize(key, f"{account} EUR") == (f"{new} EUR", ["iban"])
    assert pseudonyms.pseudonymize(key, f"{account} BANK CODE 12") == (f"{new} BANK CODE 12", ["iban"])
    text, kinds = pseudonyms.pseudonymize(key, f"{account} {card}")
    assert kinds == ["iban", "card"] and text.startswith(new) and card not in text
    wrong = account.replace("91", "92", 1) + " EUR"
    assert pseudonyms.pseudonymize(key, wrong) == (wrong, [])


def test_mixture_reaches_its_targets(spark, odd, none):
    tokens = np.random.default_rng(1).integers(1, 1000, (4, 3, 2))
    targets = {"source": [0.1, 0.2, 0.3, 0.4], "lang": [0.3, 0.3, 0.4], "topic": [0.5, 0.5]}
    cells = spark.createDataFrame([(*map(str, at), int(n)) for at, n in np.ndenumerate(tokens)], "source string, lang string, topic string, tokens long")
    fitted = np.zeros(tokens.shape)
    for *at, chance in mixing.fit_margins(cells, {m: {str(i): x for i, x in enumerate(t)} for m, t in targets.items()}, 0.2).collect():
        fitted[tuple(map(int, at))] = chance * tokens[tuple(map(int, at))]
    assert fitted.sum() == pytest.approx(0.2 * tokens.sum(), rel=1e-3)
    for axis, target in enumerate(targets.values()):
        share = fitted.sum(axis=tuple(a for a in range(3) if a != axis)) / fitted.sum()
        assert np.allclose(share, target, atol=0.01)
    assert (fitted <= tokens).all()
    rows = mixing.mixture(odd)
    assert rows.count() == len(_odd_texts()) and rows.select("document.*").columns == odd.columns
    assert rows.where("tokens = 0 and sampled").count() == 0 and rows.where("probability is null").count() == 0
    assert mixing.mixture(none).count() == 0


def test_every_source_has_its_own_target(spark):
    """Source 0 has the most documents, and 699 others have one or two each."""
    rows = [(i, "word " * 20, "en", str(max(0, i - 2000) % 700)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mixing.mixture(docs, keep=0.3).groupBy("source").agg(F.max("probability"), F.count("*")).collect()
    chances = {n: {round(p, 6) for _, p, m in found if m == n} for n in {r[2] for r in found}}
    assert len(found) == 700 and all(len(c) == 1 for c in chances.values())
    assert max(chances[1]) > max(chances[2]) > max(chances[max(chances)])
    only = mixing.mixture(docs, {"source": {"699": 1.0}}, keep=0.0001).where("probability > 0").select("source").distinct().collect()
    assert [r[0] for r in only] == ["699"]


def _labelled(spark, n: int = 400):
    """Two made-up languages; every fifth text has made-up insults."""
    rng, rows = random.Random(5), []
    for i in range(n):
        letters = "aeioulmnr" if i % 2 else "bdgkptsxzaou"
        words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60)]
        if i % 5 == 0:
            words[10:30:7] = rng.sample(["vilgrub", "snotface", "dungwit", "mudbrain"], 3)
        rows.append((i, " ".join(words), "ll" if i % 2 else "kk", int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_languages_of_held_out_texts(spark, odd, none):
    docs = _labelled(spark)
    model = language_id.train_on_documents(docs, F.col("doc_id") % 3 != 0)
    found = docs.where("doc_id % 3 = 0").select("lang", language_id.identify_language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r["lang"] == r["f"]["lang"] for r in found]) > 0.97
    rows = odd.select("text", language_id.identify_language(F.col("text"), model).alias("f")).collect()
    assert all((r["f"]["lang"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) and 0 <= r["f"]["score"] <= 1 for r in rows)
    nothing = language_id.train_on_documents(none, F.lit(True))
    assert {r["f"]["lang"] for r in odd.select(language_id.identify_language(F.col("text"), nothing).alias("f")).collect()} == {"und"}


def test_every_label_is_learned(spark, monkeypatch):
    """120 made-up languages, each with a word of its own; one has half of all documents."""
    monkeypatch.setattr(language_id, "BATCHES", 1)
    rows = [(i, f"word{i % 240 if i % 240 < 120 else 0} " * 9, f"l{i % 240 if i % 240 < 120 else 0}") for i in range(9600)]
    learned, train = [], language_id.train
    monkeypatch.setattr(language_id, "train", lambda texts, langs: learned.extend(langs) or train(texts, langs))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    monkeypatch.setattr(language_id, "SAMPLE", 60)
    assert len(language_id.train_on_documents(docs, F.lit(True)).languages) == 120
    assert {learned.count(f"l{i}") for i in range(1, 120)} == {40} and learned.count("l0") == 60


def test_every_language_gets_a_calibrated_threshold(spark):
    """Language ``ll`` has a toxic document in ten, ``kk`` too few to be judged alone."""
    docs = _labelled(spark, 1200).where("lang = 'll' or toxic = 0 or doc_id < 40")
    model = toxicity.train_on_labels(docs, docs.select("doc_id", "toxic"), F.lit(True))
    scored = toxicity.score_toxicity(docs, model).join(docs, "doc_id").groupBy("lang").agg(F.max("lang_threshold"), F.min("lang_threshold"))
    assert set(model.thresholds) == {"ll"} and model.shared_threshold is not None
    assert {r[0]: r[1] for r in scored.collect()} == {"ll": model.thresholds["ll"], "kk": model.shared_threshold}


def test_gradients_of_the_language_network():
    model = language_id.LanguageModel(["a", "b", "c"])
    model.parameters = {k: v.astype(float) for k, v in model.parameters.items()}
    rng = np.random.default_rng(1)
    steps, length, langs = rng.integers(0, 256, (9, 5)).astype(np.uint8), np.array([9, 9, 7, 4, 1]), np.array([0, 1, 2, 1, 0])

    def loss() -> float:
        labels, _ = model._label(steps, length)
        return -sum(np.log(labels[t, langs[w], w]) for w in range(5) for t in range(length[w])) / length.sum()

    for name, gradient in model.gradients(steps, length, langs).items():
        values, at = model.parameters[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = values[at]
        values[at] = old + 0.01
        above = loss()
        values[at] = old - 0.01
        assert (above - loss()) / 0.02 == pytest.approx(gradient[at], rel=0.01)
        values[at] = old


def test_toxicity_of_held_out_texts(spark, odd, none):
    docs = _labelled(spark)
    labels = docs.select("doc_id", "toxic")
    model = toxicity.train_on_labels(docs, labels, F.col("doc_id") % 4 != 2)
    scored = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 4 = 2").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in scored]) > 0.97
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == len(_odd_texts())
    unlabelled = toxicity.train_on_labels(none, labels.limit(0), F.lit(True))
    assert toxicity.score_toxicity(odd, unlabelled).where("score between 0 and 1").count() == len(_odd_texts())


def test_toxicity_is_learned_from_all_shards_and_long_texts(spark, monkeypatch):
    """Every labelled text is followed by 40,000 digits, which are no words."""
    monkeypatch.setattr(toxicity, "SHARD", 120)
    docs = _labelled(spark)
    known = docs.where("doc_id % 4 != 2").withColumn("text", F.concat("text", F.repeat(F.lit("7"), 40_000)))
    model = toxicity.train_on_labels(known, docs.select("doc_id", "toxic"), F.lit(True))
    scored = toxicity.score_toxicity(docs.where("doc_id % 4 = 2"), model).join(docs.select("doc_id", "toxic"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in scored]) > 0.94
