"""Every pipeline stage on odd rows and on no rows."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    body = " ".join(f"word{i}" for i in range(80))
    rows = [
        (1, body, "en", "a", 1),
        (2, body + " end", None, "a", 1),
        (3, None, "en", None, None),
        (4, "12 34", "en", "b", 1),
        (5, "Call (017) 555-7713 today, please", None, "b", 1),
        (5, "Call (017) 555-7713 today, please", None, "b", 1),
        (None, "a text without an id", "en", "b", 1),
    ]
    kept = []
    for docs in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, str(tmp_path))
            if name != corpus_pipeline.STAGES[-1][0]:
                assert result.columns == docs.columns
                docs = spark.createDataFrame(result.collect(), SCHEMA)
            kept.append(result.collect())
    language, distinct, private = kept[:3]
    assert sorted(r["doc_id"] or 0 for r in language) == [0, 1, 2, 5, 5]
    assert sorted(r["doc_id"] or 0 for r in distinct) == [0, 1, 5]
    assert not any("555-7713" in r["text"] for r in private)
    assert all(not rows for rows in kept[5:])


def test_unlabelled_documents_stay(spark, tmp_path):
    rows = [(1, "some words", None, "a", 10), (2, "12 34", None, "a", 5), (3, None, None, "a", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert [tuple(r) for r in kept] == rows[:1]


def test_clashing_columns_and_repeated_ids(spark, tmp_path):
    """Extra columns have names that stages use themselves; id 1 has two texts, one of them twice."""
    one, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "b"))
    rows = [(1, one, "en", "a", 1, "x", 2, 3), (1, one, "en", "a", 1, "x", 2, 3), (1, other, "en", "a", 1, "x", 2, 3), (2, one, "en", "a", 1, "x", 2, 3)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, found string, row int, component_id int")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[5:] == ["found", "row", "component_id"]
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == [(1, one), (1, other)]


def test_clear_languages_replace_wrong_labels(spark, tmp_path):
    """Two made-up languages; document 0 has the wrong label and 1 has none."""
    texts = {"aa": "lorale minuro selami ", "kk": "tukdak pozgat bikstu "}
    rows = [(i, texts["kk" if i % 2 else "aa"] * 9, "kk" if i % 2 else "aa", "s", 1) for i in range(100)]
    rows[0], rows[1] = (*rows[0][:2], "kk", "s", 1), (*rows[1][:2], None, "s", 1)
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert all(r["lang"] == ("kk" if r["doc_id"] % 2 else "aa") for r in kept) and len(kept) == 100
