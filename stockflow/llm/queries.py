"""Corpus jobs over the tables of a folder.

Each function takes the session and the folder of ``documents.parquet``,
``embeddings.parquet``, ``labels.parquet`` and ``benchmark.parquet`` and applies one operator to a
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    decontamination,
    fingerprint,
    language_id,
    mixing,
    near_dedup,
    packing,
    pseudonyms,
    quantized_search,
    sharding,
    substring_dedup,
    token_alignment,
    toxicity,
)

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's calibrated sampling probability, and whether it is sampled."""
    return mixing.mixture(_table(spark, folder, "documents")).select(
        F.col("document.doc_id"), "source", "lang", "topic", "tokens", "probability", "sampled"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four of five folds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = language_id.train_on_documents(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one."""
    return quantized_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and a neighbour."""
    return fingerprint.compare_edits(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    shards = sharding.shard_by_bytes(_table(spark, folder, "documents"), SHARDS)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms of the same format."""
    return pseudonyms.replace_personal_data(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are linked by a similarity of 0.8."""
    groups = near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    cut = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256", "spans")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learned from three of four folds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = toxicity.train_on_labels(docs, _table(spark, folder, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "lang_threshold", "flagged")


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in each document.

    ``tokenizers`` is the folder of both files; default: TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), vocabulary, model)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten words or more of a benchmark item, which items, and where."""
    found = decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )
