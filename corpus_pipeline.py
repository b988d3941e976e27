"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written as Parquet and read again as the next stage's ``docs``.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.language_id import UNDETERMINED, identify_language, train_on_documents
from stockflow.llm.mixing import mixture
from stockflow.llm.near_dedup import near_duplicates
from stockflow.llm.packing import pack_documents
from stockflow.llm.pseudonyms import replace_personal_data
from stockflow.llm.storage import saved

# Mean probability from which a text's language counts as clear.
CLEAR = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without words; correct and complete the language labels.

    Only texts that are null or have no letter are rejected.  A document gets
    the language that its text shows clearly; where that is in doubt, it keeps
    its label, or gets the likeliest language if it has none.  Where no
    document has a label to learn from, all stay unlabelled.
    """
    found = identify_language(F.col("text"), train_on_documents(docs, F.lit(True)))
    likeliest = F.nullif("found.lang", F.lit(UNDETERMINED))
    label = F.coalesce(F.when(F.col("found.score") >= CLEAR, likeliest), "row.lang", likeliest)
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("row"), found.alias("found"))
    return rows.select([label.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Different texts with the same id stay, repeated rows don't.  Documents
    without an id stay.
    """
    groups = near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms, and count the characters anew."""
    return replace_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards even shares of sources, languages and topics."""
    return mixture(docs).where("sampled").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
