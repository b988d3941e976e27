"""Workers run the corpus operators without having the package."""

from __future__ import annotations

import os
import subprocess
import sys

import stockflow

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from stockflow.llm import decontamination, hard_negatives, near_dedup, packing, pseudonyms
conf = {"spark.sql.shuffle.partitions": "2", "spark.ui.enabled": "false", "spark.sql.warehouse.dir": sys.argv[2]}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
docs = spark.createDataFrame([(i, "some words on 2023-12-25 " * 9) for i in range(3)], "doc_id long, text string")
counts = [f(docs).count() for f in (near_dedup.near_duplicates, packing.pack_documents, pseudonyms.replace_personal_data)]
counts.append(decontamination.benchmark_passages(docs, docs.withColumnRenamed("doc_id", "item_id")).where("size(items) = 3").count())
vectors = docs.selectExpr("doc_id as vec_id", "array(1.0, 1.0 / (1 + doc_id)) as embedding", "int(doc_id > 1) as label")
counts.append(hard_negatives.hard_negatives(vectors, F.lit(True)).count())
print("counts", counts)
"""


def test_functions_travel_with_their_tasks(tmp_path):
    root = os.path.dirname(os.path.dirname(stockflow.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", JOB, root, str(tmp_path / "tables")], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "counts [3, 3, 3, 3, 2]" in ran.stdout, ran.stderr[-3000:]
