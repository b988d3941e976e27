"""Writing tables.

Every run writes to a new folder and never over its input, so a failed run
leaves the previous version readable and a retried task only rewrites its
own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.model import TABLES


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_clustered(df: DataFrame, path: str, by: list[str] | tuple[str, ...], partitions: int | None = None) -> str:
    """Write a table range-ordered by its lookup columns.

    Range partitioning plus a sort inside each partition gives every output
    file (and row group) a narrow min/max range of the lookup columns, so a
    lookup by name skips most of the data through Parquet statistics.
    """
    cols = list(by)
    parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    out = df.repartitionByRange(int(parts), *cols).sortWithinPartitions(*cols)
    out.write.mode("errorifexists").parquet(path)
    return path


def read_back(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a written table back with its declared schema."""
    return spark.read.schema(TABLES[table].ddl).parquet(path)
