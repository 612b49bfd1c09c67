"""Reading the stored tables of a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("posts", "authors", "feed_lines", "wire_lines", "sentiment_log",
               "hashtag_windows", "rule_log", "lexicon", "documents")

# Tables whose rows take much work each.
SPREAD_TABLES = ("posts", "documents", "wire_lines", "feed_lines")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` out evenly when its scan has fewer partitions than cores.

    A table stored as a few large row groups scans as a few tasks, which leaves per-row work on
    a few cores. A scan that is already as parallel as the cluster is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def read_table(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan.

    With ``spread_rows=False`` the scan is returned as it is, with the deterministic
    partitioning that numbering rows needs.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(df) if name in SPREAD_TABLES and spread_rows else df
