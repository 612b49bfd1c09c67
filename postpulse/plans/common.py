"""Shared loading for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import use_utc
from postpulse.sources.tables import read_table


def load(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name, spread_rows)
