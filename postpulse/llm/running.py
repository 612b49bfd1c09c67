"""Running totals that no single large group can stall."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], block: Column, order: list[Column], value: str,
                  name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each one, per ``keys`` and in order.

    ``block`` cuts each group into consecutive parts of bounded size. Totals run over the
    blocks first and then inside each, so a group of any size is shared by many tasks.
    """
    rows = rows.withColumn("_block", block)
    parts = [*keys, "_block"]
    sums = rows.groupBy(*parts).agg(F.sum(value).alias("_sum"))
    order_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*(F.col(p).alias(f"_of_{p}") for p in parts),
                       F.coalesce(F.sum("_sum").over(order_blocks), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    matches = reduce(Column.__and__, (F.col(p).eqNullSafe(F.col(f"_of_{p}")) for p in parts))
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(sums, matches)
            .withColumn(name, F.col("_ahead") + F.col("_within"))
            .select(*(c for c in rows.columns if c != "_block"), name))
