"""Finding and mending what a stored table lost or holds twice, compared with the lines it came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST = ("text", "created_at")


def differences(lines: DataFrame, stored: DataFrame, keys: tuple[str, ...] = POST) -> DataFrame:
    """Values of ``keys`` that ``lines`` and ``stored`` hold a different number of times.

    Compares the two as multisets, in both directions at once: ``n_lines`` and ``n_stored`` are
    the numbers of rows. Nulls equal nulls. Rows are counted per task before they are shuffled.
    """
    both = lines.select(*keys, F.lit(1).alias("a"), F.lit(0).alias("b")).union(
        stored.select(*keys, F.lit(0).alias("a"), F.lit(1).alias("b")))
    return (both.groupBy(*keys).agg(F.sum("a").alias("n_lines"), F.sum("b").alias("n_stored"))
            .where("n_lines != n_stored"))


def mended(stored: DataFrame, found: DataFrame, keys: tuple[str, ...] = POST) -> tuple[DataFrame, DataFrame]:
    """Stored rows that can stay, and the ``keys`` of rows to write anew in place of all others.

    All rows of a differing value are replaced, so none has to be chosen among equals.
    """
    same = reduce(Column.__and__, (stored[key].eqNullSafe(F.col(f"_{key}")) for key in keys))
    wrong = found.select(*(F.col(key).alias(f"_{key}") for key in keys))
    anew = found.where("n_lines > 0").select(*keys, F.explode(F.sequence(F.lit(1).cast("long"), "n_lines")).alias("_copy"))
    return stored.join(wrong, same, "left_anti"), anew.drop("_copy")
