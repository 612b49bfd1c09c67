"""Naming a value inside an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    The optimiser may copy a plain column's expression to each place that uses it, loops over
    array elements included; it leaves the argument of a lambda function alone.
    """
    return F.transform(F.array(value), body)[0]
