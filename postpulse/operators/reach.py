"""How many authors use a hashtag, from small summaries that can be merged.

A summary is a sketch of the distinct authors of one hashtag and minute. Sketches of any minutes
merge to that of all of them, in any order, and merging the same posts again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import extract_hashtags
from postpulse.functions.timefmt import minute

# 2**14 registers: a standard error of under one percent, and exact small counts.
LOG_REGISTERS = 14


def summarise(posts: DataFrame) -> DataFrame:
    """A sketch of the authors of each hashtag and event-time minute; undated posts are left out."""
    uses = posts.where("created_at is not null").select(
        F.explode(F.array_distinct(extract_hashtags(F.col("text")))).alias("hashtag"),
        minute(F.col("created_at")).alias("minute"), "author_id")
    return uses.groupBy("hashtag", "minute").agg(F.hll_sketch_agg("author_id", F.lit(LOG_REGISTERS)).alias("authors"))


def merge(*summaries: DataFrame) -> DataFrame:
    """One summary per hashtag and minute from several sets of them, overlapping ones too."""
    every = summaries[0]
    for more in summaries[1:]:
        every = every.unionByName(more)
    return every.groupBy("hashtag", "minute").agg(F.hll_union_agg("authors").alias("authors"))


def reach(summaries: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Estimated distinct authors of each hashtag from minute ``start`` up to, not including, ``end``."""
    if start is not None:
        summaries = summaries.where(F.col("minute") >= F.lit(start))
    if end is not None:
        summaries = summaries.where(F.col("minute") < F.lit(end))
    return summaries.groupBy("hashtag").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("est_authors"))


def daily_reach(summaries: DataFrame) -> DataFrame:
    """Per hashtag and UTC date of use: estimated authors on that date, and up to and including it."""
    days = summaries.groupBy("hashtag", F.to_date("minute").alias("date")).agg(F.hll_union_agg("authors").alias("authors"))
    so_far = Window.partitionBy("hashtag").orderBy("date")
    return days.select("hashtag", "date", F.hll_sketch_estimate("authors").alias("est_authors"),
                       F.hll_sketch_estimate(F.hll_union_agg("authors").over(so_far)).alias("est_authors_so_far"))
