"""Bursts of hashtags, and the posts that arrived during one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import extract_hashtags
from postpulse.functions.timefmt import minute

QUIET_MINUTES = 10
MIN_POSTS = 5

HASHTAG_BURSTS_SQL = """
WITH f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts)
           WHERE rn = 1 AND created_at IS NOT NULL),
u AS (SELECT post_id, author_id, created_at, UNNEST(list_distinct(regexp_extract_all(text, '#[A-Za-z0-9_]+'))) AS hashtag FROM f),
g AS (SELECT *, CASE WHEN created_at - lag(created_at) OVER w >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS cut
      FROM u WINDOW w AS (PARTITION BY hashtag ORDER BY created_at)),
b AS (SELECT *, SUM(cut) OVER (PARTITION BY hashtag ORDER BY created_at) AS nth FROM g)
SELECT hashtag, MIN(created_at) AS started_at, MAX(created_at) AS ended_at, CAST(COUNT(*) AS BIGINT) AS n_posts,
       CAST(COUNT(DISTINCT author_id) AS BIGINT) AS n_authors
FROM b GROUP BY hashtag, nth HAVING COUNT(*) >= 5
"""


def hashtag_uses(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per post and distinct hashtag of its text."""
    return posts.select(*keep, F.explode(F.array_distinct(extract_hashtags(F.col("text")))).alias("hashtag"))


def hashtag_bursts(posts: DataFrame, quiet_minutes: int = QUIET_MINUTES, min_posts: int = MIN_POSTS) -> DataFrame:
    """Stretches of a hashtag's use that ``quiet_minutes`` without a post end.

    ``posts`` holds distinct posts; those without an event time are left out. A burst has at
    least ``min_posts`` posts. Posts are first summed up per minute, which no burst can divide,
    so however often a hashtag is used, one task sees at most a row per minute of it.
    """
    uses = hashtag_uses(posts.where("created_at is not null"), "author_id", "created_at")
    uses = uses.withColumn("minute", minute(F.col("created_at")))
    minutes = uses.groupBy("hashtag", "minute").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("n"))
    in_time = Window.partitionBy("hashtag").orderBy("minute")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time)) >= quiet_minutes * 60_000_000
    opened = minutes.withColumn("opens", F.when(F.coalesce(quiet, F.lit(True)), F.col("first")))
    parts = opened.withColumn("started_at", F.last("opens", ignorenulls=True).over(in_time))
    bursts = (parts.groupBy("hashtag", "started_at").agg(F.max("last").alias("ended_at"), F.sum("n").alias("n_posts"))
              .where(F.col("n_posts") >= min_posts))
    active = uses.select("hashtag", "minute", "author_id").distinct().join(parts, ["hashtag", "minute"])
    authors = (active.select("hashtag", "started_at", "author_id").distinct()
               .groupBy("hashtag", "started_at").agg(F.count(F.lit(1)).alias("n_authors")))
    return bursts.join(authors, ["hashtag", "started_at"]).select(
        "hashtag", "started_at", "ended_at", "n_posts", "n_authors")


def posts_during(posts: DataFrame, bursts: DataFrame, bin_minutes: int = 60) -> DataFrame:
    """The posts that arrived while a hashtag they carry was bursting, with those hashtags.

    Bursts are dealt to the stretches of time that they touch, and posts to the one of their
    ``received_at``, both ends of a burst included. The join is then on equal keys, and a popular
    hashtag is shared by as many tasks as its posts have stretches. A hashtag's bursts don't
    overlap, so a post meets each hashtag once.
    """
    width = bin_minutes * 60

    def bin_of(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / width)

    binned = bursts.select("hashtag", "started_at", "ended_at",
                           F.explode(F.sequence(bin_of(F.col("started_at")), bin_of(F.col("ended_at")))).alias("bin"))
    uses = hashtag_uses(posts, "post_id", "received_at").withColumn("bin", bin_of(F.col("received_at")))
    met = uses.join(binned, ["hashtag", "bin"]).where(F.col("received_at").between(F.col("started_at"), F.col("ended_at")))
    return met.groupBy("post_id", "received_at").agg(F.array_sort(F.collect_set("hashtag")).alias("hashtags"))
