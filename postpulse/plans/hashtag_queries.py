"""Hashtag queries over the post archive and the stored hashtag table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.timefmt import parse_minute_text
from postpulse.operators import hashtags as H
from postpulse.operators.posts import dedupe
from postpulse.plans.common import load


def post_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post row with its hashtags in order, case and repeats kept."""
    posts = load(spark, base_dir, "posts")
    return H.with_hashtags(posts).select("post_id", "received_at", "hashtags")


def hashtag_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hashtag occurrence with the post's event time."""
    return H.explode_hashtags(load(spark, base_dir, "posts"))


def hashtag_minute_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per hashtag and UTC minute, minute start as text."""
    return H.posts_minute_counts(load(spark, base_dir, "posts"))


def stored_hashtag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time totals of the stored per-minute counts."""
    return H.totals(load(spark, base_dir, "hashtag_windows"))


def top_hashtags_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest all-time totals, ranked, ties by hashtag."""
    return H.top_hashtags(load(spark, base_dir, "hashtag_windows"), 20)


def top_hashtag_timeline_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored minute row of the five all-time top hashtags."""
    return H.top_timeline(load(spark, base_dir, "hashtag_windows"), 5)


def hashtag_snapshot_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored hashtag table ordered by hashtag then minute."""
    return H.snapshot(load(spark, base_dir, "hashtag_windows"))


def folded_hashtag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time totals with case folded."""
    return H.fold_case_totals(load(spark, base_dir, "posts"))


def hashtag_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last appearance and occurrences of each hashtag."""
    return H.first_seen(load(spark, base_dir, "posts"))


def hashtag_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts carrying each pair of different hashtags."""
    posts = load(spark, base_dir, "posts").select("post_id", "text", "received_at")
    return H.cooccurrence(dedupe(posts))


def frequent_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags holding at least one percent of all occurrences."""
    return H.heavy_hitters(load(spark, base_dir, "posts"), 0.01)


def hashtag_author_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct authors per hashtag."""
    return H.distinct_authors(load(spark, base_dir, "posts"))


def hashtag_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored hashtag table with its minute text read back as a timestamp,
    registered as the view ``hashtags`` for report SQL."""
    table = load(spark, base_dir, "hashtag_windows")
    out = table.select("hashtag", parse_minute_text(F.col("window")).alias("window_start"), "count")
    out.createOrReplaceTempView("hashtags")
    return out


# Reference SQL (DuckDB).
HASHTAG_TABLE_SCAN_SQL = """
SELECT hashtag, CASE WHEN regexp_full_match("window", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                     THEN TRY_CAST(try_strptime("window", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS window_start,
       "count"
FROM hashtag_windows
"""

FREQUENT_HASHTAGS_SQL = H.HASHTAG_OCCURRENCES_SQL + """
, c AS (SELECT hashtag, CAST(COUNT(*) AS BIGINT) AS est_count FROM occ GROUP BY 1)
SELECT hashtag, est_count FROM c WHERE est_count >= 0.01 * (SELECT SUM(est_count) FROM c)
"""

MERGED_HASHTAG_MINUTES_SQL = """
WITH new AS (""" + H.HASHTAG_MINUTE_COUNTS_SQL + """)
SELECT hashtag, "window", CAST(SUM("count") AS BIGINT) AS "count"
FROM (SELECT hashtag, "window", "count" FROM hashtag_windows UNION ALL SELECT hashtag, "window", "count" FROM new)
GROUP BY 1, 2
"""


def hourly_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """New trends: each hour's ten hashtags that rose most above their level of the day before."""
    return H.surges(load(spark, base_dir, "hashtag_windows"))
