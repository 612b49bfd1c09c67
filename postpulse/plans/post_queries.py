"""Post archive queries: de-duplication, validation, activity, authors and chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import posts as P
from postpulse.operators.chains import chain_roots
from postpulse.plans.common import load
from postpulse.session import work_dir
from postpulse.sinks.tables import read_current, replace_table


def first_received_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.dedupe(load(spark, base_dir, "posts"))


def quarantine_posts(posts: DataFrame, out_dir: str, place: Column | None = None) -> None:
    """Check every row once and write one snapshot partitioned by ``flagged``:
    flagged rows with their reasons form the quarantine, the others pass on
    unchanged. See ``quarantined`` and ``passed``. ``posts`` should come straight
    from a scan (see ``operators.posts.with_reasons``)."""
    checked = P.with_reasons(posts, place).withColumn("flagged", F.size("reasons") > 0)
    replace_table(checked, out_dir, partition_by=("flagged",))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Flagged rows of a checked snapshot (only the ``flagged=true`` partition is read)."""
    flagged = read_current(spark, out_dir).where(F.col("flagged").cast("boolean"))
    return flagged.select("post_id", "received_at", "reasons")


def passed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that passed every check, with their original columns."""
    return read_current(spark, out_dir).where(~F.col("flagged").cast("boolean")).drop("reasons", "flagged")


def flagged_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged post rows, as written to the quarantine."""
    out = work_dir(spark, "post-quarantine")
    quarantine_posts(load(spark, base_dir, "posts", spread_rows=False), out)
    return quarantined(spark, out)


def arrival_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.late_arrivals(load(spark, base_dir, "posts"))


def minute_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.activity_per_minute(load(spark, base_dir, "posts"))


def posts_with_author_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts").select("post_id", "received_at", "author_id")
    joined = P.with_authors(posts, load(spark, base_dir, "authors"))
    return joined.select("post_id", "received_at", "author_id", "username", "location", "url")


def most_active_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_authors(load(spark, base_dir, "posts"), load(spark, base_dir, "authors"), 10)


def conversation_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return chain_roots(load(spark, base_dir, "posts"))


SENTIMENT_COPY_COLUMNS = ("text", "created_at", "sentiment", "neg", "neu", "pos", "compound")


def first_inserted_sentiment_rows(table: DataFrame) -> DataFrame:
    """Drop rows a retried batch appended again: one row per group of equal rows
    (nulls equal), the one with the smallest id.

    Grouping by all value columns treats nulls as equal, as required; ``min_by`` is
    combined map-side, so a block repeated many times collapses before the shuffle.
    """
    cols = list(SENTIMENT_COPY_COLUMNS)
    first = table.groupBy(*cols).agg(F.min("id").alias("id"))
    return first.select("id", *cols)


def sentiment_log_without_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentiment table rewritten without retried copies, as a new snapshot."""
    out = work_dir(spark, "sentiment-rewrite")
    replace_table(first_inserted_sentiment_rows(load(spark, base_dir, "sentiment_log")), out)
    return read_current(spark, out)


DEDUPED_SENTIMENT_LOG_SQL = """
SELECT MIN(id) AS id, text, created_at, sentiment, neg, neu, pos, compound
FROM sentiment_log GROUP BY ALL
"""

