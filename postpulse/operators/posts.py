"""Post-table operators: de-duplication, validation, lateness, authors and chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.timefmt import minute

# Seconds after its event time beyond which a post counts as late.
LATE_AFTER_SECONDS = 120

POST_COLUMNS = ("post_id", "author_id", "text", "created_at", "lang", "ref_type",
                "ref_post_id", "place_country", "received_at")

DEDUPED_POSTS_SQL = """
SELECT post_id, author_id, text, created_at, lang, ref_type, ref_post_id, place_country, received_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts)
WHERE rn = 1
"""

LATE_ARRIVALS_SQL = """
SELECT date_trunc('minute', created_at) AS minute, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 120000000) AS BIGINT) AS n_late,
       MAX((epoch_us(received_at) - epoch_us(created_at)) / 1e6) AS max_delay_seconds
FROM posts WHERE created_at IS NOT NULL GROUP BY 1
"""

ACTIVITY_PER_MINUTE_SQL = """
SELECT date_trunc('minute', created_at) AS minute, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT post_id) AS BIGINT) AS n_posts, CAST(COUNT(DISTINCT author_id) AS BIGINT) AS n_authors
FROM posts WHERE created_at IS NOT NULL GROUP BY 1
"""

POSTS_WITH_AUTHORS_SQL = """
SELECT p.post_id, p.received_at, p.author_id, a.username, a.location, a.url
FROM posts p LEFT JOIN authors a ON p.author_id = a.author_id
"""

TOP_AUTHORS_SQL = """
WITH c AS (SELECT author_id, CAST(COUNT(DISTINCT post_id) AS BIGINT) AS n_posts FROM posts GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_posts DESC, c.author_id) AS INTEGER) AS rank, c.author_id, a.username, n_posts
FROM c LEFT JOIN authors a ON a.author_id = c.author_id
ORDER BY rank LIMIT 10
"""

VALIDATION_SQL = """
WITH r AS (
  SELECT post_id, received_at,
    list_filter([
      CASE WHEN created_at IS NULL THEN 'null_created_at' END,
      CASE WHEN text IS NOT NULL AND regexp_full_match(text, '\\s*') THEN 'blank_text' END,
      CASE WHEN text IS NULL THEN 'null_text' END,
      CASE WHEN epoch_us(received_at) - epoch_us(created_at) > 120000000 THEN 'late' END,
      CASE WHEN ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY received_at) > 1 THEN 'repeat' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM posts)
SELECT post_id, received_at, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0
"""


def dedupe(posts: DataFrame) -> DataFrame:
    """One row per post_id: the one received first.

    ``min_by`` is combined map-side, so each task sends one row per post id it
    holds; copies of a post share every column except ``received_at``.
    """
    cols = [c for c in posts.columns if c != "post_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at")).alias("r")
    return posts.groupBy("post_id").agg(first).select("post_id", *[f"r.{c}" for c in cols])


def delay_micros(posts_received, posts_created):
    return F.unix_micros(posts_received) - F.unix_micros(posts_created)


def with_reasons(posts: DataFrame, place: Column | None = None) -> DataFrame:
    """Every row with ``reasons``: the sorted list of why it is unfit, empty when fit.

    Of the rows of one post id, the first by ``received_at`` is the original and the
    others are repeats. ``place`` tells exact copies apart: where a row is stored, by
    default its file and position, which stay the same however the files are split.
    The earliest (time, place) per post id is a ``min`` combined map-side, and the join
    back is split by adaptive execution when one post id holds a large share of the
    rows. No window gathers a post id's rows in one task.
    """
    stored_at = F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    numbered = posts.select("*", (stored_at if place is None else place).alias("_row"))
    first = numbered.groupBy("post_id").agg(F.min(F.struct("received_at", "_row")).alias("_first"))
    joined = numbered.join(first, "post_id", "left")
    is_first = (F.col("received_at") == F.col("_first.received_at")) & (F.col("_row") == F.col("_first._row"))
    late = delay_micros(F.col("received_at"), F.col("created_at")) > LATE_AFTER_SECONDS * 1_000_000
    reasons = F.array(
        F.when(F.col("created_at").isNull(), F.lit("null_created_at")),
        F.when(F.col("text").isNotNull() & F.col("text").rlike(r"^\s*$"), F.lit("blank_text")),
        F.when(F.col("text").isNull(), F.lit("null_text")),
        F.when(late, F.lit("late")),
        F.when(~is_first, F.lit("repeat")))
    checked = joined.withColumn("reasons", F.array_sort(F.filter(reasons, lambda r: r.isNotNull())))
    return checked.select(*posts.columns, "reasons")


def validate(posts: DataFrame, place: Column | None = None) -> DataFrame:
    """Rows unfit for scoring or counting, each with the sorted list of its reasons."""
    flagged = with_reasons(posts, place)
    return flagged.where(F.size("reasons") > 0).select("post_id", "received_at", "reasons")


def late_arrivals(posts: DataFrame) -> DataFrame:
    """Per event-time minute: rows, late rows, and the largest delay in seconds."""
    delay = delay_micros(F.col("received_at"), F.col("created_at"))
    return (posts.where(F.col("created_at").isNotNull())
            .groupBy(minute(F.col("created_at")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(delay > LATE_AFTER_SECONDS * 1_000_000).alias("n_late"),
                 (F.max(delay) / F.lit(1e6)).alias("max_delay_seconds")))


def activity_per_minute(posts: DataFrame) -> DataFrame:
    """Per event-time minute: rows, distinct posts and distinct authors."""
    return (posts.where(F.col("created_at").isNotNull())
            .groupBy(minute(F.col("created_at")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("post_id").alias("n_posts"),
                 F.count_distinct("author_id").alias("n_authors")))


def with_authors(posts: DataFrame, authors: DataFrame,
                 fields: tuple[str, ...] = ("username", "location", "url")) -> DataFrame:
    """Left join on the unique author id: posts are never dropped or multiplied.

    Spark broadcasts the authors if their size allows; otherwise the join shuffles, and
    adaptive execution splits the partition of a hot author.
    """
    side = authors.select("author_id", *fields)
    return posts.join(side, "author_id", "left")


def top_authors(posts: DataFrame, authors: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with the most distinct posts, ties by author id, with handles."""
    per_author = (posts.select("author_id", "post_id").distinct()
                  .groupBy("author_id").agg(F.count(F.lit(1)).alias("n_posts")))
    top = per_author.orderBy(F.desc("n_posts"), F.asc("author_id")).limit(k)
    named = top.join(authors.select("author_id", "username"), "author_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("n_posts"), F.asc("author_id")))
    return named.select(rank.cast("int").alias("rank"), "author_id", "username", "n_posts")
