"""Hashtag operators: extraction, per-minute counts, totals, rankings and profiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import extract_hashtags
from postpulse.functions.timefmt import MINUTE_TEXT_FORMAT, minute, parse_minute_text

# Reference SQL (DuckDB) for the stored-table reports; tests compare the Spark
# operators with them over the same tables.
HASHTAG_TOTALS_SQL = """
SELECT hashtag, CAST(SUM("count") AS BIGINT) AS "count"
FROM hashtag_windows GROUP BY hashtag
"""

TOP_20_HASHTAGS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY "count" DESC, hashtag) AS INTEGER) AS rank, hashtag, "count"
FROM (SELECT hashtag, CAST(SUM("count") AS BIGINT) AS "count" FROM hashtag_windows GROUP BY hashtag)
ORDER BY rank LIMIT 20
"""

HASHTAG_SNAPSHOT_SQL = """
SELECT hashtag, "window", "count" FROM hashtag_windows ORDER BY hashtag, "window"
"""

HASHTAG_OCCURRENCES_SQL = """
WITH occ AS (
  SELECT post_id, created_at, UNNEST(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS hashtag FROM posts
)
"""

HASHTAG_MINUTE_COUNTS_SQL = HASHTAG_OCCURRENCES_SQL + """
SELECT hashtag, strftime(date_trunc('minute', created_at), '%Y-%m-%d %H:%M:%S') AS "window",
       CAST(COUNT(*) AS BIGINT) AS "count"
FROM occ WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

EXPLODED_HASHTAGS_SQL = HASHTAG_OCCURRENCES_SQL + """
SELECT post_id, hashtag, created_at FROM occ
"""

FOLDED_HASHTAG_TOTALS_SQL = HASHTAG_OCCURRENCES_SQL + """
SELECT lower(hashtag) AS hashtag, CAST(COUNT(*) AS BIGINT) AS "count"
FROM occ WHERE created_at IS NOT NULL GROUP BY 1
"""

HASHTAG_FIRST_SEEN_SQL = HASHTAG_OCCURRENCES_SQL + """
SELECT hashtag, MIN(created_at) AS first_seen, MAX(created_at) AS last_seen, CAST(COUNT(*) AS BIGINT) AS n
FROM occ WHERE created_at IS NOT NULL GROUP BY 1
"""

HASHTAG_COOCCURRENCE_SQL = """
WITH p AS (SELECT post_id, text FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts) WHERE rn = 1),
tags AS (SELECT DISTINCT post_id, UNNEST(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS h FROM p)
SELECT a.h AS hashtag_a, b.h AS hashtag_b, CAST(COUNT(*) AS BIGINT) AS n_posts
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.h < b.h
GROUP BY 1, 2
"""

HASHTAG_DISTINCT_AUTHORS_SQL = """
WITH t AS (SELECT author_id, UNNEST(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS hashtag FROM posts)
SELECT hashtag, CAST(COUNT(DISTINCT author_id) AS BIGINT) AS est_authors FROM t GROUP BY 1
"""


def with_hashtags(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``hashtags``: every hashtag of the raw text, in order, case kept."""
    return posts.withColumn("hashtags", extract_hashtags(F.col(text_col)))


def explode_hashtags(posts: DataFrame, keep: tuple[str, ...] = ("post_id", "created_at"),
                     text_col: str = "text", fold_case: bool = False) -> DataFrame:
    """One row per hashtag occurrence; posts without hashtags (or text) vanish."""
    tag = F.explode(extract_hashtags(F.col(text_col)))
    out = posts.select(*keep, tag.alias("hashtag"))
    if fold_case:
        out = out.withColumn("hashtag", F.lower("hashtag"))
    cols = [c for c in keep if c != "created_at"] + ["hashtag"]
    cols += ["created_at"] if "created_at" in keep else []
    return out.select(*cols)


def minute_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per hashtag and UTC minute, window as minute-start text.

    Null event times are dropped. The minute is truncated before grouping and
    formatted after it, so formatting runs once per output row, not per input row.
    """
    counted = (occurrences.where(F.col("created_at").isNotNull())
               .groupBy("hashtag", minute(F.col("created_at")).alias("minute"))
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select(
        "hashtag", F.date_format("minute", MINUTE_TEXT_FORMAT).alias("window"), "count")


def posts_minute_counts(posts: DataFrame) -> DataFrame:
    """The hashtag series of a post table: extract, explode, count per minute."""
    return minute_counts(explode_hashtags(posts.where(F.col("created_at").isNotNull())))


def totals(table: DataFrame) -> DataFrame:
    """All-time total per hashtag, summing every stored row, repeated pairs included."""
    return table.groupBy("hashtag").agg(F.sum("count").cast("long").alias("count"))


def top_k(totals_df: DataFrame, k: int) -> DataFrame:
    """The k largest totals, ties by hashtag in binary order, numbered from 1.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k and a merge of k
    rows per partition; the ranking window then only sees those k rows.
    """
    top = totals_df.orderBy(F.desc("count"), F.asc("hashtag")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("hashtag")))
    return top.select(rank.cast("int").alias("rank"), "hashtag", "count")


def top_hashtags(table: DataFrame, k: int = 20) -> DataFrame:
    return top_k(totals(table), k)


def top_timeline(table: DataFrame, k: int = 5) -> DataFrame:
    """Every stored row of the k all-time top hashtags, by hashtag then minute.

    The top list has at most k rows, so broadcasting it for the semi join is safe.
    """
    top = F.broadcast(top_k(totals(table), k).select("hashtag"))
    return (table.join(top, "hashtag", "left_semi")
            .select("hashtag", "window", "count")
            .orderBy("hashtag", "window"))


def trending(table: DataFrame, minutes: int = 10, k: int = 10) -> DataFrame:
    """For each minute, the k hashtags used most in it and the ``minutes`` - 1 before it.

    The overlapping stretches are summed from the table's minute counts, so each use is counted
    once and then added to ``minutes`` sums. Ties go to the smaller hashtag in binary order.
    """
    start = parse_minute_text(F.col("window"))
    lists = F.explode(F.sequence(start, start + F.expr(f"INTERVAL {minutes - 1} MINUTES"), F.expr("INTERVAL 1 MINUTE")))
    counts = table.select("hashtag", "count", lists.alias("minute")).groupBy("minute", "hashtag").agg(
        F.sum("count").alias("count"))
    rank = F.row_number().over(Window.partitionBy("minute").orderBy(F.desc("count"), F.asc("hashtag")))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("minute", "rank", "hashtag", "count"))


def snapshot(table: DataFrame) -> DataFrame:
    """The whole stored table ordered by hashtag then minute text."""
    return table.select("hashtag", "window", "count").orderBy("hashtag", "window")


def fold_case_totals(posts: DataFrame) -> DataFrame:
    """All-time totals with ASCII case folded, over occurrences with an event time."""
    occ = explode_hashtags(posts.where(F.col("created_at").isNotNull()), fold_case=True)
    return occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def first_seen(posts: DataFrame) -> DataFrame:
    """First and last event time and number of occurrences of every hashtag."""
    occ = explode_hashtags(posts.where(F.col("created_at").isNotNull()))
    return occ.groupBy("hashtag").agg(
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n"))


def cooccurrence(distinct_posts: DataFrame) -> DataFrame:
    """Distinct posts per unordered pair of different hashtags of one post.

    Pairs are formed only inside one post's distinct, sorted hashtag set, which the
    post's own text bounds; the pair counts are then aggregated with map-side
    combining, so a hot pair never gathers its rows in one task.
    """
    tags = F.array_sort(F.array_distinct(extract_hashtags(F.col("text"))))
    with_tags = distinct_posts.select(tags.alias("t")).where(F.size("t") >= 2)
    pairs = F.flatten(F.transform(
        "t", lambda a, i: F.transform(F.slice("t", i + 2, F.size("t")),
                                      lambda b: F.struct(a.alias("hashtag_a"), b.alias("hashtag_b")))))
    exploded = with_tags.select(F.explode(pairs).alias("p")).select("p.*")
    return exploded.groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("n_posts"))


def heavy_hitters(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """Hashtags making up at least ``share`` of all occurrences, with their counts.

    A first pass finds candidates with a frequent-items sketch of bounded size. It lists twice as
    many hashtags as can reach the share, and misjudges none by more than a thirtieth of it. A
    second pass counts the candidates alone, so counts are exact and no task holds all hashtags.
    """
    occurrences = explode_hashtags(posts, keep=())
    listed = math.ceil(2 / share)
    sketch = F.expr(f"approx_top_k(hashtag, {listed}, {64 * listed})")
    likely = (occurrences.agg(sketch.alias("top"), F.count("*").alias("total"))
              .select(F.explode("top.item").alias("hashtag"), "total"))
    return (occurrences.join(F.broadcast(likely), "hashtag").groupBy("hashtag", "total")
            .agg(F.count("*").alias("est_count"))
            .where(F.col("est_count") >= share * F.col("total")).select("hashtag", "est_count"))


def distinct_authors(posts: DataFrame) -> DataFrame:
    """Distinct authors per hashtag, counted exactly.

    The (hashtag, author) pairs are de-duplicated first, hashed on both columns, so
    one spamming author does not concentrate the work on one task.
    """
    pairs = posts.select("author_id", F.explode(extract_hashtags(F.col("text"))).alias("hashtag"))
    distinct_pairs = pairs.distinct()
    return distinct_pairs.groupBy("hashtag").agg(F.count(F.lit(1)).alias("est_authors"))


def surges(table: DataFrame, k: int = 10, before_hours: int = 24) -> DataFrame:
    """For each hour, the k hashtags that rose most above their mean of the hours before.

    Both windows see hourly sums only: a hashtag's window holds one row for each of its hours,
    and the ranking keeps k rows per hour in every task before it shuffles. Ranks compare whole
    numbers (``before_hours`` times the rise), so equal rises tie exactly.
    """
    hour = F.date_trunc("hour", parse_minute_text(F.col("window")))
    hourly = (table.select("hashtag", "count", hour.alias("hour")).where("hashtag is not null and hour is not null")
              .groupBy("hashtag", "hour").agg(F.sum("count").cast("long").alias("count")))
    past = (Window.partitionBy("hashtag").orderBy(F.unix_seconds("hour"))
            .rangeBetween(-3600 * before_hours, -1))
    risen = (hourly.withColumn("_past", F.coalesce(F.sum("count").over(past), F.lit(0)))
             .withColumn("_rise", F.col("count") * before_hours - F.col("_past")).where("_rise > 0"))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("_rise"), F.asc("hashtag")))
    return (risen.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("hour", "rank", "hashtag", "count", (F.col("_past") / before_hours).alias("usual"),
                    (F.col("_rise") / before_hours).alias("rise")))


# Reference SQL (DuckDB) for ``surges``, with a self-join in place of the windows.
HASHTAG_SURGES_SQL = """
WITH h AS (
  SELECT hashtag, date_trunc('hour', try_strptime("window", '%Y-%m-%d %H:%M:%S')) AS hour,
         CAST(SUM("count") AS BIGINT) AS n
  FROM hashtag_windows
  WHERE regexp_full_match("window", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') AND hashtag IS NOT NULL
  GROUP BY 1, 2),
p AS (
  SELECT a.hashtag, a.hour, a.n, CAST(COALESCE(SUM(b.n), 0) AS BIGINT) AS past
  FROM h a LEFT JOIN h b ON b.hashtag = a.hashtag AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR
  WHERE a.hour IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY hour ORDER BY 24 * n - past DESC, hashtag) AS INTEGER) AS rank
      FROM p WHERE 24 * n > past)
SELECT hour, rank, hashtag, n AS "count", past / 24.0 AS usual, (24 * n - past) / 24.0 AS rise FROM r WHERE rank <= 10
"""
