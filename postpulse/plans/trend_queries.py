"""Queries on how hashtags rise and fall, whom they reach, and what mood surrounds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import bursts as B
from postpulse.operators import moods, reach
from postpulse.operators import sentiment as S
from postpulse.operators.influence import author_influence
from postpulse.operators.posts import dedupe
from postpulse.plans.common import load
from postpulse.plans.sentiment_queries import SCORED_FIRST_ROWS_SQL
from postpulse.session import work_dir

POSTS_DURING_BURSTS_SQL = SCORED_FIRST_ROWS_SQL + f""",
bursts AS ({B.HASHTAG_BURSTS_SQL}),
uses AS (SELECT post_id, received_at, sentiment, UNNEST(list_distinct(regexp_extract_all(text, '#[A-Za-z0-9_]+'))) AS hashtag
         FROM scored)
SELECT post_id, received_at, list_sort(list(DISTINCT u.hashtag)) AS hashtags, ANY_VALUE(sentiment) AS sentiment
FROM uses u JOIN bursts b ON b.hashtag = u.hashtag AND received_at BETWEEN started_at AND ended_at
GROUP BY post_id, received_at
"""

REPLY_MOODS_SQL = SCORED_FIRST_ROWS_SQL + """,
earlier AS (SELECT r.post_id, arg_max(struct_pack(id := e.post_id, mood := e.sentiment),
                                      struct_pack(t := e.created_at, id := e.post_id)) AS e
            FROM scored r JOIN scored e ON e.author_id = r.author_id AND e.created_at < r.created_at
            WHERE r.ref_type = 'replied_to' GROUP BY r.post_id)
SELECT r.post_id, r.author_id, r.sentiment, e.e.id AS earlier_post_id, e.e.mood AS earlier_sentiment,
       a.sentiment AS answered_sentiment
FROM scored r LEFT JOIN earlier e USING (post_id) LEFT JOIN scored a ON a.post_id = r.ref_post_id
WHERE r.ref_type = 'replied_to'
"""

SENTIMENT_BREAKDOWN_SQL = SCORED_FIRST_ROWS_SQL + """
SELECT GROUPING(lang) = 0 AS by_lang, GROUPING(place_country) = 0 AS by_country, GROUPING(ref_type) = 0 AS by_kind,
       lang, place_country, ref_type, COUNT(*) FILTER (sentiment = 'positive') AS positive,
       COUNT(*) FILTER (sentiment = 'neutral') AS neutral, COUNT(*) FILTER (sentiment = 'negative') AS negative
FROM scored GROUP BY CUBE (lang, place_country, ref_type)
"""


def _labelled(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    posts = dedupe(load(spark, base_dir, "posts").select("post_id", "text", "received_at", *columns))
    return S.score_rows(posts, "post_id", load(spark, base_dir, "lexicon"))


def bursts_of_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts").select("post_id", "author_id", "text", "created_at", "received_at")
    return B.hashtag_bursts(dedupe(posts))


def posts_within_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that arrived during a burst of one of their hashtags, to tell a running trend's mood
    from everyday posts."""
    posts = _labelled(spark, base_dir, "author_id", "created_at")
    met = B.posts_during(posts, B.hashtag_bursts(posts))
    return met.join(posts.select("post_id", "sentiment"), "post_id").select("post_id", "received_at", "hashtags", "sentiment")


def moods_around_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a negative reply was provoked: its author's mood before, and that of the post answered."""
    return moods.reply_moods(_labelled(spark, base_dir, "author_id", "created_at", "ref_type", "ref_post_id"))


def sentiment_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts by language, country and kind of post, with all subtotals, from one pass.

    ``by_`` columns tell a subtotal over all values from the group of posts without a value.
    """
    posts = _labelled(spark, base_dir, "lang", "place_country", "ref_type")
    used = {"by_lang": "lang", "by_country": "place_country", "by_kind": "ref_type"}
    counts = posts.cube(*used.values()).agg(
        *((F.grouping(column) == 0).alias(name) for name, column in used.items()),
        *(F.count_if(F.col("sentiment") == label).alias(label) for label in ("positive", "neutral", "negative")))
    return counts.select(*used, *used.values(), "positive", "neutral", "negative")


def reach_of_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the authors' summaries of two halves of the posts, merge them, and read off each day's reach."""
    posts = load(spark, base_dir, "posts").select("text", "author_id", "created_at", "received_at")
    run, halves = work_dir(spark, "reach"), []
    for half in (0, 1):
        own = posts.where(F.dayofmonth("received_at") % 2 == half)
        reach.summarise(own).write.parquet(f"{run}/part{half}")
        halves.append(spark.read.parquet(f"{run}/part{half}"))
    reach.merge(*halves).write.parquet(f"{run}/summaries")
    return reach.daily_reach(spark.read.parquet(f"{run}/summaries"))


def influential_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors scored by the responses they draw from others, those of influential authors weighing more."""
    posts = load(spark, base_dir, "posts").select("post_id", "author_id", "ref_post_id", "received_at")
    return author_influence(dedupe(posts))
