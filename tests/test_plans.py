"""Physical plan checks: the properties that matter at scale, asserted on plans."""

import os

from postpulse.plans import hashtag_queries as hq
from postpulse.plans import post_queries as pq
from postpulse.plans import report_queries as rq
from postpulse.plans import sentiment_queries as sq


def _executed(df) -> str:
    """The final adaptive plan after running ``df`` (the initial plan is cut off)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]


def _planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_one_projection_in_the_jvm(spark, sf_dir):
    plan = _executed(sq.stored_sentiment_rows(spark, sf_dir))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "INSET" in plan
    assert "Join" not in plan and "Generate" not in plan


def test_scoring_shuffles_posts_once(spark, sf_dir):
    plan = _executed(sq.post_polarity(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning(post_id") == 1


def test_large_lexicon_falls_back_to_a_broadcast_join(spark, sf_dir):
    from pyspark.sql import functions as F

    from postpulse.operators.sentiment import polarity_scores
    from postpulse.sources.tables import read_table

    posts = read_table(spark, sf_dir, "posts").select("post_id", F.lower("text").alias("cleaned_text"))
    lexicon = read_table(spark, sf_dir, "lexicon")
    plan = _executed(polarity_scores(posts.dropDuplicates(["post_id"]), "post_id", lexicon, inline=False))
    assert "BroadcastHashJoin" in plan and "ReusedExchange" in plan


def test_top_k_does_not_sort_everything(spark, sf_dir):
    plan = _planned(hq.top_hashtags_report(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_top_timeline_broadcasts_only_the_top_list(spark, sf_dir):
    plan = _executed(hq.top_hashtag_timeline_report(spark, sf_dir))
    assert "LeftSemi" in plan and "TakeOrderedAndProject(limit=5" in plan


def test_label_filter_and_columns_reach_the_scan(spark, sf_dir):
    plan = _planned(rq.recent_negative_posts(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(sentiment), EqualTo(sentiment,negative)]" in plan
    assert "ReadSchema: struct<text:string,created_at:timestamp,sentiment:string,compound:float>" in plan


def test_author_join_keeps_posts_unmultiplied(spark, sf_dir):
    df = pq.posts_with_author_fields(spark, sf_dir)
    posts = spark.read.parquet(os.path.join(sf_dir, "posts.parquet"))
    assert df.count() == posts.count()


def test_validation_gathers_no_post_in_one_task(spark, sf_dir):
    from postpulse.operators.posts import validate
    from postpulse.sources.tables import read_table

    plan = _executed(validate(read_table(spark, sf_dir, "posts", spread_rows=False)))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan
