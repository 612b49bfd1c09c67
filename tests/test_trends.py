"""Bursts, moods around replies, reach and subtotals: small cases worked out by hand, and the tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators import bursts, moods, reach
from postpulse.plans import trend_queries as tq
from tests.oracle import duckdb_rows, mismatches

START = dt.datetime(2026, 12, 20, 23, 50)


def at(minutes, seconds=0):
    return START + dt.timedelta(minutes=minutes, seconds=seconds)


def test_ten_quiet_minutes_end_a_burst(spark):
    times = [0, 5, 5, 14, 23, 33, 34, 35, 36, 37]  # 23 to 33 is exactly ten minutes
    rows = [(i, i % 3, "#Snow #Snow #ice", at(m), at(m, 5)) for i, m in enumerate(times)]
    rows += [(90, 9, "#snow", at(6), at(6)), (91, 9, "#Snow", None, at(34)), (92, 9, None, at(7), at(34))]
    posts = spark.createDataFrame(rows, "post_id long, author_id long, text string, created_at timestamp, received_at timestamp")
    found = bursts.hashtag_bursts(posts)
    assert sorted(map(tuple, found.collect())) == [
        (tag, start, end, 5, 3) for tag in ("#Snow", "#ice") for start, end in ((at(0), at(23)), (at(33), at(37)))]
    met = {r.post_id: r.hashtags for r in bursts.posts_during(posts, found).collect()}
    # Posts 4 and 9 ended their bursts and arrived after them; 91 has no event time but arrived in one.
    assert met == {i: ["#Snow", "#ice"] for i in (0, 1, 2, 3, 5, 6, 7, 8)} | {91: ["#Snow"]}


def test_a_long_burst_meets_each_post_once(spark):
    rows = [(i, 1, "#a", at(9 * i), at(9 * i)) for i in range(40)]
    posts = spark.createDataFrame(rows, "post_id long, author_id long, text string, created_at timestamp, received_at timestamp")
    found = bursts.hashtag_bursts(posts)
    assert [tuple(r) for r in found.collect()] == [("#a", at(0), at(351), 40, 1)]
    assert bursts.posts_during(posts, found, bin_minutes=7).count() == 40


def test_earlier_mood_of_an_author(spark):
    rows = [(1, 7, at(0), None, None, "positive"), (2, 7, at(0), "quoted", 1, "negative"), (3, 7, at(0), "replied_to", 99, "neutral"),
            (4, 7, at(200), "replied_to", 1, "neutral"), (5, 7, None, "replied_to", 2, "positive"), (6, 8, at(300), "replied_to", 6, "neutral"),
            (7, 7, at(200, 1), "replied_to", 5, "negative")]
    posts = spark.createDataFrame(rows, "post_id long, author_id long, created_at timestamp, ref_type string, ref_post_id long, sentiment string")
    assert sorted(map(tuple, moods.reply_moods(posts).collect())) == [
        (3, 7, "neutral", None, None, None), (4, 7, "neutral", 3, "neutral", "positive"), (5, 7, "positive", None, None, "negative"),
        (6, 8, "neutral", None, None, "neutral"), (7, 7, "negative", 4, "neutral", "positive")]


def test_summaries_merge_in_any_order_and_more_than_once(spark):
    posts = spark.range(40_000).select(
        F.lit("#a #b").alias("text"), (F.col("id") % 9000).alias("author_id"),
        F.timestamp_seconds(F.lit(1_766_000_000) + F.col("id") % 3000 * 60).alias("created_at"))
    posts = posts.union(posts.limit(5).withColumn("created_at", F.lit(None).cast("timestamp"))).cache()
    whole, part = reach.summarise(posts), reach.summarise(posts.where("author_id % 2 = 0"))
    for merged in (reach.merge(whole, part, part), reach.merge(part, whole)):
        for row in reach.reach(merged).collect():
            assert abs(row.est_authors - 9000) < 450
    first = posts.agg(F.min("created_at")).first()[0].replace(second=0)
    some = reach.reach(whole, first + dt.timedelta(minutes=10), first + dt.timedelta(minutes=20)).collect()
    assert {r.hashtag: r.est_authors for r in some} == dict.fromkeys(("#a", "#b"), 30)


CASES = [("hashtag_bursts", tq.bursts_of_hashtags, bursts.HASHTAG_BURSTS_SQL),
         ("posts_during_bursts", tq.posts_within_bursts, tq.POSTS_DURING_BURSTS_SQL),
         ("reply_moods", tq.moods_around_replies, tq.REPLY_MOODS_SQL),
         ("sentiment_subtotals", tq.sentiment_subtotals, tq.SENTIMENT_BREAKDOWN_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, tables, name, query, sql):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {tables}")
    assert mismatches(query(spark, folder).collect(), duckdb_rows(folder, sql)) == []


def test_daily_reach_is_close(spark, sf_dir):
    exact = duckdb_rows(sf_dir, """
        WITH u AS (SELECT author_id, CAST(created_at AS DATE) AS d, UNNEST(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS h
                   FROM posts WHERE created_at IS NOT NULL)
        SELECT x.h, x.d, COUNT(DISTINCT y.author_id) FILTER (y.d = x.d), COUNT(DISTINCT y.author_id)
        FROM (SELECT DISTINCT h, d FROM u) x JOIN u y ON y.h = x.h AND y.d <= x.d GROUP BY ALL""")
    got = {(r.hashtag, r.date): (r.est_authors, r.est_authors_so_far) for r in tq.reach_of_hashtags(spark, sf_dir).collect()}
    assert got.keys() == {(h, d) for h, d, *_ in exact}
    for h, d, *true in exact:
        assert all(abs(a - b) <= (2 if b < 100 else 0.05 * b) for a, b in zip(got[h, d], true))
