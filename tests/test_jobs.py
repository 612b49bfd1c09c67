"""Batch jobs over small hand-made tables with nulls and repeated rows."""

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators.hashtags import surges
from postpulse.plans import jobs
from postpulse.plans.sentiment_queries import responses_to_posts
from postpulse.session import work_dir
from postpulse.sinks.tables import read_current

D = dt.datetime
LEXICON = [("good", 2.0, "valence"), ("bad", -2.0, "valence")]


def _lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double, kind string")


def test_surges_compare_with_the_day_before(spark):
    rows = [("#a", "2026-12-20 00:05:00", 24), ("#a", "2026-12-20 23:00:00", 3), ("#a", "2026-12-21 00:30:00", 2),
            ("#a", "2026-12-21 00:30:00", 1), ("#b", "2026-12-21 00:59:00", 2), ("#c", "2026-12-21 00:01:00", 2),
            ("#d", "yesterday", 9), (None, "2026-12-21 00:01:00", 9), ("#e", None, 9)]
    df = spark.createDataFrame(rows, "hashtag string, window string, count long")
    got = [tuple(r) for r in surges(df, k=2).orderBy("hour", "rank").collect()]
    assert got == [(D(2026, 12, 20), 1, "#a", 24, 0.0, 24.0), (D(2026, 12, 20, 23), 1, "#a", 3, 1.0, 2.0),
                   (D(2026, 12, 21), 1, "#b", 2, 0.0, 2.0), (D(2026, 12, 21), 2, "#c", 2, 0.0, 2.0)]


def test_responses_count_direct_reactions_once(spark):
    folder = work_dir(spark, "t-responses")
    t = D(2026, 12, 20)
    rows = [(1, 10, "hello", None, None, t), (2, 11, "bad", "replied_to", 1, t),
            (2, 11, "bad", "replied_to", 1, t + dt.timedelta(1)), (3, 12, "good", "quoted", 1, t),
            (4, 13, "bad", "retweeted", 1, t), (5, 14, None, "quoted", 2, t), (6, 15, "good", "replied_to", 99, t)]
    spark.createDataFrame(rows, "post_id long, author_id long, text string, ref_type string, ref_post_id long, "
                                "received_at timestamp").write.parquet(f"{folder}/posts.parquet")
    _lexicon(spark).write.parquet(f"{folder}/lexicon.parquet")
    assert sorted((tuple(r) for r in responses_to_posts(spark, folder).collect())) == [
        (1, 10, "hello", 1, 1, 1, 1, 1), (2, 11, "bad", 0, 0, 1, 0, 0), (99, None, None, 0, 1, 0, 1, 0)]


def test_rescoring_keeps_rows_and_old_labels(spark):
    out = work_dir(spark, "t-rescore")
    rows = [(1, "good", None, "negative"), (2, None, None, "neutral"), (3, "...", None, None), (4, "good", None, "positive")]
    table = spark.createDataFrame(rows, "id long, text string, created_at timestamp, sentiment string")
    jobs.rescore(table, _lexicon(spark), out)
    got = {r.id: (r.old_sentiment, r.sentiment, r.pos) for r in read_current(spark, f"{out}/sentiment").collect()}
    assert got == {1: ("negative", "positive", 1.0), 2: ("neutral", "neutral", None),
                   3: (None, "neutral", 0.0), 4: ("positive", "positive", 1.0)}
    assert read_current(spark, f"{out}/label_changes").agg(F.sum("n")).first()[0] == 4


def test_tables_are_created_only_where_absent(spark, sf_dir):
    got = jobs.described_tables(spark, sf_dir).collect()
    assert [r.column_name for r in got if r.table_name == "hashtags"] == ["hashtag", "window", "count"]
    assert {r.n_rows for r in got if r.table_name == "sentiment"} == {0}
    stored = spark.read.parquet(f"{sf_dir}/hashtag_windows.parquet").count()
    assert {r.n_rows for r in got if r.table_name == "hashtags"} == {stored}
    assert [r.column_type for r in got][:5] == ["bigint", "string", "string", "timestamp", "string"]


def test_report_jobs_equal_the_reports(spark, sf_dir):
    from postpulse.plans import report_queries as rq

    got = {tuple(r) for r in jobs.sentiment_report_refresh(spark, sf_dir).collect()}
    assert got == {tuple(r) for r in rq.sentiment_shares_report(spark, sf_dir).collect()}
    assert jobs.backfill_posts(spark, sf_dir).count() == \
        spark.read.parquet(f"{sf_dir}/posts.parquet").select("post_id").distinct().count()


def test_repair_restores_lost_rows_and_drops_surplus_ones(spark):
    noon = D(2026, 12, 24, 12)
    pairs = [("good", noon)] * 2 + [("good", None)] * 3 + [(None, None)] * 2 + [("bad", noon), ("", noon)]
    lines = spark.createDataFrame(pairs, "text string, created_at timestamp")
    kept = [("good", noon), ("good", None)] + [(None, None)] * 4 + [("bad", noon), ("unknown", noon), ("", noon)]
    stored = jobs.score_rows(spark.createDataFrame([(i, *pair) for i, pair in enumerate(kept)],
                                                   "id long, text string, created_at timestamp"), "id", _lexicon(spark))
    root = work_dir(spark, "t-repair")
    found = {tuple(r) for r in jobs.repair_stored_posts(lines, stored, _lexicon(spark), root).collect()}
    assert found == {("good", noon, 2, 1), ("good", None, 3, 1), (None, None, 2, 4), ("unknown", noon, 0, 1)}
    repaired = read_current(spark, f"{root}/repaired").collect()
    assert sorted((str(r.text), str(r.created_at)) for r in repaired) == sorted((str(t), str(c)) for t, c in pairs)
    assert len({r.id for r in repaired}) == len(repaired)
    assert {r.sentiment for r in repaired if r.text == "good"} == {"positive"}
