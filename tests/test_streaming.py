"""Streaming jobs over small hand-made files: stream equals batch, restarts, late
rows, watermarks, de-duplication and exactly-once appends."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postpulse.operators import hashtags as H
from postpulse.session import work_dir
from postpulse.sinks.tables import read_appended, read_current
from postpulse.sources.streams import parquet_rows, text_lines
from postpulse.streaming import jobs as J

D = dt.datetime
BATCHES = [
    [("#a #a", "2024-01-01T00:00:59.999Z"), ("#a", "2024-01-01T00:01:00Z"), ("#a", None)],
    [("#b", "2024-01-01T00:10:00Z")],
    [("#b", "2024-01-01T00:20:00Z")],
    [("#a", "2024-01-01T00:00:20Z")],
]


def _line(text, created):
    return json.dumps({"text": text, "created_at": created})


def _stage(spark, folder, batches):
    for i, batch in enumerate(batches):
        rows = [(_line(t, c),) for t, c in batch]
        spark.createDataFrame(rows, "value string").coalesce(1).write.text(f"{folder}/c{i:03d}")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _snapshot(spark, table):
    return {(r.hashtag, r.window): r["count"] for r in read_current(spark, table).collect()}


def test_complete_mode_counts_late_rows(spark):
    run = work_dir(spark, "t-hashtags")
    _stage(spark, f"{run}/in", BATCHES)
    _run(J.start_hashtags(text_lines(spark, f"{run}/in/*", 1), f"{run}/t", f"{run}/ck", run_to_end=True))
    assert _snapshot(spark, f"{run}/t") == {
        ("#a", "2024-01-01 00:00:00"): 3, ("#a", "2024-01-01 00:01:00"): 1,
        ("#b", "2024-01-01 00:10:00"): 1, ("#b", "2024-01-01 00:20:00"): 1}


def test_restart_from_checkpoint_equals_one_run(spark):
    run = work_dir(spark, "t-restart")
    _stage(spark, f"{run}/in", BATCHES[:2])
    _run(J.start_hashtags(text_lines(spark, f"{run}/in/*", 1), f"{run}/t", f"{run}/ck", run_to_end=True))
    for i, batch in enumerate(BATCHES[2:], start=2):
        spark.createDataFrame([(_line(t, c),) for t, c in batch], "value string") \
            .coalesce(1).write.text(f"{run}/in/c{i:03d}")
    _run(J.start_hashtags(text_lines(spark, f"{run}/in/*", 1), f"{run}/t", f"{run}/ck", run_to_end=True))
    assert _snapshot(spark, f"{run}/t")[("#a", "2024-01-01 00:00:00")] == 3
    assert sum(_snapshot(spark, f"{run}/t").values()) == 6


def test_watermark_drops_late_row(spark):
    run = work_dir(spark, "t-watermark")
    schema = "text string, created_at timestamp"
    for i, batch in enumerate(BATCHES):
        rows = [(t, None if c is None else D.fromisoformat(c.replace("Z", ""))) for t, c in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run}/in/c{i:03d}")
    posts = parquet_rows(spark, f"{run}/in/*", spark.createDataFrame([], schema).schema, 1)
    _run(J.start_watermarked_hashtags(posts, f"{run}/t", f"{run}/ck", run_to_end=True))
    got = {(r.hashtag, r.window): r["count"] for r in J.read_upserted(spark, f"{run}/t").collect()}
    assert got[("#a", "2024-01-01 00:00:00")] == 2


def test_sentiment_stream_stores_every_line_once(spark):
    run = work_dir(spark, "t-sentiment")
    lexicon = spark.createDataFrame([("good", 2.0, "valence")], "token string, valence double, kind string")
    batches = [[("good day", "2024-01-01T00:00:00Z"), ("good day", "2024-01-01T00:00:00Z")],
               [("oops", None)], [("", "2024-01-01T00:00:01Z"), (None, None), ("plain", "soon")]]
    _stage(spark, f"{run}/in", batches)
    with open(f"{run.replace('file:', '')}/in/c000/extra.txt", "w") as fh:
        fh.write("not json\n\n")
    _run(J.start_sentiment(text_lines(spark, f"{run}/in/*", 1), lexicon, f"{run}/t", f"{run}/ck", True))
    table = J.read_sentiment_table(spark, f"{run}/t")
    assert table.count() == 8
    assert table.select("id").distinct().count() == 8
    assert table.where(F.col("sentiment") == "positive").count() == 2
    assert table.where(F.col("text").isNull()).select("sentiment").distinct().collect()[0][0] == "neutral"


@pytest.mark.parametrize("forget_after", [None, "3 days"])
def test_stream_dedupe_keeps_first_arrival(spark, forget_after):
    run = work_dir(spark, "t-dedupe")
    schema = "post_id long, text string, received_at timestamp"
    batches = [[(1, "x", D(2026, 12, 20, 0, 5)), (1, "x", D(2026, 12, 20, 0, 1)), (2, "y", D(2026, 12, 20, 0, 2))],
               [(1, "x", D(2026, 12, 20, 1, 0)), (3, "z", D(2026, 12, 20, 1, 0))]]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{run}/in/c{i:03d}")
    posts = parquet_rows(spark, f"{run}/in/*", spark.createDataFrame([], schema).schema, 1)
    query = J.start_dedupe(posts, f"{run}/t", f"{run}/ck", run_to_end=True, forget_after=forget_after)
    _run(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
    plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    assert "StreamingDeduplicate" in plan and "StateStoreSave" not in plan  # ids, no rows
    got = sorted((r.post_id, r.received_at) for r in J.read_files(spark, f"{run}/t", schema).collect())
    assert got == [(1, D(2026, 12, 20, 0, 1)), (2, D(2026, 12, 20, 0, 2)), (3, D(2026, 12, 20, 1, 0))]


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_stream_equals_batch_on_tables(spark, data_root, sf):
    from postpulse.plans.common import load
    base = f"{data_root}/{sf}"
    run = work_dir(spark, "t-equal")
    lines = load(spark, base, "wire_lines").orderBy("line_id").select("value").coalesce(1)
    lines.write.text(f"{run}/in/c000")
    _run(J.start_hashtags(text_lines(spark, f"{run}/in/*", 1), f"{run}/t", f"{run}/ck", run_to_end=True))
    parsed = J.wire_posts(load(spark, base, "wire_lines"))
    counts = H.minute_counts(H.explode_hashtags(parsed, keep=("created_at",)))
    batch = {(r.hashtag, r.window): r["count"] for r in counts.collect()}
    assert _snapshot(spark, f"{run}/t") == batch


def test_rule_filter_stream_reads_rules_each_batch(spark):
    run = work_dir(spark, "t-rules")
    log_schema = ("change_id long, rule_id long, action string, tag string, keyword string, lang string, "
                  "exclude array<string>, changed_at timestamp")
    spark.createDataFrame([(1, 1, "add", "snow", "snow", None, [], D(2026, 12, 1))], log_schema) \
        .write.parquet(f"{run}/rules/v1")
    schema = "post_id long, received_at timestamp, text string, created_at timestamp, lang string, ref_type string"
    spark.createDataFrame([(1, D(2026, 12, 20), "snow day", None, "en", None),
                           (2, D(2026, 12, 20), "cocoa time", None, "en", None)], schema) \
        .coalesce(1).write.parquet(f"{run}/in/c000")
    posts = parquet_rows(spark, f"{run}/in/*", spark.createDataFrame([], schema).schema, 1)
    _run(J.start_rule_filter(posts, f"{run}/rules/*", f"{run}/t", f"{run}/ck", run_to_end=True))
    spark.createDataFrame([(2, 2, "add", "cocoa", "cocoa", "en", [], D(2026, 12, 2))], log_schema) \
        .write.parquet(f"{run}/rules/v2")
    spark.createDataFrame([(3, D(2026, 12, 21), "cocoa again", None, "en", None)], schema) \
        .coalesce(1).write.parquet(f"{run}/in/c001")
    posts = parquet_rows(spark, f"{run}/in/*", spark.createDataFrame([], schema).schema, 1)
    _run(J.start_rule_filter(posts, f"{run}/rules/*", f"{run}/t", f"{run}/ck", run_to_end=True))
    got = sorted((r.post_id, tuple(r.tags)) for r in read_appended(spark, f"{run}/t").collect())
    assert got == [(1, ("snow",)), (3, ("cocoa",))]


def test_processing_time_trigger_runs_until_stopped(spark):
    run = work_dir(spark, "t-trigger")
    _stage(spark, f"{run}/in", BATCHES[:2])
    query = J.start_line_copy(text_lines(spark, f"{run}/in/*", 1), f"{run}/t", f"{run}/ck")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert query.lastProgress["numInputRows"] >= 0
    finally:
        query.stop()
    assert not query.isActive
    assert J.read_files(spark, f"{run}/t", "value string").count() == 4


def test_relay_counts_publish_a_batch_metric(spark):
    run = work_dir(spark, "t-relay-metric")
    lines = [('{"data": {"text": "a", "created_at": "2024-01-01T00:00:00Z"}}',), ("oops",), ("",)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{run}/in/c000")
    query = J.start_relay_counts(text_lines(spark, f"{run}/in/*", 1), f"{run}/t", f"{run}/ck", run_to_end=True)
    _run(query)
    metrics = query.lastProgress["observedMetrics"]["relay"]
    assert (metrics["forwarded"], metrics["rejected"]) == (1, 2)
    assert [tuple(r) for r in read_current(spark, f"{run}/t").collect()] == [(1, 2)]
