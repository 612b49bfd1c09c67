"""The monitor application, the post archive and the database copy over small hand-made feeds."""

import json
import threading
import uuid

import pytest

from postpulse.session import use_utc, work_dir
from postpulse.sources.streams import parquet_rows
from postpulse.streaming import jobs as J


def _envelope(post_id, text, created="2026-12-20T10:00:30Z"):
    return json.dumps({"data": {"id": post_id, "text": text, "created_at": created}})


@pytest.fixture
def lexicon(spark):
    use_utc(spark)
    return spark.createDataFrame([("good", 2.0, "valence"), ("bad", -2.0, "valence")],
                                 "token string, valence double, kind string")


def _write(spark, folder, *batches):
    for i, batch in enumerate(batches):
        spark.createDataFrame([(x,) for x in batch], "value string").coalesce(1).write.text(f"{folder}/c{i}")


def test_archive_keeps_the_first_delivery(spark):
    use_utc(spark)
    run = work_dir(spark, "t-archive")
    rows = [[(1, _envelope("7", "first")), (2, _envelope("7", "second")), (3, "oops")],
            [(4, _envelope("7", "third")), (5, _envelope("x", "no id")), (6, _envelope("8", None, None))]]
    for i, batch in enumerate(rows):
        (spark.createDataFrame(batch, "line_id long, value string").selectExpr("line_id", "timestamp_seconds(0) received_at", "value")
         .coalesce(1).write.parquet(f"{run}/in/c{i}"))
    schema = spark.read.parquet(f"{run}/in/c0").schema
    for query in J.start_archive(parquet_rows(spark, f"{run}/in/*", schema, 1), run, f"{run}/ck", run_to_end=True):
        query.awaitTermination()
    assert {(r.post_id, r.line_id, r.text) for r in J.read_files(spark, f"{run}/posts", J.ARCHIVE_SCHEMA).collect()} == {(7, 1, "first"), (8, 6, None)}
    refused = {(r.line_id, r.reason) for r in spark.read.parquet(f"{run}/quarantine").collect()}
    assert {x[0] for x in refused} == {3, 5} and (5, "no_post_id") in refused
