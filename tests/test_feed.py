"""Envelope validation and wire-line parsing. The lines are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from postpulse.sources import feed

ENVELOPES = [
    (1, '{"data":{"id":"1","text":"hi","created_at":"2024-01-01T00:00:05.000Z"}}', None),
    (2, '{"data":{"text":null,"created_at":"2024-01-01T00:00:05.000Z"}}', None),
    (3, '{"data":{"text":"hi"}}', "missing_key"),
    (4, '{"errors":[{"title":"x"}]}', "no_data"),
    (5, "oops", "not_json"),
    (6, "", "not_json"),
    (7, '{"data": [1, 2]}', "no_data"),
    (8, '{"data": {"text": "x", "created_at": "2024-01-01T00:00:05Z"', "not_json"),
]

WIRE = [
    (1, '{"text":"x","created_at":"2024-01-01T00:00:59.999Z"}', "x", dt.datetime(2024, 1, 1, 0, 0, 59, 999000)),
    (2, '{"text":"x","created_at":"2024-01-01T02:00:00+02:00"}', "x", dt.datetime(2024, 1, 1)),
    (3, '{"text":"x","created_at":"soon"}', "x", None),
    (4, '{"text":"x"}', "x", None),
    (5, "oops", None, None),
    (6, "", None, None),
    (7, '{"text":5,"created_at":"2024-01-01T00:00:00"}', None, None),
    (8, '{"text":"caf\\u00e9\\nline","created_at":null}', "café\nline", None),
]


def test_rejection_reasons(spark):
    lines = spark.createDataFrame([(i, v) for i, v, _ in ENVELOPES], "line_id long, value string")
    got = {r.line_id: r.reason for r in feed.rejected(lines).collect()}
    assert got == {i: reason for i, _, reason in ENVELOPES if reason}


def test_unwrap_keeps_present_nulls(spark):
    lines = spark.createDataFrame([(i, v) for i, v, _ in ENVELOPES], "line_id long, value string")
    got = {r.line_id: (r.text, r.created_at) for r in feed.unwrap(lines, require_keys=True).collect()}
    assert got == {1: ("hi", "2024-01-01T00:00:05.000Z"), 2: (None, "2024-01-01T00:00:05.000Z")}


def test_wire_parse_never_drops(spark):
    lines = spark.createDataFrame([(i, v) for i, v, _, _ in WIRE], "line_id long, value string")
    got = {r.line_id: (r.text, r.created_at) for r in feed.parse_wire(lines).collect()}
    assert got == {i: (t, c) for i, _, t, c in WIRE}


def test_json_lines_round_trip(spark):
    rows = [("a \"quoted\" ünïcode\nline 🎄", dt.datetime(2024, 1, 1, 0, 0, 0, 123456)), ("", None),
            (None, dt.datetime(2026, 12, 24, 23, 59, 59)), (None, None)]
    df = spark.createDataFrame(rows, "text string, created_at timestamp")
    lines = df.select("*", feed.encode_wire(F.col("text"), F.col("created_at")).alias("value"))
    text, created = feed.wire_fields(F.col("value"))
    for r in lines.select("text", "created_at", "value", text.alias("t2"), created.alias("c2")).collect():
        assert (r.t2, r.c2) == (r.text, r.created_at)
        assert "\n" not in r.value and '"text":' in r.value and '"created_at":' in r.value


def test_only_one_whole_object_counts(spark):
    from postpulse.session import use_utc

    use_utc(spark)
    # Made-up lines with text after the object, repeated keys and stray white space.
    good = '{"text": "a", "created_at": "2026-12-20T18:04:05Z"}'
    lines = [good, good + " junk", good + good, good + "," + good, good + ",", '{"text": "a", "text": "b"}',
             '{"text": "a", "created_at": "2026-12-20T18:04:05Z\\n"}', "  " + good + " ",
             good + "]", good + "] junk", good + "],[" + good, good + "}", good + ",1]", good + ",1"]
    rows = feed.parse_wire(spark.createDataFrame(list(enumerate(lines)), "line_id int, value string")).orderBy("line_id").collect()
    assert [r.text for r in rows] == ["a", None, None, None, None, "b", "a", "a"] + [None] * 6
    assert [r.created_at is not None for r in rows] == [True] + [False] * 6 + [True] + [False] * 6


def test_a_stream_rejects_what_follows_an_object(spark, tmp_path):
    from postpulse.sinks.tables import read_current
    from postpulse.sources.streams import text_lines
    from postpulse.streaming.jobs import start_relay_counts

    good = '{"data": {"text": "a", "created_at": "2026-12-20T18:04:05Z"}}'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.txt").write_text("\n".join([good, good + "]", good + "] junk", good + "],[" + good]))
    query = start_relay_counts(text_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/counts", f"{tmp_path}/ckpt", run_to_end=True)
    query.awaitTermination()
    assert tuple(read_current(spark, f"{tmp_path}/counts").first()) == (1, 3)


def test_ids_are_plain_digits(spark):
    line = '{"data": {"id": " 12 ", "author_id": "7", "text": "", "created_at": ""}}'
    row = feed.envelope_posts(spark.createDataFrame([(1, line)], "line_id int, value string")).first()
    assert row.post_id is None and row.author_id == 7
