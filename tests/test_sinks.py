"""Exactly-once appends, atomic replacement, merges and the JDBC round trip."""

import datetime as dt
import glob
import uuid

from postpulse.session import work_dir
from postpulse.sinks.tables import (KEPT_SNAPSHOTS, append_batch, merge_counts, next_row_id, read_appended,
                                    read_current, replace_table, with_row_ids)


def test_replayed_batch_adds_nothing(spark):
    table = work_dir(spark, "t-append")
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "text string")
    for batch_id, new in ((0, True), (0, False), (1, True)):
        numbered = with_row_ids(rows, next_row_id(spark, table))
        assert append_batch(numbered, table, batch_id, id_col="id") == new
    out = read_appended(spark, table)
    assert out.count() == 6
    assert out.select("id").distinct().count() == 6
    assert sorted(r.batch_id for r in out.collect()) == [0, 0, 0, 1, 1, 1]


def test_uncommitted_folder_is_invisible(spark):
    table = work_dir(spark, "t-partial")
    rows = spark.createDataFrame([("a",)], "text string")
    append_batch(rows, table, 0)
    rows.write.parquet(f"{table}/batch_id=1")
    assert read_appended(spark, table).count() == 1


def test_replace_switches_whole_snapshot(spark):
    table = work_dir(spark, "t-replace")
    a = spark.createDataFrame([("#a", "2026-12-22 00:00:00", 1)], "hashtag string, window string, count long")
    b = spark.createDataFrame([("#a", "2026-12-22 00:00:00", 1), ("#b", "2026-12-24 00:00:00", 2)],
                              "hashtag string, window string, count long")
    replace_table(a, table)
    before = read_current(spark, table)
    replace_table(b, table)
    assert before.count() == 1
    assert sorted(tuple(r) for r in read_current(spark, table).collect()) == sorted(tuple(r) for r in b.collect())


def test_the_number_of_snapshots_stays_fixed(spark):
    table = work_dir(spark, "t-snapshots")
    for batch in range(8):
        replace_table(spark.range(batch + 1), table, batch)
    assert len(glob.glob(f"{table.removeprefix('file:')}/attempt=*")) == KEPT_SNAPSHOTS
    assert read_current(spark, table).count() == 8


def test_merge_is_once_per_batch(spark):
    table = work_dir(spark, "t-merge")
    stored = spark.createDataFrame([("#a", "w1", 2), ("#a", "w1", 1), ("#b", "w2", 5)],
                                   "hashtag string, window string, count long")
    new = spark.createDataFrame([("#a", "w1", 4), ("#c", "w3", 1)], "hashtag string, window string, count long")
    replace_table(stored, table)
    assert merge_counts(new, table, ("hashtag", "window"), 7)
    assert not merge_counts(new, table, ("hashtag", "window"), 7)
    got = {(r.hashtag, r.window): r["count"] for r in read_current(spark, table).collect()}
    assert got == {("#a", "w1"): 7, ("#b", "w2"): 5, ("#c", "w3"): 1}


def test_relay_writes_lines_in_line_order(spark, sf_dir):
    import glob
    import json

    from postpulse.plans.jobs import relay_lines
    from postpulse.sources.tables import read_table

    out = work_dir(spark, "t-relay")
    counts = relay_lines(read_table(spark, sf_dir, "feed_lines"), out)
    forwarded = spark.read.parquet(f"{out}/forwarded").orderBy("line_id").collect()
    local = out.replace("file:", "")
    lines = []
    for path in sorted(glob.glob(f"{local}/wire/part-*")):
        with open(path, encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    decoded = [json.loads(x) for x in lines]
    assert [(d["text"], d["created_at"]) for d in decoded] == [(r.text, r.created_at) for r in forwarded]
    assert all(set(d) == {"text", "created_at"} for d in decoded)
    total = read_table(spark, sf_dir, "feed_lines").count()
    assert counts["forwarded"] + counts["rejected"] == total == len(lines) + counts["rejected"]


def test_empty_partitioned_batch_commits_without_a_folder(spark):
    table = work_dir(spark, "t-empty")
    rows = spark.createDataFrame([("a", dt.date(2026, 12, 20))], "text string, d date")
    assert append_batch(rows, table, 0, partition_by=("d",))
    assert append_batch(rows.where("false"), table, 1, partition_by=("d",))
    assert not append_batch(rows.where("false"), table, 1, partition_by=("d",))
    assert [r.text for r in read_appended(spark, table).collect()] == ["a"]


def test_queries_with_equal_batch_numbers_keep_all_rows(spark):
    table = work_dir(spark, "t-two")
    rows = spark.createDataFrame([("a",)], "text string")
    assert append_batch(rows, table, 0, query="first") and append_batch(rows, table, 0, query="second")
    assert not append_batch(rows, table, 0, query="first")
    assert read_appended(spark, table).count() == 2


def test_ids_are_unique_over_thousands_of_partitions(spark):
    table = work_dir(spark, "t-ids")
    rows = spark.range(0, 5000, 1, 5000).selectExpr("cast(id as string) text")
    append_batch(with_row_ids(rows), table, 0, id_col="id")
    few = spark.range(3).selectExpr("cast(id as string) text")
    append_batch(with_row_ids(few, next_row_id(spark, table)), table, 1, id_col="id")
    ids = [r.id for r in read_appended(spark, table).select("id").collect()]
    assert len(ids) == len(set(ids)) == 5003


def test_empty_snapshot_may_be_partitioned(spark):
    table = work_dir(spark, "t-none")
    replace_table(spark.createDataFrame([], "text string, d date"), table, partition_by=("d",))
    assert read_current(spark, table).columns == ["text", "d"] and read_current(spark, table).count() == 0
