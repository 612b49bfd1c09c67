"""Post operators: reply chains against a brute-force walk, validation, approximations."""

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators import hashtags as H
from postpulse.operators.chains import chain_roots
from postpulse.operators.posts import dedupe, validate

D = dt.datetime


def _walk(refs, start):
    seen, node, depth = {start}, start, 0
    while refs.get(node) is not None and refs[node] in refs:
        node = refs[node]
        depth += 1
        if node in seen:
            return None, None, None
        seen.add(node)
    return node, depth, refs.get(node) is None


def test_chain_roots_match_brute_force(spark):
    refs = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 99,
            11: 10, 20: 21, 21: 22, 22: 20, 23: 22, 30: 30, 31: None, 32: 31}
    rows = [(k, v) for k, v in refs.items()] + [(3, 2), (11, 10)]
    df = spark.createDataFrame(rows, "post_id long, ref_post_id long").selectExpr("*", "0 as received_at")
    got = {r.post_id: (r.root_post_id, r.depth, r.complete) for r in chain_roots(df).collect()}
    assert got == {k: _walk(refs, k) for k in refs}


def test_validation_reasons(spark):
    rows = [(1, "ok", D(2026, 12, 20), D(2026, 12, 20, 0, 1)),
            (1, "ok", D(2026, 12, 20), D(2026, 12, 20, 0, 5)),
            (2, None, None, D(2026, 12, 20)),
            (3, "  \n", D(2026, 12, 20), D(2026, 12, 20, 0, 2, 1)),
            (4, "x", D(2026, 12, 20), D(2026, 12, 20, 0, 2, 0))]
    df = spark.createDataFrame(rows, "post_id long, text string, created_at timestamp, received_at timestamp")
    got = sorted((r.post_id, tuple(r.reasons)) for r in validate(df, F.monotonically_increasing_id()).collect())
    assert got == [(1, ("late", "repeat")), (2, ("null_created_at", "null_text")), (3, ("blank_text", "late"))]


def test_dedupe_keeps_first_received(spark):
    rows = [(1, "a", D(2026, 12, 20, 0, 3)), (1, "a", D(2026, 12, 20, 0, 1)), (2, "a", D(2026, 12, 20))]
    df = spark.createDataFrame(rows, "post_id long, text string, received_at timestamp")
    got = sorted(tuple(r) for r in dedupe(df).collect())
    assert got == [(1, "a", D(2026, 12, 20, 0, 1)), (2, "a", D(2026, 12, 20))]


def test_heavy_hitters_and_distinct_authors(spark):
    rows = [(i, i % 7, "#big " + ("#mid" if i % 10 == 0 else "#rare" + str(i))) for i in range(400)]
    df = spark.createDataFrame(rows, "post_id long, author_id long, text string")
    hh = {r.hashtag: r.est_count for r in H.heavy_hitters(df, 0.01).collect()}
    assert hh == {"#big": 400, "#mid": 40}
    da = {r.hashtag: r.est_authors for r in H.distinct_authors(df).collect()}
    assert da["#big"] == 7 and da["#mid"] == len({i % 7 for i in range(0, 400, 10)})


def test_quarantine_splits_copies(spark):
    from postpulse.plans.post_queries import passed, quarantine_posts, quarantined
    from postpulse.session import work_dir

    rows = [(1, "ok", D(2026, 12, 20), D(2026, 12, 20, 0, 1)), (1, "ok", D(2026, 12, 20), D(2026, 12, 20, 0, 1)),
            (2, "fine", D(2026, 12, 20), D(2026, 12, 20, 0, 1))]
    df = spark.createDataFrame(rows, "post_id long, text string, created_at timestamp, received_at timestamp")
    out = work_dir(spark, "t-quarantine")
    quarantine_posts(df, out, F.monotonically_increasing_id())
    clean = passed(spark, out)
    assert sorted(r.post_id for r in clean.collect()) == [1, 2]
    assert clean.columns == df.columns
    assert [tuple(r.reasons) for r in quarantined(spark, out).collect()] == [("repeat",)]


def test_earliest_row_of_a_post_sets_its_reference(spark):
    df = spark.createDataFrame([(1, None, 1), (2, 1, 5), (2, None, 3), (3, 2, 1)],
                               "post_id long, ref_post_id long, received_at long")
    assert sorted(tuple(r) for r in chain_roots(df).collect()) == [(1, 1, 0, True), (2, 2, 0, True), (3, 2, 1, True)]
