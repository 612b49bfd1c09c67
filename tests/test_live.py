"""Live replies, flood alerts and trend lists over small made-up streams."""

import datetime as dt
import random

from postpulse.operators.hashtags import trending
from postpulse.session import work_dir
from postpulse.sources.streams import parquet_rows
from postpulse.streaming import live
from postpulse.streaming.jobs import read_files

START = dt.datetime(2026, 12, 20)
POSTS = ("post_id long, author_id long, text string, created_at timestamp, received_at timestamp, "
         "ref_type string, ref_post_id long")


def hour(h, seconds=0):
    return START + dt.timedelta(hours=h, seconds=seconds)


def stream(spark, run, batches):
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, POSTS).coalesce(1).write.parquet(f"{run}/in/c{i:03d}")
    return parquet_rows(spark, f"{run}/in/*", spark.createDataFrame([], POSTS).schema, 1)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_replies_meet_the_posts_they_answer(spark):
    run = work_dir(spark, "t-replies")
    reply = "replied_to"
    batches = [
        [(1, 10, "post", hour(0), hour(0), None, None), (2, 20, "early", hour(1), hour(1), reply, 5),
         (3, 20, "exactly a day", hour(24), hour(24), reply, 1)],
        [(4, 30, "a second too late", hour(24, 1), hour(25), reply, 1), (1, 10, "again", hour(0), hour(25), None, None),
         (5, 40, "delivered late", hour(0, 30), hour(26), None, None), (6, 40, None, None, hour(26), reply, 1)],
        [(2, 20, "again", hour(1), hour(27), reply, 5), (7, 50, "reply to a reply", hour(26), hour(27), reply, 3),
         (8, 50, "before its post", hour(0), hour(27), reply, 2), (9, 50, "quote", hour(2), hour(28), "quoted", 1)],
        [(10, 60, "too old on arrival", hour(1), hour(49, 1), reply, 1), (11, 60, "own", hour(50), hour(50), reply, 11)]]
    finish(live.start_live_replies(stream(spark, run, batches), f"{run}/t", f"{run}/ck", run_to_end=True, state_partitions=2))
    rows = read_files(spark, f"{run}/t", live.LIVE_REPLIES_SCHEMA).collect()
    assert sorted(map(tuple, rows)) == [
        (2, 5, 20, 40, "early", "delivered late", 3570.0), (3, 1, 20, 10, "exactly a day", "post", 86400.0),
        (7, 3, 50, 20, "reply to a reply", "exactly a day", 7200.0), (11, 11, 60, 60, "own", "own", 0.0)]


def alerts_of(rows):
    """Every alert on one author, each row looking back at all before it."""
    found, rows = [], sorted(rows)
    for i, (time, post_id) in enumerate(rows):
        count = len({p for t, p in rows[:i + 1] if t >= time - live.FLOOD_SPAN})
        if count >= 10 and (not found or time >= found[-1][0] + live.ALERT_PAUSE):
            found.append((time, post_id, count))
    return found


def test_watch_keeps_what_later_alerts_need():
    rng = random.Random(8)
    for _ in range(200):
        step = rng.choice([1, 5, 20]) * 60_000_000
        times = sorted(rng.randint(0, 600) * step for _ in range(rng.randint(1, 500)))
        rows = sorted((t, rng.randint(0, 300)) for t in times)
        watch, found = live.Watch(), []
        for time, post_id in rows:
            # As between two micro-batches: only the stored values go on, and only if still needed.
            stored = (list(watch.recent), list(watch.recent.values()), watch.alerted)
            watch = live.Watch(*stored) if watch.needed_until() >= time else live.Watch()
            count = watch.see(post_id, time)
            if count:
                found.append((time, post_id, count))
        assert found == alerts_of(rows)


def test_flood_alerts_across_batches(spark):
    run = work_dir(spark, "t-floods")
    posts = [(i, 1, None, None, hour(0, 60 * i), None, None) for i in range(12)]
    again = [(100 + i, 1, None, None, hour(24, 540 + i), None, None) for i in range(12)]
    few = [(200 + i % 9, 2, None, None, hour(0, i), None, None) for i in range(30)]
    batches = [posts[:5] + few, posts[5:], again[:3], again[3:]]
    finish(live.start_flood_alerts(stream(spark, run, batches), f"{run}/t", f"{run}/ck", run_to_end=True, state_partitions=2))
    assert sorted(map(tuple, read_files(spark, f"{run}/t", live.ALERT_SCHEMA).collect())) == [
        (1, hour(0, 540), 9, 10), (1, hour(24, 549), 109, 10)]


def test_many_authors_share_few_groups_of_state(spark):
    rng, run = random.Random(5), work_dir(spark, "t-many-authors")
    spans = [rng.choice([30, 300, 3000]) for _ in range(200)]
    posts = sorted({(rng.randrange(spans[a]), a, rng.randrange(40)) for a in range(200) for _ in range(40)})
    rows = [(1000 * a + i, a or None, None, None, hour(0, 60 * minute), None, None) for minute, a, i in posts]
    cuts = [next(i for i, p in enumerate(posts) if p[0] >= m) for m in (0, 20, 200, 1500)] + [len(rows)]
    query = live.start_flood_alerts(stream(spark, run, [rows[a:b] for a, b in zip(cuts, cuts[1:])]), f"{run}/t", f"{run}/ck",
                                    run_to_end=True, state_partitions=2)
    finish(query)
    expected = {(a or None, hour(0, t // 1_000_000), i, n) for a in range(200) for t, i, n in alerts_of(
        sorted((60_000_000 * minute, 1000 * a + i) for minute, b, i in posts if a == b))}
    assert set(map(tuple, read_files(spark, f"{run}/t", live.ALERT_SCHEMA).collect())) == expected
    assert len(expected) > 50


def test_state_has_a_row_per_group_of_authors(spark):
    run = work_dir(spark, "t-groups")
    rows = [(a, a, None, None, hour(0, 0), None, None) for a in range(3000)]
    query = live.start_flood_alerts(stream(spark, run, [rows]), f"{run}/t", f"{run}/ck", run_to_end=True, state_partitions=2)
    finish(query)
    assert 0 < query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] <= 1024


def test_trend_lists_cover_ten_minutes(spark):
    rows = [("#b", "2026-12-20 23:55:00", 2), ("#a", "2026-12-20 23:55:00", 1), ("#a", "2026-12-21 00:00:00", 1)]
    rows += [(f"#x{i}", "2026-12-22 00:00:00", 1) for i in range(12)]
    lists = {}
    for row in trending(spark.createDataFrame(rows, "hashtag string, window string, count long")).collect():
        lists.setdefault(row.minute, {})[row.rank] = (row.hashtag, row["count"])
    first = dt.datetime(2026, 12, 20, 23, 55)
    at = [lists.get(first + dt.timedelta(minutes=m)) for m in (-1, 0, 4, 5, 9, 10, 14, 15)]
    alone, both = {1: ("#b", 2), 2: ("#a", 1)}, {1: ("#a", 2), 2: ("#b", 2)}
    assert at == [None, alone, alone, both, both, {1: ("#a", 1)}, {1: ("#a", 1)}, None]
    assert lists[dt.datetime(2026, 12, 22, 0, 9)] == {i + 1: (t, 1) for i, t in enumerate(sorted(f"#x{i}" for i in range(12))[:10])}
