"""Report operators on hand-made tables."""

import datetime as dt

from postpulse.operators import hashtags as H

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "text string, created_at timestamp, sentiment string, compound float"


def _posts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_top_k_breaks_ties_by_hashtag(spark):
    table = spark.createDataFrame([("#a", "w", 5), ("#c", "w", 3), ("#b", "w", 3)],
                                  "hashtag string, window string, count long")
    got = [(r.rank, r.hashtag) for r in H.top_hashtags(table, 2).collect()]
    assert got == [(1, "#a"), (2, "#b")]


def test_top_timeline_ranks_all_time(spark):
    table = spark.createDataFrame(
        [("#a", "2024-01-01 00:00:00", 3), ("#a", "2024-01-01 00:01:00", 2), ("#b", "2024-01-01 00:01:00", 4)],
        "hashtag string, window string, count long")
    got = [tuple(r) for r in H.top_timeline(table, 1).collect()]
    assert got == [("#a", "2024-01-01 00:00:00", 3), ("#a", "2024-01-01 00:01:00", 2)]
