"""Streams that relate posts to each other as they arrive: replies, floods of posts, trends."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postpulse.operators.hashtags import trending
from postpulse.schemas import HASHTAG_TABLE
from postpulse.sinks.tables import read_current, replace_table
from postpulse.streaming.jobs import append_files, earliest_of_batch, start_hashtags

# ------------------------------------------------------------------- replies

LATEST_HOURS = 48
ANSWER_HOURS = 24

LIVE_REPLIES_SCHEMA = ("post_id long, ref_post_id long, author_id long, ref_author_id long, text string, "
                       "ref_text string, delay_seconds double")


def _timely_posts(posts: DataFrame) -> DataFrame:
    """Each post once, as first received, if it arrived within ``LATEST_HOURS`` of its event time.

    Arrivals are in order, so the watermark stays behind every row still to come and none is lost.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    timely = posts.where(delay.between(0, LATEST_HOURS * 3_600_000_000))
    return (earliest_of_batch(timely, "post_id", "received_at")
            .withWatermark("created_at", f"{LATEST_HOURS * 60 + 1} minutes").dropDuplicatesWithinWatermark(["post_id"]))


def replies_with_posts(posts: DataFrame) -> DataFrame:
    """Each reply beside the post it answers, whichever arrives first, if at most a day lies between them.

    Both sides wait in state until the watermark says that no partner can come any more.
    """
    columns = ("post_id", "author_id", "text", "created_at", "received_at", "ref_type", "ref_post_id")
    replies = _timely_posts(posts.select(*columns)).where("ref_type = 'replied_to'").select(
        "post_id", "ref_post_id", "author_id", "text", F.col("created_at").alias("replied_at"))
    answered = _timely_posts(posts.select(*columns)).select(
        F.col("post_id").alias("_id"), F.col("author_id").alias("ref_author_id"), F.col("text").alias("ref_text"), "created_at")
    in_time = F.expr(f"ref_post_id = _id AND replied_at >= created_at AND replied_at <= created_at + INTERVAL {ANSWER_HOURS} HOURS")
    delay = (F.unix_micros("replied_at") - F.unix_micros("created_at")) / F.lit(1e6)
    return replies.join(answered, in_time).select(
        "post_id", "ref_post_id", "author_id", "ref_author_id", "text", "ref_text", delay.alias("delay_seconds"))


def start_live_replies(posts: DataFrame, table_dir: str, checkpoint_dir: str, run_to_end: bool = False,
                       state_partitions: int | None = None) -> StreamingQuery:
    return append_files(replies_with_posts(posts), "live-replies", table_dir, checkpoint_dir, run_to_end, state_partitions)


# -------------------------------------------------------------------- floods

FLOOD_POSTS = 10
FLOOD_SPAN = 3_600_000_000       # microseconds
ALERT_PAUSE = 24 * FLOOD_SPAN
AUTHOR_GROUPS = 1024
NO_AUTHOR = -(1 << 63)           # posts without an author are watched as one author's

ALERT_SCHEMA = "author_id long, alerted_at timestamp, post_id long, n_posts long"


class Watch:
    """What later alerts on one author need: posts of the last hour and the time of the last alert."""

    def __init__(self, post_ids=(), times=(), alerted: int | None = None):
        self.recent = OrderedDict(zip(post_ids, times))
        self.alerted = alerted

    def see(self, post_id: int, time: int) -> int | None:
        """Take the author's next post; the number of posts in the last hour if that raises an alert."""
        if self.alerted is not None and time < self.alerted + ALERT_PAUSE - FLOOD_SPAN:
            return None  # too early to count for the next alert
        self.recent[post_id] = time
        self.recent.move_to_end(post_id)
        while next(iter(self.recent.values())) < time - FLOOD_SPAN:
            self.recent.popitem(last=False)
        count = len(self.recent)
        if count < FLOOD_POSTS or self.alerted is not None and time < self.alerted + ALERT_PAUSE:
            return None
        self.alerted = time
        self.recent.clear()
        return count

    def needed_until(self) -> int:
        last = next(reversed(self.recent.values()), 0)
        return max(last + FLOOD_SPAN, 0 if self.alerted is None else self.alerted + ALERT_PAUSE)


def _watch_authors(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts on a group of authors; state has their posts of the last hour and the times of their last alerts."""
    if state.hasTimedOut:
        state.remove()
        return
    *stored, alerted_authors, alerted_times = state.get if state.exists else ((),) * 5
    alerted, columns = dict(zip(alerted_authors, alerted_times)), ["author_id", "time", "post_id"]
    earlier = pd.DataFrame(dict(zip(columns, stored)), dtype=np.int64)
    rows = pd.concat([earlier, *(frame[columns] for frame in frames)]).sort_values(columns, ignore_index=True)
    authors, times, back = rows["author_id"].to_numpy(), rows["time"].to_numpy(), FLOOD_POSTS - 1
    crowded = (authors[back:] == authors[:-back]) & (times[back:] - times[:-back] <= FLOOD_SPAN)
    alerts = []
    for author, own in rows[rows["author_id"].isin(authors[back:][crowded])].groupby("author_id"):
        watch = Watch(alerted=alerted.get(author))
        for time, post_id in own[["time", "post_id"]].to_numpy().tolist():  # stored posts raise no alert again
            count = watch.see(post_id, time)
            if count is not None:
                alerts.append((author, time, post_id, count))
                alerted[author] = time

    watermark = state.getCurrentWatermarkMs() * 1000
    # An alert outlasts the stored posts that it kept from raising another.
    alerted = {author: time for author, time in alerted.items() if time + ALERT_PAUSE + FLOOD_SPAN >= watermark}
    newest = rows.groupby("author_id")["time"].transform("max").to_numpy()
    kept = rows[times >= np.maximum(newest, watermark) - FLOOD_SPAN].drop_duplicates(["author_id", "post_id"], keep="last")
    counts_from = [alerted[a] + ALERT_PAUSE - FLOOD_SPAN if a in alerted else 0 for a in kept["author_id"].tolist()]
    kept = kept[kept["time"].to_numpy() >= np.array(counts_from, np.int64)]
    state.update((*(kept[c].tolist() for c in columns), list(alerted), list(alerted.values())))
    needed_until = max(int(times.max()) + FLOOD_SPAN, max(alerted.values(), default=0) + ALERT_PAUSE + FLOOD_SPAN)
    state.setTimeoutTimestamp(max(needed_until // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    if alerts:
        yield pd.DataFrame(alerts, columns=["author_id", "time", "post_id", "n_posts"])


def flood_alerts(posts: DataFrame, groups: int = AUTHOR_GROUPS) -> DataFrame:
    """An alert when an author has ten posts or more within an hour, at most one a day per author.

    Posts come in the order of ``received_at``, and those received at the same time in the same
    micro-batch; redeliveries within the hour count once. Authors are watched in ``groups``, chosen by
    hash, as a call of Python per author would take most of the time; a checkpoint holds for one
    number of groups. Authors are forgotten when neither their last posts nor their last alert matter
    any more.
    """
    author = F.coalesce("author_id", F.lit(NO_AUTHOR))
    arrivals = posts.select(author.alias("author_id"), "post_id", "received_at", F.unix_micros("received_at").alias("time"),
                            F.pmod(F.hash("author_id"), F.lit(groups)).alias("author_group"))
    alerts = arrivals.withWatermark("received_at", "1 hour").groupBy("author_group").applyInPandasWithState(
        _watch_authors, "author_id long, time long, post_id long, n_posts long",
        "authors array<long>, times array<long>, post_ids array<long>, alerted_authors array<long>, alerted_times array<long>",
        "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select(F.nullif("author_id", F.lit(NO_AUTHOR)).alias("author_id"),
                         F.timestamp_micros("time").alias("alerted_at"), "post_id", "n_posts")


def start_flood_alerts(posts: DataFrame, table_dir: str, checkpoint_dir: str, run_to_end: bool = False,
                       state_partitions: int | None = None) -> StreamingQuery:
    return append_files(flood_alerts(posts), "flood-alerts", table_dir, checkpoint_dir, run_to_end, state_partitions)


# -------------------------------------------------------------------- trends

def start_trending(lines: DataFrame, root: str, checkpoint_dir: str, run_to_end: bool = False,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Count hashtags per minute in ``root``/hashtags and renew the lists in ``root``/trending with each micro-batch."""
    spark = lines.sparkSession

    def renew(_batch: DataFrame, _batch_id: int) -> None:
        replace_table(trending(read_current(spark, f"{root}/hashtags", HASHTAG_TABLE)), f"{root}/trending")

    return start_hashtags(lines, f"{root}/hashtags", checkpoint_dir, run_to_end, renew, state_partitions)
