"""Streaming jobs: sentiment append, hashtag snapshots, de-duplication, roll-ups.

Every job has its own checkpoint folder. Plain appends go through Spark's file sink. Other sinks are written from ``foreachBatch``
keyed by query and micro-batch, so a batch replayed after a failure adds nothing to
its own output. The query's id comes from its checkpoint. Jobs fire every ten seconds of processing time by
default; ``run_to_end=True`` processes what is available and stops, for tests and
backfills.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from threading import Event

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postpulse.functions.text import extract_hashtags
from postpulse.functions.timefmt import MINUTE_TEXT_FORMAT, minute
from postpulse.operators import sentiment as S
from postpulse.operators.rules import match_rules, rule_versions
from postpulse.schemas import SENTIMENT_TABLE
from postpulse.sinks import jdbc
from postpulse.sinks.tables import (append_batch, merge_counts, next_row_id, read_appended, read_current,
                                    replace_table, with_row_ids)
from postpulse.sources import feed

TRIGGER_INTERVAL = "10 seconds"

BatchCallback = Callable[[DataFrame, int], None]
BatchHandler = Callable[[DataFrame, int, str], None]


def _trigger(run_to_end: bool) -> dict:
    return {"availableNow": True} if run_to_end else {"processingTime": TRIGGER_INTERVAL}


def _start(stream: DataFrame, name: str, checkpoint_dir: str, run_to_end: bool,
           handle: BatchHandler, output_mode: str = "append",
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``handle`` gets each batch, its number and the query's id.

    ``state_partitions`` sizes the shuffle (and so the state store) of a stateful
    query. Spark records it in the checkpoint on the first run and the query runs
    on a copy of the session taken at start, so the setting applies to this query
    only and the session's own value is restored right away.
    """
    known, ids = Event(), []

    def run(batch: DataFrame, batch_id: int) -> None:
        known.wait()  # the first batch may come before ``start`` returns
        handle(batch, batch_id, ids[0])

    def begin() -> StreamingQuery:
        query = writer.start()
        ids.append(str(query.id))
        known.set()
        return query

    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(**_trigger(run_to_end))
              .foreachBatch(run))
    return _with_state_partitions(stream.sparkSession, state_partitions, begin)


def _with_state_partitions(spark: SparkSession, state_partitions: int | None,
                           begin: Callable[[], StreamingQuery]) -> StreamingQuery:
    if not state_partitions:
        return begin()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return begin()
    finally:
        spark.conf.set(key, before)


def append_files(stream: DataFrame, name: str, table_dir: str, checkpoint_dir: str, run_to_end: bool = False,
                 state_partitions: int | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream's rows to a folder of Parquet files, each micro-batch exactly once.

    The folder keeps Spark's own log of committed files, which ``read_files`` follows.
    """
    writer = (stream.writeStream.queryName(name).format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir).trigger(**_trigger(run_to_end)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _with_state_partitions(stream.sparkSession, state_partitions, writer.start)


def read_files(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """The committed rows of a folder that ``append_files`` fills."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).parquet(table_dir).select(*schema.names)


def wire_posts(lines: DataFrame) -> DataFrame:
    """Typed (text, created_at) rows of a stream of wire lines; no line is dropped."""
    return feed.parse_wire(lines, keep=())


# ---------------------------------------------------------------- sentiment

SENTIMENT_OUTPUT = ("id", "text", "cleaned_text", "created_at", "sentiment", "neg", "neu", "pos", "compound")


class Lexicon:
    """A lexicon prepared once per query: written into the plan, or cached as a table to join."""

    def __init__(self, table: DataFrame, inline: bool = True):
        self.inline = S.InlineLexicon.load(table) if inline else None
        self.table = table if inline else table.cache()


def score_batch(batch: DataFrame, first_id: int, lexicon: Lexicon,
                keep: tuple[str, ...] = ("text", "created_at")) -> DataFrame:
    """Give each row of a micro-batch a unique id, then clean, score and label it.

    The ids derive from the batch's file splits, so the scoring branch and the
    join back see the same ids even when a lost task re-reads its split.
    """
    with_ids = with_row_ids(batch.select(*keep), first_id)
    return S.score_rows(with_ids, "id", lexicon.table,
                        inline=lexicon.inline if lexicon.inline is not None else False)


def _persisted(batch: DataFrame) -> DataFrame:
    """Keep a micro-batch in memory while several branches of one write read it;
    a lost block is recomputed from the batch's files."""
    return batch.persist()


def start_sentiment(lines: DataFrame, lexicon: DataFrame, table_dir: str, checkpoint_dir: str,
                    run_to_end: bool = False, after_commit: BatchCallback | None = None) -> StreamingQuery:
    """Clean, score and label every relayed line and append it to the sentiment table."""
    posts = wire_posts(lines)
    lex = Lexicon(lexicon)

    def handle(batch: DataFrame, batch_id: int, query: str) -> None:
        rows = _persisted(batch)
        try:
            first_id = next_row_id(batch.sparkSession, table_dir)
            scored = score_batch(rows, first_id, lex).select(*SENTIMENT_OUTPUT)
            append_batch(scored.withColumn("event_date", F.to_date("created_at")), table_dir,
                         batch_id, partition_by=("event_date",), query=query, id_col="id")
        finally:
            rows.unpersist()
        if after_commit is not None:
            after_commit(batch, batch_id)

    return _start(posts, "sentiment", checkpoint_dir, run_to_end, handle)


def read_sentiment_table(spark, table_dir: str) -> DataFrame:
    return read_appended(spark, table_dir, SENTIMENT_TABLE).select(*SENTIMENT_OUTPUT)


POST_SENTIMENT_OUTPUT = ("post_id", "text", "cleaned_text", "created_at", "sentiment",
                         "neg", "neu", "pos", "compound")


def start_post_sentiment(posts: DataFrame, lexicon: DataFrame, table_dir: str, checkpoint_dir: str,
                         run_to_end: bool = False) -> StreamingQuery:
    """Score each arriving post row and append it, by event date."""
    scored = S.score_rows(posts.select("post_id", "text", "created_at"), "post_id", lexicon,
                          inline=S.InlineLexicon.load(lexicon)).select(*POST_SENTIMENT_OUTPUT)
    return append_files(scored.withColumn("event_date", F.to_date("created_at")), "post-sentiment", table_dir,
                        checkpoint_dir, run_to_end, partition_by=("event_date",))


def start_sentiment_rollup(posts: DataFrame, lexicon: DataFrame, table_dir: str, checkpoint_dir: str,
                           run_to_end: bool = False) -> StreamingQuery:
    """Keep per-minute label counts, adding each micro-batch's counts once per batch id."""
    lex = Lexicon(lexicon)

    def handle(batch: DataFrame, batch_id: int, query: str) -> None:
        scored = score_batch(batch, 0, lex, keep=("text", "created_at"))
        counts = (scored.groupBy(minute(F.col("created_at")).alias("truncated_created_at"), "sentiment")
                  .agg(F.count(F.lit(1)).alias("n")))
        merge_counts(counts, table_dir, ("truncated_created_at", "sentiment"), batch_id, count_col="n",
                     query=query)

    return _start(posts.select("text", "created_at"), "sentiment-rollup", checkpoint_dir, run_to_end, handle)


def start_rule_filter(posts: DataFrame, rule_log_path: str, table_dir: str, checkpoint_dir: str,
                      run_to_end: bool = False) -> StreamingQuery:
    """Keep posts matching a rule active when they arrived and append them, tagged.

    The rule log is read again for every micro-batch, so rule changes take effect
    without restarting the query.
    """
    def handle(batch: DataFrame, batch_id: int, query: str) -> None:
        spark = batch.sparkSession
        versions = rule_versions(spark.read.parquet(rule_log_path))
        matched = match_rules(batch, versions, at="received_at",
                              keep=("post_id", "received_at", "text", "created_at", "lang", "ref_type"))
        append_batch(matched, table_dir, batch_id, query=query)

    return _start(posts, "rule-filter", checkpoint_dir, run_to_end, handle)


# ------------------------------------------------------------------ hashtags

def minute_window_counts(posts: DataFrame) -> DataFrame:
    """Streaming count per hashtag and tumbling one-minute event-time window.

    Without a watermark the state keeps every window, so a late row of any age
    still updates its own minute.
    """
    occ = posts.select(F.explode(extract_hashtags(F.col("text"))).alias("hashtag"), "created_at")
    return (occ.where(F.col("created_at").isNotNull())
            .groupBy("hashtag", F.window("created_at", "1 minute").alias("window"))
            .agg(F.count(F.lit(1)).alias("count")))


def snapshot_rows(counts: DataFrame) -> DataFrame:
    """The stored shape: minute start as text, taken from the same row as its count."""
    return counts.select("hashtag", F.date_format("window.start", MINUTE_TEXT_FORMAT).alias("window"), "count")


def start_hashtags(lines: DataFrame, table_dir: str, checkpoint_dir: str, run_to_end: bool = False,
                   after_commit: BatchCallback | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """All-time hashtag minute counts; each micro-batch replaces the table with the
    whole snapshot."""
    counts = minute_window_counts(wire_posts(lines))

    def handle(batch: DataFrame, batch_id: int, query: str) -> None:
        replace_table(snapshot_rows(batch), table_dir, batch_id=batch_id, query=query)
        if after_commit is not None:
            after_commit(batch, batch_id)

    return _start(counts, "hashtags", checkpoint_dir, run_to_end, handle, output_mode="complete",
                  state_partitions=state_partitions)


def start_hashtag_counts(posts: DataFrame, table_dir: str, checkpoint_dir: str,
                         run_to_end: bool = False, ordered: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Complete-mode counts with window start and end, ordered by count descending."""
    counts = minute_window_counts(posts)
    if ordered:
        counts = counts.orderBy(F.desc("count"))

    def handle(batch: DataFrame, batch_id: int, query: str) -> None:
        rows = batch.select("hashtag", F.col("window.start").alias("window_start"),
                            F.col("window.end").alias("window_end"), "count")
        replace_table(rows, table_dir, batch_id=batch_id, query=query)

    return _start(counts, "hashtag-counts", checkpoint_dir, run_to_end, handle, output_mode="complete",
                  state_partitions=state_partitions)


def start_watermarked_hashtags(posts: DataFrame, table_dir: str, checkpoint_dir: str,
                               run_to_end: bool = False, delay: str = "2 minutes",
                               state_partitions: int | None = None) -> StreamingQuery:
    """Bounded-state minute counts: rows later than the watermark are dropped and a
    window's state is evicted once the watermark passes it. Updated rows of each
    micro-batch are appended as a change set keyed by batch id; readers keep the
    latest change per (hashtag, minute)."""
    counts = minute_window_counts(posts.withWatermark("created_at", delay))


    def handle(batch: DataFrame, batch_id: int, query: str) -> None:
        append_batch(snapshot_rows(batch), table_dir, batch_id, query=query)

    return _start(counts, "hashtags-watermarked", checkpoint_dir, run_to_end, handle, output_mode="update",
                  state_partitions=state_partitions)


def read_upserted(spark, table_dir: str, keys: tuple[str, ...] = ("hashtag", "window")) -> DataFrame:
    """The latest change per key of a change-set table."""
    changes = read_appended(spark, table_dir)
    cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*cols), F.col("batch_id")).alias("r")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[f"r.{c}" for c in cols])


# ------------------------------------------------------------ de-duplication

def earliest_of_batch(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Of the rows of a micro-batch that share ``key``, the one with the smallest ``order``.

    Needs no state. A task holds its share of one micro-batch, which the source's limit on
    files per trigger bounds.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            table = table.take(pc.sort_indices(table.select([key, order]), [(key, "ascending"), (order, "ascending")]))
            keys = table.column(key).to_numpy()
            yield from table.filter(pa.array(np.append(True, keys[1:] != keys[:-1])[:len(keys)])).to_batches()

    return rows.repartition(key).mapInArrow(reduce, rows.schema)


def first_arrivals(posts: DataFrame, forget_after: str | None = None) -> DataFrame:
    """A stream of posts in which each ``post_id`` passes once, the first time it arrives.

    State holds ids only. With ``forget_after`` an id is forgotten once ``received_at`` has moved on
    by that much; without it, never.
    """
    first = earliest_of_batch(posts, "post_id", "received_at")
    if forget_after is None:
        return first.dropDuplicates(["post_id"])
    return first.withWatermark("received_at", forget_after).dropDuplicatesWithinWatermark(["post_id"])


def start_dedupe(posts: DataFrame, table_dir: str, checkpoint_dir: str, run_to_end: bool = False,
                 state_partitions: int | None = None, forget_after: str | None = None) -> StreamingQuery:
    """Store each post once, as first received. ``posts`` come in the order of ``received_at``."""
    return append_files(first_arrivals(posts, forget_after), "dedupe-posts", table_dir, checkpoint_dir, run_to_end,
                        state_partitions)


# -------------------------------------------------------------------- ingest

def start_line_copy(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                    run_to_end: bool = False) -> StreamingQuery:
    """Store every streamed line exactly once, unchanged."""
    return append_files(lines.select("value"), "lines", table_dir, checkpoint_dir, run_to_end)


def relay_counts(lines: DataFrame) -> DataFrame:
    """Running forwarded and rejected counts of a stream of feed lines.

    Each micro-batch's counts are also published as the observed metric
    ``relay`` in the query progress.
    """
    checked = feed.envelope_checks(lines.select("value"))
    flagged = checked.select(F.col("reason").isNull().alias("ok")).observe(
        "relay", F.count_if(F.col("ok")).alias("forwarded"), F.count_if(~F.col("ok")).alias("rejected"))
    return flagged.agg(F.count_if(F.col("ok")).alias("forwarded"), F.count_if(~F.col("ok")).alias("rejected"))


def start_relay_counts(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                       run_to_end: bool = False) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int, query: str) -> None:
        replace_table(batch, table_dir, batch_id=batch_id, query=query)

    return _start(relay_counts(lines), "relay-counts", checkpoint_dir, run_to_end, handle,
                  output_mode="complete")


def tracked_lines(feed_lines: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Accepted feed lines that match a rule active at their ``received_at``, as wire lines."""
    posts = feed.envelope_posts(feed_lines, require_keys=True, carry=("value", "received_at"))
    return feed.relayed(match_rules(posts, rule_versions(rule_log), keep=("value",), at="received_at"))


def start_relay(feed_lines: DataFrame, root: str, checkpoint_dir: str, run_to_end: bool = False,
                rule_log_path: str | None = None) -> StreamingQuery:
    """Store accepted feed lines as wire lines in ``root``/relayed, malformed ones in ``root``/quarantine.

    With a rule log only lines that match a rule are relayed.
    """

    def handle(batch: DataFrame, batch_id: int, query: str) -> None:
        rows = _persisted(batch)
        try:
            passing = feed.relayed(rows) if rule_log_path is None else tracked_lines(
                rows, batch.sparkSession.read.parquet(rule_log_path))
            append_batch(passing, f"{root}/relayed", batch_id, query=query)
            refused = feed.envelope_checks(rows).where("reason is not null").select("value", "reason")
            append_batch(refused, f"{root}/quarantine", batch_id, query=query)
        finally:
            rows.unpersist()

    columns = ["value"] if rule_log_path is None else ["value", "received_at"]
    return _start(feed_lines.select(*columns), "relay", checkpoint_dir, run_to_end, handle)


ARCHIVE_SCHEMA = ("post_id long, line_id long, received_at timestamp, author_id long, username string, text string, "
                  "created_at timestamp, lang string, ref_type string, ref_post_id long")


def start_archive(feed_lines: DataFrame, root: str, checkpoint_dir: str, run_to_end: bool = False,
                  state_partitions: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep each post of the feed once, as first delivered, in ``root``/posts by event date.

    A second stream keeps the lines without a usable post in ``root``/quarantine, with the reason.
    ``feed_lines`` come in the order of their ``line_id``. State holds the ids of all archived
    posts, so a batch reads nothing of the archive. ``read_files`` reads both folders.
    """
    lines = feed_lines.select("line_id", "received_at", "value")
    posts = feed.envelope_posts(lines, require_keys=True, carry=("line_id", "received_at", "value"))
    columns = StructType.fromDDL(ARCHIVE_SCHEMA).names
    first = earliest_of_batch(posts.where("post_id is not null").select(*columns), "post_id", "line_id")
    first = first.dropDuplicates(["post_id"]).withColumn("event_date", F.to_date("created_at"))
    nameless = posts.where("post_id is null").select("line_id", "value", F.lit("no_post_id").alias("reason"))
    return (append_files(first, "archive", f"{root}/posts", f"{checkpoint_dir}/posts", run_to_end, state_partitions,
                         partition_by=("event_date",)),
            append_files(feed.rejected(lines).union(nameless), "archive-quarantine", f"{root}/quarantine",
                         f"{checkpoint_dir}/quarantine", run_to_end))


# ------------------------------------------------------- database and reports

def in_turn(*callbacks: BatchCallback | None) -> BatchCallback:
    """One callback that calls all those given."""
    def run(batch: DataFrame, batch_id: int) -> None:
        for callback in callbacks:
            if callback is not None:
                callback(batch, batch_id)
    return run


def database_copies(spark: SparkSession, posts_dir: str, hashtags_dir: str, url: str,
                    driver: str | None = None) -> tuple[BatchCallback, BatchCallback]:
    """Callbacks that copy each committed batch of the sentiment and hashtag tables to a database.

    Scored posts go to the database table ``sentiment`` by row id. The hashtag snapshot replaces
    ``hashtags`` in one transaction. A batch that runs again after a failure changes neither.
    """
    def copy_posts(_batch: DataFrame, batch_id: int) -> None:
        rows = read_appended(spark, posts_dir, SENTIMENT_TABLE, batch_id).select(*SENTIMENT_OUTPUT)
        jdbc.append_missing(rows, url, "sentiment", column_types=jdbc.SENTIMENT_COLUMN_TYPES, driver=driver)

    def copy_hashtags(_batch: DataFrame, _batch_id: int) -> None:
        jdbc.replace_rows(read_current(spark, hashtags_dir), url, "hashtags", driver)

    return copy_posts, copy_hashtags


def report_refreshes(spark: SparkSession, posts_dir: str, hashtags_dir: str,
                     reports_dir: str) -> tuple[BatchCallback, BatchCallback]:
    """Callbacks that refresh the five sentiment and the three hashtag reports in ``reports_dir``/<name>.

    Reports are computed from committed table snapshots only, so none reads a half-written batch.
    """
    from postpulse.plans.jobs import refresh_hashtag_reports, refresh_sentiment_reports

    def refresh_sentiment(_batch: DataFrame, _batch_id: int) -> None:
        refresh_sentiment_reports(read_sentiment_table(spark, posts_dir), reports_dir)

    def refresh_hashtags(_batch: DataFrame, _batch_id: int) -> None:
        refresh_hashtag_reports(read_current(spark, hashtags_dir), reports_dir)

    return refresh_sentiment, refresh_hashtags


def start_database_streams(lines: DataFrame, lexicon: DataFrame, root: str, checkpoint_root: str, url: str,
                           driver: str | None = None, run_to_end: bool = False,
                           state_partitions: int | None = None,
                           after_commit: BatchCallback | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Run the sentiment and hashtag jobs and copy each committed batch to a database.

    The tables under ``root`` (``tweets``, ``hashtags``) stay the record of what was processed.
    """
    posts, tags = database_copies(lines.sparkSession, f"{root}/tweets", f"{root}/hashtags", url, driver)
    return (start_sentiment(lines, lexicon, f"{root}/tweets", f"{checkpoint_root}/sentiment", run_to_end,
                            in_turn(posts, after_commit)),
            start_hashtags(lines, f"{root}/hashtags", f"{checkpoint_root}/hashtags", run_to_end,
                           in_turn(tags, after_commit), state_partitions=state_partitions))


def start_live_reports(lines: DataFrame, lexicon: DataFrame, root: str, run_to_end: bool = False,
                       state_partitions: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Run the sentiment and hashtag jobs over one line stream and refresh all eight
    reports after each committed micro-batch.

    Under ``root``: ``tweets`` and ``hashtags`` (the result tables), ``reports/<name>``
    (one snapshot table per report) and one checkpoint folder per query.
    """
    posts, tags = report_refreshes(lines.sparkSession, f"{root}/tweets", f"{root}/hashtags", f"{root}/reports")
    return (start_sentiment(lines, lexicon, f"{root}/tweets", f"{root}/ckpt-sentiment", run_to_end, posts),
            start_hashtags(lines, f"{root}/hashtags", f"{root}/ckpt-hashtags", run_to_end, tags,
                           state_partitions=state_partitions))


# As ``plans.jobs.read_report`` knows them.
REPORT_NAMES = ("sentiment_shares", "sentiment_timeline", "recent_positive", "recent_neutral",
                "recent_negative", "top_hashtags", "top_hashtag_timeline", "hashtag_snapshot")
