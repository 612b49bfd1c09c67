"""Batch jobs with several outputs: relay ingest, rule-filtered ingest, report
refreshes, the post backfill, merging counts into the hashtag table and the JDBC
round trip. Each writes under a folder it is given and returns its main result."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import hashtags as H
from postpulse.operators import reports as R
from postpulse.operators.posts import dedupe
from postpulse.operators.repair import differences, mended
from postpulse.operators.rules import match_rules, rule_versions
from postpulse.plans.common import load
from postpulse.operators.sentiment import score_rows
from postpulse.plans.sentiment_queries import STORED_COLUMNS
from postpulse.schemas import HASHTAG_TABLE, SENTIMENT_TABLE
from postpulse.session import use_utc, work_dir
from postpulse.sinks import jdbc
from postpulse.sinks.tables import ensure_table, merge_counts, read_current, replace_table, with_row_ids
from postpulse.sources import feed


# ---------------------------------------------------------------- relay ingest

def relay_lines(feed_lines: DataFrame, out_dir: str, files: int | None = None) -> dict:
    """Forward accepted feed envelopes as two-key JSON wire lines into a new folder.

    Writes ``wire/`` (text, one JSON object per line, files and lines in line id
    order), ``forwarded/`` (the same rows with their line id, Parquet) and
    ``quarantine/`` (rejected lines with the reason). Returns the forwarded and
    rejected counts, read from the written Parquet outputs. ``files`` sets how many
    range-ordered files the outputs have; by default as many as the larger of the
    input's partitions and the shuffle partitions, so each stays a bounded size.
    """
    spark = feed_lines.sparkSession
    if files is None:
        files = max(feed_lines.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    checked = feed.envelope_checks(feed_lines).cache()
    try:
        accepted = checked.where(F.col("reason").isNull()).select(
            "line_id",
            F.try_variant_get("v", "$.data.text", "string").alias("text"),
            F.try_variant_get("v", "$.data.created_at", "string").alias("created_at"))
        ordered = accepted.repartitionByRange(files, "line_id").sortWithinPartitions("line_id")
        ordered.write.parquet(f"{out_dir}/forwarded")
        forwarded = spark.read.parquet(f"{out_dir}/forwarded")
        wire = forwarded.select("line_id", F.to_json(F.struct("text", "created_at"),
                                                     {"ignoreNullFields": "false"}).alias("value"))
        (wire.repartitionByRange(files, "line_id").sortWithinPartitions("line_id")
         .select("value").write.text(f"{out_dir}/wire"))
        rejected = checked.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
        rejected.write.parquet(f"{out_dir}/quarantine")
        return {"forwarded": forwarded.count(),
                "rejected": spark.read.parquet(f"{out_dir}/quarantine").count()}
    finally:
        checked.unpersist()


def relay_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forwarded wire rows of the feed, after writing wire lines and quarantine."""
    out = work_dir(spark, "relay")
    relay_lines(load(spark, base_dir, "feed_lines"), out)
    return spark.read.parquet(f"{out}/forwarded")


# ---------------------------------------------------------- rule-filtered ingest

# Reference SQL (DuckDB): rule versions between change instants, matched at arrival.
RULE_FILTERED_POSTS_SQL = """
WITH inst AS (SELECT DISTINCT rule_id, changed_at AS t FROM rule_log),
state AS (SELECT i.rule_id, i.t,
                 arg_max(struct_pack(action := l.action, tag := l.tag, keyword := l.keyword, lang := l.lang,
                                     exclude := l.exclude), l.change_id) AS r
          FROM inst i JOIN rule_log l ON l.rule_id = i.rule_id AND l.changed_at <= i.t GROUP BY 1, 2),
versions AS (SELECT rule_id, r.action AS action, r.tag AS tag,
                    lower(regexp_replace(r.keyword, '^\\s+|\\s+$', '', 'g')) AS keyword, r.lang AS lang,
                    list_sort(list_distinct(coalesce(r.exclude, []))) AS exclude, t AS valid_from,
                    lead(t) OVER (PARTITION BY rule_id ORDER BY t) AS valid_to FROM state),
toks AS (SELECT DISTINCT post_id, received_at, lang, ref_type,
                UNNEST(regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}]+')) AS token
         FROM posts WHERE text IS NOT NULL),
m AS (SELECT t.post_id, t.received_at, v.tag FROM toks t JOIN versions v ON v.keyword = t.token
        AND v.action = 'add' AND (v.lang IS NULL OR v.lang = t.lang)
        AND (t.ref_type IS NULL OR NOT list_contains(v.exclude, t.ref_type))
        AND t.received_at >= v.valid_from AND (v.valid_to IS NULL OR t.received_at < v.valid_to)),
tagged AS (SELECT post_id, received_at, list_sort(list_distinct(list(tag))) AS tags FROM m GROUP BY 1, 2)
SELECT p.post_id, p.received_at, p.text, p.created_at, p.lang, p.ref_type, t.tags
FROM posts p JOIN tagged t USING (post_id, received_at)
"""

def filter_by_rules(posts: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Posts matching a rule active at their arrival, with the tags they matched."""
    versions = rule_versions(rule_log)
    return match_rules(posts, versions, at="received_at",
                       keep=("post_id", "received_at", "text", "created_at", "lang", "ref_type"))


def rule_filtered_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched posts written for the sentiment and hashtag jobs; returns them."""
    out = work_dir(spark, "matched-posts")
    matched = filter_by_rules(load(spark, base_dir, "posts"), load(spark, base_dir, "rule_log"))
    matched.write.parquet(out)
    return spark.read.parquet(out)


# -------------------------------------------------------------- report refresh

def refresh_sentiment_reports(table: DataFrame, reports_dir: str) -> None:
    """Write the five sentiment reports from one read of the sentiment table.

    All posts are sorted once into ``recent_posts``, with a folder per label, newest first. The
    timeline comes from its times and labels, and the shares from the timeline, which has a row
    per minute and label.
    """
    spark = table.sparkSession
    replace_table(R.sorted_posts(table), f"{reports_dir}/recent_posts", partition_by=("sentiment",))
    replace_table(R.timeline(read_current(spark, f"{reports_dir}/recent_posts")), f"{reports_dir}/sentiment_timeline")
    minutes = read_current(spark, f"{reports_dir}/sentiment_timeline")
    replace_table(R.shares(minutes, F.sum("n")), f"{reports_dir}/sentiment_shares")


def read_report(spark: SparkSession, reports_dir: str, name: str) -> DataFrame:
    """A stored report by its name. The lists of posts, ``recent_<label>``, are newest first."""
    if name in {f"recent_{label}" for label in R.LABELS}:
        return R.recent_posts(read_current(spark, f"{reports_dir}/recent_posts"), name.removeprefix("recent_"))
    return read_current(spark, f"{reports_dir}/{name}")


def refresh_hashtag_reports(table: DataFrame, reports_dir: str) -> None:
    """Write the three hashtag reports from one read of the hashtag table.

    The two top lists are taken from the snapshot as written.
    """
    replace_table(H.snapshot(table), f"{reports_dir}/hashtag_snapshot")
    stored = read_current(table.sparkSession, f"{reports_dir}/hashtag_snapshot")
    replace_table(H.top_hashtags(stored, 20), f"{reports_dir}/top_hashtags")
    replace_table(H.top_timeline(stored, 5), f"{reports_dir}/top_hashtag_timeline")


def sentiment_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the sentiment page; returns the shares report as written."""
    out = work_dir(spark, "sentiment-reports")
    refresh_sentiment_reports(load(spark, base_dir, "sentiment_log"), out)
    return read_current(spark, f"{out}/sentiment_shares")


def hashtag_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the hashtag page; returns the top 20 report as written."""
    out = work_dir(spark, "hashtag-reports")
    refresh_hashtag_reports(load(spark, base_dir, "hashtag_windows"), out)
    return read_current(spark, f"{out}/top_hashtags")


# ----------------------------------------------------------------- backfill

def backfill(posts: DataFrame, lexicon: DataFrame, out_dir: str) -> None:
    """Score every distinct post once and rebuild both result tables.

    Rows are de-duplicated by post id once; the sentiment table is stored by
    event date, and the hashtag minute table comes from the same distinct posts.
    Each run publishes a new snapshot of both tables, so a rerun replaces the
    previous result instead of adding to it. The distinct posts feed both writes,
    so they are kept (memory, then disk) for the job's duration rather than read
    and shuffled twice; a lost block is recomputed from the posts.
    """
    distinct_posts = dedupe(posts.select("post_id", "text", "created_at", "received_at")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = score_rows(distinct_posts, "post_id", lexicon).select(*STORED_COLUMNS)
        # Rows of a date meet in few files; adaptive execution splits a large date.
        dated = scored.withColumn("event_date", F.to_date("created_at")).hint("rebalance", F.col("event_date"))
        replace_table(dated, f"{out_dir}/sentiment", partition_by=("event_date",))
        replace_table(H.posts_minute_counts(distinct_posts), f"{out_dir}/hashtags")
    finally:
        distinct_posts.unpersist()


def backfill_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "backfill")
    backfill(load(spark, base_dir, "posts"), load(spark, base_dir, "lexicon"), out)
    return read_current(spark, f"{out}/sentiment").select(*STORED_COLUMNS)


# ------------------------------------------------------------------ rescoring

def rescore(table: DataFrame, lexicon: DataFrame, out_dir: str) -> None:
    """Score stored posts anew and publish them, and a count per old and new label.

    The old label stays as ``old_sentiment``; old scores have no influence.
    """
    kept = table.select("id", "text", "created_at", F.col("sentiment").alias("old_sentiment"))
    scored = score_rows(kept, "id", lexicon).select(
        "id", "text", "created_at", "old_sentiment", "sentiment", "neg", "neu", "pos", "compound")
    replace_table(scored, f"{out_dir}/sentiment")
    changes = (read_current(table.sparkSession, f"{out_dir}/sentiment")
               .groupBy("old_sentiment", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    replace_table(changes, f"{out_dir}/label_changes")


def rescored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored sentiment table as the current lexicon scores it."""
    out = work_dir(spark, "rescore")
    rescore(load(spark, base_dir, "sentiment_log"), load(spark, base_dir, "lexicon"), out)
    return read_current(spark, f"{out}/sentiment")


# ------------------------------------------------------------ creating tables

def described_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns and row counts of both result tables, created where they are absent.

    The store begins with a full hashtag table and no sentiment table.
    """
    store = work_dir(spark, "store")
    replace_table(load(spark, base_dir, "hashtag_windows").select("hashtag", "window", "count"), f"{store}/hashtags")
    for _ in range(2):
        ensure_table(spark, f"{store}/sentiment", SENTIMENT_TABLE)
        ensure_table(spark, f"{store}/hashtags", HASHTAG_TABLE)
    described = []
    for name in ("sentiment", "hashtags"):
        table = read_current(spark, f"{store}/{name}")
        columns = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("column_type"))
                            for i, (c, t) in enumerate(table.dtypes, start=1)))
        described.append(table.agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit(name).alias("table_name"), F.inline(columns), "n_rows"))
    return described[0].union(described[1])


# ---------------------------------------------------------- merge new minutes

def merge_post_minutes(stored: DataFrame, posts: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Publish the stored table merged with the minute counts of ``posts``.

    The stored rows become the table's first snapshot when it has none; the new
    counts are then merged as ``batch_id`` (a repeated id adds nothing).
    """
    spark = posts.sparkSession
    replace_table(stored.select("hashtag", "window", "count"), table_dir)
    merge_counts(H.posts_minute_counts(posts), table_dir, ("hashtag", "window"), batch_id)
    return read_current(spark, table_dir)


def hashtag_minutes_merged(spark: SparkSession, base_dir: str) -> DataFrame:
    table_dir = work_dir(spark, "hashtag-table")
    return merge_post_minutes(load(spark, base_dir, "hashtag_windows"),
                              load(spark, base_dir, "posts"), table_dir, batch_id=1)


# ------------------------------------------------------------------- JDBC

def sentiment_table_via_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the sentiment table to an embedded database and read it back on id ranges."""
    use_utc(spark)
    table = load(spark, base_dir, "sentiment_log")
    return jdbc.round_trip(table, jdbc.embedded_url(), "sentiment_rows",
                           column_types=jdbc.SENTIMENT_COLUMN_TYPES, num_partitions=8,
                           driver=jdbc.DERBY_DRIVER)


# ------------------------------------------------------------------- repair

def repair_stored_posts(lines: DataFrame, stored: DataFrame, lexicon: DataFrame, root: str) -> DataFrame:
    """Make the stored sentiment table hold each relayed line exactly as often as it was relayed.

    ``lines`` are parsed wire lines, ``stored`` is the sentiment table. The differences are written
    to ``root``/differences and returned. The repaired table becomes current in ``root``/repaired in
    one step, once a second comparison has found nothing.
    """
    spark = stored.sparkSession
    replace_table(differences(lines, stored), f"{root}/differences")
    found = read_current(spark, f"{root}/differences")
    stay, anew = mended(stored, found)
    free = (stored.agg(F.max("id")).first()[0] or 0) + 1
    scored = score_rows(with_row_ids(anew, free), "id", lexicon).select(*stored.columns)
    replace_table(stay.unionByName(scored), f"{root}/candidate")
    candidate = read_current(spark, f"{root}/candidate")
    if not differences(lines, candidate).isEmpty():
        raise RuntimeError(f"the repaired table in {root}/candidate still differs from the relayed lines")
    replace_table(candidate, f"{root}/repaired")
    return found
