"""Ingest queries: feed envelopes, wire lines, JSON lines and keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import rules as RU
from postpulse.plans.common import load
from postpulse.session import work_dir
from postpulse.sinks.tables import read_current, replace_table
from postpulse.sources import feed


def unwrapped_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.unwrap(load(spark, base_dir, "feed_lines"))


def malformed_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected feed lines with their reason, as written to the quarantine table."""
    out = work_dir(spark, "feed-quarantine")
    replace_table(feed.rejected(load(spark, base_dir, "feed_lines")), out)
    return read_current(spark, out)


def envelope_post_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.envelope_posts(load(spark, base_dir, "feed_lines"))


def parsed_wire_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.parse_wire(load(spark, base_dir, "wire_lines"))


def json_lines_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts encoded as wire lines, written as a text folder the streaming jobs can read,
    and decoded back with the wire parser."""
    posts = load(spark, base_dir, "posts").select("post_id", "received_at", "text", "created_at")
    lines = posts.select("post_id", "received_at",
                         feed.encode_wire(F.col("text"), F.col("created_at")).alias("value"))
    lines.select("value").write.text(work_dir(spark, "wire-lines"))
    text, created = feed.wire_fields(F.col("value"))
    return lines.select("post_id", "received_at", F.col("value").alias("line"),
                        text.alias("text"), created.alias("created_at"))


def active_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return RU.current_rules(load(spark, base_dir, "rule_log"))


def rule_matched_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = RU.current_rules(load(spark, base_dir, "rule_log"))
    return RU.match_rules(load(spark, base_dir, "posts"), rules)


def rule_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = RU.current_rules(load(spark, base_dir, "rule_log"))
    return RU.match_counts(load(spark, base_dir, "posts"), rules)


# Reference SQL (DuckDB) for the feed and wire parsers and the rule matcher.
_IS_OBJECT = "(json_type(j) = 'OBJECT')"
# Feed and wire lines with ``j``: the line when it is valid JSON, else null.
_FEED = "(SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_lines)"
_WIRE = "(SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM wire_lines)"
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"

PARSED_WIRE_LINES_SQL = f"""
SELECT line_id,
  CASE WHEN {_IS_OBJECT} AND json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
  CASE WHEN {_IS_OBJECT} AND json_type(j, '$.created_at') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(j, '$.created_at'), '{_ISO}')
       THEN TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ) END AS created_at
FROM {_WIRE}
"""

FEED_REJECTIONS_SQL = f"""
SELECT line_id, value, reason FROM (
  SELECT line_id, value,
    CASE WHEN {_IS_OBJECT} IS NOT TRUE THEN 'not_json'
         WHEN json_type(j, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
         WHEN json_type(j, '$.data.text') IS NULL OR json_type(j, '$.data.created_at') IS NULL
           THEN 'missing_key' END AS reason
  FROM {_FEED}) WHERE reason IS NOT NULL
"""

UNWRAPPED_ENVELOPES_SQL = f"""
SELECT line_id, json_extract_string(j, '$.data.text') AS text,
       json_extract_string(j, '$.data.created_at') AS created_at
FROM {_FEED} WHERE {_IS_OBJECT} AND json_type(j, '$.data') = 'OBJECT'
"""

FORWARDED_LINES_SQL = UNWRAPPED_ENVELOPES_SQL + """
  AND json_type(j, '$.data.text') IS NOT NULL AND json_type(j, '$.data.created_at') IS NOT NULL
"""

RELAY_COUNTS_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS forwarded, CAST(COUNT(*) FILTER (WHERE NOT ok) AS BIGINT) AS rejected
FROM (SELECT COALESCE({_IS_OBJECT} AND json_type(j, '$.data') = 'OBJECT'
              AND json_type(j, '$.data.text') IS NOT NULL
              AND json_type(j, '$.data.created_at') IS NOT NULL, false) AS ok FROM {_FEED})
"""

ENVELOPE_POST_FIELDS_SQL = f"""
SELECT line_id,
  TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS post_id,
  TRY_CAST(json_extract_string(j, '$.data.author_id') AS BIGINT) AS author_id,
  json_extract_string(j, '$.data.text') AS text,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.data.created_at'), '{_ISO}')
       THEN TRY_CAST(json_extract_string(j, '$.data.created_at') AS TIMESTAMPTZ) END AS created_at,
  json_extract_string(j, '$.data.lang') AS lang,
  json_extract_string(j, '$.data.referenced_tweets[0].type') AS ref_type,
  TRY_CAST(json_extract_string(j, '$.data.referenced_tweets[0].id') AS BIGINT) AS ref_post_id,
  list_filter(json_transform(json_extract(j, '$.includes.users'), '[{{"id":"VARCHAR","username":"VARCHAR"}}]'),
              lambda u: u.id = json_extract_string(j, '$.data.author_id'))[1].username AS username
FROM {_FEED} WHERE {_IS_OBJECT} AND json_type(j, '$.data') = 'OBJECT'
"""

_MATCHED_TAGS = """
rules AS ({rules}),
toks AS (SELECT DISTINCT post_id, received_at, lang, ref_type,
                UNNEST(regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{Nd}}]+')) AS token
         FROM posts WHERE text IS NOT NULL),
m AS (SELECT t.post_id, t.received_at, r.tag FROM toks t JOIN rules r ON r.keyword = t.token
        AND (r.lang IS NULL OR r.lang = t.lang)
        AND (t.ref_type IS NULL OR NOT list_contains(r.exclude, t.ref_type))),
tagged AS (SELECT post_id, received_at, list_sort(list_distinct(list(tag))) AS tags FROM m GROUP BY 1, 2)
""".format(rules=RU.CURRENT_RULES_SQL)

RULE_MATCHED_POSTS_SQL = "WITH " + _MATCHED_TAGS + """
SELECT p.post_id, p.received_at, t.tags FROM posts p JOIN tagged t USING (post_id, received_at)
"""

RULE_MINUTE_COUNTS_SQL = "WITH " + _MATCHED_TAGS + """
SELECT tag, minute, CAST(COUNT(DISTINCT post_id) AS BIGINT) AS n_posts FROM (
  SELECT p.post_id, date_trunc('minute', p.created_at) AS minute, UNNEST(t.tags) AS tag
  FROM posts p JOIN tagged t USING (post_id, received_at)) GROUP BY 1, 2
"""
