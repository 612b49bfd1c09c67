"""Feed envelopes and relayed wire lines: validation, unwrapping, parsing, encoding.

Lines are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps
JSON types, so "a JSON string", "a JSON null" and "a missing key" can be told apart
without a Python parser. Malformed lines parse to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.timefmt import iso_text, parse_iso_time

# Rejection reasons, in the order they are checked.
NOT_JSON, NO_DATA, MISSING_KEY = "not_json", "no_data", "missing_key"

# Members of ``data`` that the relay forwards.
WIRE_KEYS = ("text", "created_at")


def parsed(value: Column) -> Column:
    """The line as a VARIANT when it is one JSON object and nothing else, else null.

    The parser ignores what follows a complete value. So the line is parsed as the first element
    of an array whose second is the line's own checksum: anything else behind the object would
    take the checksum's place or close the array before it.
    """
    is_object = F.ltrim(value, F.lit(" \t\r\n")).startswith("{")
    mark = F.xxhash64(value)
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.try_variant_get(wrapped, "$[1]", "bigint") == mark
    return F.when(is_object & alone, _member(wrapped, "$[0]"))


def _member(v: Column, path: str) -> Column:
    """A member as VARIANT: SQL null when absent, a VARIANT null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _id(text: Column) -> Column:
    """An id from decimal text; anything else gives null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def envelope_checks(lines: DataFrame) -> DataFrame:
    """Add ``v`` (parsed line) and ``reason`` (null when the line is accepted)."""
    with_v = lines.withColumn("v", parsed(F.col("value")))
    data = _member(F.col("v"), "$.data")
    data_is_object = _json_type(data).startswith("OBJECT")
    missing = F.lit(False)
    for key in WIRE_KEYS:
        missing = missing | _member(F.col("v"), f"$.data.{key}").isNull()
    reason = (F.when(F.col("v").isNull(), F.lit(NOT_JSON))
              .when(data.isNull() | ~data_is_object, F.lit(NO_DATA))
              .when(missing, F.lit(MISSING_KEY)))
    return with_v.withColumn("reason", reason)


def rejected(lines: DataFrame) -> DataFrame:
    """Lines the relay drops, with the first reason that applies."""
    return envelope_checks(lines).where(F.col("reason").isNotNull()).select("line_id", "value", "reason")


def unwrap(lines: DataFrame, require_keys: bool = False) -> DataFrame:
    """``text`` and ``created_at`` of each envelope whose ``data`` is an object.

    Values are JSON-unescaped text; a missing member or JSON null gives null and
    ``created_at`` is not parsed. With ``require_keys`` only lines holding both keys
    (the relay's acceptance rule) are kept.
    """
    checked = envelope_checks(lines)
    keep = checked.where(F.col("reason").isNull()) if require_keys else \
        checked.where(F.col("reason").isNull() | (F.col("reason") == MISSING_KEY))
    return keep.select("line_id", _string(F.col("v"), "$.data.text").alias("text"),
                       _string(F.col("v"), "$.data.created_at").alias("created_at"))


def envelope_posts(lines: DataFrame, require_keys: bool = False, carry: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed post fields of every envelope whose ``data`` is an object.

    With ``require_keys`` only of those that the relay accepts. ``carry`` names columns of
    ``lines`` to copy.
    """
    checked = envelope_checks(lines)
    accepted = F.col("reason").isNull()
    keep = checked.where(accepted if require_keys else accepted | (F.col("reason") == MISSING_KEY))
    v = F.col("v")
    author = _string(v, "$.data.author_id")
    users = F.try_variant_get(v, "$.includes.users", "array<struct<id:string,username:string>>")
    match = F.get(F.filter(users, lambda u: u["id"] == author), 0)
    return keep.select(
        *carry,
        _id(_string(v, "$.data.id")).alias("post_id"),
        _id(author).alias("author_id"),
        _string(v, "$.data.text").alias("text"),
        parse_iso_time(_string(v, "$.data.created_at")).alias("created_at"),
        _string(v, "$.data.lang").alias("lang"),
        _string(v, "$.data.referenced_tweets[0].type").alias("ref_type"),
        _id(_string(v, "$.data.referenced_tweets[0].id")).alias("ref_post_id"),
        match["username"].alias("username"))


def wire_fields(value: Column) -> tuple[Column, Column]:
    """(text, created_at) of a wire line against the fixed two-field schema.

    ``text`` is kept only when it is a JSON string; ``created_at`` only when it is
    a string in strict ISO-8601 form with a zone. Anything else becomes null.
    """
    v = parsed(value)
    text_v = _member(v, "$.text")
    time_v = _member(v, "$.created_at")
    text = F.when(_json_type(text_v) == "STRING", _string(v, "$.text"))
    created = F.when(_json_type(time_v) == "STRING", parse_iso_time(_string(v, "$.created_at")))
    return text, created


def parse_wire(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One typed row per wire line; no line is dropped."""
    text, created = wire_fields(F.col("value"))
    return lines.select(*keep, text.alias("text"), created.alias("created_at"))


def encode_wire(text: Column, created_at: Column) -> Column:
    """One JSON object per line with exactly ``text`` and ``created_at``; nulls kept."""
    return F.to_json(F.struct(text.alias("text"), iso_text(created_at).alias("created_at")),
                     {"ignoreNullFields": "false"})


def relayed(lines: DataFrame) -> DataFrame:
    """Accepted feed lines as wire lines (column ``value``), as the relay passes them on."""
    v = F.col("v")
    fields = F.struct(_string(v, "$.data.text").alias("text"), _string(v, "$.data.created_at").alias("created_at"))
    return (envelope_checks(lines.select("value")).where("reason is null")
            .select(F.to_json(fields, {"ignoreNullFields": "false"}).alias("value")))
