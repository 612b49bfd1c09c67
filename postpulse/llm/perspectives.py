"""Dialogues rendered once from the perspective of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.running import running_total

TURNS_PER_BLOCK = 256


def _plain(text: Column) -> Column:
    """The text with a space inside whatever would read as the start or end of a turn."""
    return F.regexp_replace(text, r"<(?=\|im_(?:start|end)\|>)", "< ")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each conversation for every participant, who then speaks as the assistant.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. A turn by the ``speaker`` of the
    perspective is headed ``assistant``; the others are users under their own names; ``system``
    turns stay as they are and have no perspective of their own, unless nobody else speaks.

    Returns one row per turn and perspective: ``conv_id``, ``speaker``, ``turn``, the ``rendered``
    text, its ``offset`` in the rendered dialogue, and ``mask_start`` and ``mask_stop``, the
    characters of the dialogue to learn from (both null for turns by others). Rows in order of
    ``offset`` make up the dialogue, so one of any length is shared by many tasks. A null role
    is the participant ``unknown``; null texts are empty; repeated turns are kept, in order of
    role and text; other columns are ignored. Turn marks inside texts and names get a space, and
    line ends in names become spaces, so that nobody can speak as another participant.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\r\n\x{85}\x{2028}\x{2029}]", " ")
    turns = turns.select("conv_id", "turn", _plain(role).alias("role"), _plain(F.coalesce("text", F.lit(""))).alias("text"))
    roles = turns.groupBy("conv_id", "role").agg(F.lit(1).alias("one"))
    speakers = (roles.groupBy("conv_id").agg(F.max((F.col("role") != "system").cast("int")).alias("spoken"))
                .withColumnRenamed("conv_id", "owner"))
    speakers = (roles.join(speakers, F.col("conv_id").eqNullSafe(F.col("owner")))
                .where("role != 'system' or spoken = 0")
                .select(F.col("conv_id").alias("owner"), F.col("role").alias("speaker")))
    own = F.col("role") == F.col("speaker")
    header = (F.when(own, "<|im_start|>assistant\n").when(F.col("role") == "system", "<|im_start|>system\n")
              .otherwise(F.concat(F.lit("<|im_start|>user name="), "role", F.lit("\n"))))
    rendered = (turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("owner")))
                .withColumn("header", header)
                .select("conv_id", "speaker", "turn", "role", "text", own.alias("own"),
                        F.length("header").cast("long").alias("head"),
                        F.concat("header", "text", F.lit("<|im_end|>\n")).alias("rendered"))
                .withColumn("size", F.length("rendered").cast("long")))
    placed = running_total(rendered, ["conv_id", "speaker"], F.floor(F.col("turn") / TURNS_PER_BLOCK),
                           [F.col("turn"), F.col("role"), F.col("text")], "size", "offset")
    return placed.select(
        "conv_id", "speaker", "turn", "rendered", "offset",
        F.when(F.col("own"), F.col("offset") + F.col("head")).alias("mask_start"),
        F.when(F.col("own"), F.col("offset") + F.col("size") - 1).alias("mask_stop"))


def rotated_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conversations from the perspective of each participant."""
    return rotate_perspectives(spark.read.parquet(f"{base_dir.rstrip('/')}/conversations.parquet"))
