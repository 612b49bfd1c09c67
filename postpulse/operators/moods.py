"""The moods around a reply: its author's before it, and that of the post it answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(posts: DataFrame, carry: str, block_minutes: int = 60) -> DataFrame:
    """Add ``earlier``: the author's latest post strictly before each one, as (created_at, post_id, ``carry``).

    Of posts created at the same time the largest ``post_id`` counts. Posts without an event time
    have no earlier post and are none. An author's posts are cut into blocks of time. Each post
    looks inside its own block first and then at the last post of the blocks before, so a busy
    author is shared by many tasks.
    """
    own = F.struct("created_at", "post_id", carry)
    dated = posts.where("created_at is not null").withColumn(
        "_block", F.floor(F.unix_seconds("created_at") / (60 * block_minutes)))
    last = dated.groupBy("author_id", "_block").agg(F.max(own).alias("_last"))
    blocks = Window.partitionBy("author_id").orderBy("_block")
    before = last.select("author_id", "_block", F.lag("_last").over(blocks).alias("_before"))
    inside = (Window.partitionBy("author_id", "_block").orderBy(F.unix_micros("created_at"))
              .rangeBetween(Window.unboundedPreceding, -1))
    found = dated.withColumn("_inside", F.max(own).over(inside)).join(before, ["author_id", "_block"])
    found = found.select(*posts.columns, F.coalesce("_inside", "_before").alias("earlier"))
    undated = posts.where("created_at is null").withColumn("earlier", F.lit(None).cast(found.schema["earlier"].dataType))
    return found.unionByName(undated)


def reply_moods(posts: DataFrame) -> DataFrame:
    """Each reply's label beside its author's latest earlier one and that of the post answered.

    ``posts`` holds distinct, labelled posts. Every reply gives one row; what is missing is null.
    """
    replies = with_earlier(posts.select("post_id", "author_id", "created_at", "ref_type", "ref_post_id", "sentiment"),
                           "sentiment").where("ref_type = 'replied_to'")
    answered = posts.select(F.col("post_id").alias("ref_post_id"), F.col("sentiment").alias("answered_sentiment"))
    return replies.join(answered, "ref_post_id", "left").select(
        "post_id", "author_id", "sentiment", F.col("earlier.post_id").alias("earlier_post_id"),
        F.col("earlier.sentiment").alias("earlier_sentiment"), "answered_sentiment")
