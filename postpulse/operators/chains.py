"""Conversation roots: follow post references back to the earliest post present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_roots(posts: DataFrame) -> DataFrame:
    """Root post and hop count of every distinct post, by pointer doubling.

    Of the rows of one post the earliest received counts. Each round joins the posts whose
    chain is still open with the jumps found so far, doubling the distance every jump covers, so
    the number of rounds grows with the logarithm of the longest chain. Finished posts are
    written once; only open ones are carried on. A chain still open after its jumps cover more
    hops than there are posts must be in a cycle and gets nulls. Each round's table is
    checkpointed to cut the lineage.
    """
    nodes = (posts.groupBy("post_id").agg(F.min(F.struct("received_at", "ref_post_id")).alias("r"))
             .select("post_id", "r.ref_post_id").checkpoint())
    present = nodes.select(F.col("post_id").alias("nxt"))
    linked = nodes.where("ref_post_id is not null").join(present, F.col("ref_post_id") == F.col("nxt"))
    still = linked.select("post_id", F.col("nxt").alias("target"), F.lit(1).alias("depth")).checkpoint()
    roots = nodes.join(still.select("post_id"), "post_id", "left_anti")
    finished = roots.select("post_id", F.col("post_id").alias("target"), F.lit(0).alias("depth")).checkpoint()
    n_posts, covered = nodes.count(), 1
    while covered <= n_posts and not still.isEmpty():
        ahead = finished.withColumn("done", F.lit(True)).unionByName(still.withColumn("done", F.lit(False)))
        ahead = ahead.select(F.col("post_id").alias("via"), F.col("target").alias("t2"),
                             F.col("depth").alias("d2"), "done")
        stepped = still.join(ahead, F.col("target") == F.col("via")).select(
            "post_id", F.col("t2").alias("target"), (F.col("depth") + F.col("d2")).alias("depth"), "done").checkpoint()
        finished = finished.unionByName(stepped.where("done").drop("done"))
        still = stepped.where("not done").drop("done")
        covered *= 2
    refs = nodes.select(F.col("post_id").alias("target"), F.col("ref_post_id").isNull().alias("complete"))
    cycles = still.select("post_id", F.lit(None).cast("long").alias("root_post_id"),
                          F.lit(None).cast("int").alias("depth"), F.lit(None).cast("boolean").alias("complete"))
    return finished.join(refs, "target").select(
        "post_id", F.col("target").alias("root_post_id"), F.col("depth").cast("int").alias("depth"),
        "complete").unionByName(cycles)
