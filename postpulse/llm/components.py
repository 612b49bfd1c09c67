"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component, as ``node`` and ``root``.

    ``links`` holds two columns of ids. Each round a node takes the smallest root among its
    neighbours and then that root's own root, so long chains shrink by doubling steps.
    """
    a, b = links.columns
    both = stored(links.selectExpr(f"`{a}` node", f"`{b}` other").union(
        links.selectExpr(f"`{b}` node", f"`{a}` other")).distinct(), "links")
    roots = stored(both.groupBy("node").agg(F.min("other").alias("root"))
                   .select("node", F.least("node", "root").alias("root"), F.lit(True).alias("moved")), "roots")
    while roots.where("moved").limit(1).count():
        near = (both.join(roots.selectExpr("node other", "root"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        stepped = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        jumps = roots.selectExpr("node near", "root jump")
        roots = stored(stepped.join(jumps, "near").select(
            "node", F.col("jump").alias("root"), (F.col("jump") < F.col("root")).alias("moved")), "roots")
    return roots.select("node", "root")
