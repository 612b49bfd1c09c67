"""Who carries a topic: authors scored by the responses they draw, weighed by who responds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def responses(posts: DataFrame) -> DataFrame:
    """How often each author (``author_id``) responded to posts by another one (``answered_id``).

    Responses are counted per post and author first, so a post that everyone answers is joined with
    one row per author. Responses to oneself or to posts that are not there are left out.
    """
    answered = posts.select(F.col("post_id").alias("ref_post_id"), F.col("author_id").alias("answered_id"))
    per_post = posts.where("ref_post_id is not null").groupBy("ref_post_id", "author_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_post.join(answered, "ref_post_id").where("author_id <> answered_id")
            .groupBy("author_id", "answered_id").agg(F.sum("n").alias("n")))


def author_influence(posts: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Each author with ``n_responses`` to their posts and a ``score``; scores add up to 1.

    ``posts`` has one row per post. An author passes 85% of their score on to those they respond to,
    in proportion to the number of responses; what is left, and the 85% of authors who respond to
    nobody, goes to all authors in equal parts. The scores are the balance of this exchange. It is
    approached in rounds, until none changes any score by more than ``tolerance`` of its value.
    Only authors who were answered have a row in a round; all others share the same score.
    """
    pairs = responses(posts).checkpoint()
    authors = posts.select("author_id").distinct().checkpoint()
    n_authors = authors.count()
    given = pairs.groupBy("author_id").agg(F.sum("n").alias("given"))
    shares = pairs.join(given, "author_id").select(
        "author_id", "answered_id", (F.col("n") / F.col("given")).alias("share")).checkpoint()

    received = F.coalesce("received", F.lit(0.0))
    scores = pairs.groupBy(F.col("answered_id").alias("author_id")).agg(
        F.sum("n").alias("n_responses"), F.lit(0.0).alias("received")).checkpoint()
    base, change = 1 / max(n_authors, 1), 1.0
    while change > tolerance:
        passed_on = (shares.join(scores.select("author_id", "received"), "author_id", "left")
                     .groupBy(F.col("answered_id").alias("author_id"))
                     .agg(F.sum(F.col("share") * (base + DAMPING * received)).alias("passed_on")))
        stepped = scores.join(passed_on, "author_id").select(
            "author_id", "n_responses", F.col("passed_on").alias("received"),
            F.abs(F.col("passed_on") - F.col("received")).alias("moved")).checkpoint()
        total, moved = stepped.agg(F.sum("received"), F.max(F.col("moved") / F.col("received"))).first()
        scores, before = stepped.drop("moved"), base
        base = (1 - DAMPING * (total or 0.0)) / max(n_authors, 1)
        change = max(moved or 0.0, abs(base - before) / base)
    return authors.join(scores, "author_id", "left").select(
        "author_id", F.coalesce("n_responses", F.lit(0)).cast("long").alias("n_responses"),
        (base + DAMPING * received).alias("score"))
