"""Mixing of sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.running import running_total
from postpulse.llm.storage import read_documents, stored

SECTIONS = 16  # exponents tried at once: four bisection steps in one pass
PASSES = 6


def text_size(text: str = "text") -> Column:
    """Tokens of a text, taken as a quarter of its bytes; at least one."""
    return F.ceil((F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1) / 4).cast("long")


def temperature(totals: DataFrame, target_entropy: float, max_repetition: float) -> float:
    """The largest exponent whose weights reach the target entropy, raised if repetition demands it.

    ``target_entropy`` is a share of the largest possible entropy. ``max_repetition`` limits how
    often the smallest source may be repeated for each pass over the largest.
    """
    whole, largest, smallest, n = totals.agg(
        F.sum("total"), F.max("total"), F.min("total"), F.count("*")).first()
    if not n or n == 1 or largest == smallest:
        return 1.0
    share = F.col("total") / F.lit(float(whole))
    wanted = target_entropy * float(totals.select(F.log(F.lit(float(n)))).first()[0])
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        sums = totals.agg(*(F.sum(F.pow(share, F.lit(a))).alias(f"z{k}") for k, a in enumerate(tried)),
                          *(F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"s{k}") for k, a in enumerate(tried)))
        entropies = sums.select(*(F.log(f"z{k}") - a * F.col(f"s{k}") / F.col(f"z{k}")
                                  for k, a in enumerate(tried))).first()
        best = max((k for k, h in enumerate(entropies) if h >= wanted), default=0)
        low, high = tried[best], tried[min(best + 1, SECTIONS)]
    # (largest / smallest) ** (1 - exponent) is how often the smallest source is repeated.
    for_repetition = totals.select(
        1 - F.log(F.lit(float(max_repetition))) / F.log(F.lit(largest / smallest))).first()[0]
    return min(1.0, max(low, for_repetition))


def mix(docs: DataFrame, target_entropy: float = 0.9, max_repetition: float = 4.0,
        budget: int | None = None, seed: int = 17) -> DataFrame:
    """Repeat and thin out sources until their token shares follow tempered weights.

    A source's weight is its token share to the power of a temperature exponent, normalised. Its
    part of ``budget`` (tokens) is dealt as whole passes over its documents and one last partial
    pass. Without a budget the smallest one is taken that keeps every document at least once.
    Each pass is a permutation of blocks, and of the documents inside each block.

    Returns the input's columns with ``mix_pass`` (from 0) and ``mix_order``, by which to sort a
    pass; one row per copy. Null sources count as one source, null texts as one token. Repeated
    rows are chosen together. A document's place depends on its id, text and ``seed`` alone.
    """
    columns = docs.columns
    keyed = docs.withColumns({
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("\0")), "_size": text_size(),
        "_place": F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)})
    # Blocks of hashed places, fine enough for the largest source at any size of corpus.
    sizes = stored(keyed.groupBy("_source", F.shiftright("_place", 43).alias("_cell")).agg(
        F.sum("_size").alias("_size")), "block_sizes")
    totals = stored(sizes.groupBy("_source").agg(F.sum("_size").alias("total")), "totals")
    exponent = temperature(totals, target_entropy, max_repetition)
    weights = F.pow(F.col("total") / F.col("largest"), F.lit(exponent))
    shared = totals.join(F.broadcast(totals.agg(F.max("total").alias("largest"))))
    shared = shared.join(F.broadcast(shared.agg(F.sum(weights).alias("all_weights"))))
    # Without a budget the largest source has exactly one pass.
    quota = F.col("largest") * weights if budget is None else F.lit(float(budget)) * weights / F.col("all_weights")
    quotas = shared.select("_source", "total", F.round(quota).cast("long").alias("quota")).select(
        "_source", F.expr("quota div total").alias("_passes"), F.expr("quota % total").alias("_rest"))
    # The block in which a source's last pass ends, then the place inside it.
    ahead = running_total(sizes, ["_source"], F.shiftright("_cell", 10), [F.col("_cell")], "_size", "_ahead")
    edges = (ahead.join(quotas, "_source").where("_ahead <= _rest and _rest < _ahead + _size")
             .select("_source", "_cell", "_passes", (F.col("_rest") - F.col("_ahead")).alias("_left")))
    edges = stored(edges, "edges")
    inside = (keyed.select("_source", "_place", "_size", F.shiftright("_place", 43).alias("_cell"))
              .join(edges, ["_source", "_cell"]))
    inside = running_total(inside, ["_source"], F.col("_cell"), [F.col("_place")], "_size", "_ahead")
    ends = stored(inside.groupBy("_source").agg(
        F.min(F.when(F.col("_ahead") >= F.col("_left"), F.col("_place"))).alias("_end"),
        F.max("_cell").alias("_cell"), F.max("_passes").alias("_passes")), "ends")
    # A pass that ends with its block ends where the next block starts.
    ends = ends.select("_source", "_passes", F.coalesce(
        "_end", F.shiftleft(F.col("_cell") + 1, 43)).alias("_end"))
    copies = F.col("_passes") + (F.col("_place") < F.col("_end")).cast("long")
    return (keyed.join(ends, "_source").where(copies > 0)
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
            .withColumn("mix_order", F.struct(
                F.xxhash64("mix_pass", F.shiftright("_place", 43)).alias("block"),
                F.xxhash64("mix_pass", "_place").alias("place")))
            .select(*columns, "mix_pass", "mix_order"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents each pass takes, and in what order."""
    mixed = mix(read_documents(spark, base_dir))
    return mixed.select("doc_id", "source", text_size().alias("tokens"), "mix_pass",
                        F.col("mix_order.block").alias("block_order"), F.col("mix_order.place").alias("place_order"))
