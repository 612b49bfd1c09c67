"""Ranked search by words, in which documents with the same bag of words are scored once."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.storage import read_documents, stored

# Terms are letters, digits and all characters beyond ASCII; only A-Z are folded.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

BLOCK_CHARS = 1 << 22
_ADDENDS = 1 << 22
_NO_ID = -1 << 63  # sorts first

BAG_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
SCORE_SCHEMA = "item int, score long, first_id long, class_id long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLDED).split()


class Items:
    """A bounded block of search items: their vocabulary, and for each term the items that hold it."""

    def __init__(self, rows: list):
        held: dict = {}
        for item_id, text in rows:
            held.setdefault(item_id, set()).update(terms_of((text or "").encode()))
        self.ids = list(held)
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*held.values())))}
        pairs = np.array(sorted((self.numbers[t], i) for i, terms in enumerate(held.values()) for t in terms),
                         np.int64).reshape(-1, 2)
        self.holders = pairs[:, 1]
        self.starts = np.searchsorted(pairs[:, 0], np.arange(len(self.numbers) + 1))


def bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and how often it holds each term of a vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, offsets, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py() or b"")
                known = sorted((numbers[w], n) for w, n in Counter(words).items() if w in numbers)
                sizes.append(len(words))
                terms += [t for t, _ in known]
                counts += [n for _, n in known]
                offsets.append(len(terms))
            offsets = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, BAG_SCHEMA)


def _best(item: np.ndarray, score: np.ndarray, first_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each item: highest score, then lowest id."""
    order = np.lexsort((first_id, -score, item))
    ordered = item[order]
    place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[place < k]


def score_classes(classes: DataFrame, items: Items, weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best classes of each item among those of every task."""
    holders, starts, n_items = items.holders, items.starts, len(items.ids)
    step = max(1, _ADDENDS // max(1, len(holders)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64) for _ in range(4)]
        least = np.ones(n_items, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                first_id, class_id, mass = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
                sizes = np.diff(batch.column(3).offsets.to_numpy())
                term, count = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (3, 4))
                row = np.repeat(np.arange(batch.num_rows), sizes)
                value = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * mass[row]))
                # Each term of a class adds its value to all items that hold the term.
                spread = starts[term + 1] - starts[term]
                pair = np.repeat(np.arange(len(term)), spread)
                nth = np.arange(len(pair)) - np.repeat(np.cumsum(spread) - spread, spread)
                scores = np.zeros(batch.num_rows * n_items, np.int64)
                np.add.at(scores, row[pair] * n_items + holders[starts[term][pair] + nth], value[pair])
                good = np.flatnonzero(scores.reshape(-1, n_items) >= least)
                fresh = (good % n_items, scores[good], first_id[good // n_items], class_id[good // n_items])
                best = [np.concatenate(x) for x in zip(best, fresh)]
                kept = _best(*best[:3], k)
                best = [x[kept] for x in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == k)
                last = np.searchsorted(best[0], full, side="right") - 1
                least[full] = best[1][last]
        yield pa.RecordBatch.from_arrays([pa.array(best[0], pa.int32()), *map(pa.array, best[1:])],
                                         ["item", "score", "first_id", "class_id"])

    return classes.select("first_id", "class_id", "mass", "terms", "counts").mapInArrow(score, SCORE_SCHEMA)


def _first(rows: DataFrame, k: int, keys: list, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; tasks send no more than that of any group."""
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(rank) <= k)


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    spark = docs.sparkSession
    counted = stored(bags(docs, items.numbers), "bags")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # How much a document's length weighs, 100 on average; decimals keep the product from overflowing.
    mass = F.expr(f"10 + cast(90 * cast(n_terms as decimal(19)) * {n_docs} div {max(n_terms, 1)} as long)")
    counted = counted.where("size(terms) > 0").withColumn("mass", mass)
    bag = ["mass", "terms", "counts"]
    classes = stored(counted.groupBy(*bag).agg(F.count(F.lit(1)).alias("members"), F.min(F.coalesce("doc_id", F.lit(_NO_ID))).alias("first_id"))
                     .withColumn("class_id", F.monotonically_increasing_id()), "classes")
    holding = classes.select(F.explode("terms").alias("term"), "members").groupBy("term").agg(F.sum("members"))
    weights = np.zeros(len(items.numbers), np.int64)
    for term, documents in holding.collect():  # at most one row per term of the block
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents + 1)))

    order = [F.desc("score"), F.asc("first_id"), F.asc("class_id")]
    scored = score_classes(classes, items, weights, k)
    parts = _first(scored, k, ["item", F.pmod("class_id", F.lit(64))], order)
    winners = stored(_first(parts, k, ["item"], order).drop("rank"), "winners")
    wanted = stored(classes.join(winners.select("class_id").distinct(), "class_id").select("class_id", *bag), "wanted")
    members = _first(counted.join(wanted, bag).select("class_id", "doc_id"), k, ["class_id"], [F.asc("doc_id")], "nth")
    ids = spark.createDataFrame(list(enumerate(items.ids)), "item int, item_id long")
    found = _first(winners.join(members, "class_id"), k, ["item"], [F.desc("score"), F.asc("doc_id")])
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` documents that match each item's words best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Scores follow BM25 in whole numbers: rare terms weigh more, repeats count less and less, and
    long documents need more of them. Documents are reduced to the items' vocabulary; those with
    the same counts and length class form a class, which is scored once, and the best classes are
    expanded to their documents in the order of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Null texts have no terms, and documents without terms don't count. A match scores
    above 0; items without any have no rows. Rows of ``items`` with the same id form one item,
    rows of ``docs`` with the same id are documents of their own. Equal scores go by ``doc_id``,
    nulls first. Items are taken in blocks of about ``block_chars`` characters, which bounds
    what each task holds of them; every block takes a pass over the documents.
    """
    items = items.select(F.col("item_id").cast("long"), "text")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        results.append(_search_block(docs, Items(rows), k))
    return reduce(DataFrame.union, results)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
