"""Similarity join of documents by the Jaccard index of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.components import components
from postpulse.llm.repeats import WindowHashes, mixed, word_symbols
from postpulse.llm.storage import read_documents, stored

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 4
STEP = 16  # MinHash values compared at a time
BLOCK = 256  # texts of one group that a task holds against another such block
BAND_BLOCK = 4096  # the same for the signatures of one band
TILE = 512  # signatures compared at a time
SKETCH_SCHEMA = "doc_id long, content long, content_size long, bands array<long>, signature binary"
PAIR_SCHEMA = "doc_id long, root long, links long"
MERGE_SCHEMA = "node long, root long"

_FACTORS = np.random.default_rng(96).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of each text's shingles; a text of fewer than five words is one shingle."""
    for text in texts.fill_null("").cast(pa.binary()):
        body = np.frombuffer(text.as_buffer(), np.uint8)
        words, _ = word_symbols(body, np.array([len(body)]))
        width = min(SHINGLE_WORDS, len(words))
        yield WindowHashes(words)(np.arange(len(words) - width + 1 if width else 0), width)


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After how many compared values a pair needs how many matches to stay.

    With any similarity equally likely beforehand, fewer matches leave a probability below
    ``tolerance`` that the pair reaches ``threshold``. Eight-bit values also agree by chance.
    """
    grid = np.linspace(0, 1, 2001)
    agree = np.clip(grid + (1 - grid) / 256, 1e-12, 1 - 1e-12)
    needed = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for matches in range(n + 1):
            weight = np.exp(matches * np.log(agree) + (n - matches) * np.log(1 - agree)
                            - matches * np.log(max(matches, 1) / n) - (n - matches) * np.log(max(n - matches, 1) / n))
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                break
        needed.append((n, matches))
    return needed


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part, rows = batch.slice(at, 512), []
            for shingles in shingle_sets(part.column(1)):
                values = shingles.astype(np.uint32)
                least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
                for k in range(0, len(values), 4096):
                    least = np.minimum(least, (_FACTORS[:, None] * values[k:k + 4096]).min(axis=1))
                keys = least.reshape(BANDS, ROWS).astype(np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
                bands = np.zeros(BANDS, np.uint64)
                for k in range(ROWS):
                    bands = mixed(bands + keys[:, k])
                content = WindowHashes(shingles)(np.array([0]), len(shingles))[0]
                rows.append((content.astype(np.int64), len(shingles), bands.view(np.int64),
                             mixed(least.astype(np.uint64)).astype(np.uint8).tobytes()))
            content, sizes, bands, signatures = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(content, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "content", "content_size", "bands", "signature"])


def _verifier(threshold: float):
    """Exact comparison of two blocks of one group, or of one block with itself."""
    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, block = (table.column(c).to_numpy() for c in ("doc_id", "block"))
        sets = [np.unique(s) for s in shingle_sets(table.column("text").chunk(0))]
        sizes = np.array([len(s) for s in sets])
        _, places = np.unique(np.concatenate(sets), return_inverse=True)
        owner, shared = np.repeat(np.arange(len(ids)), sizes), np.zeros((len(ids), len(ids)), np.float32)
        order = np.argsort(places, kind="stable")
        places, owner = places[order], owner[order]
        for low in range(0, int(places.max(initial=-1)) + 1, 8192):
            first, last = np.searchsorted(places, [low, low + 8192])
            part = np.zeros((len(ids), 8192), np.float32)
            part[owner[first:last], places[first:last] - low] = 1
            shared += part @ part.T
        linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if block.min() != block.max():
            linked &= block[:, None] != block  # pairs inside a block are another task's
        counts, roots = linked.sum(axis=1), ids.copy()
        while True:
            least = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
            if (least == roots).all():
                break
            roots = least
        return pa.table({"doc_id": ids, "root": roots, "links": counts.astype(np.int64)})

    return verify


def _merger(needed: list[tuple[int, int]]):
    """Links between the groups that the texts of one band lie in, found from all their signatures."""
    def merge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("root")
        groups, group = np.unique(table.column("root").to_numpy(), return_inverse=True)
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(group), -1)
        values = np.ascontiguousarray(signatures.T)
        block, joined = table.column("block").to_numpy(), np.arange(len(groups))
        left, right = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
        for i in range(0, len(left), TILE):
            for j in range(i if left[0] == right[0] else 0, len(right), TILE):
                a, b = left[i:i + TILE], right[j:j + TILE]
                alive = joined[group[a]][:, None] != joined[group[b]]
                matches = np.zeros(alive.shape, np.uint8)
                for n, least in needed:
                    if not alive.any():
                        break
                    for k in range(n - STEP, n):
                        matches += values[k, a][:, None] == values[k, b]
                    alive &= matches >= least
                x, y = np.nonzero(alive)
                x, y, roots = joined[group[a[x]]], joined[group[b[y]]], np.arange(len(groups))
                while (roots[x] != roots[y]).any():
                    least_root = np.minimum(roots[x], roots[y])
                    np.minimum.at(roots, x, least_root)
                    np.minimum.at(roots, y, least_root)
                joined = roots[joined]
        moved = joined != np.arange(len(groups))
        return pa.table({"node": groups[moved], "root": groups[joined[moved]]})

    return merge


def _facing_blocks(members: DataFrame, group: str, size: int) -> DataFrame:
    """Deal each group's texts into blocks of about ``size``, and bring any two blocks together as ``i`` and ``j``."""
    counts = members.groupBy(group).agg(F.ceil(F.count("*") / size).alias("blocks"))
    return (members.join(counts, group).withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
            .withColumn("facing", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumns({"i": F.least("block", "facing"), "j": F.greatest("block", "facing")}).drop("blocks", "facing"))


def join_similar(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """Find all documents whose shingle sets have a Jaccard index of at least ``threshold``.

    Texts with the same words in the same order are copies, and the smallest id stands for them.
    Texts that agree on a band of four MinHash values are held against the first and the last
    text of that band, which gathers most near copies into groups. Where a band's texts still lie
    in several groups, as when many long texts quote one passage, all of them are held against
    each other, and groups with a likely pair are merged. MinHash values are compared
    16 at a time, and a pair is dropped once the probability that it reaches the threshold falls
    below ``tolerance``. Inside the groups that remain, all different texts are compared exactly,
    in blocks of a bounded number of texts.

    Returns one row per input row with an id: ``doc_id``, ``class_id`` (the smallest id that
    links lead to, its own if it has none), ``text_id`` (the copy that stands for it) and
    ``n_links``, the number of different texts linked to its own. Null, empty and blank texts are
    copies of each other. Rows without an id are left out; rows that share an id count as one
    document with the links of all its texts; other columns are ignored. At the default
    threshold a pair right on it shares no band with a probability of three in a million, and is
    dropped by its MinHash values with one of seven in ten thousand, if nothing else joins its groups.
    """
    docs = docs.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    same = ["content", "content_size"]
    texts = stored(sketches.groupBy(*same).agg(F.min("doc_id").alias("text_id")), "firsts")
    members = stored(sketches.select("doc_id", *same).join(texts, same).select("doc_id", "text_id").distinct(), "members")
    firsts = (sketches.join(texts, same).where("doc_id = text_id").dropDuplicates(["doc_id"])
              .select("doc_id", "bands", "signature"))
    firsts = stored(firsts, "texts")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).where("low < high")
    pairs = (banded.join(ends, "band").select("doc_id", F.explode(F.array("low", "high")).alias("other"))
             .where("doc_id != other").select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
             .distinct())
    needed = least_matches(threshold, tolerance)

    @F.arrow_udf("boolean")
    def may_reach(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
        alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
        for n, least in needed:
            matches[alive] += (a[alive, n - STEP:n] == b[alive, n - STEP:n]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        stays = np.zeros(len(a), bool)
        stays[alive] = True
        return pa.array(stays)

    signed = firsts.select("doc_id", "signature")
    likely = (pairs.join(signed.toDF("a", "left"), "a").join(signed.toDF("b", "right"), "b")
              .where(may_reach("left", "right")).select("a", "b"))
    groups = stored(components(likely).toDF("doc_id", "root"), "groups")
    # The first and the last text of a band of three have met all others.
    grouped = stored(banded.join(ends.where("n > 3").select("band"), "band").join(groups, "doc_id", "left")
                     .select("doc_id", "band", F.coalesce("root", "doc_id").alias("root")), "banded")
    split = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    merged = (_facing_blocks(grouped.join(split.select("band"), "band"), "band", BAND_BLOCK).join(signed, "doc_id")
              .groupBy("band", "i", "j").applyInArrow(_merger(needed), MERGE_SCHEMA))
    groups = stored(components(groups.where("doc_id != root").union(merged)).toDF("doc_id", "root"), "groups")
    placed = _facing_blocks(groups, "root", BLOCK)
    verified = stored(placed.join(docs.dropDuplicates(["doc_id"]), "doc_id").groupBy("root", "i", "j")
                      .applyInArrow(_verifier(threshold), PAIR_SCHEMA), "verified")
    classes = components(verified.where("doc_id != root").select("doc_id", "root"))
    links = verified.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    linked = links.join(classes.toDF("doc_id", "class_id"), "doc_id", "left").withColumnRenamed("doc_id", "text_id")
    return (members.join(linked, "text_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("class_id", "text_id")).alias("class_id"), F.min("text_id").alias("text_id"),
        F.sum(F.coalesce("n_links", F.lit(0))).alias("n_links")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return join_similar(read_documents(spark, base_dir))
