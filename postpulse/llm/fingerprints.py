"""Compact document fingerprints whose overlap estimates how alike two texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postpulse.llm.repeats import WindowHashes, word_symbols

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20
COMPARED = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

# For each bin, the order in which it looks for another bin to borrow from.
_PROBES = np.argsort(np.random.default_rng(512).random((BINS, BINS)), axis=1).astype(np.int16)
_PRIORITY = np.argsort(_PROBES, axis=1).astype(np.int16)


def binned_minimums(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; an empty bin borrows from the first filled one it probes.

    Every bin has a random probe order of its own, the same for all documents, so that two
    documents that agree on the filled bins also agree on what they borrow.
    """
    hashes = np.sort(hashes)
    owner = (hashes >> np.uint64(55)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    least, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[owner[firsts]], filled[owner[firsts]] = hashes[firsts], True
    empty = np.flatnonzero(~filled)
    if len(firsts) < 64:
        full = owner[firsts]
        least[empty] = least[full[np.argmin(_PRIORITY[empty][:, full], axis=1)]]
        return least
    step = 0
    while len(empty):
        source = _PROBES[empty, step]
        ready = filled[source]
        least[empty[ready]] = least[source[ready]]
        empty, step = empty[~ready], step + 1
    return least


def _packed(hashes: np.ndarray) -> str:
    low = (binned_minimums(hashes) & np.uint64(15)).astype(np.uint8)
    return (low[0::2] << 4 | low[1::2]).tobytes().hex()


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Fingerprints of whole texts, as hexadecimal strings; texts without words give ''.

    Equal texts are fingerprinted once. A text of fewer than five words is one shingle.
    """
    coded = texts.fill_null("").dictionary_encode()
    raw = [t.encode() for t in coded.dictionary.to_pylist()]
    prints, at = [], 0
    while at < len(raw):
        stop, size = at, 0
        while stop < len(raw) and (stop == at or size + len(raw[stop]) <= 1 << 20):
            size, stop = size + len(raw[stop]), stop + 1
        words, ends = word_symbols(np.frombuffer(b"".join(raw[at:stop]), np.uint8),
                                   np.cumsum([len(r) for r in raw[at:stop]]))
        hashes = WindowHashes(words)
        for begin, end in zip(np.append(0, ends[:-1]), ends):
            if begin == end:
                prints.append("")
            else:
                width = min(SHINGLE_WORDS, end - begin)
                prints.append(_packed(hashes(np.arange(begin, end - width + 1), width)))
        at = stop
    return pa.array(prints, pa.string()).take(coded.indices)


def _likeness(a: str, b: str) -> float:
    if not a or not b:
        return float(a == b)
    differ = np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8)
    same = 1 - (np.count_nonzero(differ & 15) + np.count_nonzero(differ >> 4)) / BINS
    chance = 2.0 ** -BITS
    return max(0.0, (same - chance) / (1 - chance))


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common shingles, 0 to 1, from two columns of fingerprints.

    Unlike minimums still agree in their stored bits once in 16 times; the estimate takes that
    out. Two texts without words are alike (1), one without words is like no other (0).
    """
    return pa.array(map(_likeness, left.to_pylist(), right.to_pylist()), pa.float64())


def fingerprint(*texts: Column | str) -> Column:
    """An array with the fingerprint of each given text column.

    One-permutation hashing: each five-word shingle is hashed once and falls into one of 512
    bins, whose minimums are kept as four bits each. Null texts count as empty.
    """
    @F.arrow_udf("array<string>")
    def prints(*columns: pa.Array) -> pa.Array:
        rows = len(columns[0])
        flat = fingerprint_texts(pa.concat_arrays([c.cast(pa.string()) for c in columns]))
        order = np.arange(rows * len(columns)).reshape(len(columns), rows).T.ravel()
        offsets = pa.array(np.arange(0, rows * len(columns) + 1, len(columns), dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, flat.take(pa.array(order)))

    return prints(*texts)


def _in_slices(batches: Iterator[pa.RecordBatch], texts: slice) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about a megabyte, or a single longer row."""
    for batch in batches:
        ends = sum(np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
                   for column in batch.columns[texts])
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint texts and their edited versions, and say how alike they are.

    ``docs`` holds ``doc_id``, ``text``, ``edited_text`` and ``next_text``, another document to
    compare with. Nulls count as empty texts; every input row gives one row. Where one row's
    ``next_text`` is the text of a row nearby, it is fingerprinted once. Tasks work through
    their texts about a megabyte at a time.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_slices(batches, slice(3, 6)):
            prints = fingerprint_texts(pa.concat_arrays(rows.columns[3:6])).to_pylist()
            own, edited, following = (prints[i * rows.num_rows: (i + 1) * rows.num_rows] for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:3], pa.array(own, pa.string()), pa.array(edited, pa.string()),
                 pa.array(map(_likeness, own, edited), pa.float64()),
                 pa.array(map(_likeness, own, following), pa.float64())], COMPARED)

    edited = F.coalesce("edited_text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), F.length(F.coalesce("text", F.lit(""))).cast("long"),
        F.sha2(edited.cast("binary"), 256), "text", "edited_text", "next_text").mapInArrow(
        compare, "{} long, {} long, {} string, {} string, {} string, {} double, {} double".format(*COMPARED))
