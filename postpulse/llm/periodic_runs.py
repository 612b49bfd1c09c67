"""Periodic runs: stretches of words that repeat themselves three times or more.

A run of period q is found through the blocks inside it. Where a block of at least q words lies
in the run, its next occurrence is exactly q words further on: the occurrences form a
progression, whose step is the period. Blocks are laid out on a grid of doubling sizes, so that
every run holds one of the right size. The next occurrence comes from the suffix array: the
suffixes that begin with the block are neighbours there, and a wavelet tree over the array tells
the smallest position among them that is greater than the block's own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
SLICE_CHARS = 1 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class SuffixArray:
    """Sorted suffixes of a sequence whose last symbol occurs once.

    ``classes[k][i]`` numbers the 2**k symbols from position i on: equal numbers, equal symbols.
    They come from sorting by doubled prefixes, until all differ, and also measure common stretches.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        ordered = symbols[self.order]
        heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        rank = np.empty(n, np.int32)
        rank[self.order] = np.repeat(heads, np.diff(np.append(heads, n)))
        self.classes, open_slots = [rank], np.arange(n)
        while True:
            # Only suffixes that still share their class need sorting; they keep its slots.
            level = rank[self.order[open_slots]]
            shared = np.zeros(len(level) + 1, bool)
            shared[1:-1] = level[1:] == level[:-1]
            open_slots = open_slots[shared[1:] | shared[:-1]]
            if not len(open_slots):
                break
            at = self.order[open_slots]
            keys = rank[at].astype(np.int64) * n + rank[at + (1 << len(self.classes) - 1)]
            by_key = np.argsort(keys, kind="stable")
            self.order[open_slots], keys = at[by_key], keys[by_key]
            fresh = np.append(True, keys[1:] != keys[:-1])
            rank = rank.copy()
            rank[self.order[open_slots]] = open_slots[fresh][np.cumsum(fresh) - 1]
            self.classes.append(rank)

    def common_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, another position."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.classes) - 1, -1, -1):
            total += (self.classes[k][a + total] == self.classes[k][b + total]).astype(np.int64) << k
        return total

    def common_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``, a later position."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.classes) - 1, -1, -1):
            at = np.maximum(a - total - (1 << k), 0)
            same = (a - total >= 1 << k) & (self.classes[k][at] == self.classes[k][at + b - a])
            total += same.astype(np.int64) << k
        return total


class WaveletTree:
    """Answers, for stretches of an array of distinct numbers, which number comes next in value."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(len(values)).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, start: np.ndarray, stop: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest number above ``value`` in each stretch, or -1."""
        smaller, low, high = np.zeros(len(start), np.int64), start, stop
        for bit, zeros in self.levels:
            left, right = zeros[low], zeros[high]
            one = (value + 1 >> bit & 1).astype(bool)
            smaller += np.where(one, right - left, 0)
            low = np.where(one, low - left + zeros[-1], left)
            high = np.where(one, high - right + zeros[-1], right)
        found = np.flatnonzero(smaller < stop - start)
        nth, low, high = smaller[found], start[found], stop[found]
        number = np.zeros(len(found), np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[low], zeros[high]
            one = nth >= right - left
            number += one.astype(np.int64) << bit
            nth = np.where(one, nth - (right - left), nth)
            low = np.where(one, low - left + zeros[-1], left)
            high = np.where(one, high - right + zeros[-1], right)
        result = np.full(len(start), -1, np.int64)
        result[found] = number
        return result


def block_sizes(min_words: int, longest: int) -> Iterator[tuple[int, int]]:
    """Sizes of blocks and the distance between their starts.

    Sizes are 2**k and 1.5 * 2**k. A run's period is at most a size and above the one before; in
    three periods there is then room for a start on the grid whose block recurs inside the run.
    """
    size = 1 << (min_words // 3).bit_length() - 1
    yield size, max(1, size // 2)
    while 3 * size < longest:
        size = size * 3 // 2 if size & size - 1 == 0 and size > 1 else 1 << size.bit_length()
        yield size, max(1, 1 << size.bit_length() - 2)


def periodic_runs(symbols: np.ndarray, longest: int, min_words: int) -> np.ndarray:
    """All runs of at least ``min_words`` symbols and three periods, as (start, length, period) rows.

    ``longest`` bounds a run's length. Rows are ordered by start, then period.
    """
    suffixes = SuffixArray(symbols)
    order, n = suffixes.order.astype(np.int64), len(symbols)
    shared = np.zeros(n, np.int64)
    shared[1:] = suffixes.common_ahead(order[:-1], order[1:])
    if shared.max(initial=0) < min_words - min_words // 3:
        return np.zeros((0, 3), np.int64)  # a run shares that much with itself, one period on
    slots = np.empty(n, np.int64)
    slots[order] = np.arange(n)
    tree, found = WaveletTree(order), []
    for size, step in block_sizes(min_words, longest):
        edges = np.append(np.flatnonzero(shared < size), n)
        if len(edges) > n:
            break
        at = np.arange(0, n, step)
        group = np.searchsorted(edges, slots[at], side="right")
        start, stop = edges[group - 1], edges[group]
        several = stop - start > 1
        at = at[several]
        period = tree.successor(start[several], stop[several], at) - at
        near = (period > 0) & (period <= size)
        at, period = at[near], period[near]
        behind = suffixes.common_behind(at, at + period)
        length = behind + period + suffixes.common_ahead(at, at + period)
        runs = np.stack([at - behind, length, period], axis=1)
        found.append(runs[length >= np.maximum(min_words, 3 * period)])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _judge(doc_ids: list, texts: list[str], min_words: int) -> pa.RecordBatch:
    """Runs of some documents, which are searched as one sequence with a mark of its own after each."""
    numbers: dict[str, int] = {}
    words = [_WORD.findall(text) for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(counts + 1) - 1
    begins = ends - counts
    symbols = np.empty(ends[-1] + 1, np.int64)
    for begin, end, own in zip(begins.tolist(), ends.tolist(), words):
        symbols[begin:end] = [numbers.setdefault(w, len(numbers)) for w in own]
    symbols[ends] = len(numbers) + np.arange(len(ends))
    runs = periodic_runs(symbols, int(counts.max()), min_words)
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    owner = np.searchsorted(ends, runs[:, 0])
    offsets = np.searchsorted(owner, np.arange(len(ends) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                       ["start", "length", "period"])
    with_runs = np.diff(offsets) > 0
    collapsed = [" ".join(compress(own, kept[b:e]) if some else own)
                 for own, b, e, some in zip(words, begins, ends, with_runs)]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), spans),
         pa.array(collapsed, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, min_words: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of each document, and its text with every run cut to one period.

    Words are runs of characters other than ASCII white space. A periodic run is a longest
    stretch of words in which words ``period`` apart are equal, for its smallest such period,
    and which has at least ``min_words`` (3 or more) words and three periods. Runs may overlap.

    Returns one row per document: ``doc_id``, ``n_words``, ``runs`` by start and then period
    (each with ``start``, ``length`` and ``period`` in words), and ``collapsed``: the words that
    no run holds after its first period, joined by single spaces. Null, empty and blank texts
    have no words. Every input row gives one row, repeated ids too; other columns are ignored.
    No rows move between tasks. A task needs memory for about 500 bytes per word of its longest text.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if texts and size + len(text) > SLICE_CHARS:
                    yield _judge(doc_ids, texts, min_words)
                    doc_ids, texts, size = [], [], 0
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield _judge(doc_ids, texts, min_words)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(judge, SCHEMA)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one that repeats most often, and digests of runs and kept text.

    The strongest run has the greatest length in periods; of equals the first one counts.
    """
    def stronger(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = find_runs(docs).withColumn("best", F.aggregate("runs", nothing, stronger))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
