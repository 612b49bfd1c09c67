"""Exact search for windows of symbols that already occurred earlier in a corpus.

Both substring de-duplicators stand on this module. A window is ``length`` consecutive
symbols (bytes or words) of one document. It is *repeated* when the same symbols also start
earlier: in a document before it, or further to the front of its own document.

The search uses a difference cover: a set of residues modulo a period in which every
difference between two positions occurs. Two equal windows, wherever they start, then have
at least one pair of cover positions that lie equally deep inside both. So it is enough to

1. fingerprint a short piece of text at each cover position (a small share of all positions)
   and learn which pieces occur more than once in the corpus;
2. sort only those windows that hold such a piece, one block of buckets at a time.

Documents travel in chunks of about a megabyte. A chunk sends each bucket one packed array
of distinct fingerprints and gets one bit back for each, so a passage that a third of all
documents share costs one fingerprint per chunk, and no pair of documents is ever built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import stored

# Perfect difference sets: every residue but 0 is the difference of exactly one pair.
COVERS = {13: (0, 1, 3, 9), 73: (1, 2, 4, 8, 16, 32, 37, 55, 64)}

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = "chunk_id long, doc_ids array<long>, ends array<long>, body binary, n_bytes long"

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240_607).integers(0, 2**64, 256, dtype=np.uint64)
_power_cache: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_power_cache[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for slot, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _power_cache[slot] = np.cumprod(factors)
    return _power_cache


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WindowHashes:
    """64-bit fingerprints of any window over a run of symbols, from one pass of prefix sums."""

    def __init__(self, symbols: np.ndarray):
        self.inverse = _powers(len(symbols) + 1)[1]
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(len(symbols) + 1)[0][: len(symbols)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])


def byte_symbols(body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _BYTE_VALUES[body], ends


def word_bounds(body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words: runs without space, tab, line or page breaks."""
    inside = ~((body == 32) | ((body >= 9) & (body <= 13)))
    previous = np.zeros(len(body), bool)
    previous[1:] = inside[:-1]
    firsts = ends[:-1][ends[:-1] < len(body)]
    previous[firsts] = False  # a document's first byte starts a word of its own
    starts = np.flatnonzero(inside & ~previous)
    following = np.zeros(len(body), bool)
    following[:-1] = inside[1:]
    following[ends[(ends > 0)] - 1] = False
    return starts, np.flatnonzero(inside & ~following) + 1


def word_symbols(body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops = word_bounds(body, ends)
    return WindowHashes(_BYTE_VALUES[body])(starts, stops - starts), np.searchsorted(starts, ends)


def in_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored chunks of whole documents, in the order of their ids (nulls first).

    Null texts count as empty. Rows that share an id stay apart and are ordered by text.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        ids, parts, size, serial = [], [], 0, 0

        def chunk() -> pa.RecordBatch:
            ends = np.cumsum([len(p) for p in parts])
            return pa.RecordBatch.from_arrays(
                [pa.array([base + serial]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([b"".join(parts)], pa.binary()),
                 pa.array([size])], ["chunk_id", "doc_ids", "ends", "body", "n_bytes"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(),
                                    batch.column(1).cast(pa.binary()).to_pylist()):
                if ids and size + len(text) > CHUNK_BYTES:
                    yield chunk()
                    ids, parts, size, serial = [], [], 0, serial + 1
                ids.append(doc_id)
                parts.append(text)
                size += len(text)
        if ids:
            yield chunk()

    return stored(ordered.mapInArrow(pack, CHUNK_SCHEMA), "chunks")


class Chunk:
    """One chunk's symbols, with what its documents' bounds allow."""

    def __init__(self, row: dict, symbols_of: Callable):
        self.id = row["chunk_id"]
        self.doc_ids = row["doc_ids"]
        self.body = np.frombuffer(row["body"], np.uint8)
        self.ends = np.asarray(row["ends"], np.int64)
        self.symbols, self.stops = symbols_of(self.body, self.ends)
        self.begins = np.concatenate([[0], self.stops[:-1]]).astype(np.int64)
        self.room = np.repeat(self.stops, self.stops - self.begins)  # end of each symbol's document
        self.hashes = WindowHashes(self.symbols)


class Dealt:
    """Distinct keys of a chunk, ordered by the bucket that each belongs to."""

    def __init__(self, keys: np.ndarray, buckets: np.ndarray):
        distinct, self.first, self.inverse = np.unique(keys, return_index=True, return_inverse=True)
        owner = buckets[self.first]
        if len(owner) and -(1 << 15) <= owner.min() and owner.max() < 1 << 15:
            owner = owner.astype(np.int16)  # sorted by radix
        self.order = np.argsort(owner, kind="stable")
        self.keys = distinct[self.order]
        self.buckets, self.starts = np.unique(owner[self.order], return_index=True)
        self.stops = np.append(self.starts[1:], len(distinct)).astype(np.int64)

    def messages(self, chunk_id: int) -> pa.RecordBatch:
        width = self.keys.dtype.itemsize
        offsets = np.append(self.starts, len(self.keys)).astype(np.int32) * np.int32(width)
        blobs = pa.Array.from_buffers(pa.binary(), len(self.buckets),
                                      [None, pa.py_buffer(offsets), pa.py_buffer(self.keys)])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.buckets.astype(np.int32)),
             pa.array(np.full(len(self.buckets), chunk_id, np.int64)), blobs],
            ["bucket", "chunk_id", "keys"])

    def _spread(self, answers: dict[int, tuple[bytes, bytes]], part: int) -> np.ndarray:
        found = np.zeros(len(self.keys), bool)
        for bucket, start, stop in zip(self.buckets.tolist(), self.starts, self.stops):
            if bucket in answers:
                bits = np.frombuffer(answers[bucket][part], np.uint8)
                found[self.order[start:stop]] = np.unpackbits(bits, count=stop - start)
        return found[self.inverse]

    def seen_before(self, answers: dict) -> np.ndarray:
        """For each key as given: whether it occurs earlier, in this chunk or before it."""
        return self._spread(answers, 0) | (self.first[self.inverse] != np.arange(len(self.inverse)))

    def seen_elsewhere(self, answers: dict) -> np.ndarray:
        """For each key as given: whether it occurs anywhere else."""
        return self._spread(answers, 1) | (np.bincount(self.inverse, minlength=1)[self.inverse] > 1)


MESSAGE_SCHEMA = "bucket int, chunk_id long, keys binary"
ANSWER_SCHEMA = "chunk_id long, bucket int, before binary, elsewhere binary"


def _answer(bucket: pa.Table) -> pa.Table:
    """Sort one bucket's keys; say which occur in an earlier chunk, and which in any other."""
    bucket = bucket.sort_by("chunk_id").combine_chunks()
    width = np.uint64 if bucket.column("bucket")[0].as_py() < 0 else np.uint32
    blobs = bucket.column("keys").to_pylist()
    keys = np.frombuffer(b"".join(blobs), width)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    before, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    elsewhere[order[:-1]] = same
    elsewhere |= before
    ends = np.cumsum([len(b) // width().itemsize for b in blobs])
    cut = [(e - len(b) // width().itemsize, e) for b, e in zip(blobs, ends)]
    return pa.table({
        "chunk_id": bucket.column("chunk_id"), "bucket": bucket.column("bucket"),
        "before": pa.array([np.packbits(before[s:e]).tobytes() for s, e in cut], pa.binary()),
        "elsewhere": pa.array([np.packbits(elsewhere[s:e]).tobytes() for s, e in cut], pa.binary())})


def _ask(chunks: DataFrame, messages_of: Callable, name: str) -> DataFrame:
    """Send each chunk's keys to their buckets and store the answers, one row per chunk."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from messages_of(_row(batch, k))

    answers = (chunks.mapInArrow(send, MESSAGE_SCHEMA).groupBy("bucket")
               .applyInArrow(_answer, ANSWER_SCHEMA))
    return stored(answers.groupBy("chunk_id").agg(
        F.collect_list(F.struct("bucket", "before", "elsewhere")).alias(name)), name)


def _row(batch: pa.RecordBatch, k: int) -> dict:
    row = {}
    for name, column in zip(batch.schema.names, batch.columns):
        value = column[k]
        if name == "body":
            row[name] = value.as_buffer()
        elif name == "ends":
            row[name] = value.values.to_numpy()
        elif pa.types.is_list(column.type) and name != "doc_ids":
            row[name] = {} if value.values is None else {
                x["bucket"]: (x["before"], x["elsewhere"]) for x in value.values.to_pylist()}
        else:
            row[name] = value.as_py()
    return row


class Search:
    """The windows to look for, and how keys are dealt to buckets."""

    def __init__(self, symbols_of: Callable, length: int, period: int, n_buckets: int):
        self.symbols_of, self.length, self.n_buckets = symbols_of, length, n_buckets
        self.period, self.cover = period, np.array(COVERS[period])
        self.piece = length - period + 1  # a piece at a cover position fits into every window

    def cover_pieces(self, chunk: Chunk) -> tuple[np.ndarray, Dealt]:
        """Cover positions of a chunk, and the fingerprints of the pieces there."""
        n = len(chunk.symbols)
        at = (np.arange(0, n, self.period)[:, None] + self.cover).ravel()
        at = at[at < n]
        at = at[at + self.piece <= chunk.room[at]]
        keys = chunk.hashes(at, self.piece)
        buckets = (keys >> np.uint64(32)) % np.uint64(self.n_buckets)
        return at, Dealt(keys.astype(np.uint32), buckets.astype(np.int64))

    def copies(self, chunk: Chunk) -> Dealt:
        """Fingerprints of whole documents, for buckets with negative numbers."""
        lengths = chunk.stops - chunk.begins
        keys = mixed(chunk.hashes(chunk.begins, lengths) + lengths.astype(np.uint64))
        return Dealt(keys, -1 - (keys % np.uint64(self.n_buckets)).astype(np.int64))

    def candidates(self, chunk: Chunk, answers: dict) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows that hold a repeated piece, and which documents are copies."""
        copied = self.copies(chunk).seen_before(answers) & (chunk.stops - chunk.begins >= self.length)
        at, pieces = self.cover_pieces(chunk)
        at = at[pieces.seen_elsewhere(answers)]
        change = np.zeros(len(chunk.symbols) + 1, np.int32)
        np.add.at(change, np.maximum(at - self.period + 1, 0), 1)
        np.add.at(change, at + 1, -1)
        near = np.cumsum(change[:-1]) > 0
        near &= np.arange(len(near)) + self.length <= chunk.room
        near &= ~np.repeat(copied, chunk.stops - chunk.begins)
        return np.flatnonzero(near), copied

    def buckets(self, chunk: Chunk, starts: np.ndarray) -> np.ndarray:
        """The bucket of each window, by a second fingerprint."""
        twin = WindowHashes(mixed(chunk.symbols))
        return (twin(starts, self.length) % np.uint64(self.n_buckets)).astype(np.int64)

    def deal(self, chunk: Chunk, starts: np.ndarray, buckets: np.ndarray) -> Dealt:
        return Dealt(chunk.hashes(starts, self.length), -1 - buckets)


def find_repeats(docs: DataFrame, symbols_of: Callable, length: int, period: int,
                 finish: Callable[[Chunk, np.ndarray], pa.RecordBatch], schema: str,
                 blocks: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark every symbol that a repeated window covers and let ``finish`` make the rows.

    ``finish`` gets a chunk and a boolean array, true for covered symbols. Buckets grow in
    number with the corpus, so that each holds about a million keys whatever its size.
    """
    chunks = in_chunks(docs, id_col, text_col)
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    search = Search(symbols_of, length, period, max(512, total >> 21))

    def first_question(row: dict) -> Iterator[pa.RecordBatch]:
        chunk = Chunk(row, symbols_of)
        yield search.copies(chunk).messages(chunk.id)
        yield search.cover_pieces(chunk)[1].messages(chunk.id)

    pieces = _ask(chunks, first_question, "pieces")
    known = chunks.join(pieces.hint("shuffle_hash"), "chunk_id", "left")

    def block_question(block: int) -> Callable:
        def question(row: dict) -> Iterator[pa.RecordBatch]:
            chunk = Chunk(row, symbols_of)
            starts, _ = search.candidates(chunk, row["pieces"])
            buckets = search.buckets(chunk, starts)
            own = buckets % blocks == block
            yield search.deal(chunk, starts[own], buckets[own]).messages(chunk.id)
        return question

    for block in range(blocks):
        name = f"block_{block}"
        known = known.join(_ask(known.select("chunk_id", "doc_ids", "ends", "body", "pieces"),
                                block_question(block), name).hint("shuffle_hash"), "chunk_id", "left")

    def conclude(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = _row(batch, k)
                chunk = Chunk(row, symbols_of)
                starts, copied = search.candidates(chunk, row["pieces"])
                answers = {k: v for block in range(blocks) for k, v in row[f"block_{block}"].items()}
                starts = starts[search.deal(chunk, starts, search.buckets(chunk, starts)).seen_before(answers)]
                change = np.zeros(len(chunk.symbols) + 1, np.int32)
                change[starts] += 1
                change[starts + length] -= 1
                yield finish(chunk, (np.cumsum(change[:-1]) > 0)
                             | np.repeat(copied, chunk.stops - chunk.begins))

    return known.mapInArrow(conclude, schema)
