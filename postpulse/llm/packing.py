"""Packing of tokenized documents into fixed windows with as little slack as possible."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.encoding import encoder
from postpulse.llm.storage import read_documents

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
POOL_PIECES = 4096
END_OF_TEXT = b"\0\0\0\0"


def fullest_choice(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``capacity`` best.

    Bit ``s`` of ``sums`` says that some choice of the lengths seen so far adds up to ``s``.
    Lengths join from the longest on, in doubling multiples, until the capacity is reached;
    walking back through the steps gives the counts.
    """
    within = (1 << (capacity + 1)) - 1
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, multiple = min(counts[length], capacity // length), 1
        while left > 0:
            multiple = min(multiple, left)
            steps.append((length, multiple, sums))
            sums |= (sums << (length * multiple)) & within
            left -= multiple
            multiple *= 2
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, defaultdict(int)
    for length, multiple, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += multiple
            total -= length * multiple
    return dict(chosen)


class _Packer:
    """Fills windows from a pool of document remainders, each shorter than a window."""

    def __init__(self, capacity: int, first_sequence: int, with_ids: bool):
        self.capacity, self.sequence, self.with_ids = capacity, first_sequence, with_ids
        self.pool: dict[int, list] = defaultdict(list)
        self.size, self.rows = 0, []
        self.pooled: set = set()

    def add(self, doc_id, ids: bytes) -> None:
        if doc_id in self.pooled:
            self.finish()  # another copy: what came before goes into sequences of its own
        if doc_id is not None:
            self.pooled.add(doc_id)
        tokens = len(ids) // 4
        whole = tokens - tokens % self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([(doc_id, start, ids[4 * start: 4 * (start + self.capacity)], tokens)])
        if tokens > whole:
            self.pool[tokens - whole].append((doc_id, whole, ids[4 * whole:], tokens))
            self.size += 1

    def _emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            row = (doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, self.sequence, offset)
            self.rows.append(row + (ids,) if self.with_ids else row)
            offset += len(ids) // 4
        self.sequence += 1

    def fill(self) -> None:
        """Emit every window that the pool can fill to the last token."""
        counts = {length: len(pieces) for length, pieces in self.pool.items()}
        while counts:
            choice = fullest_choice(counts, self.capacity)
            if sum(length * n for length, n in choice.items()) < self.capacity:
                break
            for _ in range(min(counts[length] // n for length, n in choice.items())):
                self._emit([self.pool[length].pop() for length, n in choice.items() for _ in range(n)])
            for length in choice:
                counts[length] = len(self.pool[length])
                if not counts[length]:
                    del counts[length], self.pool[length]
        self.size = sum(counts.values())

    def finish(self) -> None:
        """Cut what no choice fills exactly: whole windows, then powers of two."""
        self.fill()
        rest = [piece for pieces in self.pool.values() for piece in pieces]
        left = sum(len(ids) // 4 for _, _, ids, _ in rest)
        window = []
        room = size = min(self.capacity, 1 << (left.bit_length() - 1)) if left else 0
        while rest:
            doc_id, start, ids, tokens = rest.pop()
            take = min(room, len(ids) // 4)
            window.append((doc_id, start, ids[: 4 * take], tokens))
            if 4 * take < len(ids):
                rest.append((doc_id, start + take, ids[4 * take:], tokens))
            room -= take
            if not room:
                self._emit(window)
                left, window = left - size, []
                room = size = min(self.capacity, 1 << (left.bit_length() - 1)) if left else 0
        self.pool.clear()
        self.pooled.clear()
        self.size = 0


def pack(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, with_ids: bool = False,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, a power of two.

    Each document is its token ids followed by id 0. Its whole windows become sequences of their
    own; the remainders of a task's documents are combined by subset sums, so that windows close
    without slack. What is left at the end of a task is cut into windows and, at last, into
    sequences of falling powers of two, which need no padding.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence; ``with_ids``
    adds the ids as little-endian 32-bit integers. Null and empty texts are the closing id
    alone. Repeated rows and ids are packed once per row, and rows with the same id never share a
    sequence, so repeated passes over documents stay apart. Other columns are ignored.
    ``tokenizer`` is the folder of tokenizer files, by default the one TOKENIZER_DIR names.
    """
    schema = SCHEMA + ", ids binary" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64()] * 7 + [pa.binary()] * with_ids

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33, with_ids)

        def done() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode(text.as_py() or "").tobytes() + END_OF_TEXT)
                if packer.size >= POOL_PIECES:
                    packer.fill()
                if len(packer.rows) >= POOL_PIECES:
                    yield done()
        packer.finish()
        yield done()

    return (docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text")
            .mapInArrow(fill, schema))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack(read_documents(spark, base_dir))
