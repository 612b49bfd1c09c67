"""Removal of long byte strings that a corpus repeats, by blockwise suffix sorting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.repeats import Chunk, byte_symbols, find_repeats
from postpulse.llm.storage import read_documents

SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,stop:long>>, kept binary"


def remove_repeated_bytes(docs: DataFrame, length: int = 100, blocks: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that also starts earlier.

    Suffixes are sorted to the depth that matters, ``length`` bytes, one block of suffix
    buckets at a time; ``blocks`` sets how many blocks the sort takes, and with that the disk
    and memory in use at once. Which suffixes need sorting comes from the ranks of pieces at
    difference-cover positions, computed beforehand: a suffix without a repeated piece within
    reach has no equal and is never sent. Equal suffixes stand next to each other, whatever
    orders unequal ones, so fingerprints stand in for the bytes.

    ``length`` must be at least 73, the cover's period. Returns one row per document with its
    id, size in bytes, number of bytes removed, the maximal removed ``spans`` and the ``kept``
    bytes. Strings are judged on the input, never across documents. Null and empty texts, and
    texts shorter than ``length``, come back whole with no spans; of repeated texts the first
    stays. A repeated id gives one row per input row. Other columns of ``docs`` are ignored. A
    task needs memory for about 100 times its longest text.
    """
    def finish(chunk: Chunk, covered: np.ndarray) -> pa.RecordBatch:
        edge = np.zeros(len(covered) + 1, bool)
        edge[chunk.begins] = True  # spans end at a document's end
        before = np.concatenate([[False], covered[:-1]])
        after = np.concatenate([covered[1:], [False]])
        starts = np.flatnonzero(covered & (~before | edge[:-1]))
        stops = np.flatnonzero(covered & (~after | edge[1:])) + 1
        first = np.searchsorted(starts, np.append(chunk.begins, len(covered)))
        gone = np.concatenate([[0], np.cumsum(covered)])
        removed = gone[chunk.stops] - gone[chunk.begins]
        kept = chunk.body[~covered]
        kept_ends = np.append(0, np.cumsum(chunk.stops - chunk.begins - removed)).astype(np.int32)
        owner = np.repeat(chunk.begins, np.diff(first))
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - owner), pa.array(stops - owner)], ["start", "stop"])
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk.doc_ids, pa.int64()), pa.array(chunk.stops - chunk.begins), pa.array(removed),
             pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans),
             pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(kept_ends), pa.py_buffer(kept)])],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return find_repeats(docs, byte_symbols, length, 73, finish, SCHEMA, blocks, id_col, text_col)


def repeated_byte_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what stays."""
    return remove_repeated_bytes(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
