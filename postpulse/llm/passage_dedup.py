"""Removal of passages of words that a corpus repeats, by difference-cover anchors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.repeats import Chunk, find_repeats, word_bounds, word_symbols
from postpulse.llm.storage import read_documents

SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


def remove_repeated_passages(docs: DataFrame, words: int = 20, blocks: int = 1,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each word covered by a passage of ``words`` words that also starts earlier.

    Words are runs without white space, compared as they are. Anchors are hashed at cover
    positions only, 4 of every 13 words. Two equal passages share an anchor at the same depth,
    so each repeated anchor is extended to the passages that hold it, and only those are
    compared in full. ``words`` must be at least 13.

    Returns one row per document: its id, number of words, number removed, and the ``kept``
    words joined by single spaces. Passages are judged on the input, never across documents.
    Null, empty and blank texts have no words and give an empty ``kept``; of repeated texts the
    first stays. A repeated id gives one row per input row. Other columns of ``docs`` are
    ignored. A task needs memory for about 100 times its longest text.
    """
    def finish(chunk: Chunk, covered: np.ndarray) -> pa.RecordBatch:
        starts, stops = (x[~covered] for x in word_bounds(chunk.body, chunk.ends))
        gone = np.concatenate([[0], np.cumsum(covered)])
        removed = gone[chunk.stops] - gone[chunk.begins]
        left = np.append(0, np.cumsum(chunk.stops - chunk.begins - removed))
        # Copy each kept word and the byte after it, then turn that byte into a space.
        body = np.append(chunk.body, np.uint8(32))
        sizes = np.concatenate([[0], np.cumsum(stops - starts + 1)])
        index = np.arange(sizes[-1]) + np.repeat(starts - sizes[:-1], stops - starts + 1)
        text = body[index]
        text[sizes[1:] - 1] = 32
        text = text.tobytes()
        kept = [text[sizes[a]: max(sizes[b] - 1, sizes[a])].decode() for a, b in zip(left[:-1], left[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk.doc_ids, pa.int64()), pa.array(chunk.stops - chunk.begins), pa.array(removed),
             pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return find_repeats(docs, word_symbols, words, 13, finish, SCHEMA, blocks, id_col, text_col)


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, removed words, and a digest of the words that stay."""
    return remove_repeated_passages(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
