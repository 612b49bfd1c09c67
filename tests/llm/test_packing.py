import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from postpulse.llm.encoding import TOKENIZER_FILE, encoder
from postpulse.llm.packing import fullest_choice, pack

# Made-up texts with the white space, contractions and scripts that splitting could get wrong.
TEXTS = [None, "", " ", "\n\n\n", "plain words only", "  two  spaces \n and\tlines\n\nhere  ", "it's we'll 'll x' s",
         "a\nb\nc", "a \nb\n c", "price 12 345.67 €! <|endoftext|>", "naïve 日本語 text with nbsp  x",
         "end\r\nof line\x1f sep\x85arated", "word " * 3000, "x", "!!?? ** a*b", "same text", "same text"]


TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def plain_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_own(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()[:300]
    for text in TEXTS + [r.text for r in rows]:
        assert encoder()(text or "").tolist() == plain_ids(text)


def test_choice_fills_as_well_as_any():
    assert fullest_choice({700: 1, 400: 1, 300: 2, 324: 1}, 1024) == {700: 1, 324: 1}
    assert sum(k * v for k, v in fullest_choice({600: 5, 100: 3}, 1024).items()) == 900
    assert fullest_choice({3: 400}, 1024) == {3: 341}


def test_round_trip_without_padding(spark):
    docs = [(i % 15, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, length string").repartition(3)
    rows = pack(df, capacity=64, with_ids=True).collect()
    sequences = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64 and end & (end - 1) == 0
    expected = sum(len(plain_ids(t)) + 1 for _, t, _ in docs)
    assert sum(r.length for r in rows) == expected
    single = [r for r in rows if r.doc_id is None]
    ids = b"".join(r.ids for r in sorted(single, key=lambda r: r.start))
    assert np.frombuffer(ids, "<u4").tolist() == plain_ids("no id") + [0]


def test_copies_never_share_a_sequence(spark):
    docs = [(i % 50, f"text {i % 50} " * (i % 50 + 1)) for i in range(400)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    pieces = {}
    for r in pack(df).collect():
        pieces.setdefault(r.sequence_id, []).append((r.doc_id, r.start))
    assert all(len({d for d, _ in p}) == len(p) for p in pieces.values())
    assert sum(map(len, pieces.values())) >= 400


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
