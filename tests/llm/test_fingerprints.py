import random

import pyarrow as pa

from postpulse.llm.fingerprints import compare_versions, fingerprint_texts


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_shared_shingles(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    rows = []
    for i in range(120):
        a = [word() for _ in range(rng.choice([8, 40, 400, 1500]))]
        cut = int(len(a) * rng.random())
        rows.append((i, " ".join(a), " ".join(a[:cut] + [word() for _ in a[cut:]]), " ".join(a), "x"))
    rows += [(None, None, "", None, "x"), (500, "", "some words", None, "x"), (500, "one", "one", "two", "x")]
    got = compare_versions(spark.createDataFrame(
        rows, "doc_id long, text string, edited_text string, next_text string, n_chars string")).collect()
    assert len(got) == len(rows)
    errors = []
    for (doc_id, text, edited, *_), r in zip(rows, got):
        a, b = shingles(text or ""), shingles(edited or "")
        errors.append(abs(r.near_edited - (len(a & b) / len(a | b) if a | b else 1)))
        assert r.doc_id == doc_id and r.n_chars == len(text or "")
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.03
    assert all(r.near_next == 1 for r in got[:120])


def test_equal_texts_have_equal_fingerprints():
    texts = ["a b c d e f g", None, "a b c d e f g", "", "long " * 40_000]
    prints = fingerprint_texts(pa.array(texts, pa.string())).to_pylist()
    assert prints[0] == prints[2] and prints[1] == prints[3] == "" and len(prints[4]) == 512
    assert fingerprint_texts(pa.array(texts[::-1], pa.string())).to_pylist() == prints[::-1]
