"""Both substring de-duplicators against a brute-force search over small made-up texts."""

import random
import re

import pytest

from postpulse.llm.passage_dedup import remove_repeated_passages
from postpulse.llm.suffix_dedup import remove_repeated_bytes


def brute_force(docs, symbols, length):
    """Symbols of each document, and whether an earlier equal window covers them."""
    seen, result = set(), []
    for _, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")):
        units = symbols(text or "")
        covered = [False] * len(units)
        for start in range(len(units) - length + 1):
            window = tuple(units[start:start + length])
            if window in seen:
                covered[start:start + length] = [True] * length
            seen.add(window)
        result.append((units, covered))
    return result


def made_up_corpus(seed):
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(15, 45))) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts.append(rng.choice(passages) if rng.random() < 0.5
                         else " ".join(rng.choices(words, k=rng.randint(1, 60))))
        texts.append(rng.choice([" ", "\n", "  ", ""]).join(parts))
    texts += [None, "", " \n\t ", texts[3], texts[3], "a" * 500, "ab" * 300, "one word " * 200]
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    return docs + [(6, texts[5]), (6, "another row with the same id"), (None, texts[7])]


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_brute_force(spark, seed):
    docs = made_up_corpus(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = remove_repeated_bytes(df.selectExpr("*", "1 as n_bytes", "2 as chunk_id"), blocks=3).collect()
    expected = []
    for (doc_id, _), (units, covered) in zip(
            sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")),
            brute_force(docs, lambda t: t.encode(), 100)):
        runs = "".join("x" if c else "." for c in covered)
        expected.append((doc_id, len(units), sum(covered), [m.span() for m in re.finditer("x+", runs)],
                         bytes(u for u, c in zip(units, covered) if not c)))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept))
                   for r in got], key=key) == sorted(expected, key=key)
    assert sum(r.n_removed for r in got) > 1000


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    docs = made_up_corpus(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = remove_repeated_passages(df).collect()
    expected = []
    for (doc_id, _), (units, covered) in zip(
            sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")),
            brute_force(docs, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 20)):
        expected.append((doc_id, len(units), sum(covered),
                         " ".join(u for u, c in zip(units, covered) if not c)))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert sum(r.n_removed for r in got) > 200


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).collect() == []
    assert remove_repeated_passages(empty).collect() == []
