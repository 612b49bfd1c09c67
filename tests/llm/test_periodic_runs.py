"""Periodic runs against a search that tries every period. Texts are made up."""

import hashlib
import random
import re

from postpulse.llm.periodic_runs import find_runs, summarise_runs


def brute_force(words, min_words):
    runs = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            stop = at + period
            smaller = any(words[start:stop - p] == words[start + p:stop] for p in range(1, period))
            if stop - start >= max(min_words, 3 * period) and not smaller:
                runs.append((start, stop - start, period))
            at += at == start
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts(seed, n):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "one", "la " * 5000, "a b c " * 400 + "a b", "x y z " * 30, "A a " * 20]
    for _ in range(n):
        words = []
        while len(words) < rng.randint(1, 300):
            if rng.random() < 0.6:
                part = [f"w{rng.randint(0, rng.choice([1, 3, 40]))}" for _ in range(rng.randint(1, 30))]
                words += (part * rng.randint(1, 9))[:rng.randint(1, 200)]
            else:
                words += [f"é{rng.randint(0, 60)}" for _ in range(rng.randint(1, 20))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_brute_force(spark):
    texts = made_up_texts(3, 150)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "3 runs", "4 period")
    for min_words in (24, 7):
        for row in find_runs(df.repartition(3), min_words).collect():
            words = words_of(texts[row.doc_id])
            expected = brute_force(words, min_words) if len(words) < 5000 else [(0, 5000, 1)]
            assert ([tuple(r) for r in row.runs], row.n_words) == (expected, len(words))
            assert row.collapsed == collapsed(words, expected)


def test_summary(spark):
    texts = made_up_texts(4, 40)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = summarise_runs(df).collect()
    for row in rows:
        words = words_of(texts[row.doc_id])
        runs = brute_force(words, 24) if len(words) < 5000 else [(0, 5000, 1)]
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        text = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(row) == (row.doc_id, len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
                              hashlib.sha256(text.encode()).hexdigest(),
                              hashlib.sha256(collapsed(words, runs).encode()).hexdigest())
    assert len(rows) == len(texts)


def test_no_documents_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, "la " * 30), (1, None), (None, "la " * 30)], "doc_id long, text string")
    assert sorted(len(r.runs) for r in find_runs(df).collect()) == [0, 1, 1]
    assert find_runs(df.limit(0)).collect() == []
