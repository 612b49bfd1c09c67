"""Ranked search against scoring every document for every item. Texts are made up."""

import math
import random
import re
from collections import Counter

from postpulse.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c.group().lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            mass = 10 + 90 * own.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (
                1_000_000_000 * own[t] // (1000 * own[t] + 8 * mass)) for t in set(terms(text)) if own[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        rows += [(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def tables(spark, docs, items):
    return (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 score", "2 terms").repartition(5),
            spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 rank"))


def test_equals_brute_force(spark):
    rng = random.Random(13)
    words = ["Tree", "tree", "ÉTÉ", "été", "x1", "snow", "a", "of", "日本", "bell", "Straße", "i"]
    texts = [rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, weights=range(1, 13), k=rng.randint(1, 25)))
             for _ in range(250)]
    texts += [None, "", "?!", texts[0], "snow " * 20_000] + [texts[5]] * 30 + ["nothing shared"] * 3
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[5])]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 6)))) for i in range(30)]
    items += [(100, None), (101, "absent"), (102, texts[5]), (103, "")]
    got = [tuple(r) for r in search(*tables(spark, docs, items), k=7).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(brute_force(docs, items, 7), key=lambda r: r[:2])
    in_blocks = search(*tables(spark, docs, items), k=7, block_chars=300)
    assert sorted(map(tuple, in_blocks.collect()), key=lambda r: r[:2]) == sorted(got, key=lambda r: r[:2])


def test_no_documents_or_items(spark):
    docs, items = tables(spark, [(1, "a tree")], [(1, "tree"), (1, "a")])
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [(1, 1, 1)]
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
