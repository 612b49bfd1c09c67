import random
from collections import defaultdict

from postpulse.llm import similar_documents
from postpulse.llm.components import components
from postpulse.llm.similar_documents import join_similar, least_matches


def shingles(text):
    words = (text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(docs):
    firsts, sets = {}, {}
    for doc_id, text in sorted(docs.items()):
        firsts.setdefault(tuple((text or "").split()), doc_id)
    texts = {i: shingles(docs[i]) for i in firsts.values()}
    links = defaultdict(set)
    for a in texts:
        for b in texts:
            if a < b and len(texts[a] & texts[b]) >= 0.8 * len(texts[a] | texts[b]):
                links[a].add(b), links[b].add(a)
    result = {}
    for doc_id, text in docs.items():
        first = firsts[tuple((text or "").split())]
        seen, todo = {first}, [first]
        while todo:
            for other in links[todo.pop()] - seen:
                seen.add(other), todo.append(other)
        result[doc_id] = (min(seen), first, len(links[first]))
    return result


def test_equals_brute_force(spark):
    rng = random.Random(5)
    docs, at = {}, 10
    for _ in range(60):
        words = [str(rng.randint(0, 10**6)) for _ in range(rng.choice([3, 30, 120, 400]))]
        for _ in range(rng.choice([1, 1, 2, 7, 30])):
            copy = list(words)
            for _ in range(rng.randint(0, 3) * len(words) // 100):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            docs[at], at = " ".join(copy), at + 1
    docs |= {1: None, 2: "", 3: " \n", 4: "long words " * 40_000}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").selectExpr("*", "1 as root", "2 as block")
    similar_documents.BLOCK, before = 16, similar_documents.BLOCK  # several blocks for the larger groups
    try:
        got = {r.doc_id: (r.class_id, r.text_id, r.n_links) for r in join_similar(df.repartition(6)).collect()}
    finally:
        similar_documents.BLOCK = before
    assert got == brute_force(docs)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (5, None)], "doc_id long, text string")
    assert [tuple(r) for r in join_similar(docs).collect()] == [(5, 5, 5, 0)]
    assert join_similar(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 90)] + [(200, 300), (250, 300)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {i: 0 for i in range(91)} | {200: 200, 250: 200, 300: 200}


def test_needed_matches_grow():
    needed = least_matches(0.8, 1e-4)
    assert [n for n, _ in needed] == [16, 32, 48, 64, 80, 96]
    assert all(0.2 * n < m < 0.8 * n for n, m in needed)


def test_links_between_texts_that_many_longer_ones_quote(spark):
    rng = random.Random(11)

    def words(n):
        return [str(rng.randrange(10**9)) for _ in range(n)]

    docs, at = {}, 0
    for _ in range(12):
        passage = words(200)
        for place in range(301):
            if place == 150:  # two short texts between the longer ones
                docs[at], docs[at + 1] = (" ".join(passage + words(19)) for _ in range(2))
                at += 2
            docs[at], at = " ".join(passage + words(200)), at + 1
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    linked = {r.doc_id: r.class_id for r in join_similar(df).where("n_links > 0").collect()}
    assert linked == {k * 303 + 150 + i: k * 303 + 150 for k in range(12) for i in range(2)}
