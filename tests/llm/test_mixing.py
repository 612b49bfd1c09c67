import math
from collections import Counter, defaultdict

from postpulse.llm.mixing import mix, text_size


def corpus(spark, counts):
    rows = [(f"{s}", i) for s, n in counts.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, i long")
    return df.selectExpr("i + 100000 * ascii(source) as doc_id", "repeat('abc ', 5 + cast(i % 40 as int)) as text",
                         "source", "'x' as total", "1 as mix_pass_").repartition(4)


def test_weights_entropy_and_whole_passes(spark):
    docs = corpus(spark, {"a": 3000, "b": 300, "c": 100})
    totals = {r.source: r.t for r in docs.groupBy("source").agg({"doc_id": "count"}).selectExpr("source", "`count(doc_id)` t").collect()}
    rows = mix(docs, target_entropy=0.8, max_repetition=50).select("doc_id", "source", "mix_pass", text_size().alias("n")).collect()
    sizes, copies = defaultdict(int), Counter(r.doc_id for r in rows)
    for r in rows:
        sizes[r.source] += r.n
    whole = sum(sizes.values())
    entropy = -sum(s / whole * math.log(s / whole) for s in sizes.values()) / math.log(3)
    assert abs(entropy - 0.8) < 0.01
    assert len(copies) == sum(totals.values()) and len({(r.doc_id, r.mix_pass) for r in rows}) == len(rows)
    for source in "abc":
        own = [n for d, n in copies.items() if d // 100000 == ord(source)]
        assert max(own) - min(own) <= 1


def test_repetition_limit_and_budget(spark):
    docs = corpus(spark, {"a": 3000, "b": 100})
    copies = Counter(r.doc_id for r in mix(docs, target_entropy=1.0, max_repetition=2).select("doc_id").collect())
    assert max(copies.values()) <= 2 and copies[9800000] == 2
    size = mix(docs, target_entropy=0.0, budget=5000).agg({"mix_pass": "max"}).first()[0]
    assert size == 0
    taken = mix(docs, target_entropy=0.0, budget=5000).select(text_size().alias("n")).groupBy().sum("n").first()[0]
    assert abs(taken - 5000) < 100


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "", "s"), (3, "x" * 100_000, "s")],
                                 "doc_id long, text string, source string")
    assert {r.doc_id for r in mix(docs).collect()} == {1, None, 3}
    assert mix(docs.limit(0)).count() == 0
