import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from postpulse.llm import outliers
from postpulse.llm.outliers import judge_quality, judged_documents, text_measures


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_measures_match_plain_counting(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "a a a a", "a b c a b c", "x\x1cy z  w v", "l1\n l1\nl1\n\nl1", "é* |<> $5\r\nb"]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 200))) for _ in range(40)]
    texts += ["".join(rng.choices("ab \n*", k=300)) for _ in range(20)] + ["w " * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in text_measures(df).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.text), r.text


def test_keeps_good_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = judged_documents(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").toPandas()
    judged = rows[~rows.base_failed]
    good, bad = judged[judged.quality == 1], judged[judged.quality == 0]
    print("good kept", good.kept.mean(), "bad rejected", 1 - bad.kept.mean())
    assert good.kept.mean() > 0.98 and bad.kept.mean() < 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 5), (1, None, "en", "s", 5),
                                  (None, " ".join(map(str, range(80))), None, "s", 5)],
                                 "doc_id long, text string, lang string, source string, distance int")
    rows = judge_quality(docs).collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in sorted(rows, key=lambda r: r.n_words)] == [
        (0, True, False), (0, True, False), (80, False, True)]
    assert judge_quality(docs.limit(0)).count() == 0


def test_rejects_junk_that_makes_up_much_of_a_group(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(5000)]

    def text(junk):  # made up for the test: every second word of junk is a run of symbols
        words = rng.choices(vocabulary, k=int(rng.lognormvariate(5.5, 0.4)) + 50)
        return " ".join("|#$%|" if junk and i % 2 else w for i, w in enumerate(words))

    rows = [(k * 1000 + i, text(i < share * 1000), "en", f"{share}", i < share * 1000)
            for k, share in enumerate([0.0, 0.2, 0.3, 0.4]) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    judged = judge_quality(docs).join(docs.select("doc_id", "source", "junk"), "doc_id").where("not base_failed")
    kept = {(r.source, r.junk): r.share for r in judged.groupBy("source", "junk").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert len(kept) == 7 and all(share == (not junk) for (_, junk), share in kept.items()), kept


def test_the_smallest_determinant_wins(spark):
    rng = np.random.default_rng(8)
    mixing = rng.normal(size=(5, 5))
    rows = [("en", g, i % 32, (rng.normal(size=5) @ (mixing if g == "a" else np.eye(5)) + 9 * (i % 3 == 0)).tolist())
            for g in ("a", "b") for i in range(900)]
    df = spark.createDataFrame(rows, "lang string, source string, salt int, x array<double>").cache()
    options = (0.5, 3, 1e-3, 1)
    best = {r.source: r.volume for r in outliers.robust_shapes(df, *options).collect()}
    tried = [{r.source: r.volume for r in outliers._concentrated(df, start, *options).collect()}
             for start in outliers._starts(df, options[2])]
    assert best.keys() == {"a", "b"}
    assert all(abs(best[g] - min(t[g] for t in tried)) < 1e-6 for g in best)
