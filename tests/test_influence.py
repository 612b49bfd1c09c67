"""Influential authors, deciding lexicon words and hashtags that rules miss, on small made-up posts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text
from postpulse.operators.influence import author_influence
from postpulse.operators.sentiment import score_rows, word_influence

POSTS = "post_id long, author_id long, ref_post_id long"


def test_scores_balance_what_authors_pass_on(spark):
    rows = [(1, 10, None), (2, 20, 1), (3, 20, 1), (4, 30, 1), (5, 10, 2), (6, 20, 4),
            (7, 10, 1), (8, 30, 999), (9, 40, None), (10, 50, 9), (11, 50, 8), (12, 60, 12)]
    got = {r.author_id: r for r in author_influence(spark.createDataFrame(rows, POSTS)).collect()}
    # Responses to oneself (7, 12) and to absent posts (8) don't count.
    given = {(20, 10): 2, (30, 10): 1, (10, 20): 1, (20, 30): 1, (50, 40): 1, (50, 30): 1}
    ids = [10, 20, 30, 40, 50, 60]
    flow = np.full((6, 6), 1 / 6)
    for a, giver in enumerate(ids):
        total = sum(n for (x, _), n in given.items() if x == giver)
        if total:
            flow[a] = [given.get((giver, taker), 0) / total for taker in ids]
    want = np.linalg.solve(np.eye(6) - 0.85 * flow.T, np.full(6, 0.15 / 6))
    assert [got[i].score for i in ids] == pytest.approx(want, rel=1e-7)
    assert [got[i].n_responses for i in ids] == [3, 1, 2, 1, 0, 0]


def test_without_responses_all_authors_are_equal(spark):
    posts = spark.createDataFrame([(1, 10, None), (2, 20, None), (3, 20, 2)], POSTS)
    assert sorted(map(tuple, author_influence(posts).collect())) == [(10, 0, 0.5), (20, 0, 0.5)]
    assert author_influence(posts.limit(0)).collect() == []


def test_word_influence_equals_scoring_without_the_word(spark):
    lexicon = spark.createDataFrame(
        [("good", 1.9, "valence"), ("bad", -2.5, "valence"), ("fine", 0.0, "valence"), ("very", 0.0, "booster"),
         ("not", 0.0, "negator"), ("hardly", 0.0, "dampener"), ("dull", -1.7, "valence"), ("unseen", 3.0, "valence")],
        "token string, valence double, kind string")
    texts = ["good", "not good", "not not good", "good but bad", "bad but very good", "hardly good dull", "fine fine",
             "good good bad", "good bad dull not", "very not dull", "plain words", "", None, "not very good and not bad"]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")

    def labels(words):
        return {r.post_id: r.sentiment for r in score_rows(posts, "post_id", words).collect()}

    got = {r.token: tuple(r)[1:] for r in word_influence(posts.withColumnRenamed("text", "cleaned_text"), lexicon).collect()}
    before, want = labels(lexicon), {}
    for token, _, kind in lexicon.collect():
        after = labels(lexicon.where(F.col("token") != token))
        new = [after[i] for i in before if after[i] != before[i]]
        holding = sum(token in (t or "").split() for t in texts)
        want[token] = (kind, holding, len(new), new.count("negative"), new.count("positive"))
    assert got == want
    assert want["not"][2] > 0 and want["unseen"] == ("valence", 0, 0, 0, 0)


def test_word_influence_cleans_each_text_once(spark, capsys):
    lexicon = spark.createDataFrame([("good", 2.0, "valence"), ("not", 0.0, "negator")], "token string, valence double, kind string")
    posts = spark.createDataFrame([("Not good!",)], "text string").select(clean_text(F.col("text")).alias("cleaned_text"))
    word_influence(posts, lexicon).explain()
    assert capsys.readouterr().out.count("lower(text") == 1
