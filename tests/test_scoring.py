"""The lexicon scorer and labels on hand-made rows.

The lexicon below is made up for the test; expected scores follow the scoring
rules by hand, not any published scorer's output.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.operators.sentiment import label, polarity_scores, raw_polarity_scores, score_rows

LEXICON = [
    ("good", 2.0, "valence"), ("great", 3.0, "valence"), ("love", 3.0, "valence"),
    ("happy", 2.5, "valence"), ("fun", 2.0, "valence"), ("okay", 0.2, "valence"),
    ("fine", 0.1, "valence"), ("sad", -2.0, "valence"), ("bad", -2.5, "valence"),
    ("terrible", -3.0, "valence"), ("stupid", -2.5, "valence"), ("idiot", -2.5, "valence"),
    ("best", 3.0, "valence"), ("very", 0.0, "booster"), ("so", 0.0, "booster"),
    ("slightly", 0.0, "dampener"), ("not", 0.0, "negator"), ("no", 0.0, "negator"),
    ("never", 0.0, "negator"), (":)", 2.0, "valence"),
]

CASES = [
    ("is good", (0.0, 0.25, 0.75, 0.4588)),
    ("is very good", (0.0, 0.378, 0.622, 0.5095)),
    ("is not good", (0.554, 0.446, 0.0, -0.357)),
    ("good but bad", (0.613, 0.129, 0.258, -0.5789)),
    ("isn bad", (0.778, 0.222, 0.0, -0.5423)),
    ("okay", (0.0, 0.0, 1.0, 0.0516)),
    ("fine", (0.0, 0.0, 1.0, 0.0258)),
    ("starts at 9", (0.0, 1.0, 0.0, 0.0)),
    (" ", (0.0, 0.0, 0.0, 0.0)),
    (None, (None, None, None, None)),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double, kind string")


def test_golden_scores(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "k long, cleaned_text string")
    got = {r.k: (r.neg, r.neu, r.pos, r.compound) for r in polarity_scores(df, "k", lexicon).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == pytest.approx(want, abs=1e-9) if want[0] is not None else got[i] == want


def test_label_boundaries(spark):
    values = [-0.05, -0.0499, 0.0, 0.0499, 0.05, None, 0.9, -0.9]
    df = spark.createDataFrame([(v,) for v in values], "c double")
    got = [r[0] for r in df.select(label(F.col("c"))).collect()]
    assert got == ["negative", "neutral", "neutral", "neutral", "positive", "neutral", "positive", "negative"]


def test_one_row_out_per_row_in_and_float_scores(spark, lexicon):
    rows = [(1, "I love it"), (2, "I love it"), (3, None), (4, "")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    out = score_rows(df, "post_id", lexicon).orderBy("post_id").collect()
    assert [r.post_id for r in out] == [1, 2, 3, 4]
    assert out[0].sentiment == "positive" and out[0].compound == out[1].compound
    assert out[2].sentiment == "neutral" and out[2].compound is None and out[2].cleaned_text is None
    assert out[3].compound == 0.0
    assert dict(score_rows(df, "post_id", lexicon).dtypes)["compound"] == "float"


def test_raw_text_rules(spark, lexicon):
    rows = [(1, "good"), (2, "GOOD day"), (3, "good!!"), (4, "good!!!!!!"), (5, ":)"), (6, None)]
    df = spark.createDataFrame(rows, "k long, text string")
    got = {r.k: r for r in raw_polarity_scores(df, "k", lexicon).collect()}
    s2 = 2.0 + 0.733
    assert got[1].compound == pytest.approx(round(2 / (4 + 15) ** 0.5, 4))
    assert got[2].compound == pytest.approx(round(s2 / (s2 * s2 + 15) ** 0.5, 4))
    s3 = 2.0 + 2 * 0.292
    assert got[3].compound == pytest.approx(round(s3 / (s3 * s3 + 15) ** 0.5, 4))
    s4 = 2.0 + 4 * 0.292
    assert got[4].compound == pytest.approx(round(s4 / (s4 * s4 + 15) ** 0.5, 4))
    assert got[5].compound == pytest.approx(round(2 / 19 ** 0.5, 4))
    assert got[6].compound is None


def test_compound_stays_in_range(spark, lexicon):
    text = " ".join(["very great"] * 200)
    df = spark.createDataFrame([(1, text), (2, " ".join(["not terrible"] * 200))], "k long, cleaned_text string")
    for r in polarity_scores(df, "k", lexicon).collect():
        assert -1.0 <= r.compound <= 1.0
        assert r.neg + r.neu + r.pos == pytest.approx(1.0, abs=2e-3)


def test_inline_and_relational_scoring_agree(spark, sf_dir, lexicon):
    from postpulse.functions.text import clean_text
    from postpulse.sources.tables import read_table

    posts = read_table(spark, sf_dir, "posts").select("post_id", clean_text(F.col("text")).alias("cleaned_text"))
    posts = posts.dropDuplicates(["post_id"])
    for lex in (lexicon, read_table(spark, sf_dir, "lexicon")):
        fast = {r[0]: tuple(r[1:]) for r in polarity_scores(posts, "post_id", lex, inline=True).collect()}
        slow = {r[0]: tuple(r[1:]) for r in polarity_scores(posts, "post_id", lex, inline=False).collect()}
        assert fast.keys() == slow.keys()
        diffs = [k for k in fast if any((a is None) != (b is None) or (a is not None and abs(a - b) > 1.01e-3)
                                        for a, b in zip(fast[k], slow[k]))]
        assert diffs == []


def test_golden_scores_relational_path(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "k long, cleaned_text string")
    got = {r.k: (r.neg, r.neu, r.pos, r.compound) for r in polarity_scores(df, "k", lexicon, inline=False).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == pytest.approx(want, abs=1e-9) if want[0] is not None else got[i] == want


def test_raw_inline_and_relational_agree(spark, sf_dir, lexicon):
    from postpulse.sources.tables import read_table

    posts = read_table(spark, sf_dir, "posts").select("post_id", "text").dropDuplicates(["post_id"])
    extra = spark.createDataFrame([(-1, "GOOD day!!! :) not BAD"), (-2, "  ...so,,, HAPPY?! "), (-3, None),
                                   (-4, "!!!"), (-5, "no doubt, kind of okay")], "post_id long, text string")
    rows = posts.unionByName(extra)
    for lex in (lexicon, read_table(spark, sf_dir, "lexicon")):
        fast = {r[0]: tuple(r[1:]) for r in raw_polarity_scores(rows, "post_id", lex, inline=True).collect()}
        slow = {r[0]: tuple(r[1:]) for r in raw_polarity_scores(rows, "post_id", lex, inline=False).collect()}
        assert fast.keys() == slow.keys()
        diffs = [k for k in fast if any((a is None) != (b is None) or (a is not None and abs(a - b) > 1.01e-3)
                                        for a, b in zip(fast[k], slow[k]))]
        assert diffs == []


def _brute_force(text, lexicon_rows):
    """The scoring rules written out directly in Python, one text at a time."""
    import math

    if text is None:
        return (None, None, None, None)
    val = {t: v for t, v, k in lexicon_rows if k == "valence" and v != 0}
    kind = {t: k for t, v, k in lexicon_rows if k in ("booster", "dampener", "negator")}
    toks = [t for t in text.split(" ") if t != ""]
    but = toks.index("but") if "but" in toks else -1
    adjusted = []
    for i, tok in enumerate(toks):
        v = val.get(tok, 0.0)
        if v == 0:
            continue
        sign = math.copysign(1.0, v)
        boost, negs = 0.0, 0
        for k, f in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            prev = toks[i - k] if i - k >= 0 else None
            if kind.get(prev) == "booster":
                boost += 0.293 * f
            elif kind.get(prev) == "dampener":
                boost -= 0.293 * f
            elif kind.get(prev) == "negator":
                negs += 1
        a = (v + sign * boost) * (-0.74) ** negs
        if but >= 0:
            a *= 0.5 if i < but else 1.5 if i > but else 1.0
        adjusted.append(a)
    s = sum(adjusted)
    p = sum(a + 1 for a in adjusted if a > 0)
    n = sum(1 - a for a in adjusted if a < 0)
    z = len(toks) - len(adjusted)
    total = p + n + z
    compound = s / math.sqrt(s * s + 15)
    if total == 0:
        return (0.0, 0.0, 0.0, round(compound, 4))
    return (n / total, z / total, p / total, compound)


VOCAB = ["good", "great", "sad", "bad", "terrible", "okay", "fine", "very", "so", "slightly", "not", "no",
         "never", "but", "is", "the", "x", "9", ""]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(VOCAB), max_size=14).map(" ".join), min_size=1, max_size=12))
def test_scores_match_brute_force(spark, lexicon, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k long, cleaned_text string")
    for inline in (True, False):
        got = {r.k: (r.neg, r.neu, r.pos, r.compound)
               for r in polarity_scores(df, "k", lexicon, inline=inline).collect()}
        for i, t in enumerate(texts):
            want = _brute_force(t, LEXICON)
            assert got[i] == pytest.approx(want, abs=1.01e-3), (t, inline)
