"""Cleaning and hashtag extraction on hand-made rows."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, cleaning_steps, extract_hashtags, word_tokens

CLEANING_CASES = [
    ("RT @bob: Great day", "rt great day"),
    ("café time", "caf time"),
    ("🎄🎁", " "),
    ("this isn't good", "this isn good"),
    ("see https://ex.com/a-bc?q=1", "see bc 1"),
    ("mail me@ex.com", "mail me com"),
    ("I love #Xmas!", "i love "),
    ("go a b c now", "go b now"),
    ("plan b", "plan b"),
    ("rock &amp; roll", "rock amp roll"),
    ("one\ntwo", "one two"),
    ("", ""),
    (None, None),
]

HASHTAG_CASES = [
    ("#Xmas #xmas #xmas", ["#Xmas", "#xmas", "#xmas"]),
    ("#a#b ##c", ["#a", "#b", "#c"]),
    ("#café #1 #x_y-z", ["#caf", "#1", "#x_y"]),
    ("https://ex.com/p#frag", ["#frag"]),
    ("# none", []),
    ("#日本", []),
    (None, None),
]


def test_cleaning_golden_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEANING_CASES], "text string")
    got = [r[0] for r in df.select(clean_text(F.col("text"))).collect()]
    assert got == [want for _, want in CLEANING_CASES]


def test_strip_retweet_variant(spark):
    df = spark.createDataFrame([("RT @bob: Great day",), ("plain words here",)], "text string")
    got = [r[0] for r in df.select(clean_text(F.col("text"), strip_retweet=True)).collect()]
    assert got == [" great day", "plain words here"]


def test_last_step_equals_cleaning(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEANING_CASES], "text string")
    steps = cleaning_steps(F.col("text"))
    rows = df.select(steps[-1].alias("a"), clean_text(F.col("text")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert len(steps) == 8


def test_hashtag_golden_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in HASHTAG_CASES], "text string")
    got = [r[0] for r in df.select(extract_hashtags(F.col("text"))).collect()]
    assert got == [want for _, want in HASHTAG_CASES]


def test_word_tokens_are_unicode_runs(spark):
    df = spark.createDataFrame([("Merry CHRISTMAS! #christmas christmassy Noël-2026",)], "text string")
    assert df.select(word_tokens(F.col("text"))).first()[0] == [
        "merry", "christmas", "christmas", "christmassy", "noël", "2026"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=40),
                min_size=1, max_size=15))
def test_cleaned_text_alphabet(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for (cleaned,) in df.select(clean_text(F.col("text"))).collect():
        assert re.fullmatch(r"[a-z0-9 ]*", cleaned)
        assert "  " not in cleaned


PIECES = ["@", "#", "http://", "https://", "rt @", "RT @", ":", "/", ".", "_", "-", " ", "  ", "\n", "\t",
          "a", "B", "x", "1", "é", "🎄", "!", "?", "=", "ab", "Q9", "t.co", "www"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join), min_size=1, max_size=20))
def test_one_pass_cleaning_equals_step_chain(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for strip in (False, True):
        chain = cleaning_steps(F.col("text"), strip_retweet=strip)[-1]
        rows = df.select(chain.alias("a"), clean_text(F.col("text"), strip_retweet=strip).alias("b")).collect()
        assert [r.a for r in rows] == [r.b for r in rows]
