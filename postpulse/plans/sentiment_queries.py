"""Cleaning and sentiment queries over posts and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.numeric import percent_half_up
from postpulse.functions.text import (clean_text, cleaning_duckdb, cleaning_steps,
                                     cleaning_steps_duckdb, extract_hashtags)
from postpulse.operators import sentiment as S
from postpulse.operators.posts import dedupe
from postpulse.operators.rules import CURRENT_RULES_SQL, current_rules, hashtags_beyond_rules, match_rules
from postpulse.operators.tokens import token_frequencies, unknown_tokens
from postpulse.plans.common import load

# Reference SQL (DuckDB). The scoring SQL is written differently from the Spark
# plan on purpose: tokens are unnested with their positions and the modifiers
# before each token come from ``lag`` windows.
CLEANED_POSTS_SQL = f"SELECT post_id, text, {cleaning_duckdb('text')} AS cleaned_text FROM posts"

CLEANING_STEPS_SQL = "SELECT post_id, " + ", ".join(
    f"{e} AS step{i}" for i, e in enumerate(cleaning_steps_duckdb("text"), start=1)) + " FROM posts"

CLEANED_POSTS_WITHOUT_RETWEET_SQL = (
    f"SELECT post_id, {cleaning_duckdb('text', strip_retweet=True)} AS cleaned_text FROM posts")

CLEANED_DOCUMENTS_SQL = f"SELECT doc_id, {cleaning_duckdb('text')} AS cleaned_text FROM documents"

_FIRST_RECEIVED = """
first_rows AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY received_at) AS rn
                              FROM posts) WHERE rn = 1)"""

_SCORES_CTE = """
toks AS (SELECT k, cleaned, list_filter(string_split(cleaned, ' '), lambda x: x <> '') AS t FROM cleaned_rows),
pos AS (SELECT k, UNNEST(t) AS tok, UNNEST(generate_series(1, len(t))) AS i FROM toks),
ctx AS (SELECT k, i, tok,
          lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2, lag(tok, 3) OVER w AS p3,
          MIN(CASE WHEN tok = 'but' THEN i END) OVER (PARTITION BY k) AS but_i
        FROM pos WINDOW w AS (PARTITION BY k ORDER BY i)),
val AS (SELECT c.*, l.valence AS v, m1.kind AS k1, m2.kind AS k2, m3.kind AS k3
        FROM ctx c JOIN lexicon l ON l.token = c.tok AND l.kind = 'valence' AND l.valence <> 0
        LEFT JOIN lexicon m1 ON m1.token = c.p1 AND m1.kind IN ('booster', 'dampener', 'negator')
        LEFT JOIN lexicon m2 ON m2.token = c.p2 AND m2.kind IN ('booster', 'dampener', 'negator')
        LEFT JOIN lexicon m3 ON m3.token = c.p3 AND m3.kind IN ('booster', 'dampener', 'negator')),
adj AS (SELECT k, (v + sign(v) * (
            (CASE k1 WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END)
          + (CASE k2 WHEN 'booster' THEN 0.293 * 0.95 WHEN 'dampener' THEN -0.293 * 0.95 ELSE 0 END)
          + (CASE k3 WHEN 'booster' THEN 0.293 * 0.9 WHEN 'dampener' THEN -0.293 * 0.9 ELSE 0 END)))
          * pow(-0.74, (CASE WHEN k1 = 'negator' THEN 1 ELSE 0 END) + (CASE WHEN k2 = 'negator' THEN 1 ELSE 0 END)
                       + (CASE WHEN k3 = 'negator' THEN 1 ELSE 0 END))
          * (CASE WHEN but_i IS NULL THEN 1.0 WHEN i < but_i THEN 0.5 WHEN i > but_i THEN 1.5 ELSE 1.0 END) AS a
        FROM val),
agg AS (SELECT k, SUM(a) AS s, SUM(CASE WHEN a > 0 THEN a + 1 ELSE 0 END) AS p_sum,
               SUM(CASE WHEN a < 0 THEN 1 - a ELSE 0 END) AS n_sum, COUNT(*) AS nz FROM adj GROUP BY k),
tot AS (SELECT t.k, t.cleaned, COALESCE(s, 0) AS s, COALESCE(p_sum, 0) AS p_sum, COALESCE(n_sum, 0) AS n_sum,
               len(t.t) - COALESCE(nz, 0) AS z, COALESCE(p_sum, 0) + COALESCE(n_sum, 0) + len(t.t) - COALESCE(nz, 0) AS total
        FROM toks t LEFT JOIN agg USING (k)),
scores AS (SELECT k,
  CASE WHEN cleaned IS NULL THEN NULL WHEN total = 0 THEN 0.0 ELSE round(n_sum / total, 3) END AS neg,
  CASE WHEN cleaned IS NULL THEN NULL WHEN total = 0 THEN 0.0 ELSE round(z / total, 3) END AS neu,
  CASE WHEN cleaned IS NULL THEN NULL WHEN total = 0 THEN 0.0 ELSE round(p_sum / total, 3) END AS pos,
  CASE WHEN cleaned IS NULL THEN NULL ELSE round(s / sqrt(s * s + 15), 4) END AS compound
  FROM tot)"""

_LABEL = ("CASE WHEN compound <= -0.05 THEN 'negative' WHEN compound >= 0.05 THEN 'positive' "
          "ELSE 'neutral' END")

POST_POLARITY_SQL = (
    "WITH " + _FIRST_RECEIVED + ",\ncleaned_rows AS (SELECT post_id AS k, "
    + cleaning_duckdb("text") + " AS cleaned FROM first_rows)," + _SCORES_CTE
    + "\nSELECT k AS post_id, neg, neu, pos, compound FROM scores")

POST_LABELS_SQL = (
    "WITH " + _FIRST_RECEIVED + ",\ncleaned_rows AS (SELECT post_id AS k, "
    + cleaning_duckdb("text") + " AS cleaned FROM first_rows)," + _SCORES_CTE
    + f"\nSELECT k AS post_id, compound, {_LABEL} AS sentiment FROM scores")

STORED_SENTIMENT_ROWS_SQL = (
    "WITH " + _FIRST_RECEIVED + ",\ncleaned_rows AS (SELECT post_id AS k, "
    + cleaning_duckdb("text") + " AS cleaned FROM first_rows)," + _SCORES_CTE
    + f"\nSELECT f.post_id, f.text, c.cleaned AS cleaned_text, f.created_at, {_LABEL} AS sentiment, "
    "CAST(neg AS REAL) AS neg, CAST(neu AS REAL) AS neu, CAST(pos AS REAL) AS pos, "
    "CAST(compound AS REAL) AS compound "
    "FROM first_rows f JOIN cleaned_rows c ON c.k = f.post_id JOIN scores s ON s.k = f.post_id")

DOCUMENT_SENTIMENT_SQL = (
    "WITH cleaned_rows AS (SELECT doc_id AS k, " + cleaning_duckdb("text")
    + " AS cleaned FROM documents)," + _SCORES_CTE
    + f"\nSELECT k AS doc_id, neg, neu, pos, compound, {_LABEL} AS sentiment FROM scores")

_BREAKDOWN = ("CAST(COUNT(*) AS BIGINT) AS n_posts, "
              "CAST(COUNT(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS positive, "
              "CAST(COUNT(*) FILTER (WHERE sentiment = 'neutral') AS BIGINT) AS neutral, "
              "CAST(COUNT(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS negative, "
              "AVG(compound) AS avg_compound")

SCORED_FIRST_ROWS_SQL = (
    "WITH " + _FIRST_RECEIVED + ",\ncleaned_rows AS (SELECT post_id AS k, "
    + cleaning_duckdb("text") + " AS cleaned FROM first_rows)," + _SCORES_CTE
    + f",\nscored AS (SELECT f.*, s.compound, {_LABEL} AS sentiment FROM first_rows f "
    "JOIN scores s ON s.k = f.post_id)\n")

SENTIMENT_PER_LANGUAGE_SQL = SCORED_FIRST_ROWS_SQL + f"SELECT lang, {_BREAKDOWN} FROM scored GROUP BY lang"

SENTIMENT_PER_HASHTAG_SQL = (
    SCORED_FIRST_ROWS_SQL + f"SELECT hashtag, {_BREAKDOWN} FROM (SELECT UNNEST(list_distinct("
    "regexp_extract_all(text, '#[A-Za-z0-9_]+'))) AS hashtag, sentiment, compound FROM scored) GROUP BY hashtag")

SENTIMENT_PER_AUTHOR_SQL = (
    SCORED_FIRST_ROWS_SQL + f"SELECT s.author_id, a.username, n_posts, positive, neutral, negative, avg_compound "
    f"FROM (SELECT author_id, {_BREAKDOWN} FROM scored GROUP BY author_id) s "
    "LEFT JOIN authors a ON a.author_id = s.author_id")

STORED_COLUMNS = ("post_id", "text", "cleaned_text", "created_at", "sentiment",
                  "neg", "neu", "pos", "compound")


def scored_distinct_posts(posts: DataFrame, lexicon: DataFrame, float_scores: bool = True) -> DataFrame:
    """Each distinct post (its first received row) cleaned, scored and labelled."""
    return S.score_rows(dedupe(posts), "post_id", lexicon, float_scores=float_scores)


def cleaned_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts")
    return posts.select("post_id", "text", clean_text(F.col("text")).alias("cleaned_text"))


def cleaning_step_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts")
    steps = cleaning_steps(F.col("text"))
    return posts.select("post_id", *[c.alias(f"step{i}") for i, c in enumerate(steps, start=1)])


def cleaned_posts_without_retweet_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts")
    return posts.select("post_id", clean_text(F.col("text"), strip_retweet=True).alias("cleaned_text"))


def cleaned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = load(spark, base_dir, "documents")
    return docs.select("doc_id", clean_text(F.col("text")).alias("cleaned_text"))


def post_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = dedupe(load(spark, base_dir, "posts").select("post_id", "text", "received_at"))
    cleaned = posts.select("post_id", clean_text(F.col("text")).alias("cleaned_text"))
    return S.polarity_scores(cleaned, "post_id", load(spark, base_dir, "lexicon"))


def post_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = post_polarity(spark, base_dir)
    return scores.select("post_id", "compound", S.label(F.col("compound")).alias("sentiment"))


def stored_sentiment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row the sentiment table stores for each distinct post."""
    posts = load(spark, base_dir, "posts").select("post_id", "text", "created_at", "received_at")
    return scored_distinct_posts(posts, load(spark, base_dir, "lexicon")).select(*STORED_COLUMNS)


def raw_text_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = dedupe(load(spark, base_dir, "posts").select("post_id", "text", "received_at"))
    return S.raw_polarity_scores(posts.select("post_id", "text"), "post_id",
                                 load(spark, base_dir, "lexicon"))


def document_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    scored = S.score_rows(docs, "doc_id", load(spark, base_dir, "lexicon"), float_scores=False)
    return scored.select("doc_id", "neg", "neu", "pos", "compound", "sentiment")


def cleaned_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts").select("post_id", "text", "received_at")
    return token_frequencies(dedupe(posts))


def tokens_missing_from_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts").select("post_id", "text", "received_at")
    return unknown_tokens(dedupe(posts), load(spark, base_dir, "lexicon"))


def sentiment_per_language(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts").select("post_id", "text", "lang", "received_at")
    scored = scored_distinct_posts(posts, load(spark, base_dir, "lexicon"), float_scores=False)
    return scored.groupBy("lang").agg(*S.label_counts_columns())


def sentiment_per_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts").select("post_id", "text", "received_at")
    scored = scored_distinct_posts(posts, load(spark, base_dir, "lexicon"), float_scores=False)
    tagged = scored.select(F.explode(F.array_distinct(extract_hashtags(F.col("text")))).alias("hashtag"),
                           "sentiment", "compound")
    return tagged.groupBy("hashtag").agg(*S.label_counts_columns())


def sentiment_per_author(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = load(spark, base_dir, "posts").select("post_id", "author_id", "text", "received_at")
    scored = scored_distinct_posts(posts, load(spark, base_dir, "lexicon"), float_scores=False)
    per_author = scored.groupBy("author_id").agg(*S.label_counts_columns())
    authors = load(spark, base_dir, "authors").select("author_id", "username")
    joined = per_author.join(authors, "author_id", "left")
    return joined.select("author_id", "username", "n_posts", "positive", "neutral", "negative",
                         "avg_compound")


def sentiment_per_rule_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = dedupe(load(spark, base_dir, "posts").select(
        "post_id", "text", "lang", "ref_type", "received_at"))
    rules = current_rules(load(spark, base_dir, "rule_log"))
    matched = match_rules(posts, rules, keep=("post_id", "text"))
    scored = S.score_rows(matched, "post_id", load(spark, base_dir, "lexicon"))
    per_tag = (scored.select(F.explode("tags").alias("tag"), "sentiment")
               .groupBy("tag", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    tag_total = F.sum("n").over(Window.partitionBy("tag"))
    return per_tag.select("tag", "sentiment", "n", percent_half_up(F.col("n"), tag_total).alias("percentage"))


def sentiment_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts and mean compound per tagged place country, over distinct posts;
    posts without a place form their own group."""
    posts = load(spark, base_dir, "posts").select("post_id", "text", "place_country", "received_at")
    scored = scored_distinct_posts(posts, load(spark, base_dir, "lexicon"), float_scores=False)
    return scored.groupBy("place_country").agg(*S.label_counts_columns())


def top_hashtags_per_rule_tag(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For each current rule tag, the k hashtags carried by most distinct matching posts.

    Ranking happens per tag over (tag, hashtag) counts that are already aggregated,
    so a tag's window partition holds at most its distinct hashtags.
    """
    posts = dedupe(load(spark, base_dir, "posts").select(
        "post_id", "text", "lang", "ref_type", "received_at"))
    rules = current_rules(load(spark, base_dir, "rule_log"))
    matched = match_rules(posts, rules, keep=("post_id", "text"))
    pairs = matched.select("post_id", F.explode("tags").alias("tag"),
                           F.explode(F.array_distinct(extract_hashtags(F.col("text")))).alias("hashtag"))
    counts = pairs.groupBy("tag", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("n_posts"), F.asc("hashtag")))
    ranked = counts.select("tag", rank.cast("int").alias("rank"), "hashtag", "n_posts")
    return ranked.where(F.col("rank") <= k)


_RULE_TOKENS = """,
rules AS ({rules}),
word_toks AS (SELECT DISTINCT post_id, lang, ref_type,
                UNNEST(regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{Nd}}]+')) AS token
         FROM first_rows WHERE text IS NOT NULL),
m AS (SELECT DISTINCT t.post_id, r.tag FROM word_toks t JOIN rules r ON r.keyword = t.token
        AND (r.lang IS NULL OR r.lang = t.lang)
        AND (t.ref_type IS NULL OR NOT list_contains(r.exclude, t.ref_type)))
""".format(rules=CURRENT_RULES_SQL)

SENTIMENT_PER_RULE_TAG_SQL = SCORED_FIRST_ROWS_SQL + _RULE_TOKENS + """,
per AS (SELECT m.tag, s.sentiment, CAST(COUNT(*) AS BIGINT) AS n FROM m JOIN scored s USING (post_id) GROUP BY 1, 2)
SELECT tag, sentiment, n, CAST(((20000 * n + SUM(n) OVER (PARTITION BY tag)) // (2 * SUM(n) OVER (PARTITION BY tag)))
       / 100.0 AS REAL) AS percentage FROM per
"""

SENTIMENT_PER_COUNTRY_SQL = SCORED_FIRST_ROWS_SQL + f"SELECT place_country, {_BREAKDOWN} FROM scored GROUP BY 1"

TOP_HASHTAGS_PER_RULE_TAG_SQL = "WITH " + _FIRST_RECEIVED + _RULE_TOKENS + """,
pairs AS (SELECT DISTINCT m.post_id, m.tag, UNNEST(list_distinct(regexp_extract_all(f.text, '#[A-Za-z0-9_]+'))) AS hashtag
          FROM m JOIN first_rows f USING (post_id)),
c AS (SELECT tag, hashtag, CAST(COUNT(*) AS BIGINT) AS n_posts FROM pairs GROUP BY 1, 2),
r AS (SELECT tag, CAST(ROW_NUMBER() OVER (PARTITION BY tag ORDER BY n_posts DESC, hashtag) AS INTEGER) AS rank,
             hashtag, n_posts FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def hashtags_missed_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags of tracked posts that many other posts carry without matching a current rule."""
    posts = dedupe(load(spark, base_dir, "posts").select("post_id", "text", "lang", "ref_type", "received_at"))
    return hashtags_beyond_rules(posts, current_rules(load(spark, base_dir, "rule_log")))


HASHTAGS_MISSED_BY_RULES_SQL = "WITH " + _FIRST_RECEIVED + _RULE_TOKENS + """,
carried AS (SELECT post_id, UNNEST(list_distinct(list_transform(regexp_extract_all(text, '#[A-Za-z0-9_]+'),
                                                               lambda tag: lower(tag)))) AS hashtag FROM first_rows)
SELECT hashtag, COUNT(*) FILTER (post_id IN (SELECT post_id FROM m)) AS n_tracked,
       COUNT(*) FILTER (post_id NOT IN (SELECT post_id FROM m)) AS n_missed
FROM carried GROUP BY hashtag HAVING n_tracked > 0
"""


def deciding_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many posts owe their label to each row of the lexicon, to find the words that deserve a check."""
    posts = dedupe(load(spark, base_dir, "posts").select("post_id", "text", "received_at"))
    return S.word_influence(posts.select(clean_text(F.col("text")).alias("cleaned_text")), load(spark, base_dir, "lexicon"))


def sentiment_per_post_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts and mean compound per post kind (``ref_type``; null for original
    posts), over distinct posts, to see how retweets, replies and quotes differ."""
    posts = load(spark, base_dir, "posts").select("post_id", "text", "ref_type", "received_at")
    scored = scored_distinct_posts(posts, load(spark, base_dir, "lexicon"), float_scores=False)
    return scored.groupBy("ref_type").agg(*S.label_counts_columns())


SENTIMENT_PER_POST_KIND_SQL = SCORED_FIRST_ROWS_SQL + f"SELECT ref_type, {_BREAKDOWN} FROM scored GROUP BY 1"


def responses_to_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retweets, replies and quotes of each post, and the mood of its replies and quotes.

    Finds posts under fire. Retweets have no say in the mood, since they repeat the original's
    words. Reactions are counted per task before they are shuffled, so a post that everyone
    answers to costs one row per task.
    """
    posts = dedupe(load(spark, base_dir, "posts").select(
        "post_id", "author_id", "text", "ref_type", "ref_post_id", "received_at"))
    kind, mood = F.col("ref_type"), F.col("sentiment")
    responses = posts.where(F.col("ref_post_id").isNotNull() & kind.isin("retweeted", "replied_to", "quoted"))
    scored = S.score_rows(responses, "post_id", load(spark, base_dir, "lexicon"))
    counts = scored.groupBy("ref_post_id").agg(
        F.count_if(kind == "retweeted").alias("retweets"), F.count_if(kind == "replied_to").alias("replies"),
        F.count_if(kind == "quoted").alias("quotes"),
        F.count_if((kind != "retweeted") & (mood == "positive")).alias("positive"),
        F.count_if((kind != "retweeted") & (mood == "negative")).alias("negative"))
    named = posts.select(F.col("post_id").alias("ref_post_id"), "author_id", "text")
    return counts.join(named, "ref_post_id", "left").select(
        "ref_post_id", "author_id", "text", "retweets", "replies", "quotes", "positive", "negative")


POST_RESPONSES_SQL = SCORED_FIRST_ROWS_SQL + """,
c AS (SELECT ref_post_id, COUNT(*) FILTER (ref_type = 'retweeted') AS retweets,
             COUNT(*) FILTER (ref_type = 'replied_to') AS replies, COUNT(*) FILTER (ref_type = 'quoted') AS quotes,
             COUNT(*) FILTER (ref_type <> 'retweeted' AND sentiment = 'positive') AS positive,
             COUNT(*) FILTER (ref_type <> 'retweeted' AND sentiment = 'negative') AS negative
      FROM scored WHERE ref_post_id IS NOT NULL AND ref_type IN ('retweeted', 'replied_to', 'quoted') GROUP BY 1)
SELECT c.ref_post_id, p.author_id, p.text, retweets, replies, quotes, positive, negative
FROM c LEFT JOIN scored p ON p.post_id = c.ref_post_id
"""
