"""Lexicon sentiment scoring as Spark jobs.

Scoring follows the rule-based approach of Hutto and Gilbert (ICWSM 2014): each
sentiment-bearing token's valence is adjusted by degree modifiers and negators in
the three tokens before it and by a contrastive "but", then the adjusted valences
are summed and normalised.

The lexicon is a table. When it is small enough to inline (checked), each row is
scored in one staged projection of built-in higher-order functions, with the
lexicon held in the plan as hash sets: no explode, join or shuffle. A larger
lexicon takes the relational path: sentiment tokens are exploded with their three
predecessors, joined to the (size-checked, broadcast) lexicon and aggregated per
key with map-side combining. Both paths give the same scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.binding import let
from postpulse.functions.text import clean_text, space_tokens

# Constants of the scoring rules.
BOOST_INCREMENT = 0.293          # added by a booster, subtracted by a dampener
BOOST_DISTANCE_FACTORS = (1.0, 0.95, 0.9)   # modifier 1, 2 or 3 tokens back
NEGATION_FACTOR = -0.74          # per negator among the three previous tokens
BUT_BEFORE, BUT_AFTER = 0.5, 1.5  # weights before and after the first "but"
NORMALISATION_ALPHA = 15.0       # compound = s / sqrt(s^2 + alpha)
CAPS_INCREMENT = 0.733           # raw text: an all-capitals word in mixed-case text
EXCLAMATION_INCREMENT = 0.292    # raw text: per '!', at most four
EXCLAMATION_MAX = 4

# Label thresholds on the rounded compound score.
POSITIVE_THRESHOLD = 0.05
NEGATIVE_THRESHOLD = -0.05

SCORE_COLUMNS = ("neg", "neu", "pos", "compound")

# Largest lexicon (entries) held in the plan as hash sets. A larger lexicon is
# scored on the relational path, which uses the same bound for its word filter.
MAX_INLINE_WORDS = 50_000


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero (Spark's HALF_UP on the decimal value)."""
    return F.round(x, places)


def _valences(lexicon: DataFrame) -> DataFrame:
    return (lexicon.where((F.col("kind") == "valence") & (F.col("valence") != 0))
            .select(F.col("token").alias("lex_token"), F.col("valence").alias("v")))


def _modifiers(lexicon: DataFrame, k: int) -> DataFrame:
    return (lexicon.where(F.col("kind").isin("booster", "dampener", "negator"))
            .select(F.col("token").alias(f"m{k}_token"), F.col("kind").alias(f"kind{k}")))


def _adjusted(i: Column, v: Column, but_at: Column, caps: Column | None,
              kinds: list[Column] | None = None) -> Column:
    """A token's valence after capitals, degree modifiers, negators and "but"."""
    kinds = kinds or [F.col(f"kind{k}") for k in (1, 2, 3)]
    sign = F.signum(v)
    base = v if caps is None else v + F.when(caps, sign * CAPS_INCREMENT).otherwise(0.0)
    boost = F.lit(0.0)
    negators = F.lit(0)
    for kind, factor in zip(kinds, BOOST_DISTANCE_FACTORS):
        boost = boost + (F.when(kind == "booster", F.lit(BOOST_INCREMENT * factor))
                         .when(kind == "dampener", F.lit(-BOOST_INCREMENT * factor))
                         .otherwise(F.lit(0.0)))
        negators = negators + F.when(kind == "negator", 1).otherwise(0)
    boosted = base + sign * boost
    negated = boosted * F.pow(F.lit(NEGATION_FACTOR), negators)
    contrast = (F.when(but_at < 0, F.lit(1.0))
                .when(i < but_at, F.lit(BUT_BEFORE))
                .when(i > but_at, F.lit(BUT_AFTER))
                .otherwise(F.lit(1.0)))
    return negated * contrast


def _positioned_tokens(lookup: Column, caps: Column | None, words: list[str] | None) -> Column:
    """Array of (i, tok, p1, p2, p3[, cap]) structs: each sentiment-bearing token with
    its three predecessors.

    Positions are chosen first (tokens among ``words``, or all tokens when there is
    no word list), and structs are built only for them, so an exploded row carries
    four short strings and a long document allocates little for its neutral words.
    """
    if words is None:
        positions = F.transform(lookup, lambda t, i: i)
    else:
        positions = F.filter(F.transform(lookup, lambda t, i: F.when(t.isin(words), i)),
                             lambda i: i.isNotNull())

    def entry(i: Column) -> Column:
        fields = [i.alias("i"), F.get(lookup, i).alias("tok")]
        fields += [F.get(lookup, i - k).alias(f"p{k}") for k in (1, 2, 3)]
        if caps is not None:
            fields.append(F.get(caps, i).alias("cap"))
        return F.struct(*fields)
    return F.transform(positions, entry)


def valence_words(lexicon: DataFrame, limit: int = MAX_INLINE_WORDS) -> list[str] | None:
    """The lexicon's sentiment-bearing words, or None when there are more than ``limit``."""
    rows = _valences(lexicon).select("lex_token").distinct().limit(limit + 1).collect()
    return None if len(rows) > limit else [r[0] for r in rows]


def score_tokens(df: DataFrame, key: str, lexicon: DataFrame, raw: bool = False,
                 carry: tuple[str, ...] = (), words: list[str] | None = None) -> DataFrame:
    """Score token arrays into ``neg, neu, pos, compound``, one row per ``key``.

    ``df`` has a unique, non-null ``key`` and columns ``toks`` (array of tokens, null for no
    text) and ``lookup`` (the tokens as looked up: lower case for raw text). With
    ``raw`` it also needs ``caps`` (array of booleans, all-capitals tokens),
    ``mixed`` (boolean) and ``bangs`` (number of '!').

    Only sentiment-bearing tokens can change a score, so each row's positioned
    tokens are filtered to the lexicon's words before the explode (Catalyst turns
    the word list into a hash-set lookup); typically a few tokens per post become
    rows instead of all of them. ``carry`` names columns of ``df`` passed through to
    the output, so callers need no second join. ``words`` may pass the result of
    ``valence_words`` computed once, as streaming jobs do.
    """
    lex = lexicon
    valences = _valences(lex)
    caps_arr = F.col("caps") if raw else None
    extra = ["mixed"] if raw else []
    if words is None:
        words = valence_words(lexicon)
    entries = _positioned_tokens(F.col("lookup"), caps_arr, words)
    positioned = df.select(
        key, (F.array_position("lookup", "but") - 1).alias("but_at"), *extra,
        F.explode(entries).alias("e")
    ).select(key, "but_at", *extra, "e.*")
    hits = positioned.join(valences, F.col("tok") == F.col("lex_token"))
    for k in (1, 2, 3):
        mods = _modifiers(lex, k)
        hits = hits.join(mods, F.col(f"p{k}") == F.col(f"m{k}_token"), "left")
    caps = None
    if raw:
        caps = F.col("mixed") & F.coalesce(F.col("cap"), F.lit(False))
    adj = _adjusted(F.col("i"), F.col("v"), F.col("but_at"), caps).alias("a")
    per_post = hits.select(key, adj).groupBy(key).agg(
        F.sum("a").alias("s"),
        F.sum(F.when(F.col("a") > 0, F.col("a") + 1).otherwise(0.0)).alias("P"),
        F.sum(F.when(F.col("a") < 0, 1 - F.col("a")).otherwise(0.0)).alias("N"),
        F.count(F.lit(1)).alias("nz"))
    carried = [c for c in carry if c not in (key, "toks")]
    keep = [key, "toks"] + (["bangs"] if raw else []) + carried
    joined = df.select(*keep).join(per_post, key, "left")
    s = F.coalesce(F.col("s"), F.lit(0.0))
    if raw:
        bump = F.least(F.col("bangs"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_INCREMENT
        s = (F.when(s > 0, s + bump).when(s < 0, s - bump).otherwise(s))
    p = F.coalesce(F.col("P"), F.lit(0.0))
    n = F.coalesce(F.col("N"), F.lit(0.0))
    z = (F.size("toks") - F.coalesce(F.col("nz"), F.lit(0))).cast("double")
    total = p + n + z
    has_text = F.col("toks").isNotNull()

    def share(x: Column) -> Column:
        return F.when(~has_text, F.lit(None).cast("double")) \
            .when(total == 0, F.lit(0.0)).otherwise(round_half_away(x / total, 3))

    compound = F.when(~has_text, F.lit(None).cast("double")).otherwise(
        round_half_away(s / F.sqrt(s * s + NORMALISATION_ALPHA), 4))
    return joined.select(key, *carried, share(n).alias("neg"), share(z).alias("neu"),
                         share(p).alias("pos"), compound.alias("compound"))


class InlineLexicon:
    """A lexicon written into the plan as hash sets; larger ones are better joined as tables.

    Words are grouped by valence, one set per distinct value, and modifiers by kind,
    so a lookup costs one hash probe per distinct valence at most, and the scoring
    of a row is a single projection: no explode, join or shuffle.
    """

    def __init__(self, by_valence: dict[float, list[str]], by_kind: dict[str, list[str]],
                 tokens: list[str]):
        self.by_valence, self.by_kind, self.tokens = by_valence, by_kind, tokens

    @classmethod
    def load(cls, lexicon: DataFrame) -> "InlineLexicon":
        """The lexicon as hash sets. It is read to the driver, so it has to fit there."""
        rows = lexicon.select("token", "valence", "kind").collect()
        by_valence: dict[float, list[str]] = {}
        by_kind: dict[str, list[str]] = {"booster": [], "dampener": [], "negator": []}
        for token, valence, kind in rows:
            if kind == "valence" and valence:
                by_valence.setdefault(float(valence), []).append(token)
            elif kind in by_kind:
                by_kind[kind].append(token)
        return cls(by_valence, by_kind, [r[0] for r in rows])

    @property
    def words(self) -> list[str]:
        return [w for ws in self.by_valence.values() for w in ws]

    def valence(self, token: Column) -> Column:
        known = [F.when(token.isin(words), F.lit(value)) for value, words in sorted(self.by_valence.items())]
        return F.coalesce(*known, F.lit(None).cast("double"))

    def kind(self, token: Column) -> Column:
        out = F.lit(None).cast("string")
        for kind, words in self.by_kind.items():
            if words:
                out = F.when(token.isin(words), F.lit(kind)).otherwise(out)
        return out


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def inline_scores(df: DataFrame, keep: list[str], lookup: Column, lex: InlineLexicon,
                  caps: Column | None = None, mixed: Column | None = None,
                  bangs: Column | None = None) -> DataFrame:
    """``keep`` columns plus ``neg, neu, pos, compound`` of a token array, row by row.

    Each stage is its own projection so that every array is computed once: the
    positions of sentiment words, then per position the valence and the kinds of
    the three previous tokens, then the adjusted values, then their sums. For raw
    text, ``caps`` (per-token all-capitals flags), ``mixed`` and ``bangs`` add the
    capitals and exclamation rules.
    """
    words = lex.words
    raw = caps is not None
    extra = [caps.alias("_caps"), mixed.alias("_mixed"), bangs.alias("_bangs")] if raw else []
    extra_names = ["_caps", "_mixed", "_bangs"] if raw else []
    staged = df.select(*keep, lookup.alias("_t"), *extra)
    staged = staged.select(
        *keep, "_t", *extra_names, (F.array_position("_t", "but") - 1).alias("_but"),
        F.filter(F.transform("_t", lambda t, i: F.when(t.isin(words), i)),
                 lambda i: i.isNotNull()).alias("_pos"))

    def entry(i: Column) -> Column:
        fields = [i.alias("i"), lex.valence(F.get(F.col("_t"), i)).alias("v")]
        fields += [lex.kind(F.get(F.col("_t"), i - k)).alias(f"k{k}") for k in (1, 2, 3)]
        if raw:
            fields.append(F.coalesce(F.get(F.col("_caps"), i), F.lit(False)).alias("cap"))
        return F.struct(*fields)

    staged = staged.select(*keep, "_t", *extra_names, "_but", "_pos",
                           F.transform("_pos", entry).alias("_e"))

    def adjust(e: Column) -> Column:
        cap = (F.col("_mixed") & e["cap"]) if raw else None
        return _adjusted(e["i"], e["v"], F.col("_but"), cap, [e["k1"], e["k2"], e["k3"]])

    later = ["_bangs"] if raw else []
    staged = staged.select(*keep, "_t", *later, "_pos", F.transform("_e", adjust).alias("_a"))
    staged = staged.select(
        *keep, "_t", *later,
        _sum(F.col("_a")).alias("_s"),
        _sum(F.transform("_a", lambda x: F.when(x > 0, x + 1).otherwise(0.0))).alias("_p"),
        _sum(F.transform("_a", lambda x: F.when(x < 0, 1 - x).otherwise(0.0))).alias("_n"),
        (F.size("_t") - F.size("_pos")).cast("double").alias("_z"))
    s_ = F.col("_s")
    if raw:
        bump = F.least(F.col("_bangs"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_INCREMENT
        s_ = F.when(s_ > 0, s_ + bump).when(s_ < 0, s_ - bump).otherwise(s_)
    staged = staged.select(*keep, "_t", s_.alias("_s"), "_p", "_n", "_z",
                           (F.col("_p") + F.col("_n") + F.col("_z")).alias("_total"))
    none = F.col("_t").isNull()

    def share(x: str) -> Column:
        return (F.when(none, F.lit(None).cast("double"))
                .when(F.col("_total") == 0, F.lit(0.0))
                .otherwise(round_half_away(F.col(x) / F.col("_total"), 3)))

    s_ = F.col("_s")
    compound = F.when(none, F.lit(None).cast("double")).otherwise(
        round_half_away(s_ / F.sqrt(s_ * s_ + NORMALISATION_ALPHA), 4))
    return staged.select(*keep, share("_n").alias("neg"), share("_z").alias("neu"),
                         share("_p").alias("pos"), compound.alias("compound"))


def polarity_scores(df: DataFrame, key: str, lexicon: DataFrame,
                    cleaned_col: str = "cleaned_text", carry: tuple[str, ...] = (),
                    words: list[str] | None = None,
                    inline: "InlineLexicon | None | bool" = True) -> DataFrame:
    """Scores of cleaned text: tokens are the space-separated pieces.

    With a lexicon small enough to inline (``inline=True`` loads it; an
    ``InlineLexicon`` may be passed in) each row is scored in one projection;
    otherwise, or with ``inline=False``, tokens are exploded, joined to the
    lexicon and aggregated per ``key``.
    """
    toks = space_tokens(F.col(cleaned_col))
    lex = InlineLexicon.load(lexicon) if inline is True else (inline or None)
    if lex is not None:
        return inline_scores(df.where(F.col(key).isNotNull()), [key, *carry], toks, lex)
    prepared = df.where(F.col(key).isNotNull()).select(
        key, *carry, toks.alias("toks"), toks.alias("lookup"))
    return score_tokens(prepared, key, lexicon, carry=carry, words=words)


# Punctuation stripped from the edges of raw tokens.
EDGE_PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""


def _edge_pattern() -> str:
    esc = "".join("\\" + ch for ch in EDGE_PUNCTUATION)
    return f"^[{esc}]+|[{esc}]+$"


def raw_polarity_scores(df: DataFrame, key: str, lexicon: DataFrame,
                        text_col: str = "text", inline: bool = True) -> DataFrame:
    """Scores of raw text, where capitals, '!' and punctuated lexicon entries count.

    Tokens are the white-space pieces; a piece keeps its edge punctuation when it is
    a lexicon token as written, otherwise leading and trailing punctuation is
    stripped and empty pieces are dropped. Lookups use the lower-cased token.
    """
    lex = InlineLexicon.load(lexicon) if inline else None
    if lex is not None:
        raw_text = F.col(text_col)
        pieces = F.split(raw_text, r"\s+")
        kept = F.transform(pieces, lambda p: F.when(p.isin(lex.tokens), p)
                           .otherwise(F.regexp_replace(p, _edge_pattern(), "")))
        staged = df.where(F.col(key).isNotNull()).select(
            key, raw_text.alias("_raw"), F.filter(kept, lambda t: t != "").alias("_toks"))
        return inline_scores(
            staged, [key], F.transform("_toks", lambda t: F.lower(t)), lex,
            caps=F.transform("_toks", _is_caps),
            mixed=F.exists("_toks", _is_caps) & F.exists("_toks", _has_lower),
            bangs=F.length("_raw") - F.length(F.regexp_replace("_raw", "!", "")))
    lex_tokens = lexicon.select(F.col("token").alias("lt"))
    pieces = df.select(key, F.col(text_col).alias("raw_text")).select(
        key, "raw_text", F.posexplode_outer(F.split(F.col("raw_text"), r"\s+")).alias("j", "piece"))
    known = pieces.join(lex_tokens, F.col("piece") == F.col("lt"), "left")
    stripped = F.regexp_replace(F.col("piece"), _edge_pattern(), "")
    token = F.when(F.col("lt").isNotNull(), F.col("piece")).otherwise(stripped)
    kept = known.select(key, "j", token.alias("t"))
    collected = kept.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("t") != "", F.struct("j", "t")))).alias("ts"))
    base = df.select(key, F.col(text_col).alias("raw_text"))
    with_toks = base.join(collected, key, "left").select(
        key, "raw_text",
        F.when(F.col("raw_text").isNotNull(),
               F.transform(F.coalesce("ts", F.array()), lambda x: x["t"])).alias("toks"))
    prepared = with_toks.select(
        key, "toks",
        F.transform("toks", lambda t: F.lower(t)).alias("lookup"),
        F.transform("toks", _is_caps).alias("caps"),
        (F.exists("toks", _is_caps) & F.exists("toks", _has_lower)).alias("mixed"),
        (F.length("raw_text") - F.length(F.regexp_replace("raw_text", "!", ""))).alias("bangs"))
    return score_tokens(prepared, key, lexicon, raw=True)


def _is_caps(t: Column) -> Column:
    """All letters upper case, and at least one letter."""
    return (t == F.upper(t)) & (t != F.lower(t))


def _has_lower(t: Column) -> Column:
    return t != F.upper(t)


def label(compound: Column) -> Column:
    """negative at or below -0.05, positive at or above 0.05, otherwise (null too) neutral."""
    return (F.when(compound <= NEGATIVE_THRESHOLD, F.lit("negative"))
            .when(compound >= POSITIVE_THRESHOLD, F.lit("positive"))
            .otherwise(F.lit("neutral")))


def score_rows(df: DataFrame, key: str, lexicon: DataFrame, text_col: str = "text",
               strip_retweet: bool = False, float_scores: bool = True,
               words: list[str] | None = None, inline: "InlineLexicon | None | bool" = True) -> DataFrame:
    """Clean, score and label rows with a unique ``key``; all input columns are kept.

    Adds ``cleaned_text``, ``sentiment`` and the four scores, as 32-bit floats for
    storage or as the rounded doubles with ``float_scores=False``. When ``df`` is
    already hash-partitioned on ``key`` (for example after de-duplicating posts),
    the per-post aggregation and the join back need no further shuffle.
    """
    keyed = df.where(F.col(key).isNotNull())
    cleaned = keyed.withColumn("cleaned_text", clean_text(F.col(text_col), strip_retweet))
    carry = tuple(c for c in cleaned.columns if c != key)
    out = polarity_scores(cleaned, key, lexicon, carry=carry, words=words, inline=inline)
    kind = "float" if float_scores else "double"
    return out.select(
        *[c for c in cleaned.columns],
        label(F.col("compound")).alias("sentiment"),
        *[F.col(c).cast(kind).alias(c) for c in SCORE_COLUMNS])


def word_influence(posts: DataFrame, lexicon: DataFrame, cleaned_col: str = "cleaned_text") -> DataFrame:
    """For each lexicon row, how many posts hold its token and how many owe their label to it.

    ``posts`` has one row per post. Each is labelled as it is and then anew without each lexicon
    token that it holds, all in one projection; only counts per token are shuffled. ``n_changed``
    posts would get another label without the row: ``to_negative`` and ``to_positive`` tell which.
    The lexicon is read to the driver, as for ``InlineLexicon``.
    """
    lex = InlineLexicon.load(lexicon)
    back = range(1, len(BOOST_DISTANCE_FACTORS) + 1)

    def entry(i: Column) -> Column:
        token = F.get("_t", i)
        ahead = [F.get("_t", i - k).alias(f"p{k}") for k in back]
        kinds = [lex.kind(F.get("_t", i - k)).alias(f"k{k}") for k in back]
        return F.struct(i.alias("i"), token.alias("token"), lex.valence(token).alias("v"), *ahead, *kinds)

    def value(e: Column, gone: Column | None = None) -> Column:
        kinds = [e[f"k{k}"] if gone is None else F.when(e[f"p{k}"] == gone, F.lit(None)).otherwise(e[f"k{k}"]) for k in back]
        return _adjusted(e["i"], e["v"], F.col("_but"), None, kinds)

    def value_without(e: Column, gone: Column) -> Column:
        ahead = F.coalesce(*(F.when(e[f"p{k}"] == gone, True) for k in back), F.lit(False))
        return F.when(e["token"] == gone, 0.0).when(ahead, value(e, gone)).otherwise(e["a"])

    def label_of(values: Column) -> Column:
        return let(_sum(values), lambda s: let(round_half_away(s / F.sqrt(s * s + NORMALISATION_ALPHA), 4), label))

    places = F.filter(F.transform("_t", lambda t, i: F.when(t.isin(lex.words), i)), lambda i: i.isNotNull())
    staged = posts.select(space_tokens(F.col(cleaned_col)).alias("_t"))
    staged = staged.select(
        (F.array_position("_t", "but") - 1).alias("_but"), F.transform(places, entry).alias("_e"),
        F.array_distinct(F.filter("_t", lambda t: t.isin(lex.tokens))).alias("_known"))
    staged = staged.select("_but", "_known", F.transform("_e", lambda e: e.withField("a", value(e))).alias("_e"))
    staged = staged.select("_but", "_known", "_e", label_of(F.transform("_e", lambda e: e["a"])).alias("own"))
    outcomes = F.transform("_known", lambda t: F.struct(
        t.alias("token"), label_of(F.transform("_e", lambda e: value_without(e, t))).alias("other")))
    outcomes = staged.select("own", F.explode(outcomes).alias("o"))
    changed = F.col("o.other") != F.col("own")
    counts = outcomes.groupBy("o.token").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(changed).alias("n_changed"),
        *(F.count_if(changed & (F.col("o.other") == name)).alias(f"to_{name}") for name in ("negative", "positive")))
    return lexicon.select("token", "kind").join(counts, "token", "left").na.fill(0)


def label_counts_columns(label_col: str = "sentiment", compound_col: str = "compound") -> list[Column]:
    """Aggregates shared by the sentiment breakdowns: posts, label counts, mean compound."""
    lab = F.col(label_col)
    return [F.count(F.lit(1)).alias("n_posts"),
            F.count_if(lab == "positive").alias("positive"),
            F.count_if(lab == "neutral").alias("neutral"),
            F.count_if(lab == "negative").alias("negative"),
            F.avg(compound_col).alias("avg_compound")]
