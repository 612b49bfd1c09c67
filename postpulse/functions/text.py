"""Text expressions for cleaning posts, extracting hashtags and tokenising.

The cleaning chain lower-cases the text and then applies seven replacements in
order, each putting one space in place of every non-overlapping match. Nothing is
trimmed, and cleaning is not idempotent: a second pass can change the value again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cleaning replacements, in the order they run. Each match becomes one space.
RETWEET_PATTERN = r"(RT @[\w]*:)"          # upper case, so it cannot match lower-cased text
MENTION_PATTERN = r"(@[A-Za-z0-9_]+)"
HASHTAG_WORD_PATTERN = r"(#[A-Za-z0-9_]+)"
LINK_PATTERN = r"https?://[A-Za-z0-9./]*"
SYMBOL_PATTERN = r"([^A-Za-z0-9 ])"
LONE_LETTER_PATTERN = r"(\s+[A-Za-z]\s+)"
SPACE_RUN_PATTERN = r"\s+ "

# Variant of the first replacement that does remove a lower-cased retweet prefix.
LOWER_RETWEET_PATTERN = r"(rt @[\w]*:)"

# A hashtag: '#' and one or more ASCII letters, digits or underscores.
HASHTAG_PATTERN = r"#[A-Za-z0-9_]+"

# Rule keywords match whole tokens: maximal runs of Unicode letters and digits.
NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]+"


def cleaning_steps(text: Column, strip_retweet: bool = False) -> list[Column]:
    """The eight intermediate values of the cleaning chain, lower-casing first."""
    first = LOWER_RETWEET_PATTERN if strip_retweet else RETWEET_PATTERN
    steps = [F.lower(text)]
    for pattern in (first, MENTION_PATTERN, HASHTAG_WORD_PATTERN, LINK_PATTERN,
                    SYMBOL_PATTERN, LONE_LETTER_PATTERN, SPACE_RUN_PATTERN):
        steps.append(F.regexp_replace(steps[-1], pattern, " "))
    return steps


# Mentions, hashtags, links and other symbols removed in one left-to-right pass.
# Every replacement is one space, which none of the four patterns can match; a
# link cannot contain '@' or '#', and a mention or hashtag cannot contain ':',
# '/' or '.', so the matches of one pass are exactly those of the four passes run
# in turn (tests compare the two on random text).
REMOVAL_PATTERN = "|".join((MENTION_PATTERN, HASHTAG_WORD_PATTERN, LINK_PATTERN, SYMBOL_PATTERN))


def clean_text(text: Column, strip_retweet: bool = False) -> Column:
    """Cleaned text for scoring: only a-z, 0-9 and single spaces remain.

    Equal to the last of ``cleaning_steps`` with three regex passes instead of
    seven: the default retweet pattern is upper case and runs on lower-cased
    text, where it can never match, so it is skipped, and replacements (2) to (5)
    run as one alternation.
    """
    value = F.lower(text)
    if strip_retweet:
        value = F.regexp_replace(value, LOWER_RETWEET_PATTERN, " ")
    for pattern in (REMOVAL_PATTERN, LONE_LETTER_PATTERN, SPACE_RUN_PATTERN):
        value = F.regexp_replace(value, pattern, " ")
    return value


def extract_hashtags(text: Column) -> Column:
    """Every hashtag of the raw text, in order, case and repeats kept; null stays null."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0)


def space_tokens(cleaned: Column) -> Column:
    """Cleaned text split on spaces with empty pieces dropped; null stays null."""
    return F.filter(F.split(cleaned, " "), lambda t: t != "")


def word_tokens(text: Column) -> Column:
    """Lower-cased runs of Unicode letters and digits, for keyword rules."""
    return F.transform(F.filter(F.split(text, NON_WORD_PATTERN), lambda t: t != ""), lambda t: F.lower(t))


# The cleaning chain as a DuckDB expression over ``{col}``, for reference SQL.
# DuckDB replaces only the first match unless given the 'g' option.
CLEANING_DUCKDB_TEMPLATE = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace(regexp_replace(lower({col}), '{rt}', ' ', 'g'), '(@[A-Za-z0-9_]+)', ' ', 'g'), "
    "'(#[A-Za-z0-9_]+)', ' ', 'g'), 'https?://[A-Za-z0-9./]*', ' ', 'g'), '([^A-Za-z0-9 ])', ' ', 'g'), "
    "'(\\s+[A-Za-z]\\s+)', ' ', 'g'), '\\s+ ', ' ', 'g')"
)


def cleaning_steps_duckdb(col: str) -> list[str]:
    """The eight intermediate values of the cleaning chain as DuckDB SQL."""
    steps = [f"lower({col})"]
    for pattern in (RETWEET_PATTERN, MENTION_PATTERN, HASHTAG_WORD_PATTERN, LINK_PATTERN,
                    SYMBOL_PATTERN, LONE_LETTER_PATTERN, SPACE_RUN_PATTERN):
        steps.append(f"regexp_replace({steps[-1]}, '{pattern}', ' ', 'g')")
    return steps


def cleaning_duckdb(col: str, strip_retweet: bool = False) -> str:
    """The cleaning chain as DuckDB SQL over column ``col``."""
    rt = LOWER_RETWEET_PATTERN if strip_retweet else RETWEET_PATTERN
    return CLEANING_DUCKDB_TEMPLATE.format(col=col, rt=rt)
