"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby weigh in.

Everything runs as built-in SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.binding import let
from postpulse.llm.storage import read_documents

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.4
THRESHOLD = 0.6

_SUM_BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a quick pattern that any text with a match also matches. ``pattern`` finds
    candidates from left to right, ``confirms`` tells which of them are real, ``score`` is what a
    confirmed one is worth by itself, and ``context`` lists words that raise it when nearby.
    """
    name: str
    hint: str
    pattern: str
    score: float
    context: str
    confirms: Callable[[Column], Column] | None = None


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _byte_parts(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return value.rlike(rf"\A{part}(?:\.{part}){{3}}\z")


def _luhn(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value))


def _phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _mod_97(value: Column) -> Column:
    """Whether an account number's letters and digits, its first four moved behind, leave 1 modulo 97."""
    plain = F.upper(F.translate(value, " ", ""))
    signs = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.filter(signs, lambda s: s != ""), F.lit(0), step) == 1


# Repetitions are possessive: they cannot match in another way, and so need no stack on long runs.
BASE_KINDS = (
    Kind("email", "@[A-Za-z0-9-]",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "mail|e-mail|email|contact|write to"),
    Kind("ip", r"[0-9]\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6,
         "ip|address|host|server|client|login", _byte_parts),
    Kind("card", "[0-9](?:[ -]?[0-9]){11}",
         r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", 0.8,
         "card|visa|mastercard|amex|credit|debit|payment", _luhn),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.7,
         "phone|tel|mobile|cell|call|fax|whatsapp", _phone_length),
)
OTHER_KINDS = (
    Kind("iban", "[A-Z][A-Z][0-9][0-9] ?[A-Z0-9]",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.9,
         "iban|account|bank|transfer", _mod_97),
    Kind("local_phone", "[0-9]{3}[ .-][0-9]{4}",
         r"(?<![0-9+.-])(?<![0-9+][ (])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", 0.3,
         "phone|tel|mobile|cell|call|fax|whatsapp"),
    Kind("national_id", "[0-9]-[0-9]{2}-[0-9]",
         r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3,
         "ssn|social security|national id|identity|taxpayer"),
    Kind("credential", "[0-9A-Fa-f]{32}",
         r"(?<![A-Za-z0-9])(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{32,128}+(?![A-Za-z0-9])", 0.3,
         "token|secret|password|passwd|api[_ -]?key|credential"),
)


def _running(sizes: Column) -> Column:
    """The sum of the values before each one. Blocks keep long arrays from being copied at each step."""
    def append(sums: Column, size: Column) -> Column:
        return F.array_append(sums, F.element_at(sums, -1) + size)

    zero = F.array(F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / _SUM_BLOCK).cast("int")),
                         lambda b: F.aggregate(F.slice(sizes, b * _SUM_BLOCK + 1, _SUM_BLOCK), zero, append))
    return let(blocks, lambda parts: let(
        F.aggregate(parts, zero, lambda sums, part: append(sums, F.element_at(part, -1))),
        lambda heads: F.flatten(F.transform(parts, lambda part, b: F.transform(
            F.slice(part, F.lit(1), F.size(part) - 1), lambda x: x + F.get(heads, b))))))


def _spans(text: Column, kind: Kind, rank: int, threshold: float, keep_all: bool) -> Column:
    """Confirmed spans of one kind. The text between matches gives both positions and context."""
    pattern = F.lit(kind.pattern)
    nearby = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{kind.context})(?![\p{{L}}\p{{N}}])"

    def placed(found: Column, gaps: Column) -> Column:
        sizes = F.transform(found, lambda value, i: F.length(value) + F.length(F.get(gaps, i)))
        return let(let(sizes, _running), lambda before: F.transform(found, lambda value, i: _scored(
            value, F.get(before, i) + F.length(F.get(gaps, i)), F.get(gaps, i), F.get(gaps, i + 1))))

    def _scored(value: Column, start: Column, ahead: Column, behind: Column) -> Column:
        around = F.concat(F.right(ahead, F.lit(CONTEXT_CHARS)), F.lit("\n"), F.left(behind, F.lit(CONTEXT_CHARS)))
        bonus = F.when(around.rlike(nearby), F.lit(CONTEXT_WEIGHT)).otherwise(F.lit(0.0))
        confirmed = kind.confirms(value) if kind.confirms else F.lit(True)
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(value)).alias("stop"),
            F.lit(kind.name).alias("kind"),
            F.when(confirmed, F.least(F.lit(1.0), F.lit(kind.score) + bonus)).otherwise(F.lit(0.0)).alias("score"))

    spans = let(F.regexp_extract_all(text, pattern, F.lit(0)),
                 lambda found: let(F.split(text, kind.pattern, -1), lambda gaps: placed(found, gaps)))
    least = 0.0 if keep_all else threshold
    kept = F.filter(spans, lambda s: (s["score"] > 0) & (s["score"] >= least))
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.hint), kept).otherwise(none)


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The personal data of each document, as ``doc_id`` and ``spans``.

    A span has ``start`` and ``stop`` (characters, end exclusive), ``kind`` and ``score``, and
    spans are ordered by start and then by kind in the order listed here. Email addresses, IP
    addresses, payment cards (Luhn checksum) and international phone numbers are always kept
    once confirmed. Bank accounts (checksum modulo 97), local phone numbers, national ids and
    credentials count from ``threshold`` on; all but the first need a word nearby that names
    them. Words count within 48 characters, up to the next match of the same kind.

    Spans of different kinds may overlap. Null and empty texts have none. Every input row gives
    one row, repeated ids too; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.array_sort(F.concat(*(_spans(text, kind, rank, threshold, kind in BASE_KINDS)
                                    for rank, kind in enumerate(BASE_KINDS + OTHER_KINDS))))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("spans"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many addresses, cards and phone numbers it holds, and where all spans lie."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kinds(*names: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*names))

    names = [kind.name for kind in BASE_KINDS]
    return find_personal_data(read_documents(spark, base_dir)).select(
        "doc_id", *(F.size(of_kinds(name)).cast("long").alias(f"n_{name}") for name in names),
        F.sha2(listed(of_kinds(*names)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
