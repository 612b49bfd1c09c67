"""Personal data found by SQL functions against plain regular expressions. All values are made up."""

import random
import re

from postpulse.llm.personal_data import BASE_KINDS, find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def confirmed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) < 256 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if confirmed(kind, m.group())]
    return [(start, stop, kind) for start, _, stop, kind in sorted(found)]


def found(df, **options):
    return {r.doc_id: [(s.start, s.stop, s.kind) for s in r.spans] for r in find_personal_data(df, **options).collect()}


def test_equals_plain_patterns(spark):
    rng = random.Random(11)
    pieces = ["a.b@c.de", "x@y", "é@k.fr", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "5", "12",
              "4111-1111-1111-1112", "+1 (212) 555-0100", "+49", "+1 2", "0000010.1.1.1", " ", " ", ".", "-", "@",
              "(", "\n", "𝒳", "_", "%"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [None, "", "é" * 10 + "me@host.org " * 700, "7" * 3000, "a" * 3000 + "@", "1." * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 spans", "2 kind")
    base = {kind.name for kind in BASE_KINDS}
    got = {doc: [s for s in spans if s[2] in base] for doc, spans in found(df).items()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 1000


def test_other_kinds_need_a_checksum_or_a_word_nearby(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB82 WEST 1234 5698 7654 33.", "SSN: 123-45-6789", "part 123-45-6789",
             "call 212 555-0100 now", "rows 212 555-0100 now", "password = " + "0a1b" * 10, "commit " + "0a1b" * 10]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found(df) == {0: [(5, 32, "iban")], 1: [], 2: [(5, 16, "national_id")], 3: [], 4: [(5, 17, "local_phone")], 5: [],
                         6: [(11, 51, "credential")], 7: []}
    assert len(found(df, threshold=0.3)[3]) == 1


def test_long_runs_need_neither_stack_nor_much_time(spark):
    texts = ["7" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" + " " * 300_000, "7 " * 150_000, "a.b" * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = found(df)
    assert len(spans[2]) == 37_500 and not any(spans[i] for i in (0, 1, 3, 4, 5))


def test_repeated_ids_and_no_documents(spark):
    df = spark.createDataFrame([(1, "a@b.cd"), (1, None), (None, "a@b.cd")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in find_personal_data(df).collect()) == [0, 1, 1]
    assert find_personal_data(df.limit(0)).collect() == []
