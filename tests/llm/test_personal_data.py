"""Tests of personal-data extraction. All names, numbers and addresses are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm.personal_data import personal_data, spans_of

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ROWS = "doc_id long, text string, row long, base string"


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    """The same by Python's regular expressions."""
    found = []
    for kind, form in FORMS.items():
        for match in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and any(int(p) > 255 for p in match[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((kind, match.start(), match.end()))
    return found


ODD = [
    None, "", "@", "a@b", "a@b.c_d@e.f", "x..y%+-@a-.b.c..d@e.f", "é😀 a.b@c.de, 1.2.3.4.5.6.7.8 007.0.0.255 256.1.1.1",
    "4111 1111-1111 1111 4111111111111112 41111111111111111111111 0000000000000", "+1 (555) 010-9999. +49 30 1234567-x +1 2",
    "1.2.3.4@5.6", "+1((((((5", "++1 555 010 1234++", "1" * 5000 + "." + "2" * 5000, "a." * 3000 + "@" + "b." * 3000 + "c",
]


def test_known_forms_equal_brute_force(spark):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("aé@.+-1 2\n(_", k=draw.randrange(60))) for _ in range(3000)]
    texts += [" ".join(draw.choice(["4111111111111111", "10.0.0.1", "a@b.co", "+1 555 0100 22", "né"]) for _ in range(4000))]
    rows = spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(texts)], ROWS)
    got = {r.doc_id: [tuple(s) for s in r.base] for r in personal_data(rows).collect()}
    assert all(got[n] == base_spans(t) for n, t in enumerate(texts)) and len(got) == len(texts)


@pytest.mark.parametrize("text", ["a" * 3_000_000, "1" * 2_000_000, "a@" * 500_000, "+" * 500_000, "1 " * 500_000])
def test_very_long_runs_take_linear_time(spark, text):
    assert personal_data(spark.createDataFrame([(1, text, 1, "")], ROWS)).count() == 1


def test_contexts_reveal_identifiers_in_turns(spark):
    """Known phone numbers teach "call me at"; what follows it teaches "my extension"."""
    texts = [f"please call me at +1 555 010 {1000 + n} today" for n in range(40)]
    texts += [f"or call me at 0555-99{1000 + n} then" for n in range(12)]
    texts += [f"dial my extension 0555-99{1000 + n} now" for n in range(12)]
    texts += ["dial my extension 0555-771234 now", "in the year 2020-2021 or order 12345678", None, ""]
    rows = spark.createDataFrame([(n, t, 1, "") for n, t in enumerate(texts)], ROWS)
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.added] for r in personal_data(rows).collect()}
    assert all(got[n] == [("phone", f"0555-99{960 + n}")] for n in range(40, 52))
    assert all(got[n] == [("phone", f"0555-99{948 + n}")] for n in range(52, 64))
    assert got[64] == [("phone", "0555-771234")]
    assert got[65] == got[66] == got[67] == [] and not any(got[n] for n in range(40))


def test_places_hold_beyond_one_block(spark):
    text = "né 12 " * 1700
    row = spark.createDataFrame([(text,)], "text string").select(spans_of(F.col("text"), "[0-9]+").alias("s")).first()
    assert [(s.start, s.end) for s in row.s] == [(m.start(), m.end()) for m in re.finditer("[0-9]+", text)]


def test_empty_table_and_repeated_rows(spark):
    assert personal_data(spark.createDataFrame([], ROWS)).count() == 0
    rows = spark.createDataFrame([(None, "a@b.c", 1, ""), (None, "a@b.c", 1, ""), (1, "a@b.c", 1, "")], ROWS)
    assert [len(r.base) for r in personal_data(rows).collect()] == [1, 1, 1]
