"""Personal data in texts made up for the test; numbers and addresses belong to nobody."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kelp.llm.personal_data import estimate, find_personal_data


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def digits(m):
    return sum(c.isdigit() for c in m[0])


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= digits(m) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= digits(m) <= 15),
}


def expected(text):
    return [(k, m.start(), m.end()) for k, (p, fits) in RULES.items() for m in re.finditer(p, text or "") if fits(m)]


def found(spark, texts, contact=False):
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, spans int")
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if contact or s.kind != "contact"] for r in find_personal_data(rows).collect()}


def test_strict_forms(spark):
    texts = [None, "", "é😀 a@b.c+d@e.fg. x@y", "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1", "4111 1111-1111 1111, 4111111111111112",
             "+1 (555) 555-0100 +44 20 + +12", "a" * 60_000, "1 " * 20_000, "1." * 20_000, "a.b" * 15_000 + "@" + "c." * 15_000, "+1" + " " * 60_000,
             "0" * 400 + ".1.1.1"]
    assert found(spark, texts) == {i: expected(t) for i, t in enumerate(texts)}


@settings(max_examples=2, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a@b.c", "@", ".", "-", " ", "+", "12", "4111111111111111", "255", "é", "(", "x.y"]), max_size=14).map("".join), min_size=30, max_size=60))
def test_random_texts(spark, texts):
    assert found(spark, texts) == {i: expected(t) for i, t in enumerate(texts)}


def test_labelers_are_weighed():
    odds = estimate({(1, 0, 1): 40, (1, 1, 1): 10, (-1, 0, -1): 40, (0, -1, -1): 10, (1, 0, 0): 5})
    assert odds[1, 1, 1] > 0.95 and odds[1, 0, 1] > 0.9 and odds[-1, 0, -1] < 0.1


def test_classifier_adds_contacts(spark):
    texts = ["Call me at 555-123-4567 today"] * 5 + ["write to jo.doe (at) example (dot) org"] * 3 + ["see part no 123.456.7890 now"] * 6
    got = found(spark, texts, contact=True)
    assert got[0] == [("contact", 11, 23)] and got[5] == [("contact", 9, 38)] and got[9] == []


def test_numbers_of_one_shape_are_told_apart(spark):
    """Orders and service lines have the form of phone numbers; all numbers are made up for the test."""
    personal = [f"{words} 212-555-01{i:02d} today" for i in range(8) for words in ("call me at", "my phone is", "reach us on")]
    other = [f"{words}-555-01{i:02d} today" for i in range(8) for words in ("order no 415", "score 800", "part no 312", "see model 646")]
    got = found(spark, personal + other, contact=True)
    assert [len(got[i]) for i in range(len(personal))] == [1] * len(personal)
    assert [len(got[i + len(personal)]) for i in range(len(other))] == [0] * len(other)


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
