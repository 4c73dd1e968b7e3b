"""Random strings through the tokenizer and the vote parser, against Python versions of their rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kelp.functions.text import lower_text, space_tokens
from kelp.functions.votes import vote_fields

ALPHABET = st.sampled_from(list("aZ ,\t\n\r.Σσİßé日") + ["  ", ",,", " ,"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=40)


def split_like_java(text):
    """Split on U+0020; drop trailing empty tokens; an empty line is one empty token."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def vote_like_python(value):
    stripped = value.rstrip(",")
    if "," not in stripped:
        return None
    fields = stripped.split(",")
    return fields[0].lower(), fields[1].lower()


@settings(max_examples=6, deadline=None)
@given(TEXTS)
def test_tokens_match_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", space_tokens(lower_text(F.col("v"))).alias("t")).collect()}
    assert got == {i: split_like_java(t.lower()) for i, t in enumerate(texts)}


@settings(max_examples=6, deadline=None)
@given(TEXTS)
def test_vote_fields_match_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    f = vote_fields(F.col("v"))
    rows = df.select("i", f.has_colour.alias("ok"), f.user.alias("u"), f.colour.alias("c")).collect()
    got = {r.i: ((r.u, r.c) if r.ok else None) for r in rows}
    assert got == {i: vote_like_python(t) for i, t in enumerate(texts)}
