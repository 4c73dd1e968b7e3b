"""Tokenizing and case mapping, including the edge cases real logs carry."""

from pyspark.sql import functions as F

from helpers import log_rows
from kelp.functions.text import lower_text, space_tokens, upper_text
from kelp.functions.votes import vote_fields
from kelp.plans import words


def _tokens(spark, text, drop_empty=False):
    df = spark.createDataFrame([(text,)], "v string")
    return df.select(space_tokens(F.col("v"), drop_empty).alias("t")).first()["t"]


def test_split_keeps_leading_and_inner_empty_tokens(spark):
    assert _tokens(spark, "A  b ") == ["A", "", "b"]
    assert _tokens(spark, " a") == ["", "a"]


def test_empty_line_is_one_empty_token_and_spaces_are_none(spark):
    assert _tokens(spark, "") == [""]
    assert _tokens(spark, "   ") == []


def test_only_u0020_splits(spark):
    assert _tokens(spark, "a\nb, c") == ["a\nb,", "c"]
    assert _tokens(spark, "a\tb  ") == ["a\tb"]
    assert _tokens(spark, "a \t") == ["a", "\t"]
    assert _tokens(spark, "x  \n") == ["x", "", "\n"]


def test_drop_empty(spark):
    assert _tokens(spark, "A  b ", drop_empty=True) == ["A", "b"]
    assert _tokens(spark, "", drop_empty=True) == []


def test_full_unicode_case_mapping(spark):
    df = spark.createDataFrame([("ΟΔΟΣ ΑΣ'Β İx straße ﬁ",)], "v string")
    row = df.select(lower_text(F.col("v")).alias("l"), upper_text(F.col("v")).alias("u")).first()
    assert row["l"] == "οδος ασ'β i̇x straße ﬁ"
    assert row["u"] == "ΟΔΟΣ ΑΣ'Β İX STRASSE FI"


def test_word_count_on_sample_lines(spark, tables):
    src = tables(text_lines=log_rows(["hello kafka streams", "kafka streams is working", "i am kafka learner"]))
    got = dict(words.word_count(spark, src).collect())
    assert got == {"kafka": 3, "streams": 2, "hello": 1, "is": 1, "working": 1, "i": 1, "am": 1, "learner": 1}


def test_word_count_odd_rows(spark, tables):
    # Made-up dirty lines: doubled, leading and trailing spaces, empty, blank, null.
    rows = log_rows(["A  b ", " a", "", "   ", None, "Tab\tA"])
    rows.append(rows[0])  # a re-read copy of the first record
    src = tables(text_lines=rows)
    got = dict(words.word_count(spark, src).collect())
    assert got == {"a": 2, "": 3, "b": 1, "tab\ta": 1}
    assert dict(words.word_count_nonempty(spark, src).collect()) == {"a": 2, "b": 1, "tab\ta": 1}
    rejects = words.line_rejects(words.read_lines(spark, src)).collect()
    assert [(r.seq, r.reason) for r in rejects] == [(4, "null_value")]


def test_tokenize_positions(spark, tables):
    src = tables(text_lines=log_rows([" a b", "   "], key="src-1"))
    got = sorted(tuple(r) for r in words.tokenize_lines(spark, src).collect())
    assert got == [(0, 0, "src-1", ""), (0, 1, "src-1", "a"), (0, 2, "src-1", "b")]


def test_coalesced_updates_last_flush_equals_total(spark, tables):
    src = tables(text_lines=log_rows(["a b", "a", "c a", "b"]))
    got = sorted(tuple(r) for r in words.coalesced_updates(spark, src, width=2).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 3), (1, "b", 2), (1, "c", 1)]


def test_flag_messages_marker_is_case_sensitive(spark, tables):
    src = tables(text_lines=log_rows(["an important note", "Important", "other", "unimportant ß", None]))
    got = sorted(tuple(r) for r in words.flag_messages(spark, src).collect())
    assert got == [(0, None, "AN IMPORTANT NOTE"), (3, None, "UNIMPORTANT SS")]


def test_word_count_records_wire_form(spark, tables):
    src = tables(text_lines=log_rows(["é é"]))
    row = words.word_count_records(spark, src).first()
    assert bytes(row["key"]) == "é".encode("utf-8")
    assert bytes(row["value"]) == (2).to_bytes(8, "big", signed=True)


def test_long_runs_of_spaces_and_commas_take_linear_time(spark):
    line = "a" + " " * 100_000 + "b"
    df = spark.createDataFrame([(line, line.replace(" ", ","))], "text string, vote string")
    fields = vote_fields(F.col("vote"))
    row = df.select(F.size(space_tokens(F.col("text"))), fields.user, fields.colour).first()
    assert tuple(row) == (100_001, "a", "")
