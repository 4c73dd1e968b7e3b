"""Byte-pair encoding against the tiktoken library and by round trip."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kelp.llm.byte_pairs import PIECES, BytePairs, encode_texts, parse_ranks, token_digests

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codecs():
    with open(RANK_FILE, "rb") as f:
        ranks = parse_ranks(f.read())
    return BytePairs(ranks), tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


ODD = ["", " ", "\n\n  x", "a" * 5000, "ab" * 3000, "\x1c\x1d x\x85y ", "naïve ÆØÅ 漢字 😀", "don't  stop",
       "<|endoftext|>", "12345 67,89", " ​ x", "=" * 777, " " * 900 + "z", "\x00\xff", "½x ²³ 1² Ⅷ 一二 ٣4_a__",
       *(text + end for text in ("end.\n\n\x1eNext page", "it's\x1c's", "a \x1d b\x1f\x1f c \x1c") for end in ("", " ½"))]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_equal_the_library(codecs, text):
    ours, theirs = codecs
    assert ours.encode(text) == theirs.encode_ordinary(text)
    assert ours.decode(ours.encode(text)) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("abetr hinsou'\n", max_size=200))
def test_random_texts_equal_the_library(codecs, text):
    ours, theirs = codecs
    assert ours.encode(text) == theirs.encode_ordinary(text)


def test_tables(spark):
    rows = spark.createDataFrame(
        [(1, "a b", 7), (2, None, 7), (2, "", 7), (1, "a b", 7)], "doc_id long, text string, n_tokens int"
    )
    out = encode_texts(rows, RANK_FILE).collect()
    assert [bytes(r.decoded) for r in out] == [b"a b", b"", b"", b"a b"]
    assert [r.n_tokens for r in token_digests(rows, RANK_FILE).collect()] == [2, 0, 0, 2]
    assert token_digests(rows.limit(0), RANK_FILE).count() == 0
