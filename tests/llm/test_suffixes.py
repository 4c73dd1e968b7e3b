"""Suffix order and repeated strings against sorting and counting them plainly."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kelp.llm.suffixes import repeated_places, suffix_order


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=60) | st.text("a", max_size=30))
def test_suffix_order(text):
    data = np.frombuffer(text.encode() + bytes(80), dtype=np.uint8)
    got = suffix_order(data, np.arange(len(text) + 1), 70)
    assert got.tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab\0é", max_size=30).map(str.encode), min_size=1, max_size=8), st.integers(1, 7))
def test_repeated_places(pieces, length):
    counts = Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
    expected = [[i for i in range(len(p) - length + 1) if counts[p[i : i + length]] > 1] for p in pieces]
    assert [x.tolist() for x in repeated_places(pieces, length)] == expected
