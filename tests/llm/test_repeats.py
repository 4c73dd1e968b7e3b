"""Removal of repeated strings against counting all of them."""

import random
from collections import Counter

import numpy as np
import pytest

import kelp.llm.repeats as repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up(seed):
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(90)]

    def prose(n):
        return " ".join(r.choices(words, k=n))

    passage, common = prose(60), prose(45)
    texts = [None, "", "x" * 199, "y" * 450, passage, passage[:200], common[:199]]
    for _ in range(60):
        kind = r.random()
        text = prose(r.randint(0, 150))
        if kind < 0.3:
            text += r.choice(["", " "]) + common + prose(9)
        elif kind < 0.5:
            cut = r.randint(0, 60)
            text += passage[cut : cut + r.randint(190, 260)] + prose(20)
        elif kind < 0.6:
            text = texts[-1]
        texts.append(text)
    return texts


def test_pieces_do_not_depend_on_chunks(monkeypatch):
    data = np.frombuffer(" ".join(map(str, range(700))).encode(), np.uint8)
    whole = repeats.anchored_pieces(data, 200)
    monkeypatch.setattr(repeats, "CHUNK", 300)
    parts = repeats.anchored_pieces(data, 200)
    for first, count, core, _ in (whole, parts):
        assert first.tolist() == np.cumsum([0, *count[:-1]]).tolist() and sum(count) == len(data) - 199
    assert set(whole[2]) == set(parts[2])


@pytest.mark.parametrize("seed,block", [(1, 1500), (2, 4)])
def test_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(repeats, "PIECES_PER_BLOCK", block)
    texts = made_up(seed)
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, copy int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(rows).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 200)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(100)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "a"), (1, "b")], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.remove_repeats(rows).collect()) == [0, 0, len(text), len(text)]
    assert repeats.remove_repeats(rows.limit(0)).count() == 0
