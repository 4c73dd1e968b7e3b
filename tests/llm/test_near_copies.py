"""Near copies against brute force on small texts with copies, edits and odd rows."""

import random
import re

import pytest

import kelp.llm.near_copies as near_copies
from kelp.llm.components import components
from kelp.llm.shingles import shingle_sets


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles(text, n):
    words = words_of(text)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n):
    sets = {i: shingles(t, n) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in ids)


def made_up(seed):
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeé", k=5)) for _ in range(400)]
    originals = [r.choices(vocabulary, k=r.choice([1, 3, 4, 30, 120])) for _ in range(25)]
    texts = [None, "", " \t\n", "one", "ONE", "a b c", "A  b\nc", "a b c"]
    for words in originals:
        for _ in range(r.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(r.randint(0, len(copy) // 16)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(" ".join(copy))
    r.shuffle(texts)
    return list(enumerate(texts, 5))


def test_shingle_sets_match_tuples():
    texts = [t or "" for _, t in made_up(1)]
    ours, plain = [s.tolist() for s in shingle_sets(texts, 4)], [shingles(t, 4) for t in texts]
    assert [len(s) for s in ours] == [len(s) for s in plain]
    assert all((a == b) == (x == y) for a, x in zip(ours, plain) for b, y in zip(ours, plain))


@pytest.mark.parametrize("seed,block", [(1, 1000), (2, 5)])
def test_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(near_copies, "SIGNATURES_PER_BLOCK", block)
    monkeypatch.setattr(near_copies, "TEXTS_PER_BLOCK", block)
    rows = made_up(seed)
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    got = near_copies.near_copies(documents, words=4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4)


def test_odd_tables(spark):
    documents = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "z"), (2, "y")], "doc_id long, text string")
    got = near_copies.near_copies(documents)
    assert got.count() == 5 and got.where("doc_id = 2 and component_id = 2").count() == 2
    assert near_copies.near_copies(documents.limit(0)).count() == 0


def test_copies_without_identifier(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(None, text), (3, text), (2, text), (1, text + " 1"), (None, "only here"), (None, " ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copies.near_copies(documents).select("doc_id", "component_id", "kept").collect()
    expected = [(None, 1, False), (3, 1, False), (2, 1, False), (1, 1, True), (None, None, True), (None, None, True)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    copies = near_copies.near_copies(documents.limit(3)).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, copies), key=str) == [(2, 2, True), (3, 2, False), (None, 2, False)]


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (200, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}
