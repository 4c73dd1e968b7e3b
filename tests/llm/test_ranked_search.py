"""Ranked search against scores of all documents, by the formula."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import kelp.llm.ranked_search as search

WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, lowered)


def brute_force(documents, queries, k):
    held = [(i, Counter(terms(t))) for i, t in documents]
    sizes = [sum(c.values()) for _, c in held]
    count, words = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(w for _, c in held for w in c)
    out = []
    for item, text in set(queries):
        scored = []
        for (name, counts), n in zip(held, sizes):
            m = 100 - 25 + (25 * n * count) // max(words, 1)
            score = 0
            for word in terms(text):
                if word in counts:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[word] + 1)))
                    score += weight * ((1000000000 * counts[word]) // (1000 * counts[word] + 12 * m))
            if score > 0:
                scored.append((-score, name is None, name or 0, name))
        out += [(item, rank, name, -score) for rank, (score, _, _, name) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("per_block,seed", [(3, 0), (40, 1), (4096, 2)])
def test_brute_force(spark, monkeypatch, per_block, seed):
    monkeypatch.setattr(search, "DOCUMENTS_PER_BLOCK", per_block)
    r = random.Random(seed)
    vocabulary = ["the", "The", "of", "Straße", "ÄB", "x1", "it's", "日本", "a_b", *(f"w{i}" for i in range(30))]
    weights = [20, 10, 10, *[1] * (len(vocabulary) - 3)]
    documents = [(i, r.choice([" ", "\n", "-"]).join(r.choices(vocabulary, weights, k=r.randint(0, 40)))) for i in range(300)]
    # Ties, repeated rows, missing identifiers and texts, and a very long text.
    documents += [(i, "rare words tie") for i in range(900, 930)] + [(7, "rare words tie")] * 2
    documents += [(None, "rare rare"), (1000, None), (1001, ""), (1002, " .,"), (1003, "w1 " * 70000 + "rare")]
    queries = [(i, " ".join(r.choices(vocabulary, k=12))) for i in range(12)]
    queries += [(50, "rare words rare"), (51, None), (52, "unheard"), (None, "tie"), (53, "THE"), (53, "THE"), (53, "of")]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    got = search.ranked_search(frame, spark.createDataFrame(queries, "item_id long, text string"), k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(documents, queries, 5)


def test_joint_bound_is_tighter_and_holds():
    """No document is best for both words, so the pair's bound lies below the sum of theirs."""
    row = {"ids": [1, 2, 3], "lengths": [10, 10, 10], "terms": [0, 1], "holders": [2, 2]}
    places, times = [0, 1, 1, 2], [9, 1, 1, 9]
    block = search.Block(row | {"places": bytes(search.np.array(places, "u2")), "times": bytes(search.np.array(times, "u4"))}, 3, 30)
    query = search.Query(Counter({0: 1, 1: 1}), {0: 100, 1: 100}, 2)
    block.store_pairs([query])
    (bound,) = block.joint.values()
    assert bound < 100 * (block.most[0] + block.most[1])
    block.search(query)
    assert max(score for score, _ in query.best) == bound


def test_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(none, items).count() == 0
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search.ranked_search(documents, items.where("false")).count() == 0
