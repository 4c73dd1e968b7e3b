"""The tree of shared openings against a plain walk over all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import kelp.llm.prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, ids=()):
    said = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(turns)) for c, turns in said.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and m != n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if paths[c] == node)
        parent = members[node[:-1]][0] if node else None
        out.append((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def conversations(seed):
    r = random.Random(seed)
    rows = []
    for conv in range(40):
        for turn in range(r.choice([1, 2, 3, 4, 9])):
            rows.append((conv * 3, turn, r.choice("ua"), r.choice(["x", "yes", "", "ö!"]) if r.random() < 0.6 else "same"))
    # One long conversation, one that repeats its beginning, and copies.
    rows += [(500, i, "u", "same") for i in range(30)] + [(501, i, "u", "same") for i in range(20)]
    rows += [(c, i, "u", f"t{i}") for c in range(600, 612) for i in range(3)]
    return rows


@pytest.mark.parametrize("nodes_per_task,seed", [(9, 0), (4096, 1)])
def test_brute_force(spark, monkeypatch, nodes_per_task, seed):
    monkeypatch.setattr(tree, "NODES_PER_TASK", nodes_per_task)
    monkeypatch.setattr(tree, "PER_BLOCK", 7)
    rows = conversations(seed)
    got = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("x")))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 0, "u", "a"), (2, None, "", ""), (2, 0, "u", "a"), (2, 0, "u", "a"),
        (None, 0, "u", "a"), (3, 5, "u", "b"), (3, 5, "u", "a"), (4, 1, "u", "a"), (4, 2, "u", "b"),
    ]
    ids = spark.createDataFrame([(9,), (-7,), (None,), (1,)], "id long")
    got = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(rows, [9, -7]), key=str)


def test_empty(spark):
    assert tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
