"""Top-k search against brute force on small vectors with many ties."""

import random

import pytest
from pyspark.sql import functions as F

import kelp.llm.nearest as nearest


def brute_force(rows, k):
    out = []
    usable = [(i, v) for i, v in rows if v is not None and None not in v]
    for q, a in usable:
        if q % 7 == 0:
            others = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(b) == len(a)]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(others)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("top,count", [(2, 300), (1000, 200), (2**29, 120), (1, 5)])
def test_brute_force(spark, monkeypatch, top, count):
    monkeypatch.setattr(nearest, "VECTORS_PER_BLOCK", 40)
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 16)
    r = random.Random(top)
    rows = [(i, [r.randint(-top, top) for _ in range(3)]) for i in range(count)]
    rows += [(1001, None), (1002, [1, None, 2]), (1008, [5, 5]), (1015, [4, -1]), (1016, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("score", F.lit("x"))
    got = nearest.top_k(frame, F.col("vec_id") % 7 == 0, k=6)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 6)


@pytest.mark.parametrize("most,per_lane", [(1, 2), (3, 1)])
def test_repeated_identifiers_and_few_lanes(spark, monkeypatch, most, per_lane):
    monkeypatch.setattr(nearest, "VECTORS_PER_BLOCK", 10)
    monkeypatch.setattr(nearest, "MOST_LANES", most)
    monkeypatch.setattr(nearest, "BLOCKS_PER_LANE", per_lane)
    rows = [(i, [i % 5, 2**17 * (i % 3)]) for i in range(60)]
    frame = spark.createDataFrame(rows + rows[:30] + [(3, [9, 9])] * 5, "vec_id long, vector array<long>")
    got = nearest.top_k(frame, F.col("vec_id") % 7 == 0, k=6)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 6)


def test_empty(spark):
    frame = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert nearest.top_k(frame, F.lit(True), k=3).count() == 0


def test_scaling(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([None],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(nearest.scaled("v")).collect()
    assert [r[0] for r in got] == [[512, -1], None, None, None, []]
