"""Keyed aggregates skip null keys and values, and flush totals accumulate."""

from pyspark.sql import functions as F

from kelp.operators.aggregates import aggregate_by_key, count_by_key, totals_per_flush


def test_count_and_fold_skip_nulls(spark):
    df = spark.createDataFrame(
        [("a", "1"), ("a", "2"), (None, "3"), ("b", None), ("b", "5")], "key string, value string"
    )
    assert sorted(map(tuple, count_by_key(df).collect())) == [("a", 2), ("b", 1)]
    folded = aggregate_by_key(df, {"total": F.sum(F.col("value").cast("long")), "last": F.max("value")})
    assert sorted(map(tuple, folded.collect())) == [("a", 3, "2"), ("b", 5, "5")]


def test_totals_per_flush(spark):
    df = spark.createDataFrame([(0, "x"), (1, "y"), (5, "x"), (9, "x"), (12, "y")], "seq long, word string")
    got = sorted(map(tuple, totals_per_flush(df, "word", "seq", width=5).collect()))
    assert got == [(0, "x", 1), (0, "y", 1), (1, "x", 3), (2, "y", 2)]
