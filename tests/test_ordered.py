"""Hot-key-safe running aggregates, predecessor lookups and the as-of join,
checked against plain Python over the same rows, with tiny blocks so that
keys span many blocks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kelp.operators.joins import asof_join
from kelp.operators.ordered import count_rows, max_of, min_of, previous_value, running_aggregates, sum_of


def _rows(n=400, keys=("hot", "b", "c"), seed=7):
    rnd = random.Random(seed)
    out = []
    for seq in rnd.sample(range(n * 3), n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(keys)
        value = rnd.choice([None, *range(-5, 6)])
        out.append((seq, key, value))
    return out


def test_running_aggregates_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = running_aggregates(
        df, ["key"], "seq",
        [count_rows("n"), sum_of("v", "s"), max_of("v", "hi"), min_of("v", "lo")],
        block_size=7,
    )
    actual = {r.seq: (r.n, r.s, r.hi, r.lo) for r in got.collect()}
    expected = {}
    for seq, key, _ in rows:
        earlier = [v for s, k, v in rows if k == key and s <= seq]
        present = [v for v in earlier if v is not None]
        expected[seq] = (
            len(earlier),
            sum(present) if present else None,
            max(present) if present else None,
            min(present) if present else None,
        )
    assert actual == expected


def test_previous_value_matches_brute_force(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = previous_value(df, ["key"], "seq", "v", "prev", "has_prev", block_size=5)
    actual = {r.seq: (r.prev, r.has_prev) for r in got.collect()}
    expected = {}
    for seq, key, _ in rows:
        before = sorted((s, v) for s, k, v in rows if k == key and s < seq)
        expected[seq] = (before[-1][1], True) if before else (None, False)
    assert actual == expected


@pytest.mark.parametrize("bucket_micros", [60_000_000, 3_600_000_000, 10**15])
def test_asof_join_matches_brute_force(spark, bucket_micros):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 3, 1)
    left = [(i, rnd.choice("abc"), t0 + dt.timedelta(minutes=rnd.randrange(600))) for i in range(200)]
    right = [
        (1000 + i, rnd.choice("abcd"), rnd.choice([None, "red", "blue", "green"]),
         t0 + dt.timedelta(minutes=rnd.randrange(600)))
        for i in range(150)
    ]
    ldf = spark.createDataFrame(left, "id long, user string, ts timestamp")
    rdf = spark.createDataFrame(right, "seq long, key string, value string, ts timestamp")
    got = asof_join(
        ldf, rdf, "user", "key", "ts", "ts", "seq", "value", "stored",
        bucket_micros=bucket_micros,
    )
    actual = {r.id: r.stored for r in got.collect()}
    expected = {}
    for i, user, ts in left:
        cands = [(rt, s, v) for s, k, v, rt in right if k == user and rt <= ts]
        expected[i] = max(cands)[2] if cands else None
    assert actual == expected
    assert got.count() == len(left)


def test_blocks_do_not_change_results(spark, sf_mid):
    from kelp.plans import balances

    accepted = balances.accepted_transactions(spark, sf_mid)
    aggs = [count_rows("n"), sum_of("amount", "s")]
    small = running_aggregates(accepted, ["key"], "seq", aggs, block_size=97)
    large = running_aggregates(accepted, ["key"], "seq", aggs, block_size=1 << 30)
    assert small.select("seq", "n", "s").exceptAll(large.select("seq", "n", "s")).count() == 0
    assert small.count() == large.count()
    last = small.groupBy("key").agg(F.max("n").alias("n"))
    totals = balances.balances(accepted).select("key", F.col("count").alias("n"))
    assert last.exceptAll(totals).count() == 0


def test_sessions_match_brute_force(spark):
    from kelp.operators.ordered import sessions

    rnd = random.Random(5)
    rows = [(rnd.choice(["hot", "hot", "hot", "x", "y"]), rnd.randrange(-900, 9000), rnd.randrange(-5, 9)) for _ in range(300)]
    df = spark.createDataFrame(rows, "key string, t long, amount long")
    expected = []
    for key in {k for k, _, _ in rows}:
        times, amounts = [], []
        for t, amount in [*sorted((t, a) for k, t, a in rows if k == key), (10**9, 0)]:
            if times and t - times[-1] > 40:
                expected.append((key, times[0], times[-1], len(times), sum(amounts)))
                times, amounts = [], []
            times.append(t)
            amounts.append(amount)
    for bucket in (1, 17, 40):
        got = sessions(df, ["key"], "t", 40, ["amount"], bucket)
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    with pytest.raises(ValueError):
        sessions(df, ["key"], "t", 40, ["amount"], 41)
