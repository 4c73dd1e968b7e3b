"""Changelog tables: upserts, tombstones, compaction, regrouping, retention."""

import datetime as dt

from pyspark.sql import functions as F

from kelp.operators import changelog as cl
from kelp.plans import tables as jobs

T0 = dt.datetime(2026, 3, 1)

# Alice 1, Alice 2, Bob 10, Bob deleted.
FX3 = [
    (0, 0, "Alice", "1", T0),
    (1, 0, "Alice", "2", T0 + dt.timedelta(hours=1)),
    (2, 0, "Bob", "10", T0 + dt.timedelta(hours=2)),
    (3, 0, "Bob", None, T0 + dt.timedelta(hours=3)),
]


def test_tombstone_deletes_key(spark, tables):
    src = tables(preference_changelog=FX3)
    assert sorted(tuple(r) for r in jobs.apply_tombstones(spark, src).collect()) == [("Alice", "2")]
    latest = sorted(tuple(r)[:3] for r in jobs.latest_by_key(spark, src).collect())
    assert latest == [("Alice", "2", 1), ("Bob", None, 3)]


def test_last_by_position_wins_whatever_the_timestamp(spark, tables):
    rows = [(0, 0, "k", "new-ts", T0 + dt.timedelta(days=1)), (1, 0, "k", "old-ts", T0)]
    src = tables(preference_changelog=rows)
    assert [tuple(r) for r in jobs.apply_tombstones(spark, src).collect()] == [("k", "old-ts")]


def test_revive_after_delete_and_empty_string_is_a_value(spark, tables):
    rows = [(0, 0, "k", "a", T0), (1, 0, "k", None, T0), (2, 0, "k", "", T0), (3, 0, "j", None, T0)]
    src = tables(preference_changelog=rows)
    assert [tuple(r) for r in jobs.apply_tombstones(spark, src).collect()] == [("k", "")]


def test_compaction_keeps_last_and_expires_old_tombstones(spark, tables):
    src = tables(preference_changelog=FX3)
    kept = sorted(r.seq for r in jobs.compact_log(spark, src).collect())
    assert kept == [1, 3]
    later = T0 + dt.timedelta(days=2)
    assert sorted(r.seq for r in jobs.compact_log(spark, src, as_of=later).collect()) == [1]


def test_compaction_is_idempotent_and_keeps_the_table(spark, sf_mid):
    log = jobs.read_changelog(spark, sf_mid).select(*jobs.LOG_COLUMNS)
    as_of = F.lit(log.agg(F.max("ts")).first()[0])
    once = cl.compact_log(log, as_of)
    twice = cl.compact_log(once, as_of)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    before = sorted(map(tuple, cl.apply_tombstones(log.select("key", "value", "seq")).collect()))
    after = sorted(map(tuple, cl.apply_tombstones(once.select("key", "value", "seq")).collect()))
    assert before == after


def test_regroup_and_count_groups(spark, tables):
    rows = [
        (0, 0, "u1", "red", T0),
        (1, 0, "u2", "red", T0),
        (2, 0, "u1", "blue", T0),
        (3, 0, "u2", None, T0),
        (4, 0, "u3", None, T0),
        (5, 0, "u1", "blue", T0),
    ]
    src = tables(preference_changelog=rows)
    changes = sorted(tuple(r) for r in jobs.regroup_changes(spark, src).collect())
    assert changes == [
        (0, 1, "red"), (1, 1, "red"), (2, -1, "red"), (2, 1, "blue"),
        (3, -1, "red"), (5, -1, "blue"), (5, 1, "blue"),
    ]
    counts = dict(tuple(r) for r in jobs.count_table_groups(spark, src).collect())
    assert counts == {"red": 0, "blue": 1}


def test_counts_sum_to_live_keys(spark, sf_mid):
    counts = jobs.count_table_groups(spark, sf_mid).agg(F.sum("count")).first()[0]
    assert counts == jobs.apply_tombstones(spark, sf_mid).count()
    deltas = jobs.regroup_changes(spark, sf_mid).groupBy("grp").agg(F.sum("delta").alias("n"))
    live = dict(tuple(r) for r in jobs.count_table_groups(spark, sf_mid).collect())
    assert {g: n for g, n in deltas.collect() if n} == {g: n for g, n in live.items() if n}


def test_retention_uses_topic_policy(spark, tables):
    tx = [(i, 0, "a", "{}", T0 + dt.timedelta(days=i), 1, i) for i in range(10)]
    configs = [
        ("payments.raw", "bank_transactions", 1, 1, "delete", 3 * 86_400_000),
        ("prefs.changelog", "preference_changelog", 3, 1, "compact", 86_400_000),
    ]
    src = tables(bank_transactions=tx, topic_configs=configs, preference_changelog=FX3)
    assert sorted(r.seq for r in jobs.apply_retention(spark, src).collect()) == [6, 7, 8, 9]
    maintained = sorted((r.source, r.seq) for r in jobs.log_maintenance(spark, src).collect())
    assert maintained == [
        ("bank_transactions", 6), ("bank_transactions", 7), ("bank_transactions", 8),
        ("bank_transactions", 9), ("preference_changelog", 1), ("preference_changelog", 3),
    ]


def test_export_json_round_trip(spark, tables):
    import json

    # Made-up values with characters JSON must escape.
    rows = [(0, 0, 'u"1', 'bl\\ue\n', T0), (1, 0, "ü", "grün", T0), (2, 0, "x", None, T0)]
    src = tables(preference_changelog=rows)
    got = {r.seq: r.value for r in jobs.export_json(spark, src).collect()}
    assert json.loads(got[0]) == {"user": 'u"1', "colour": "bl\\ue\n"}
    assert got[1] == '{"user":"ü","colour":"grün"}'
    assert got[2] is None
