"""Laws that tie the jobs together, checked on the dirty test tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from kelp.plans import balances, tables, votes, words


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(data_root(), request.param)


def _last_per(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def test_last_running_balance_equals_full_balance(spark, source):
    running = _last_per(balances.running_balance_updates(spark, source), ["key"], "seq").drop("seq")
    full = balances.account_balance(spark, source)
    assert running.exceptAll(full).count() == 0 and full.exceptAll(running).count() == 0


def test_users_per_colour_never_negative_and_sum_to_users(spark, source):
    counts = votes.current_preference_count(spark, source)
    assert counts.where("count < 0").count() == 0
    users = votes.kept_votes(votes.read_votes(spark, source)).select("user").distinct().count()
    assert counts.agg(F.sum("count")).first()[0] == users


def test_last_update_per_colour_equals_current_counts(spark, source):
    updates = votes.current_preference_updates(spark, source)
    last = _last_per(updates.withColumn("_o", F.col("seq") * 2 + F.col("step")), ["colour"], "_o")
    got = dict((r.colour, r["count"]) for r in last.collect())
    assert got == dict((r.colour, r["count"]) for r in votes.current_preference_count(spark, source).collect())


def test_last_flush_equals_word_count(spark, source):
    last = _last_per(words.coalesced_updates(spark, source, width=500), ["word"], "flush").select("word", "count")
    full = words.word_count(spark, source)
    assert last.exceptAll(full).count() == 0 and full.exceptAll(last).count() == 0


def test_merged_count_is_the_sum_of_sources(spark, source):
    merged = dict((r.word, r["count"]) for r in words.merge_streams(spark, source).collect())
    text = dict((r.word, r["count"]) for r in words.word_count(spark, source).collect())
    docs = spark.read.parquet(f"{source}/documents.parquet").select(F.col("text").alias("value"))
    doc_counts = dict((r.word, r["count"]) for r in words.count_words(docs).collect())
    assert merged == {w: text.get(w, 0) + doc_counts.get(w, 0) for w in set(text) | set(doc_counts)}


def test_tombstones_are_idempotent(spark, source):
    current = tables.apply_tombstones(spark, source)
    again = current.withColumn("seq", F.lit(0).cast("long"))
    from kelp.operators.changelog import apply_tombstones

    assert apply_tombstones(again).select("key", "value").exceptAll(current).count() == 0


def test_redeliveries_removed_once(spark, source):
    once = tables.drop_redeliveries(spark, source)
    assert once.groupBy("producer_id", "producer_seq").count().where("count > 1").count() == 0
    from kelp.operators.records import drop_redeliveries

    assert drop_redeliveries(once).exceptAll(once).count() == 0
