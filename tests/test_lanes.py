"""Streams over many keys: keys share states, so these do not grow in number with the keys."""

import pytest
from pyspark.sql import functions as F

from kelp.operators.lanes import LANES
from kelp.operators.processors import fold_with_state
from kelp.plans import processing, streams
from kelp.streaming import jobs, joins, preferences, rolling

KEYS = 3 * LANES


def states(stream, checkpoint, mode="append"):
    """Run a stream to its end, and count the states that its Python step keeps."""
    writer = stream.writeStream.format("noop").outputMode(mode).option("checkpointLocation", str(checkpoint))
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    kept = {o["operatorName"]: o["numRowsTotal"] for o in query.lastProgress["stateOperators"]}
    return kept["applyInPandasWithState"]


@pytest.fixture
def log(spark, tmp_path):
    """A stream with one record for each of many keys, made up for these tests."""
    at = F.lit("2026-03-03 12:00:00").cast("timestamp")
    name = F.concat(F.lit("k"), "id")
    rows = spark.range(KEYS).select(
        F.col("id").alias("seq"), F.lit(0).alias("log_partition"), name.alias("key"), F.concat(name, F.lit(",red")).alias("value"),
        at.alias("ts"), F.lit(5).cast("long").alias("amount"), at.alias("time"),
    )
    rows.write.parquet(str(tmp_path / "log"))
    return spark.readStream.schema(rows.schema).parquet(str(tmp_path / "log"))


def test_folds_of_many_keys_share_states(log, tmp_path):
    folded = fold_with_state(log, "key", "seq", processing.OverdraftFold(), processing.FOLD_SCHEMA, processing.FOLD_COLUMNS)
    assert states(folded, tmp_path / "checkpoint") <= LANES


def test_running_balances_of_many_accounts_share_states(log, tmp_path):
    assert states(streams.running_balances(log), tmp_path / "checkpoint") <= LANES


def test_rolling_totals_of_many_accounts_share_states(log, tmp_path):
    assert states(rolling.rolling_totals(log), tmp_path / "checkpoint") <= LANES


def test_followups_of_many_users_share_states(log, tmp_path):
    assert states(joins.vote_followups(log, log), tmp_path / "checkpoint") <= LANES


def test_agreement_of_many_users_shares_states(log, tmp_path):
    assert states(joins.agreement_counts(log, log), tmp_path / "checkpoint", "update") <= LANES


def test_last_votes_of_many_users_share_states(log, tmp_path):
    assert states(preferences.votes_with_last(log), tmp_path / "checkpoint") <= LANES


def test_colours_of_many_users_share_states(log, tmp_path):
    assert states(jobs.preference_counts(log), tmp_path / "checkpoint", "update") <= LANES
