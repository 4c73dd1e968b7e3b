"""Streaming jobs as runnable units: read a log folder as a stream, run, read back.

Each ``run_*`` function takes the folder the logs land in (``<name>.parquet``
as a file or a folder of part files), a sink folder and a checkpoint folder.
Running it again with the same checkpoint resumes: only files not yet
processed are read, and state (counts, users' colours, balances) carries on.

The ``(spark, source_dir)`` jobs run a stream over everything available in
``source_dir`` (``availableNow``) with a fresh sink and checkpoint under the
session's checkpoint folder, and return the published result as a table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelp.functions.votes import ALLOWED_COLOURS
from kelp.operators.processors import KeyedFold, fold_with_state
from kelp.plans.votes import accepted_votes
from kelp.sources.logs import read_log_stream
from kelp.sources.outputs import fresh_dir
from kelp.streaming import jobs
from kelp.streaming.copies import drop_copies, split_late
from kelp.streaming.state import users_per_colour_stream


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = (
    "word_count_stream",
    "vote_count_stream",
    "current_preference_stream",
    "flag_messages_stream",
    "running_balance_stream",
    "redelivery_dedup_within_watermark",
)


def _work(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = fresh_dir(spark, purpose)
    return os.path.join(root, "sink"), os.path.join(root, "checkpoint")


def run_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    quarantine: str | None = None,
) -> None:
    """Word counts over the text log; publishes changed words per batch.

    With ``quarantine``, null-valued lines are appended there by a second
    query with its own checkpoint (``<checkpoint>-quarantine``).
    """
    stream = read_log_stream(spark, source_dir, "text_lines", max_files_per_trigger)
    jobs.run_to_end(jobs.word_counts(stream), sink, checkpoint, "update")
    if quarantine:
        jobs.run_quarantine(jobs.line_rejects(stream), quarantine, checkpoint + "-quarantine")


def published_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    return jobs.read_updated(spark, sink, ["word"], jobs.WORD_COUNT_SCHEMA)


def word_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming word count; the published records read back per word.

    Columns ``word, count``; equal to the batch word count.
    """
    sink, checkpoint = _work(spark, "word-count")
    run_word_count_stream(spark, source_dir, sink, checkpoint)
    return published_word_counts(spark, sink)


def run_vote_count_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    quarantine: str | None = None,
) -> None:
    """Vote tally over the vote log; with ``quarantine``, rejects go there."""
    stream = read_log_stream(spark, source_dir, "colour_votes", max_files_per_trigger)
    jobs.run_to_end(jobs.vote_counts(stream), sink, checkpoint, "update")
    if quarantine:
        jobs.run_quarantine(jobs.vote_rejects(stream), quarantine, checkpoint + "-quarantine")


def vote_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming vote tally per colour. Columns ``colour, count``."""
    sink, checkpoint = _work(spark, "vote-count")
    run_vote_count_stream(spark, source_dir, sink, checkpoint)
    return jobs.read_updated(spark, sink, ["colour"], jobs.COLOUR_COUNT_SCHEMA)


def run_preference_stream(
    spark: SparkSession, source_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    stream = read_log_stream(spark, source_dir, "colour_votes", max_files_per_trigger)
    jobs.run_to_end(jobs.preference_counts(stream), sink, checkpoint, "update")


def current_preference_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming users per current allowed colour, with retractions.

    Columns ``colour, count``; a colour everyone left reports 0.
    """
    sink, checkpoint = _work(spark, "preferences")
    run_preference_stream(spark, source_dir, sink, checkpoint)
    return jobs.read_updated(spark, sink, ["colour"], jobs.COLOUR_COUNT_SCHEMA)


def run_flag_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    marker: str = "important",
    max_files_per_trigger: int | None = None,
) -> None:
    stream = read_log_stream(spark, source_dir, "text_lines", max_files_per_trigger)
    jobs.run_to_end(jobs.flagged(stream, marker), sink, checkpoint, "append")


def flag_messages_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged, upper-cased text records appended to an output log.

    Columns ``seq, key, value``: the output log's content.
    """
    sink, checkpoint = _work(spark, "flags")
    run_flag_stream(spark, source_dir, sink, checkpoint)
    return jobs.read_appended(spark, sink, jobs.FLAGGED_SCHEMA)


def run_balance_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    after_write: Callable[[int], None] | None = None,
    quarantine: str | None = None,
) -> None:
    """Balances over the transaction log, published exactly once per batch.

    With ``quarantine``, rejected records are appended there.
    """
    stream = read_log_stream(spark, source_dir, "bank_transactions", max_files_per_trigger)
    jobs.run_to_end(jobs.balances(stream), sink, checkpoint, "update", after_write=after_write)
    if quarantine:
        jobs.run_quarantine(jobs.transaction_rejects(stream), quarantine, checkpoint + "-quarantine")


def published_balances(spark: SparkSession, sink: str) -> DataFrame:
    """The balance table as published: latest record per key, completed batches only."""
    return jobs.read_updated(spark, sink, ["key"], jobs.BALANCE_SCHEMA)


SENDS_SCHEMA = "seq long, key string, value string, ts timestamp, producer_id long, producer_seq long"


def redelivery_dedup_within_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming removal of retried sends, keeping state only within a watermark.

    Columns ``seq, key, value, ts, producer_id, producer_seq``: one row per
    send seen within the watermark delay.
    """
    root = fresh_dir(spark, "redeliveries")
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    run_redelivery_dedup_stream(spark, source_dir, out, checkpoint)
    return sends(spark, out)


def run_redelivery_dedup_stream(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, delay: str = "3 days"
) -> None:
    """Append one record per send to ``out``, those that came too late apart from the others.

    A retried send carries its first send's timestamp, so its copies fall
    within the watermark delay of each other. ``sends`` reads the result.
    """
    stream = read_log_stream(spark, source_dir, "bank_transactions", max_bytes_per_trigger=256 * 1024**2)
    columns = ["seq", "key", "value", "ts", "producer_id", "producer_seq"]
    query = (
        split_late(stream.withWatermark("ts", delay), columns)
        .writeStream.format("parquet")
        .partitionBy("late")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()


def sends(spark: SparkSession, out: str, late: bool = False) -> DataFrame:
    """What ``run_redelivery_dedup_stream`` has written: the sends in time, or the late ones."""
    written = spark.read.schema(SENDS_SCHEMA + ", late boolean").parquet(out)
    return written.where(F.col("late") == late).drop("late")


STAGED_SCHEMA = "seq long, key string, value string, ts timestamp"


def run_stage_through_stream(
    spark: SparkSession,
    source_dir: str,
    staged: str,
    table_sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stage cleaned votes keyed by user, then maintain the user table from the staged log.

    Two queries, each with its own progress under ``checkpoint``: the first
    appends kept votes (with their original ``seq``) to the staged log, the
    second reads the staged log as a stream and publishes each changed
    user's latest vote.
    """
    votes = read_log_stream(spark, source_dir, "colour_votes", max_files_per_trigger)
    kept = accepted_votes(votes, keep=("log_partition", "seq", "ts")).where(F.col("colour").isin(list(ALLOWED_COLOURS)))
    kept = drop_copies(kept, ["seq", "ts", "user", "colour"])
    stage = (
        kept.select("seq", F.col("user").alias("key"), F.col("colour").alias("value"), "ts")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(checkpoint, "stage"))
        .trigger(availableNow=True)
        .start(staged)
    )
    stage.awaitTermination()
    staged_stream = spark.readStream.schema(STAGED_SCHEMA).parquet(staged)
    table = staged_stream.groupBy(F.col("key").alias("user")).agg(
        F.max(F.struct("seq", F.col("value").alias("colour"))).alias("latest")
    ).select("user", F.col("latest.colour").alias("colour"), F.col("latest.seq").alias("seq"))
    jobs.run_to_end(table, table_sink, os.path.join(checkpoint, "table"), "update")


def published_user_table(spark: SparkSession, table_sink: str) -> DataFrame:
    """The user table as published: each user's latest staged vote."""
    schema = T.StructType(
        [
            T.StructField("user", T.StringType()),
            T.StructField("colour", T.StringType()),
            T.StructField("seq", T.LongType()),
        ]
    )
    return jobs.read_updated(spark, table_sink, ["user"], schema)


CLEANED_VOTES_SCHEMA = "seq long, user string, colour string"


def run_fan_out_stream(
    spark: SparkSession,
    source_dir: str,
    cleaned: str,
    votes_sink: str,
    users_sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Clean the vote stream once, then feed two results from the cleaned log.

    The cleaning query appends accepted votes to ``cleaned``; the ``votes``
    branch counts every vote per colour and the ``users`` branch keeps users
    per current allowed colour, each reading ``cleaned`` as a stream and
    publishing to its own sink with its own checkpoint.
    """
    votes = read_log_stream(spark, source_dir, "colour_votes", max_files_per_trigger)
    clean = (
        drop_copies(accepted_votes(votes, keep=("log_partition", "seq")), ["seq", "user", "colour"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(checkpoint, "clean"))
        .trigger(availableNow=True)
        .start(cleaned)
    )
    clean.awaitTermination()
    tally = spark.readStream.schema(CLEANED_VOTES_SCHEMA).parquet(cleaned)
    jobs.run_to_end(
        tally.groupBy("colour").agg(F.count(F.lit(1)).alias("count")),
        votes_sink,
        os.path.join(checkpoint, "votes"),
        "update",
    )
    users = spark.readStream.schema(CLEANED_VOTES_SCHEMA).parquet(cleaned)
    kept = users.where(F.col("colour").isin(list(ALLOWED_COLOURS)))
    jobs.run_to_end(users_per_colour_stream(kept), users_sink, os.path.join(checkpoint, "users"), "update")


class RunningBalanceFold(KeyedFold):
    """Per account, in log order: count, balance and latest time after each transaction."""

    state_schema = "count long, balance long, latest long"

    def initial(self):
        return (0, 0, 0)

    def step(self, state, row):
        count, balance, latest = state
        time_ms = int(row["time_ms"])
        new = (count + 1, balance + int(row["amount"]), max(latest, time_ms))
        return new, (row["seq"], row["key"], new[0], new[1], new[2])


RUNNING_BALANCE_COLUMNS = ["seq", "key", "count", "balance", "time_ms"]
RUNNING_BALANCE_SCHEMA = "seq long, key string, count long, balance long, time_ms long"


def running_balances(sends: DataFrame) -> DataFrame:
    """One updated balance per transaction, from a stream of ``seq, key, amount, time``.

    Keyed state per account carries count, balance and latest time (epoch
    milliseconds, starting at 0 so it never falls before 1970) across
    micro-batches; within a batch an account's records are applied in
    ``seq`` order.
    """
    given = sends.select("seq", "key", "amount", F.unix_millis("time").alias("time_ms"))
    folded = fold_with_state(
        given, "key", "seq", RunningBalanceFold(), RUNNING_BALANCE_SCHEMA, RUNNING_BALANCE_COLUMNS
    )
    return folded.select(
        "seq", "key", "count", "balance", F.timestamp_millis(F.col("time_ms")).alias("time")
    )


def run_running_balance_stream(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append one updated balance per accepted transaction to ``out`` (exactly once).

    Equal to the batch ``running_balance_updates`` when the log arrives in
    ``seq`` order.
    """
    stream = read_log_stream(spark, source_dir, "bank_transactions", max_files_per_trigger)
    sends = jobs.accepted_sends(stream, os.path.join(checkpoint, "log"), os.path.join(checkpoint, "sends"))
    jobs.append(running_balances(sends), out, os.path.join(checkpoint, "balances"))


def running_balance_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-record balances computed by a stream with keyed state.

    Columns ``seq, key, count, balance, time``; equal to
    ``running_balance_updates`` for a log read in ``seq`` order.
    """
    root = fresh_dir(spark, "running-balances")
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    run_running_balance_stream(spark, source_dir, out, checkpoint)
    return spark.read.schema("seq long, key string, count long, balance long, time timestamp").parquet(out)


def run_hourly_totals_stream(
    spark: SparkSession, source_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Per-account hourly totals over the transaction log, published per batch."""
    stream = read_log_stream(spark, source_dir, "bank_transactions", max_files_per_trigger)
    jobs.run_to_end(jobs.hourly_totals(stream), sink, checkpoint, "update")


def published_hourly_totals(spark: SparkSession, sink: str) -> DataFrame:
    return jobs.read_updated(spark, sink, ["window_start", "key"], jobs.HOURLY_SCHEMA)


def run_daily_word_count_stream(
    spark: SparkSession, source_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Word counts per UTC day of the record timestamp over the text log, published per batch."""
    stream = read_log_stream(spark, source_dir, "text_lines", max_files_per_trigger)
    jobs.run_to_end(jobs.daily_word_counts(stream), sink, checkpoint, "update")


def published_daily_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    return jobs.read_updated(spark, sink, ["day", "word"], jobs.DAILY_WORD_SCHEMA)


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def run_latest_by_key_stream(
    spark: SparkSession, source_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Upsert the preference changelog into its current table on a stream.

    Each batch publishes the keys whose latest record changed; the highest
    ``seq`` wins whatever order records arrive in, and a tombstone is
    published as a null value so readers see the delete.
    """
    stream = read_log_stream(spark, source_dir, "preference_changelog", max_files_per_trigger)
    latest = stream.groupBy("key").agg(F.max(F.struct("seq", "value", "ts")).alias("_l")).select(
        "key", F.col("_l.value").alias("value"), F.col("_l.seq").alias("seq"), F.col("_l.ts").alias("ts")
    )
    jobs.run_to_end(latest, sink, checkpoint, "update")


def published_latest_by_key(spark: SparkSession, sink: str) -> DataFrame:
    return jobs.read_updated(spark, sink, ["key"], LATEST_SCHEMA)
