"""Checks and histories across logs: lost sends, stored values over time, stale preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelp.operators.changelog import apply_tombstones
from kelp.operators.ordered import previous_value
from kelp.plans.votes import kept_votes, read_votes
from kelp.sources.logs import read_log
from kelp.sources.outputs import materialize, write_table

# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = ("delivery_audit", "missing_sends", "preference_history", "stored_preference_audit")

SENDS_PER_BLOCK = 100_000


def _sends(log: DataFrame) -> DataFrame:
    """One row per send: its ``copies`` and whether they differ (``conflict``)."""
    content = F.struct("key", "value", "ts")
    return log.groupBy("producer_id", "producer_seq").agg(
        F.count("*").alias("copies"), (F.min(content) != F.max(content)).cast("int").alias("conflict")
    )


def delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per producer: sends that arrived, arrived again, arrived with other content, or were lost.

    Columns ``producer_id, sends, redeliveries, conflicts, first_send,
    last_send, missing``. Producers number their sends in steps of one, so
    each number missing between the first and the last is a lost send.
    """
    totals = _sends(read_log(spark, source_dir, "bank_transactions")).groupBy("producer_id").agg(
        F.count("*").alias("sends"),
        F.sum(F.col("copies") - 1).alias("redeliveries"),
        F.sum("conflict").alias("conflicts"),
        F.min("producer_seq").alias("first_send"),
        F.max("producer_seq").alias("last_send"),
    )
    return totals.withColumn("missing", F.col("last_send") - F.col("first_send") + 1 - F.col("sends"))


def missing_sends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of lost sends: ``producer_id, first_missing, last_missing``.

    Sends are put in order within blocks of their numbers, so a busy producer
    is spread over many tasks; the last send before a block comes from one
    summary row per block.
    """
    sends = read_log(spark, source_dir, "bank_transactions").select("producer_id", "producer_seq").distinct()
    sends = sends.withColumn("block", F.floor(F.col("producer_seq") / SENDS_PER_BLOCK))
    in_block = Window.partitionBy("producer_id", "block").orderBy("producer_seq")
    by_block = Window.partitionBy("producer_id").orderBy("block")
    ends = sends.groupBy("producer_id", "block").agg(F.max("producer_seq").alias("last"))
    ends = ends.select("producer_id", "block", F.lag("last").over(by_block).alias("carried"))
    placed = sends.withColumn("before", F.lag("producer_seq").over(in_block)).join(ends, ["producer_id", "block"])
    before = F.coalesce("before", "carried")
    return placed.where(F.col("producer_seq") - before > 1).select(
        "producer_id", (before + 1).alias("first_missing"), (F.col("producer_seq") - 1).alias("last_missing")
    )


def run_delivery_audit(spark: SparkSession, source_dir: str, out_path: str, gaps_path: str) -> None:
    """Write the audit per producer, and the runs of lost sends."""
    write_table(delivery_audit(spark, source_dir), out_path)
    write_table(missing_sends(spark, source_dir), gaps_path)


def preference_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value a user's stored colour had, with the log positions between which it held.

    Columns ``key, value, from_seq, to_seq, from_ts, to_ts``. A null value in
    the log deletes the key. The same value set again goes on; after a delete
    or another value it starts a new row. Open ends are null: those rows are
    the current table.
    """
    log = read_log(spark, source_dir, "preference_changelog")
    # A struct holds a missing key too, and is never null itself.
    log = log.select(F.struct("key").alias("user"), "value", "seq", "ts")
    placed = previous_value(log, ["user"], "seq", "value", "before", "has_before")
    starts = materialize(placed.where(~F.col("has_before") | ~F.col("value").eqNullSafe(F.col("before"))).select("user", "value", "seq", "ts"))
    # The next start is the previous one in reverse order.
    backwards = starts.withColumns({"back": -F.col("seq"), "place": F.struct("seq", "ts")})
    runs = previous_value(backwards, ["user"], "back", "place", "next").where("value is not null")
    return runs.selectExpr("user.key", "value", "seq as from_seq", "next.seq as to_seq", "ts as from_ts", "next.ts as to_ts")


def stored_preference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's latest allowed vote beside their stored colour.

    Columns ``user, voted, stored, status``: ``same``, ``different``,
    ``not_stored`` (only voted) or ``no_vote`` (only stored).
    """
    votes = kept_votes(read_votes(spark, source_dir, dedupe=False))
    voted = votes.groupBy("user").agg(F.max_by("colour", "seq").alias("voted"))
    log = read_log(spark, source_dir, "preference_changelog")
    stored = apply_tombstones(log).select(F.col("key").alias("user"), F.col("value").alias("stored"))
    status = (
        F.when(F.col("stored").isNull(), "not_stored")
        .when(F.col("voted").isNull(), "no_vote")
        .when(F.col("voted") == F.col("stored"), "same")
        .otherwise("different")
    )
    return voted.join(stored, "user", "full").select("user", "voted", "stored", status.alias("status"))
