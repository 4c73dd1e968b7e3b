"""Streaming jobs: word counts, vote tallies, users per colour, flags, balances.

Every job reads a log as a stream from its start, keeps its progress and state
in a checkpoint (a restart resumes where it stopped), and publishes through
``foreachBatch`` into ``<sink>/batch_id=N/`` folders with a completion marker:

- updating results (counts, balances) run in ``update`` mode, so a batch
  holds only the keys whose value changed; the published table is each key's
  record from the highest completed batch (``read_latest_updates``);
- appended results (flagged records) are read back as the union of completed
  batches.

A replayed batch adds another attempt to its folder and readers use one, so
output is exactly once even if the job fails after writing a batch and before
committing it.

Records are told apart by partition and position. Re-read copies are removed
with one bit of state per position (``kelp.streaming.copies``); no watermark is
used, because a watermark would drop late records and change the counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelp.functions.text import lower_text, space_tokens
from kelp.functions.votes import ALLOWED_COLOURS
from kelp.operators.records import flag_records
from kelp.plans.balances import decode_transactions, epoch_floor
from kelp.plans.votes import accepted_votes
from kelp.sources.outputs import completed_batches, read_latest_updates, write_batch_updates
from kelp.streaming.copies import block_of, drop_copies, drop_resent
from kelp.streaming.state import users_per_colour_stream

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
COLOUR_COUNT_SCHEMA = T.StructType(
    [T.StructField("colour", T.StringType()), T.StructField("count", T.LongType())]
)
FLAGGED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("balance", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
)


def word_counts(stream: DataFrame) -> DataFrame:
    """Streaming word counts from raw text records."""
    lines = drop_copies(stream.where(F.col("value").isNotNull()), ["value"])
    return (
        lines.select(F.explode(space_tokens(lower_text(F.col("value")))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def vote_counts(stream: DataFrame) -> DataFrame:
    """Streaming vote tally per colour from raw vote records."""
    votes = drop_copies(accepted_votes(stream, keep=("log_partition", "seq")), ["colour"])
    return votes.groupBy("colour").agg(F.count(F.lit(1)).alias("count"))


def preference_counts(stream: DataFrame, allowed=ALLOWED_COLOURS) -> DataFrame:
    """Streaming users per current allowed colour, with retractions.

    A copy of a vote leaves a user's latest vote as it is, so copies stay.
    """
    kept = accepted_votes(stream).where(F.col("colour").isin(list(allowed)))
    return users_per_colour_stream(kept)


def flagged(stream: DataFrame, marker: str = "important") -> DataFrame:
    """Streaming flagged records: marker found, value upper-cased."""
    return drop_copies(flag_records(stream, marker), ["seq", "key", "value"])


def usable_sends(stream: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the usable transactions of a stream, each send once.

    Decoding takes most of the time, and a few large files would leave it to as
    many tasks. So the records are first dealt out, by the blocks in which
    copies are looked for, so that they need not be shuffled again for that.
    """
    dealt = stream.repartition("producer_id", block_of("producer_seq"))
    return drop_resent(decode_transactions(dealt).where(F.col("reason").isNull()), columns)


def balances(stream: DataFrame) -> DataFrame:
    """Streaming balances per account from raw transaction records."""
    once = usable_sends(stream, ["key", "amount", "time"])
    return once.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("bigint").alias("balance"),
        epoch_floor(F.max("time")).alias("time"),
    )


def daily_word_counts(stream: DataFrame) -> DataFrame:
    """Streaming word counts per UTC day of the record timestamp.

    An event-time day window without a watermark, so late records count in
    the day of their own timestamp, as in the batch ``daily_word_count``.
    """
    lines = drop_copies(stream.where(F.col("value").isNotNull()), ["value", "ts"])
    start = F.window("ts", "1 day").start
    day = F.date_from_unix_date(F.floor(F.unix_micros(start) / F.lit(86_400_000_000)).cast("int"))
    tokens = lines.select("ts", F.explode(space_tokens(lower_text(F.col("value")))).alias("word"))
    return tokens.groupBy(day.alias("day"), "word").agg(F.count(F.lit(1)).alias("count"))


DAILY_WORD_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def hourly_totals(stream: DataFrame) -> DataFrame:
    """Streaming per-account totals per UTC hour of transaction time.

    An event-time tumbling window without a watermark: a late transaction
    still counts in its own hour (the window's state is kept), which is what
    the batch ``hourly_account_totals`` computes.
    """
    once = usable_sends(stream, ["key", "amount", "time"])
    return once.groupBy(F.window("time", "1 hour").start.alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("bigint").alias("amount")
    )


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.LongType()),
    ]
)


def line_rejects(stream: DataFrame) -> DataFrame:
    """Quarantine rows of a text stream: null values."""
    lines = drop_copies(stream.where(F.col("value").isNull()), ["seq"])
    return lines.select("seq", F.lit("null_value").alias("reason"))


def vote_rejects(stream: DataFrame) -> DataFrame:
    """Quarantine rows of a vote stream: null values, or no colour field."""
    from kelp.plans.votes import vote_rejects as rejects

    return drop_copies(rejects(stream, comma_filter=False, keep=("log_partition", "seq")), ["seq", "reason"])


def transaction_rejects(stream: DataFrame) -> DataFrame:
    """Quarantine rows of a transaction stream, with the first failing rule."""
    return decode_transactions(stream).where(F.col("reason").isNotNull()).select("seq", "reason")


def append(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream's rows to a parquet log (exactly once) and stop."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start(path).awaitTermination()


def run_quarantine(rejects: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream's rejects to a parquet quarantine (exactly once) and stop."""
    append(rejects, path, checkpoint)


def accepted_sends(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Append usable transactions to ``log``, each send once, and read that as a stream.

    Columns ``seq, key, amount, time``. A step with keyed Python state of its own
    can follow, as Spark allows one in a query.
    """
    append(usable_sends(stream, ["seq", "key", "amount", "time"]), log, checkpoint)
    return stream.sparkSession.readStream.schema("seq long, key string, amount long, time timestamp").parquet(log)


def publish(
    result: DataFrame,
    sink: str,
    checkpoint: str,
    mode: str,
    after_write: Callable[[int], None] | None = None,
    available_now: bool = True,
    query_name: str | None = None,
):
    """Start a streaming query that publishes each batch idempotently.

    ``after_write`` is called with the batch id once the batch is written and
    marked complete, before Spark commits the batch; it is a hook for
    metrics or notifications. With ``available_now`` the query processes what
    is there and stops; the caller awaits it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_updates(batch, batch_id, sink)
        if after_write is not None:
            after_write(batch_id)

    writer = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(result: DataFrame, sink: str, checkpoint: str, mode: str, **kwargs) -> None:
    """Run a streaming query over all available input, then stop."""
    query = publish(result, sink, checkpoint, mode, **kwargs)
    query.awaitTermination()


def read_appended(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Everything an append-mode job published, from completed batches only."""
    batches = completed_batches(spark, sink)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*batches)


def read_updated(spark: SparkSession, sink: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current table of an update-mode job: each key's latest record."""
    return read_latest_updates(spark, sink, keys, schema)
