"""Expiring transactions without losing balances.

A log that drops old records can no longer be summed up to a balance. Each
run of ``carry_forward`` therefore folds the records that have expired into
one carried balance per account and writes the records that remain as a new,
smaller log. From then on these two give the balances, and the old log may go.

A run stores three tables together: ``carried`` (``key, count, amount``),
``retained`` (the log) and ``sends``, which marks the sends that are in
``carried`` with one bit each. The next run leaves those out, whether the
source log still holds them, is cut down, or brings another copy of one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.operators.records import drop_redeliveries
from kelp.plans.balances import ACCEPTED_SQL, TRANSACTIONS_TABLE, decode_transactions, read_transactions
from kelp.plans.tables import as_of_column, topic_config
from kelp.sources.outputs import fresh_dir, latest_version, materialize, write_version

JOBS = ("carry_forward_balances",)

RETAINED = ["seq", "key", "amount", "time", "ts", "producer_id", "producer_seq"]


def _uncounted(rows: DataFrame, sends: DataFrame) -> DataFrame:
    """The rows whose send has no bit in ``sends``."""
    bucket, place = F.bitmap_bucket_number("producer_seq"), F.bitmap_bit_position("producer_seq")
    byte = F.conv(F.hex(F.substring("places", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    placed = rows.withColumn("bucket", bucket).join(sends, ["producer_id", "bucket"], "left")
    return placed.where(F.col("places").isNull() | ~marked).select(*rows.columns)


def carry_forward(
    spark: SparkSession, source_dir: str, path: str, as_of: dt.datetime | None = None
) -> None:
    """Fold the transactions that have expired by ``as_of`` into the carried balances in ``path``.

    A record expires when its ``ts`` is older than its topic's retention;
    ``as_of`` defaults to the log's greatest ``ts``. Running again, also with
    an earlier ``as_of`` or after a failure, counts nothing twice. New records
    that come already expired are carried at once.
    """
    log = read_transactions(spark, source_dir)
    usable = decode_transactions(log).where("reason is null").select(*RETAINED)
    before = latest_version(spark, path)
    if before:
        usable = usable.unionByName(spark.read.parquet(os.path.join(before, "retained")))
    rows = drop_redeliveries(usable)
    if before:
        rows = _uncounted(rows, spark.read.parquet(os.path.join(before, "sends")))

    config, expired = topic_config(spark, source_dir, TRANSACTIONS_TABLE), F.lit(False)
    if config and config["retention_ms"] is not None and "delete" in config["cleanup_policy"]:
        age = F.unix_micros(as_of_column(log, as_of)) - F.unix_micros("ts")
        expired = F.coalesce(age > config["retention_ms"] * 1000, F.lit(False))
    rows = materialize(rows.withColumn("expired", expired))

    old = rows.where("expired")
    carried = old.groupBy("key").agg(F.count("*").alias("count"), F.sum("amount").cast("long").alias("amount"))
    sends = old.groupBy("producer_id", F.bitmap_bucket_number("producer_seq").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("producer_seq")).alias("places")
    )
    if before:
        carried = carried.unionByName(spark.read.parquet(os.path.join(before, "carried")))
        carried = carried.groupBy("key").agg(F.sum("count").alias("count"), F.sum("amount").alias("amount"))
        sends = sends.unionByName(spark.read.parquet(os.path.join(before, "sends")))
        sends = sends.groupBy("producer_id", "bucket").agg(F.bitmap_or_agg("places").alias("places"))
    write_version(spark, path, {"carried": carried, "retained": rows.where("not expired").drop("expired"), "sends": sends})


def carried_balances(spark: SparkSession, path: str) -> DataFrame:
    """Balances from what ``carry_forward`` has stored in ``path``, without the source log.

    Columns ``key, carried_count, carried, kept_count, kept, balance``: number
    and sum of the carried and of the retained transactions, and their total.
    """
    stored = latest_version(spark, path)
    if stored is None:
        raise ValueError(f"no carried balances in {path}")
    carried = spark.read.parquet(os.path.join(stored, "carried"))
    retained = spark.read.parquet(os.path.join(stored, "retained"))
    none = F.lit(0).cast("long")
    kept = retained.groupBy("key").agg(F.count("*").alias("kept_count"), F.sum("amount").cast("long").alias("kept"))
    parts = carried.select("key", F.col("count").alias("carried_count"), F.col("amount").alias("carried"), none.alias("kept_count"), none.alias("kept"))
    parts = parts.unionByName(kept.select("key", none.alias("carried_count"), none.alias("carried"), "kept_count", "kept"))
    sums = parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in parts.columns[1:]])
    return sums.withColumn("balance", F.col("carried") + F.col("kept"))


def carry_forward_balances(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Balances after one run of ``carry_forward`` in a new place; see ``carried_balances`` for the columns."""
    path = fresh_dir(spark, "carried-balances")
    carry_forward(spark, source_dir, path, as_of)
    return carried_balances(spark, path)


CARRY_FORWARD_BALANCES_SQL = f"""
WITH accepted AS (
  SELECT a.key, a.amount, coalesce(contains(c.cleanup_policy, 'delete')
         AND epoch_us(t.ts) < epoch_us((SELECT max(ts) FROM bank_transactions)) - c.retention_ms * 1000, false) AS expired
  FROM ({ACCEPTED_SQL}) a JOIN bank_transactions t USING (seq)
  LEFT JOIN topic_configs c ON c.source_table = 'bank_transactions')
SELECT key, count(*) FILTER (expired) AS carried_count,
       CAST(coalesce(sum(amount) FILTER (expired), 0) AS BIGINT) AS carried,
       count(*) FILTER (NOT expired) AS kept_count,
       CAST(coalesce(sum(amount) FILTER (NOT expired), 0) AS BIGINT) AS kept,
       CAST(sum(amount) AS BIGINT) AS balance
FROM accepted GROUP BY key
"""
