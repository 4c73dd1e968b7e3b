"""Landing the records of several topics in one log, each exactly once.

Offsets restart in every partition of every topic, so a record is known by its
topic, partition and offset together. A record that is fetched again, after a
restart or a rebalance, is recognised however late it comes, with one bit of
state per offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.streaming.copies import drop_copies

LANDED_SCHEMA = "topic string, log_partition int, log_offset long, key string, value string, ts timestamp"


def landed_records(fetched: DataFrame) -> DataFrame:
    """``topic, log_partition, log_offset, key, value, ts`` of each record of a stream once.

    ``fetched`` has the layout that Spark's Kafka source gives: ``topic,
    partition, offset, key, value, timestamp``, with key and value as bytes.
    They are decoded as UTF-8; null and empty stay apart.
    """
    records = fetched.select(
        "topic",
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("long").alias("log_offset"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        F.col("timestamp").cast("timestamp").alias("ts"),
        # A partition number has no slash, so the last one ends the topic's name.
        F.concat_ws("/", "topic", F.col("partition").cast("string")).alias("source"),
    )
    return drop_copies(records, ["topic", "log_partition", "log_offset", "key", "value", "ts"], "source", "log_offset")


def run_landing(fetched: DataFrame, out: str, checkpoint: str) -> None:
    """Append the records of a stream to the log at ``out`` until all that is available has landed."""
    writer = landed_records(fetched).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start(out).awaitTermination()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed log."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)
