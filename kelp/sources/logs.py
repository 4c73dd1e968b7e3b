"""Reading keyed logs as DataFrames, in batch or as streams.

A log lands as a table of records with the envelope
``seq, log_partition, key, value, ts`` (plus any extra columns): ``seq`` is
the log position, so log order is ``seq`` order. Logs are stored one table per
topic; ``read_log`` reads ``<base_dir>/<name>.parquet`` or, for logs landed as
JSON lines, ``<base_dir>/<name>.json`` (a file or a folder of part files), and
``read_log_stream`` reads the same location incrementally.

``from_kafka_records`` maps a DataFrame with Kafka's column layout (``key`` and
``value`` as bytes, ``offset``, ``partition``, ``timestamp``) onto the envelope,
so the operators run unchanged on a Kafka source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Envelope shared by every log.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# The transaction log carries the sending producer's identity as well.
TRANSACTION_SCHEMA = T.StructType(
    LOG_SCHEMA.fields
    + [
        T.StructField("producer_id", T.LongType()),
        T.StructField("producer_seq", T.LongType()),
    ]
)

TOPIC_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("topic_name", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("partitions_count", T.IntegerType()),
        T.StructField("replication_factor", T.IntegerType()),
        T.StructField("cleanup_policy", T.StringType()),
        T.StructField("retention_ms", T.LongType()),
    ]
)

SCHEMAS = {
    "text_lines": LOG_SCHEMA,
    "colour_votes": LOG_SCHEMA,
    "preference_changelog": LOG_SCHEMA,
    "bank_transactions": TRANSACTION_SCHEMA,
    "topic_configs": TOPIC_CONFIG_SCHEMA,
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


FORMATS = ("parquet", "json")


def log_format(spark: SparkSession, base_dir: str, name: str) -> str:
    """The format a log landed in: ``<name>.parquet``, else ``<name>.json`` (JSON lines)."""
    for fmt in FORMATS:
        if _exists(spark, table_path(base_dir, name, fmt)):
            return fmt
    return "parquet"


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a log table from its start with its fixed schema.

    The log is ``<base_dir>/<name>.parquet`` or, for logs landed as JSON
    lines, ``<base_dir>/<name>.json`` (a file or a folder of part files).
    The schema is given rather than inferred, so a schema drift in the files
    fails loudly instead of silently changing types. Filters and column
    selections applied later still reach the scan.
    """
    schema = SCHEMAS.get(name)
    fmt = log_format(spark, base_dir, name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(base_dir, name, fmt))


def read_log_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a log table as a stream, from its start.

    ``<base_dir>/<name>.parquet`` may be one file or a folder that keeps
    receiving part files; each trigger picks up files not yet processed,
    which the checkpoint remembers, so a restart reads only new files. A limit
    in bytes takes as many files as fit, so the number of
    triggers follows the log's size and not the number of its files.
    """
    fmt = log_format(spark, base_dir, name)
    path = table_path(base_dir, name, fmt)
    reader = spark.readStream.format(fmt).schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    # A single file: stream the folder, restricted to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))


def to_kafka_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Shape keyed records for Spark's Kafka sink: ``key`` and ``value`` as UTF-8 bytes.

    A null value stays null, which Kafka stores as a tombstone.
    """
    return df.select(
        F.col(key).cast("string").cast("binary").alias("key"),
        F.col(value).cast("string").cast("binary").alias("value"),
    )


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Map Kafka's record layout onto the log envelope.

    ``key`` and ``value`` are decoded as UTF-8 (invalid bytes are replaced, not
    fatal), ``offset`` becomes ``seq`` and ``partition`` ``log_partition``.
    Offsets are per partition, so ``seq`` orders records only within one.
    """
    return df.select(
        F.col("offset").alias("seq"),
        F.col("partition").cast("int").alias("log_partition"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        F.col("timestamp").cast("timestamp").alias("ts"),
    )
