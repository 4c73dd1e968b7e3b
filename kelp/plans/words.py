"""Word-count jobs over the free-text log.

Every job here reads ``text_lines`` (``seq, log_partition, key, value, ts``),
treats rows with equal ``log_partition`` and ``seq`` as one record, lower-cases each line by full
Unicode case mapping and splits it on the single space U+0020 (see
``kelp.functions.space_tokens``). Null-valued lines are quarantined, never
counted.

Plan shape of ``word_count`` (checked with ``explain``): parquet scan of
``log_partition, seq, value`` -> partial hash aggregate (re-read copies) -> exchange by
``seq, value`` -> generate tokens -> partial count per word -> exchange by
word -> final count. Both aggregates combine map-side, so a frequent word
costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.functions.text import lower_text, space_tokens
from kelp.operators.aggregates import count_by_key, totals_per_flush
from kelp.operators.records import drop_reread_records, filter_contains, flag_records
from kelp.plans.duckdb_text import duck_tokens as _duck_tokens, duck_upper as _duck_upper
from kelp.sources.logs import read_log
from kelp.sources.outputs import append_log, write_table

TEXT_TABLE = "text_lines"


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = (
    "word_count",
    "word_count_nonempty",
    "tokenize_lines",
    "daily_word_count",
    "merge_streams",
    "word_count_records",
    "coalesced_updates",
    "marked_lines",
    "flag_messages",
)


def read_lines(spark: SparkSession, source_dir: str, columns=("seq", "value")) -> DataFrame:
    """The text log with re-read copies removed, restricted to ``columns``."""
    return drop_reread_records(read_log(spark, source_dir, TEXT_TABLE), columns)


def line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine of lines the word counts cannot use: null values."""
    return lines.where(F.col("value").isNull()).select("seq", F.lit("null_value").alias("reason"))


def tokens_of(lines: DataFrame, drop_empty: bool = False, keep=("seq",)) -> DataFrame:
    """One row per token of each non-null line, with its 0-based position."""
    return lines.where(F.col("value").isNotNull()).select(
        *keep,
        F.posexplode(space_tokens(lower_text(F.col("value")), drop_empty)).alias("pos", "word"),
    )


def count_words(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    tokens = lines.where(F.col("value").isNotNull()).select(
        F.explode(space_tokens(lower_text(F.col("value")), drop_empty)).alias("word")
    )
    return count_by_key(tokens, key="word", value=None)


def word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of every lower-cased, space-separated word in the text log.

    Columns ``word, count``. Empty tokens from leading or doubled spaces are
    words too (an empty line is one empty word).
    """
    return count_words(read_lines(spark, source_dir))


def word_count_nonempty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word count with empty tokens dropped. Columns ``word, count``."""
    return count_words(read_lines(spark, source_dir), drop_empty=True)


def tokenize_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every token with its record's ``seq``, position and key.

    Columns ``seq, pos, key, token``.
    """
    lines = read_lines(spark, source_dir, ("seq", "key", "value"))
    return tokens_of(lines, keep=("seq", "key")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "key", F.col("word").alias("token")
    )


def daily_word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts per UTC calendar day of the record timestamp.

    Columns ``day, word, count``. Late records count in the day of their own
    timestamp. The day is computed from epoch microseconds, so it is the UTC
    day whatever the session time zone.
    """
    lines = read_lines(spark, source_dir, ("seq", "value", "ts"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return (
        lines.where(F.col("value").isNotNull())
        .select(day.alias("day"), F.explode(space_tokens(lower_text(F.col("value")))).alias("word"))
        .groupBy("day", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def merge_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word count over the text log and the documents' text as one stream.

    Columns ``word, count``. A line present in both sources counts twice;
    the result equals the sum of the per-source counts.
    """
    text = read_lines(spark, source_dir).select("value")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(F.col("text").alias("value"))
    return count_words(text.unionByName(docs))


def word_count_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts in their published wire form.

    Columns ``key BINARY`` (the word's UTF-8 bytes) and ``value BINARY`` (the
    count as an 8-byte big-endian two's-complement integer).
    """
    counts = word_count(spark, source_dir)
    return counts.select(
        F.col("word").cast("binary").alias("key"),
        F.unhex(F.lpad(F.hex(F.col("count")), 16, "0")).alias("value"),
    )


def coalesced_updates(spark: SparkSession, source_dir: str, width: int = 100_000) -> DataFrame:
    """Per flush, the latest total of each word that changed in it.

    Flush ``n`` covers records with ``floor(seq / width) = n``. Columns
    ``flush, word, count``: ``count`` is the word's occurrences over all
    records with ``seq`` below ``(n + 1) * width``. Each word's last row
    equals its word-count total.

    Per-flush counts combine map-side; the running total per word runs over
    one row per (word, flush) (``kelp.operators.aggregates.totals_per_flush``).
    """
    lines = read_lines(spark, source_dir)
    tokens = lines.where(F.col("value").isNotNull()).select(
        "seq", F.explode(space_tokens(lower_text(F.col("value")))).alias("word")
    )
    return totals_per_flush(tokens, "word", "seq", width)


def marked_lines(spark: SparkSession, source_dir: str, marker: str = "important") -> DataFrame:
    """Text records whose value holds ``marker`` (case-sensitive), unchanged.

    Columns ``seq, key, value``. The filter step of ``flag_messages`` on its
    own: ``unimportant`` matches, ``Important`` does not.
    """
    lines = read_lines(spark, source_dir, ("seq", "key", "value"))
    return filter_contains(lines, "value", marker).select("seq", "key", "value")


def flag_messages(spark: SparkSession, source_dir: str, marker: str = "important") -> DataFrame:
    """Text records holding ``marker`` (case-sensitive), upper-cased.

    Columns ``seq, key, value``. Null values are dropped.
    """
    lines = read_lines(spark, source_dir, ("seq", "key", "value"))
    return flag_records(lines, marker).select("seq", "key", "value")


def run_word_count(spark: SparkSession, source_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write the word counts and the quarantine of null-valued lines."""
    lines = read_lines(spark, source_dir)
    write_table(count_words(lines), out_path)
    write_table(line_rejects(lines), quarantine_path)


def run_flag_messages(spark: SparkSession, source_dir: str, out_path: str, marker: str = "important") -> None:
    """Append flagged records to an output log; records already there are skipped."""
    append_log(flag_messages(spark, source_dir, marker), out_path, ["seq"])


# Expected results of the word counts as DuckDB SQL.
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_duck_tokens('value')}) AS word
      FROM (SELECT DISTINCT seq, value FROM text_lines) WHERE value IS NOT NULL)
GROUP BY word
"""

WORD_COUNT_NONEMPTY_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_duck_tokens('value')}) AS word
      FROM (SELECT DISTINCT seq, value FROM text_lines) WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""

TOKENIZE_LINES_SQL = f"""
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, key, tokens[pos] AS token
FROM (SELECT seq, key, tokens, unnest(range(1, len(tokens) + 1)) AS pos
      FROM (SELECT seq, key, {_duck_tokens('value')} AS tokens
            FROM (SELECT DISTINCT seq, key, value FROM text_lines) WHERE value IS NOT NULL))
"""

DAILY_WORD_COUNT_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, word, count(*) AS count
FROM (SELECT ts, unnest({_duck_tokens('value')}) AS word
      FROM (SELECT DISTINCT seq, value, ts FROM text_lines) WHERE value IS NOT NULL)
GROUP BY 1, 2
"""

MERGE_STREAMS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_duck_tokens('value')}) AS word
      FROM (SELECT value FROM (SELECT DISTINCT seq, value FROM text_lines)
            UNION ALL SELECT text AS value FROM documents)
      WHERE value IS NOT NULL)
GROUP BY word
"""

COALESCED_UPDATES_SQL = f"""
WITH per_flush AS (
  SELECT CAST(floor(seq / 100000) AS BIGINT) AS flush, word, count(*) AS n
  FROM (SELECT seq, unnest({_duck_tokens('value')}) AS word
        FROM (SELECT DISTINCT seq, value FROM text_lines) WHERE value IS NOT NULL)
  GROUP BY 1, 2)
SELECT flush, word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY flush ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM per_flush
"""

FLAG_MESSAGES_SQL = f"""
SELECT seq, key, {_duck_upper('value')} AS value
FROM (SELECT DISTINCT seq, key, value FROM text_lines)
WHERE value IS NOT NULL AND contains(value, 'important')
"""

WORD_COUNT_RECORDS_SQL = f"""
SELECT encode(word) AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM ({WORD_COUNT_SQL})
"""

MARKED_LINES_SQL = """
SELECT seq, key, value FROM (SELECT DISTINCT seq, key, value FROM text_lines)
WHERE contains(value, 'important')
"""
