"""Data-quality reports over the landed logs.

- ``quarantine_summary``: how many records each job family rejects, per log,
  UTC day of the record timestamp and reason. A sudden rise of one reason is
  the first sign of a broken producer.
- ``late_record_report``: per log and log partition, how many records carry a
  timestamp more than a threshold behind the latest timestamp already seen
  earlier in that partition (log order is ``seq`` order), and how late the
  worst one is. Late records still count in every job, but they delay
  anything cut by event time.

A log partition is a hot key by nature (a log has a handful), so the running
maximum timestamp uses the block-wise ``running_aggregates`` rather than one
window per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.operators.ordered import max_of, running_aggregates
from kelp.operators.records import drop_reread_records
from kelp.plans.balances import DECODED_TRANSACTIONS_SQL, decode_transactions
from kelp.plans.votes import vote_rejects
from kelp.sources.logs import read_log
from kelp.sources.outputs import materialize

_DAY_MICROS = 86_400_000_000
LOGS = ("text_lines", "colour_votes", "bank_transactions", "preference_changelog")


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = (
    "quarantine_summary",
    "late_record_report",
)


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected records per log, UTC day and reason.

    Columns ``source, day, reason, count``. Text lines are rejected for a
    null value; votes for a null value or no colour field (the tally's
    rules); transactions (every row, retried sends included) for the first
    decoding rule they break.
    """
    lines = drop_reread_records(read_log(spark, source_dir, "text_lines"), ("seq", "value", "ts"))
    line_rejects = lines.where(F.col("value").isNull()).select(
        F.lit("text_lines").alias("source"), "ts", F.lit("null_value").alias("reason")
    )
    votes = drop_reread_records(read_log(spark, source_dir, "colour_votes"), ("seq", "value", "ts"))
    vote_rej = vote_rejects(votes, comma_filter=False, keep=("ts",)).select(
        F.lit("colour_votes").alias("source"), "ts", "reason"
    )
    tx = read_log(spark, source_dir, "bank_transactions")
    tx_rej = decode_transactions(tx).where(F.col("reason").isNotNull()).select(
        F.lit("bank_transactions").alias("source"), "ts", "reason"
    )
    rejects = line_rejects.unionByName(vote_rej).unionByName(tx_rej)
    return rejects.groupBy("source", _utc_day(F.col("ts")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("count")
    )


def late_records(log: DataFrame, threshold_ms: int) -> DataFrame:
    """Per record: how far its ``ts`` is behind the latest ``ts`` before it in its partition."""
    running = running_aggregates(
        log.select("seq", "log_partition", "ts"),
        ["log_partition"],
        "seq",
        [max_of("ts", "latest")],
    )
    lateness_ms = F.floor((F.unix_micros("latest") - F.unix_micros("ts")) / F.lit(1000)).cast("bigint")
    return running.withColumn("lateness_ms", lateness_ms).withColumn(
        "is_late", F.col("lateness_ms") > F.lit(threshold_ms)
    )


def late_record_report(spark: SparkSession, source_dir: str, threshold_ms: int = 3_600_000) -> DataFrame:
    """Late records per log and log partition.

    Columns ``source, log_partition, records, late, max_lateness_ms``: a
    record is late when its ``ts`` is more than ``threshold_ms`` behind the
    greatest ``ts`` of the records before it (and itself) in its partition.
    Re-read copies count once.
    """
    frames = []
    for name in LOGS:
        # The narrow, de-duplicated log is read twice by the running maximum,
        # so it is checkpointed once.
        log = materialize(drop_reread_records(read_log(spark, source_dir, name), ("seq", "log_partition", "ts")))
        per_record = late_records(log, threshold_ms)
        frames.append(
            per_record.groupBy("log_partition").agg(
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("is_late"), 1)).alias("late"),
                F.max("lateness_ms").alias("max_lateness_ms"),
            ).select(F.lit(name).alias("source"), "log_partition", "records", "late", "max_lateness_ms")
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# Expected results as DuckDB SQL.
LATE_RECORD_REPORT_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS source, log_partition, count(*) AS records,
       count(*) FILTER (WHERE lateness_ms > 3600000) AS late, max(lateness_ms) AS max_lateness_ms
FROM (SELECT log_partition,
             CAST(floor((epoch_us(max(ts) OVER (PARTITION BY log_partition ORDER BY seq
                                                 ROWS UNBOUNDED PRECEDING)) - epoch_us(ts)) / 1000) AS BIGINT)
               AS lateness_ms
      FROM (SELECT DISTINCT seq, log_partition, ts FROM {name}))
GROUP BY log_partition"""
    for name in LOGS
)

QUARANTINE_SUMMARY_SQL = f"""
WITH rejects AS (
  SELECT 'text_lines' AS source, ts, 'null_value' AS reason
  FROM (SELECT DISTINCT seq, value, ts FROM text_lines) WHERE value IS NULL
  UNION ALL
  SELECT 'colour_votes', ts, CASE WHEN value IS NULL THEN 'null_value' ELSE 'no_colour' END
  FROM (SELECT DISTINCT seq, value, ts FROM colour_votes)
  WHERE value IS NULL OR NOT contains(regexp_replace(value, ',+$', ''), ',')
  UNION ALL
  SELECT 'bank_transactions', t.ts, d.reason
  FROM ({DECODED_TRANSACTIONS_SQL}) d JOIN bank_transactions t USING (seq)
  WHERE d.reason IS NOT NULL)
SELECT source, CAST(timezone('UTC', ts) AS DATE) AS day, reason, count(*) AS count
FROM rejects GROUP BY 1, 2, 3
"""
