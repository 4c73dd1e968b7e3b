"""Account jobs over the JSON transaction log.

``bank_transactions`` holds one row per producer send, plus a copy under a new
``seq`` for each retried send (same ``producer_id`` and ``producer_seq``).
Every job here:

1. skips records with a null key or a null value;
2. decodes the value (``kelp.functions.transactions``) and quarantines
   values that are not usable, with the first failing reason;
3. keeps each send once, the copy with the lowest ``seq``.

The balance of an account is its count of accepted transactions, their sum of
amounts, and the latest transaction time (whole milliseconds, never before
1970-01-01T00:00:00Z). Late transactions always count; negative amounts are
allowed; the holder name is ignored.

Plan notes. Decoding runs before de-duplication, so the send-id shuffle moves
narrow typed rows instead of JSON text. The per-account aggregate combines
map-side, so an account holding a third of the log costs one row per task
before its shuffle. Running balances and sessions use the hot-key-safe
operators of ``kelp.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelp.functions.transactions import decode_transaction_values
from kelp.operators.aggregates import aggregate_by_key
from kelp.operators.ordered import count_rows, max_of, running_aggregates, sessions, sum_of
from kelp.operators.records import drop_redeliveries, fail_on_reject
from kelp.sources.logs import read_log
from kelp.sources.outputs import append_log, materialize, write_table

TRANSACTIONS_TABLE = "bank_transactions"
SESSION_GAP_MS = 30 * 60 * 1000
_HOUR_MICROS = 3_600_000_000
_DAY_MS = 86_400_000


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = (
    "account_balance",
    "balance_json_records",
    "running_balance_updates",
    "write_events",
    "rejected_transactions",
    "hourly_account_totals",
    "account_sessions",
    "account_statements",
)


def read_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log(spark, source_dir, TRANSACTIONS_TABLE)


def decode_transactions(tx: DataFrame) -> DataFrame:
    """Typed view of non-skipped records: ``seq, key, producer_id,
    producer_seq, amount, time, reason`` (reason null when usable), plus the
    record's ``ts`` when the input has it."""
    extra = [c for c in ("ts",) if c in tx.columns]
    kept = tx.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "seq", "key", "producer_id", "producer_seq", "value", *extra
    )
    return decode_transaction_values(kept).select(
        "seq", "key", "producer_id", "producer_seq", "amount", "time", "reason", *extra
    )


def accepted_transactions(spark: SparkSession, source_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Usable transactions, each send once: ``seq, key, amount, time``.

    ``time`` is the transaction time truncated to milliseconds (floor), not
    yet held at the 1970 floor. With ``on_error="fail"`` the job stops at
    the first unusable record instead of leaving it to the quarantine.
    """
    decoded = fail_on_reject(decode_transactions(read_transactions(spark, source_dir)), on_error)
    usable = decoded.where(F.col("reason").isNull()).drop("reason")
    return drop_redeliveries(usable).select("seq", "key", "amount", "time")


def transaction_rejects(tx: DataFrame) -> DataFrame:
    """Quarantine: ``seq, reason`` for every non-skipped record that fails."""
    return decode_transactions(tx).where(F.col("reason").isNotNull()).select("seq", "reason")


def epoch_floor(time: Column) -> Column:
    """A time held at 1970-01-01T00:00:00Z or later."""
    return F.greatest(time, F.timestamp_micros(F.lit(0)))


def balances(accepted: DataFrame) -> DataFrame:
    """Per-account ``key, count, balance, time`` from accepted transactions."""
    return aggregate_by_key(
        accepted,
        {
            "count": F.count(F.lit(1)),
            "balance": F.sum("amount").cast("bigint"),
            "time": epoch_floor(F.max("time")),
        },
        key="key",
        value=None,
    )


def account_balance(spark: SparkSession, source_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Per account: transactions, sum of amounts and latest time.

    Columns ``key, count, balance, time``. The result does not depend on
    record order. ``run_account_balance`` publishes it exactly once.
    ``on_error="fail"`` stops at the first unusable record.
    """
    return balances(accepted_transactions(spark, source_dir, on_error))


def instant_text(time: Column) -> Column:
    """UTC text of an instant: ``yyyy-MM-ddTHH:mm:ss``, then ``.SSS`` only
    when the milliseconds are not zero, then ``Z``.

    Computed from epoch milliseconds, so it does not depend on the session
    time zone.
    """
    ms = F.unix_millis(time)
    day = F.floor(ms / F.lit(_DAY_MS)).cast("bigint")
    of_day = ms - day * F.lit(_DAY_MS)
    date = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    hh = two(F.floor(of_day / 3_600_000))
    mi = two(F.floor(of_day % 3_600_000 / 60_000))
    ss = two(F.floor(of_day % 60_000 / 1000))
    milli = of_day % 1000
    frac = F.when(milli == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(milli.cast("string"), 3, "0")))
    return F.concat(date, F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, frac, F.lit("Z"))


def balance_records(bal: DataFrame) -> DataFrame:
    """Balances as keyed JSON records ``{"count":..,"balance":..,"time":".."}``."""
    return bal.select(
        "key",
        F.to_json(
            F.struct(
                F.col("count").alias("count"),
                F.col("balance").alias("balance"),
                instant_text(F.col("time")).alias("time"),
            )
        ).alias("value"),
    )


def balance_json_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account balances as the keyed JSON records the balance job publishes.

    Columns ``key, value``; members in the order count, balance, time.
    """
    return balance_records(account_balance(spark, source_dir))


def running_balance_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One updated balance per accepted transaction, in log order.

    Columns ``seq, key, count, balance, time``: the key's balance over its
    accepted transactions with ``seq`` at or below this one. Each key's last
    row equals its full balance. Hot accounts are split into ``seq`` blocks.
    """
    accepted = materialize(accepted_transactions(spark, source_dir))
    running = running_aggregates(
        accepted,
        ["key"],
        "seq",
        [count_rows("count"), sum_of("amount", "balance"), max_of("time", "latest")],
    )
    return running.select(
        "seq",
        "key",
        F.col("count").cast("bigint").alias("count"),
        F.col("balance").cast("bigint").alias("balance"),
        epoch_floor(F.col("latest")).alias("time"),
    )


def write_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned, typed transaction log: ``seq, key, amount, time``.

    ``run_write_events`` appends it to an output folder.
    """
    return accepted_transactions(spark, source_dir)


def rejected_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of transaction records the balance job cannot use.

    Columns ``seq, reason`` (bad_json, not_object, no_amount, no_time,
    bad_time). Every row counts; retried sends are not merged.
    """
    return transaction_rejects(read_transactions(spark, source_dir))


def hourly_account_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and UTC clock hour of transaction time: count and amount.

    Columns ``window_start, key, count, amount``. Late records count in
    their own hour. The hour is computed from epoch microseconds, so it does
    not depend on the session time zone.
    """
    accepted = accepted_transactions(spark, source_dir)
    hour = F.timestamp_micros(
        F.floor(F.unix_micros("time") / F.lit(_HOUR_MICROS)).cast("bigint") * F.lit(_HOUR_MICROS)
    )
    return accepted.groupBy(hour.alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("bigint").alias("amount")
    )


def account_sessions(
    spark: SparkSession, source_dir: str, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = 60_000
) -> DataFrame:
    """Activity sessions per account.

    Each account's transaction times (ms) are sorted; a session starts where
    the gap to the previous time exceeds ``gap_ms`` (a gap of exactly
    ``gap_ms`` continues the session). Columns ``key, session_start,
    session_end, count, amount``; ``session_end`` is the last time plus the
    gap.

    Transactions are summed up per account and ``bucket_ms`` of time before
    they are put in order.
    """
    rows = accepted_transactions(spark, source_dir).select("key", "amount", F.unix_millis("time").alias("t"))
    return sessions(rows, ["key"], "t", gap_ms, ["amount"], bucket_ms).select(
        "key",
        F.timestamp_millis("first").alias("session_start"),
        F.timestamp_millis(F.col("last") + gap_ms).alias("session_end"),
        "count",
        F.col("amount").cast("bigint").alias("amount"),
    )


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily statement per account: what it opened with, money in and out, what it closed with.

    Columns ``key, day, count, opening, paid_in, paid_out, closing``, one row
    per account and UTC day with a transaction. A late record belongs to the
    day of its own time. ``rejected_transactions`` lists what is left out.
    """
    day = F.date_from_unix_date(F.expr("floor(unix_millis(time) / 86400000D)").cast("int"))
    amount = F.col("amount")
    days = accepted_transactions(spark, source_dir).groupBy("key", day.alias("day")).agg(
        F.count("*").alias("count"),
        F.sum(F.greatest(amount, F.lit(0))).cast("bigint").alias("paid_in"),
        F.sum(-F.least(amount, F.lit(0))).cast("bigint").alias("paid_out"),
    )
    upto = Window.partitionBy("key").orderBy("day")
    closing = F.sum(F.col("paid_in") - F.col("paid_out")).over(upto).cast("bigint")
    closed = days.withColumn("closing", closing)
    opening = (F.col("closing") - F.col("paid_in") + F.col("paid_out")).alias("opening")
    return closed.select("key", "day", "count", opening, "paid_in", "paid_out", "closing")


def run_account_balance(spark: SparkSession, source_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write balances as keyed JSON records, and the quarantine of unusable records."""
    write_table(balance_json_records(spark, source_dir), out_path)
    write_table(rejected_transactions(spark, source_dir), quarantine_path)


def run_write_events(spark: SparkSession, source_dir: str, out_path: str, quarantine_path: str) -> None:
    """Append the cleaned, typed transaction log to ``out_path``.

    Re-running over the same input adds nothing: records whose ``seq`` is
    already in the output are skipped. Rejects go to the quarantine.
    """
    append_log(write_events(spark, source_dir), out_path, ["seq"])
    append_log(rejected_transactions(spark, source_dir), quarantine_path, ["seq"])


# Expected results of the balance jobs as DuckDB SQL. The decoding rules as SQL:
# well-formed JSON object, members matched exactly, amount coerced, time an
# ISO-8601 instant with Z or an offset, floored to milliseconds.
_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"

DECODED_TRANSACTIONS_SQL = f"""
SELECT seq, key, producer_id, producer_seq, value,
  CASE
    WHEN NOT json_valid(value) OR value = '' THEN 'bad_json'
    WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
    WHEN json_extract(value, '$."amount"') IS NULL THEN 'no_amount'
    WHEN json_extract(value, '$."time"') IS NULL THEN 'no_time'
    WHEN json_type(value, '$."time"') <> 'VARCHAR'
      OR NOT regexp_matches(json_extract_string(value, '$."time"'), '{_INSTANT_RE}')
      OR TRY_CAST(json_extract_string(value, '$."time"') AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
  END AS reason
FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL
"""

ACCEPTED_SQL = f"""
SELECT seq, key,
  CASE json_type(value, '$."amount"')
    WHEN 'BIGINT' THEN CAST(json_extract(value, '$."amount"') AS BIGINT)
    WHEN 'UBIGINT' THEN CAST(json_extract(value, '$."amount"') AS BIGINT)
    WHEN 'DOUBLE' THEN CAST(trunc(CAST(json_extract(value, '$."amount"') AS DOUBLE)) AS BIGINT)
    WHEN 'BOOLEAN' THEN CASE WHEN CAST(json_extract(value, '$."amount"') AS BOOLEAN) THEN 1 ELSE 0 END
    WHEN 'VARCHAR' THEN coalesce(
        TRY_CAST(trim(json_extract_string(value, '$."amount"')) AS BIGINT),
        TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(value, '$."amount"')) AS DOUBLE)) AS BIGINT), 0)
    ELSE 0 END AS amount,
  CAST(floor(epoch_us(CAST(json_extract_string(value, '$."time"') AS TIMESTAMPTZ)) / 1000) AS BIGINT) AS time_ms
FROM (SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY seq) AS copy
      FROM ({DECODED_TRANSACTIONS_SQL}) WHERE reason IS NULL)
WHERE copy = 1
"""

ACCOUNT_BALANCE_SQL = f"""
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       make_timestamp(greatest(max(time_ms), 0) * 1000) AS time
FROM ({ACCEPTED_SQL}) GROUP BY key
"""

WRITE_EVENTS_SQL = f"""
SELECT seq, key, amount, make_timestamp(time_ms * 1000) AS time FROM ({ACCEPTED_SQL})
"""

REJECTED_TRANSACTIONS_SQL = f"SELECT seq, reason FROM ({DECODED_TRANSACTIONS_SQL}) WHERE reason IS NOT NULL"

RUNNING_BALANCE_UPDATES_SQL = f"""
SELECT seq, key, count(*) OVER w AS count, CAST(sum(amount) OVER w AS BIGINT) AS balance,
       make_timestamp(greatest(max(time_ms) OVER w, 0) * 1000) AS time
FROM ({ACCEPTED_SQL}) WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""

HOURLY_ACCOUNT_TOTALS_SQL = f"""
SELECT make_timestamp(CAST(floor(time_ms / 3600000) AS BIGINT) * 3600000000) AS window_start, key,
       count(*) AS count, CAST(sum(amount) AS BIGINT) AS amount
FROM ({ACCEPTED_SQL}) GROUP BY 1, 2
"""

ACCOUNT_SESSIONS_SQL = f"""
WITH t AS (SELECT key, seq, amount, time_ms,
                  lag(time_ms) OVER (PARTITION BY key ORDER BY time_ms, seq) AS prev FROM ({ACCEPTED_SQL})),
     s AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_ms - prev > 1800000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY key ORDER BY time_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT key, make_timestamp(min(time_ms) * 1000) AS session_start,
       make_timestamp((max(time_ms) + 1800000) * 1000) AS session_end,
       count(*) AS count, CAST(sum(amount) AS BIGINT) AS amount
FROM s GROUP BY key, sid
"""

BALANCE_JSON_RECORDS_SQL = f"""
SELECT key, '{{"count":' || count || ',"balance":' || balance || ',"time":"'
       || strftime(make_timestamp(time_ms * 1000), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN time_ms % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(time_ms % 1000 AS VARCHAR), 3, '0') END
       || 'Z"}}' AS value
FROM (SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
             greatest(max(time_ms), 0) AS time_ms
      FROM ({ACCEPTED_SQL}) GROUP BY key)
"""
