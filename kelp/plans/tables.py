"""Changelog-table and log-maintenance jobs.

``preference_changelog`` is a keyed changelog of each user's stored colour:
the record with the highest ``seq`` for a key is its current value, whatever
its timestamp, and a null value (tombstone) deletes the key. The jobs here
upsert it, apply deletes, compact it, regroup it by value, and export it as
JSON. The maintenance jobs apply each topic's cleanup policy (compaction,
retention) from ``topic_configs``, and the hygiene jobs remove re-read and
redelivered copies.

``topic_configs`` is a fixed, tiny settings table (one row per topic), so it
is read on the driver to decide what to run; the logs themselves never are.
Scalar settings derived from data (the default ``as_of``, the greatest
timestamp) are computed by a distributed aggregate that returns one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.functions.transactions import parse_json_documents
from kelp.operators import changelog as cl
from kelp.operators.records import drop_redeliveries as _drop_redeliveries
from kelp.operators.records import drop_reread_records as _drop_reread
from kelp.sources.logs import read_log
from kelp.sources.outputs import write_table

CHANGELOG_TABLE = "preference_changelog"
TRANSACTIONS_TABLE = "bank_transactions"
CONFIG_TABLE = "topic_configs"
LOG_COLUMNS = ["seq", "log_partition", "key", "value", "ts"]


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = (
    "latest_by_key",
    "apply_tombstones",
    "compact_log",
    "apply_retention",
    "log_maintenance",
    "regroup_changes",
    "count_table_groups",
    "export_json",
    "ingest_json",
    "drop_redeliveries",
    "drop_reread_records",
)


def read_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log(spark, source_dir, CHANGELOG_TABLE)


def greatest_ts(df: DataFrame, ts: str = "ts") -> Column:
    """The log's greatest timestamp, from one distributed aggregate.

    It passes through Python as microseconds: a local date and time would be
    ambiguous when clocks are set back.
    """
    return F.timestamp_micros(F.lit(df.agg(F.max(F.unix_micros(ts))).first()[0]).cast("bigint"))


def as_of_column(df: DataFrame, as_of) -> Column:
    return greatest_ts(df) if as_of is None else F.lit(as_of).cast("timestamp")


def latest_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current table of the changelog, deletes kept as markers.

    Columns ``key, value, seq, ts``; ``value`` is null when the key's latest
    record is a tombstone.
    """
    latest = cl.latest_by_key(read_changelog(spark, source_dir).select("key", "value", "seq", "ts"))
    return latest.select("key", "value", "seq", "ts")


def apply_tombstones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current table with deleted keys removed. Columns ``key, value``."""
    return cl.apply_tombstones(read_changelog(spark, source_dir).select("key", "value", "seq")).select(
        "key", "value"
    )


def compact_log(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | None = None,
    delete_retention_ms: int = 24 * 3600 * 1000,
) -> DataFrame:
    """The changelog compacted: each key's last record, expired tombstones dropped.

    Columns as the log. ``as_of`` defaults to the log's greatest timestamp.
    ``run_compact_log`` writes the result to a new location.
    """
    log = read_changelog(spark, source_dir).select(*LOG_COLUMNS)
    return cl.compact_log(log, as_of_column(log, as_of), delete_retention_ms)


def run_compact_log(spark: SparkSession, source_dir: str, out_path: str, **params) -> None:
    write_table(compact_log(spark, source_dir, **params), out_path)


def topic_config(spark: SparkSession, source_dir: str, table: str):
    rows = (
        read_log(spark, source_dir, CONFIG_TABLE)
        .where(F.col("source_table") == table)
        .select("cleanup_policy", "retention_ms")
        .collect()
    )
    return rows[0] if rows else None


def apply_retention(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The transaction log without records older than its topic's retention.

    Columns as the log (seven). Retention applies when the topic's policy
    contains ``delete`` and its ``retention_ms`` is set; ``as_of`` defaults
    to the log's greatest timestamp. Rows are not deduplicated.
    """
    log = read_log(spark, source_dir, TRANSACTIONS_TABLE)
    config = topic_config(spark, source_dir, TRANSACTIONS_TABLE)
    if config is None:
        return log
    return cl.apply_retention(log, as_of_column(log, as_of), config["retention_ms"], config["cleanup_policy"])


def run_apply_retention(spark: SparkSession, source_dir: str, out_path: str, **params) -> None:
    write_table(apply_retention(spark, source_dir, **params), out_path)


def maintain_log(log: DataFrame, policy: str, retention_ms: int | None, as_of: Column) -> DataFrame:
    """Apply one topic's cleanup policy to its raw log (copies of a record included).

    ``compact`` keeps each key's highest-``seq`` record; copies cannot change
    which record that is, so only the records with a null key (kept as they
    are) are de-duplicated. Otherwise the whole log is de-duplicated.
    ``delete`` with a retention keeps records with ``ts`` at or after
    ``as_of`` minus the retention; the filter reaches the scan.
    """
    if "compact" in policy:
        keyed = cl.latest_by_key(log.where(F.col("key").isNotNull()), "key", "seq")
        out = keyed.select(*log.columns).unionByName(_drop_reread(log.where(F.col("key").isNull()), log.columns))
    else:
        out = _drop_reread(log, log.columns)
    if "delete" in policy and retention_ms is not None:
        out = cl.apply_retention(out, as_of, retention_ms, policy)
    return out


def log_maintenance(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every source topic maintained by its own policy, as one table.

    Columns ``source, seq, key, value, ts``. ``run_log_maintenance`` writes
    each maintained log to its own location.
    """
    return _union_all([df for _, df in maintained_logs(spark, source_dir, as_of)])


def maintained_logs(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None):
    configs = (
        read_log(spark, source_dir, CONFIG_TABLE)
        .where(F.col("source_table").isNotNull())
        .select("source_table", "cleanup_policy", "retention_ms")
        .collect()
    )
    for row in sorted(configs, key=lambda r: r["source_table"]):
        table = row["source_table"]
        raw = read_log(spark, source_dir, table).select(*LOG_COLUMNS)
        kept = maintain_log(raw, row["cleanup_policy"], row["retention_ms"], as_of_column(raw, as_of))
        yield table, kept.select(F.lit(table).alias("source"), "seq", "key", "value", "ts")


def run_log_maintenance(spark: SparkSession, source_dir: str, out_dir: str, **params) -> None:
    for table, df in maintained_logs(spark, source_dir, **params):
        write_table(df.drop("source"), f"{out_dir}/{table}")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def regroup_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed per-value membership changes of the changelog table.

    Columns ``seq, delta, grp``: per record, -1 for the key's old value (if
    any) and +1 for its new value (unless a tombstone).
    """
    return cl.regroup_changes(read_changelog(spark, source_dir)).select("seq", "delta", "grp")


def count_table_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live keys per current value; values no key holds any more report 0.

    Columns ``grp, count``.
    """
    return cl.count_table_groups(read_changelog(spark, source_dir))


def export_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The changelog as keyed JSON records ``{"user":..,"colour":..}``.

    Columns ``seq, key, value``; a tombstone keeps a null value.
    """
    log = read_changelog(spark, source_dir)
    record = F.to_json(F.struct(F.col("key").alias("user"), F.col("value").alias("colour")))
    return log.select("seq", "key", F.when(F.col("value").isNotNull(), record).alias("value"))


def json_text(value: Column) -> Column:
    """Compact JSON text of a VARIANT value, numbers written as a JSON reader reads them.

    A number written with a fraction or exponent is a floating-point value
    (``47.00`` reads as ``47.0``). The VARIANT keeps such a number as a
    decimal with its trailing zeros dropped, so a whole decimal that fits in
    BIGINT (integers that fit are stored as integers) gets its ``.0`` back.
    """
    whole_decimal = F.schema_of_variant(value).rlike("^DECIMAL\\([0-9]+,0\\)$") & F.try_variant_get(
        value, "$", "bigint"
    ).isNotNull()
    text = F.to_json(value)
    return F.when(whole_decimal, F.concat(text, F.lit(".0"))).otherwise(text)


def ingest_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded JSON payloads of the transaction log.

    One row per record whose value is null or well-formed JSON: ``seq, key,
    is_null, kind, name, amount_json, time_json``; the last three are the
    compact JSON text of members ``Name``, ``amount`` and ``time`` of an
    object that has them. Undecodable records are left to
    ``json_rejects``.
    """
    log = read_log(spark, source_dir, TRANSACTIONS_TABLE).select("seq", "key", "value")
    docs = parse_json_documents(log)

    # Members read as text keep the order and the numbers of what is nested in them.
    written = F.from_json("value", "Name string, amount string, time string")

    def member(name: str) -> Column:
        text = json_text(F.try_variant_get(F.col("doc"), f"$.{name}", "variant"))
        return F.when(text.rlike("^[\\[{]"), written[name]).otherwise(text)

    return docs.where(F.col("value").isNull() | F.col("kind").isNotNull()).select(
        "seq",
        "key",
        F.col("value").isNull().alias("is_null"),
        "kind",
        member("Name").alias("name"),
        member("amount").alias("amount_json"),
        member("time").alias("time_json"),
    )


def json_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of undecodable transaction payloads: ``seq, reason``."""
    log = read_log(spark, source_dir, TRANSACTIONS_TABLE).select("seq", "value")
    docs = parse_json_documents(log)
    return docs.where(F.col("value").isNotNull() & F.col("kind").isNull()).select(
        "seq", F.lit("bad_json").alias("reason")
    )


def drop_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction log with each producer send once (its lowest ``seq``).

    All seven columns unchanged.
    """
    return _drop_redeliveries(read_log(spark, source_dir, TRANSACTIONS_TABLE))


def drop_reread_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text and vote logs with re-read copies removed.

    Columns ``source, seq, log_partition, key, value, ts``; nulls kept.
    """
    frames = [
        _drop_reread(read_log(spark, source_dir, name), LOG_COLUMNS).select(
            F.lit(name).alias("source"), *LOG_COLUMNS
        )
        for name in ("text_lines", "colour_votes")
    ]
    return _union_all(frames)


# Expected results as DuckDB SQL.
LATEST_BY_KEY_SQL = """
SELECT key, value, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM preference_changelog)
WHERE rn = 1
"""

APPLY_TOMBSTONES_SQL = """
SELECT key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM preference_changelog)
WHERE rn = 1 AND value IS NOT NULL
"""

COMPACT_LOG_SQL = """
SELECT seq, log_partition, key, value, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM preference_changelog)
WHERE rn = 1
  AND NOT (value IS NULL AND ts < (SELECT max(ts) FROM preference_changelog) - INTERVAL 24 HOUR)
"""

APPLY_RETENTION_SQL = """
SELECT t.* FROM bank_transactions t, (SELECT * FROM topic_configs WHERE source_table = 'bank_transactions') c
WHERE NOT contains(c.cleanup_policy, 'delete') OR c.retention_ms IS NULL
   OR t.ts >= (SELECT max(ts) FROM bank_transactions) - to_milliseconds(c.retention_ms)
"""

REGROUP_CHANGES_SQL = """
WITH p AS (SELECT seq, value, lag(value) OVER (PARTITION BY key ORDER BY seq) AS old FROM preference_changelog)
SELECT seq, CAST(-1 AS INTEGER) AS delta, old AS grp FROM p WHERE old IS NOT NULL
UNION ALL
SELECT seq, CAST(1 AS INTEGER) AS delta, value AS grp FROM p WHERE value IS NOT NULL
"""

COUNT_TABLE_GROUPS_SQL = f"""
SELECT g.grp, count(cur.key) AS count
FROM (SELECT DISTINCT value AS grp FROM preference_changelog WHERE value IS NOT NULL) g
LEFT JOIN ({APPLY_TOMBSTONES_SQL}) cur ON cur.value = g.grp
GROUP BY g.grp
"""

DROP_REDELIVERIES_SQL = """
SELECT seq, log_partition, key, value, ts, producer_id, producer_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY seq) AS rn FROM bank_transactions)
WHERE rn = 1
"""

DROP_REREAD_RECORDS_SQL = """
SELECT DISTINCT 'text_lines' AS source, seq, log_partition, key, value, ts FROM text_lines
UNION ALL
SELECT DISTINCT 'colour_votes' AS source, seq, log_partition, key, value, ts FROM colour_votes
"""

_SOURCE_LOGS = "\n  UNION ALL\n".join(
    f"  SELECT '{t}' AS source, seq, key, value, ts FROM (SELECT DISTINCT seq, key, value, ts FROM {t})"
    for t in ("text_lines", "colour_votes", "bank_transactions", "preference_changelog")
)

LOG_MAINTENANCE_SQL = f"""
WITH logs AS (
{_SOURCE_LOGS}
), ranked AS (
  SELECT l.*, c.cleanup_policy, c.retention_ms,
         row_number() OVER (PARTITION BY l.source, l.key ORDER BY l.seq DESC) AS rn,
         max(l.ts) OVER (PARTITION BY l.source) AS as_of
  FROM logs l JOIN topic_configs c ON c.source_table = l.source)
SELECT source, seq, key, value, ts FROM ranked
WHERE (NOT contains(cleanup_policy, 'compact') OR key IS NULL OR rn = 1)
  AND (NOT contains(cleanup_policy, 'delete') OR retention_ms IS NULL
       OR ts >= as_of - to_milliseconds(retention_ms))
"""
