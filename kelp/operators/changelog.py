"""Changelog tables: upserts, tombstones, compaction, retention and regrouping.

A changelog is a log of keyed records where the record with the highest log
position (``seq``) for a key is its current value, whatever its timestamp, and
a null value (a tombstone) deletes the key.

Latest-per-key is a grouped ``max`` over ``struct(seq, ...)``: the struct
orders by ``seq`` first, so the maximum is the whole latest record. It is an
aggregate rather than a window, so it combines partially before the shuffle and
a key updated millions of times costs one row per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelp.operators.ordered import previous_value


def latest_by_key(
    df: DataFrame,
    key: str = "key",
    order: str = "seq",
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per key: the columns of its highest-``order`` record.

    Tombstones are kept as rows with a null value, so readers see deletes.
    ``columns`` defaults to every column other than ``key``.
    """
    rest = [c for c in (columns or df.columns) if c not in (key, order)]
    latest = df.groupBy(key).agg(
        F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("_latest")
    )
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order, *rest]])


def apply_tombstones(
    df: DataFrame, key: str = "key", value: str = "value", order: str = "seq"
) -> DataFrame:
    """Current table: each key's latest record, with deleted keys removed.

    A tombstone followed by a later value revives the key; an older value
    never revives a deleted key, because the filter runs after the upsert.
    """
    return latest_by_key(df, key, order).where(F.col(value).isNotNull())


def compact_log(
    df: DataFrame,
    as_of: Column,
    delete_retention_ms: int = 24 * 3600 * 1000,
    key: str = "key",
    value: str = "value",
    order: str = "seq",
    ts: str = "ts",
) -> DataFrame:
    """Shrink a compacted changelog to the last record per key.

    A key's last record is dropped too when it is a tombstone older than
    ``delete_retention_ms`` before ``as_of``. Records with a null key have
    nothing to compact against and are all kept. Columns are unchanged.
    """
    keyed = df.where(F.col(key).isNotNull())
    latest = latest_by_key(keyed, key, order)
    cutoff = F.timestamp_micros(F.unix_micros(as_of) - F.lit(delete_retention_ms * 1000))
    expired = F.col(value).isNull() & (F.col(ts) < cutoff)
    kept = latest.where(~expired).select(*df.columns)
    return kept.unionByName(df.where(F.col(key).isNull()))


def apply_retention(
    df: DataFrame,
    as_of: Column,
    retention_ms: Column | int | None,
    policy: Column | str,
    ts: str = "ts",
) -> DataFrame:
    """Drop records older than the retention period before ``as_of``.

    Applies only when ``policy`` contains ``delete`` and ``retention_ms`` is
    not null; otherwise every record is kept. Rows are not deduplicated.
    """
    retention = F.lit(retention_ms) if not isinstance(retention_ms, Column) else retention_ms
    pol = F.lit(policy) if isinstance(policy, str) else policy
    applies = F.instr(pol, "delete") > 0
    cutoff = F.timestamp_micros(F.unix_micros(as_of) - retention.cast("bigint") * 1000)
    keep = (~applies) | retention.isNull() | (F.col(ts) >= cutoff)
    return df.where(keep)


def regroup_changes(
    df: DataFrame,
    key: str = "key",
    group: str = "value",
    order: str = "seq",
    group_name: str = "grp",
) -> DataFrame:
    """Signed membership changes as a changelog table is re-keyed by a group.

    For each record in ``order``: if the key had a current group, a row with
    delta -1 for it; if the record's group is not null, a row with delta +1.
    Summing delta per group gives the keys currently in it. The predecessor
    lookup is the hot-key-safe ``previous_value``.
    """
    with_prev = previous_value(
        df.select(key, order, group), [key], order, group, "_old"
    )
    changes = F.array(
        F.when(F.col("_old").isNotNull(), F.struct(F.lit(-1).alias("delta"), F.col("_old").alias("g"))),
        F.when(F.col(group).isNotNull(), F.struct(F.lit(1).alias("delta"), F.col(group).alias("g"))),
    )
    return (
        with_prev.select(order, F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
        .select(
            order,
            F.col("c.delta").cast("int").alias("delta"),
            F.col("c.g").alias(group_name),
        )
    )


def count_table_groups(
    df: DataFrame,
    key: str = "key",
    group: str = "value",
    order: str = "seq",
    group_name: str = "grp",
) -> DataFrame:
    """Live keys per current group of a changelog table, emptied groups as 0.

    Every non-null group that any record holds gets a row, so a group whose
    members all moved away or were deleted reports 0 instead of vanishing.
    Both aggregates combine partially before their shuffles.
    """
    current = apply_tombstones(df.select(key, group, order), key, group, order)
    live = current.groupBy(F.col(group).alias(group_name)).agg(F.count(F.lit(1)).alias("count"))
    named = (
        df.where(F.col(group).isNotNull())
        .select(F.col(group).alias(group_name))
        .distinct()
        .withColumn("count", F.lit(0).cast("bigint"))
    )
    return live.unionByName(named).groupBy(group_name).agg(F.sum("count").alias("count"))
