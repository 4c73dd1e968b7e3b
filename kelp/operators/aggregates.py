"""Keyed aggregates over event streams and tables.

``count_by_key`` and ``aggregate_by_key`` are add-only aggregates of a stream
of events: records with a null key or a null value are skipped, the rest are
grouped by key. Both are plain grouped aggregates, so they combine map-side
before the shuffle, and on a streaming DataFrame they keep their totals in
the state store (run in ``update`` mode to publish changed keys per batch).

For order-dependent output (the aggregate after every record) use
``kelp.operators.ordered.running_aggregates``; for per-flush totals use
``totals_per_flush``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelp.operators.ordered import running_aggregates, sum_of
from kelp.sources.outputs import materialize


def _present(df: DataFrame, key: str, value: str | None) -> DataFrame:
    kept = df.where(F.col(key).isNotNull())
    if value is not None:
        kept = kept.where(F.col(value).isNotNull())
    return kept


def count_by_key(df: DataFrame, key: str = "key", value: str | None = "value", name: str = "count") -> DataFrame:
    """Events per key; null keys and null values are skipped."""
    return _present(df, key, value).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def aggregate_by_key(
    df: DataFrame, aggs: dict[str, Column], key: str = "key", value: str | None = "value"
) -> DataFrame:
    """Fold events per key with built-in aggregates (``{name: aggregate}``).

    Null keys and null values are skipped. The fold must not depend on
    record order; for one that does, use a keyed fold
    (``kelp.operators.processors.fold_with_state``).
    """
    return _present(df, key, value).groupBy(key).agg(*[agg.alias(n) for n, agg in aggs.items()])


def totals_per_flush(
    df: DataFrame, key: str, order: str = "seq", width: int = 100_000, weight: Column | None = None
) -> DataFrame:
    """Per flush, the running total of each key that changed in it.

    Flush ``n`` covers rows with ``floor(order / width) = n``; a key gets a
    row for every flush it occurs in, with its total over all rows up to the
    end of that flush. This is what an aggregate emits when its output is
    buffered and flushed every ``width`` positions. The per-flush counts are
    checkpointed once, since the running total reads them twice.
    """
    flush = F.floor(F.col(order) / F.lit(width)).cast("bigint")
    w = weight if weight is not None else F.lit(1)
    per_flush = materialize(df.groupBy(flush.alias("flush"), F.col(key)).agg(F.sum(w).alias("_n")))
    running = running_aggregates(per_flush, [key], "flush", [sum_of("_n", "count")], block_size=1024)
    return running.select("flush", key, F.col("count").cast("bigint").alias("count"))
