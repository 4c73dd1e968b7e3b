"""Per-key operators that follow log order, safe against hot keys.

A plain window ``partitionBy(key).orderBy(seq)`` sorts all of one key's rows in
one task; when one key holds a third of the log that task holds a third of the
data. The operators here cut the log into blocks of consecutive positions
(``floor(seq / block_size)``) and work in two levels:

1. within each (key, block), a window over at most ``block_size`` positions;
2. across blocks, a window over one small summary row per (key, block),
   whose result is joined back as the block's starting offset.

A hot key is therefore spread over many tasks, and the cross-block window sees
only one row per block. The results equal the single-window form exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: ``kind`` is count, sum, max or min."""

    name: str
    kind: str
    expr: Column | None = None


def count_rows(name: str = "count") -> RunningAgg:
    return RunningAgg(name, "count")


def sum_of(expr: Column | str, name: str) -> RunningAgg:
    return RunningAgg(name, "sum", F.col(expr) if isinstance(expr, str) else expr)


def max_of(expr: Column | str, name: str) -> RunningAgg:
    return RunningAgg(name, "max", F.col(expr) if isinstance(expr, str) else expr)


def min_of(expr: Column | str, name: str) -> RunningAgg:
    return RunningAgg(name, "min", F.col(expr) if isinstance(expr, str) else expr)


def _block(position: Column, block_size: int) -> Column:
    return F.floor(position / F.lit(block_size)).cast("bigint")


def _agg_in(agg: RunningAgg, col: Column | None = None) -> Column:
    source = agg.expr if col is None else col
    if agg.kind == "count":
        return F.count(F.lit(1)) if col is None else F.sum(col)
    if agg.kind == "sum":
        return F.sum(source)
    if agg.kind == "max":
        return F.max(source)
    if agg.kind == "min":
        return F.min(source)
    raise ValueError(f"unknown running aggregate kind {agg.kind!r}")


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: str,
    aggs: list[RunningAgg],
    block_of: Column | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add each row's running aggregates over its key's rows up to and including it.

    ``order`` must be unique within a key (a struct of columns works). Blocks
    come from ``block_of`` if given (it must not decrease along ``order``),
    else from ``floor(order / block_size)``.

    The rows are shuffled once, by (key, block), for the within-block
    window; the per-block totals are a separate aggregate of the input that
    combines map-side, and only those small totals move again (by key)
    before being joined back. The input is read twice, so an input that is
    expensive to compute should be materialized first
    (``kelp.sources.outputs.materialize``).
    """
    blk = block_of if block_of is not None else _block(F.col(order), block_size)
    rows = df.withColumn("_blk", blk)

    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = rows.select("*", *[_agg_in(a).over(within).alias(f"_r_{a.name}") for a in aggs])

    # Block totals come straight from the rows: a grouped aggregate that
    # combines map-side, so only one small row per (key, block) and task is
    # shuffled besides the rows' own shuffle for the window.
    per_block = rows.groupBy(*keys, "_blk").agg(*[_agg_in(a).alias(f"_b_{a.name}") for a in aggs])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *keys,
        "_blk",
        *[_agg_in(a, F.col(f"_b_{a.name}")).over(before).alias(f"_o_{a.name}") for a in aggs],
    )

    out = windowed.join(offsets, on=[*keys, "_blk"], how="inner")
    for a in aggs:
        cur, off = F.col(f"_r_{a.name}"), F.col(f"_o_{a.name}")
        if a.kind == "count":
            value = F.coalesce(off, F.lit(0)) + cur
        elif a.kind == "sum":
            value = F.when(off.isNull(), cur).when(cur.isNull(), off).otherwise(off + cur)
        elif a.kind == "max":
            value = F.greatest(off, cur)
        else:
            value = F.least(off, cur)
        out = out.withColumn(a.name, value)
    return out.drop("_blk", *[f"_o_{a.name}" for a in aggs], *[f"_r_{a.name}" for a in aggs])


def previous_value(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    prev_name: str,
    has_prev_name: str | None = None,
    block_of: Column | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add the ``value`` of each row's predecessor within its key, in ``order``.

    ``prev_name`` is null for a key's first row (and when the predecessor's
    value is null). With ``has_prev_name`` a boolean column tells the two
    apart. ``order`` must be unique within a key (a struct of columns works).
    Key columns must not be null.
    """
    blk = block_of if block_of is not None else _block(F.col(order), block_size)
    rows = df.withColumn("_blk", blk)

    within = Window.partitionBy(*keys, "_blk").orderBy(order)
    windowed = rows.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        F.lag(value).over(within).alias("_lag"),
    )

    last_in_block = rows.groupBy(*keys, "_blk").agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.col(order)).alias("_last")
    )
    by_block = Window.partitionBy(*keys).orderBy("_blk")
    carried = last_in_block.select(*keys, "_blk", F.lag("_last").over(by_block).alias("_carry"))

    joined = windowed.join(carried, on=[*keys, "_blk"], how="inner")
    first = F.col("_rn") == 1
    prev = F.when(first, F.col("_carry.v")).otherwise(F.col("_lag"))
    has_prev = F.when(first, F.col("_carry").isNotNull()).otherwise(F.lit(True))
    out = joined.withColumn(prev_name, prev)
    if has_prev_name:
        out = out.withColumn(has_prev_name, has_prev)
    return out.drop("_blk", "_carry", "_rn", "_lag")


def sessions(df: DataFrame, keys: list[str], time: str, gap: int, sums: list[str], bucket: int) -> DataFrame:
    """One row per session: ``keys``, ``first`` and ``last`` time, ``count`` and the sum of each of ``sums``.

    ``time`` is a number (for example epoch milliseconds); a session ends
    where the next row of its key is more than ``gap`` away. Rows within a
    ``bucket`` of time, at most ``gap`` wide, always share a session. So rows
    are first summed up per key and bucket, which combines before the
    shuffle, and only these summaries are put in order.
    """
    if not 0 < bucket <= gap:
        raise ValueError("a bucket must not be wider than the gap")
    at = (F.col(time) - F.pmod(F.col(time), F.lit(bucket))).alias("_bucket")
    totals = [F.sum(c).alias(c) for c in sums]
    parts = df.groupBy(*keys, at).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("count"), *totals)
    ordered = Window.partitionBy(*keys).orderBy("_bucket")
    before = F.lag("last").over(ordered)
    marked = parts.withColumn("_new", F.when(F.col("first") - before <= gap, 0).otherwise(1))
    numbered = marked.withColumn("_session", F.sum("_new").over(ordered))
    whole = numbered.groupBy(*keys, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("count").alias("count"), *totals
    )
    return whole.drop("_session")
