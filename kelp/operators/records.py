"""Record-level operators: deduplication, filtering and flagging.

These are stateless or keyed only by a record identity, so they serve batch
and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelp.functions.text import upper_text


def drop_reread_records(log: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``columns`` of a log, once per record, also where a consumer landed it twice.

    Positions repeat across partitions, so ``log_partition`` and ``seq``
    together name a record. A re-read segment stores the very same row again,
    so ``distinct`` over these and ``columns`` keeps one row per record. It
    plans as a hash aggregate with map-side partial aggregation, so copies
    that sit in the same input split never reach the shuffle.
    """
    return log.select(*dict.fromkeys(("log_partition", "seq", *columns))).distinct().select(*columns)


def drop_redeliveries(
    df: DataFrame,
    send_id: tuple[str, ...] = ("producer_id", "producer_seq"),
    order_col: str = "seq",
) -> DataFrame:
    """Keep each producer send once: the copy with the lowest log position.

    A retried send is stored again under a new ``seq``; two sends with equal
    payloads stay two rows because they have different send ids. One shuffle
    by send id; a send has only a handful of copies, so no group is large.
    Select the needed columns first: only those are shuffled.
    """
    w = Window.partitionBy(*send_id).orderBy(F.col(order_col).asc())
    return (
        df.withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def filter_contains(df: DataFrame, col: str, marker: str) -> DataFrame:
    """Keep rows whose ``col`` contains ``marker`` (case-sensitive substring)."""
    return df.where(F.col(col).contains(marker))


def filter_allowed(df: DataFrame, col: str, allowed) -> DataFrame:
    """Keep rows whose ``col`` is exactly one of ``allowed``."""
    return df.where(F.col(col).isin(list(allowed)))


def flag_records(df: DataFrame, marker: str = "important", value_col: str = "value") -> DataFrame:
    """Keep records whose value holds ``marker`` and upper-case the value.

    Null values never match and are dropped.
    """
    kept = filter_contains(df.where(F.col(value_col).isNotNull()), value_col, marker)
    return map_values(kept, upper_text(F.col(value_col)), value_col)


def map_values(df: DataFrame, expr: Column, value_col: str = "value") -> DataFrame:
    """Replace the value with ``expr``; the key and other columns are kept."""
    return df.withColumn(value_col, expr)


def select_key(df: DataFrame, expr: Column, key_col: str = "key") -> DataFrame:
    """Derive a new record key from the record."""
    return df.withColumn(key_col, expr)


def flat_map_values(
    df: DataFrame, array_expr: Column, value_col: str = "value", pos_col: str | None = "pos"
) -> DataFrame:
    """One record becomes zero or more, with the same key.

    ``array_expr`` gives the new values; with ``pos_col`` each output row
    also carries its 0-based position within the record.
    """
    others = [F.col(c) for c in df.columns if c != value_col]
    if pos_col is None:
        return df.select(*others, F.explode(array_expr).alias(value_col))
    return df.select(*others, F.posexplode(array_expr).alias(pos_col, value_col))


def fail_on_reject(df: DataFrame, on_error: str) -> DataFrame:
    """With ``on_error="fail"``, raise on the first row with a reject reason."""
    if on_error == "quarantine":
        return df
    if on_error != "fail":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    failure = F.raise_error(
        F.concat(F.lit("unusable record at seq "), F.col("seq").cast("string"), F.lit(": "), F.col("reason"))
    )
    return df.withColumn("reason", F.when(F.col("reason").isNotNull(), failure.cast("string")))
