"""Totals over the last 24 hours for every hour, from a stream of transactions.

Transactions are summed up per hour. The windows that end within one week need
the hours of that week and the last day before it, so an hour's sums go to two
weeks at most, and none is copied to the 24 windows that it counts in. The
sums of many accounts are kept together (``kelp.operators.lanes``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelp.operators.lanes import lane, pack, unpack
from kelp.streaming.jobs import read_updated

HOURS = 24
#: Hours in whose windows a state's sums count.
BLOCK = 7 * HOURS
#: Accounts whose windows are made at a time.
ACCOUNTS = 200
SUMS = ["count", "paid_in", "paid_out"]

ROLLING_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        *[T.StructField(name, T.LongType()) for name in SUMS],
    ]
)


def _sums_per_chunk(chunks):
    """Sums per account and hour of each chunk, so a busy account sends few rows on."""
    for rows in chunks:
        parts = {"count": 1, "paid_in": rows["amount"].clip(lower=0), "paid_out": -rows["amount"].clip(upper=0)}
        yield rows[["key", "hour"]].assign(**parts).groupby(["key", "hour"], as_index=False)[SUMS].sum()


def _windows(group, frames, state):
    """The windows of one lane's accounts that end in one block of hours and have changed.

    Few hours of most accounts have transactions, so one row stands for all
    windows from ``first`` to ``last`` if they follow each other and are equal.
    """
    first = group[1] * BLOCK - HOURS
    new = pd.concat(list(frames), ignore_index=True)[["key", "hour", *SUMS]]
    held = unpack(state.get[0]) if state.exists else new.iloc[:0]
    sums = pd.concat([held, new]).groupby(["key", "hour"], as_index=False)[SUMS].sum()
    state.update((pack(sums),))
    accounts = pd.Index(new["key"].unique())

    def placed(rows):
        places = accounts.get_indexer(rows["key"])
        order = np.argsort(places, kind="stable")
        return places[order], rows["hour"].to_numpy()[order] - first, rows[SUMS].to_numpy()[order]

    def windows(rows, start):
        places, hours, values = rows
        part = slice(*np.searchsorted(places, [start, start + ACCOUNTS]))
        table = np.zeros((min(ACCOUNTS, len(accounts) - start), HOURS + BLOCK, len(SUMS)), dtype=np.int64)
        table[places[part] - start, hours[part]] = values[part]
        running = np.cumsum(table, axis=1)
        return running[:, HOURS:] - running[:, :-HOURS]

    before, after = placed(held), placed(sums)
    for start in range(0, len(accounts), ACCOUNTS):
        now = windows(after, start)
        # Each transaction raises the count of the windows that it comes into.
        changed = now[:, :, 0] != windows(before, start)[:, :, 0]
        begins = np.ones(changed.shape, dtype=bool)
        begins[:, 1:] = (changed[:, 1:] != changed[:, :-1]) | (now[:, 1:] != now[:, :-1]).any(axis=2)
        place = np.flatnonzero(begins)
        length = np.diff(place, append=begins.size)[changed[begins]]
        account, hour = np.nonzero(begins & changed)
        if len(account):
            end = first + HOURS + hour + 1
            made = pd.DataFrame(now[account, hour], columns=SUMS)
            yield made.assign(key=accounts.to_numpy()[start + account], first=end, last=end + length - 1)[["key", "first", "last", *SUMS]]


def rolling_totals(transactions: DataFrame) -> DataFrame:
    """Changed windows from a stream of ``key, amount, time`` in which each transaction occurs once."""
    hour = F.floor(F.unix_micros("time") / F.lit(3_600_000_000)).cast("long")
    given = transactions.select("key", "amount", hour.alias("hour"))
    sums = given.mapInPandas(_sums_per_chunk, "key string, hour long, count long, paid_in long, paid_out long")
    # An hour counts in the windows that end 1 to 24 hours after it begins.
    blocks = F.array_distinct(F.array(F.floor(F.col("hour") / BLOCK), F.floor((F.col("hour") + HOURS - 1) / BLOCK)))
    placed = sums.withColumn("block", F.explode(blocks.cast("array<long>"))).withColumn("lane", lane("key"))
    changed = placed.groupBy("lane", "block").applyInPandasWithState(
        _windows, "key string, first long, last long, count long, paid_in long, paid_out long", "sums binary", "append", "NoTimeout"
    )
    windows = changed.select("key", F.explode(F.sequence("first", "last")).alias("window_end"), *SUMS)
    return windows.withColumn("window_end", F.timestamp_seconds(F.col("window_end") * 3600))


def published_rolling_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The latest totals of each account and hour."""
    return read_updated(spark, sink, ["key", "window_end"], ROLLING_SCHEMA)
