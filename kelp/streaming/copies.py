"""Dropping copies from a stream, with one bit of state per position.

A log record has a position in its partition, and a producer's send has a
number among that producer's sends. Positions are taken in blocks; a block's
state is a bit map of the positions seen so far. With ``drop_copies`` it never
expires, so a copy is recognised however late it comes, and no record is lost
for being late. ``split_late`` forgets blocks that the watermark has passed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITIONS_PER_BLOCK = 4096
#: Calls among which the new sends of one producer are divided.
LANES = 64


def block_of(position: str) -> Column:
    """The block of a position; rows without one share a block."""
    return F.floor(F.coalesce(F.col(position), F.lit(-1)) / POSITIONS_PER_BLOCK).cast("long")


def drop_copies(
    stream: DataFrame,
    columns: list[str],
    part: str = "log_partition",
    position: str = "seq",
    first_by: str | None = None,
) -> DataFrame:
    """``columns`` of one row per (``part``, ``position``), across all batches.

    Of copies in one batch the one with the lowest ``first_by`` stays, or any
    where copies are equal and it is not given. A call holds the new rows of
    one block of positions, however busy a record key or producer is.
    """
    fields = [stream.schema[c] for c in columns]
    # Times pass through as numbers, which no time zone can shift.
    times = {f.name for f in fields if isinstance(f.dataType, T.TimestampType)}
    passed = [F.unix_micros(c).alias(c) if c in times else F.col(c) for c in columns]
    place = F.coalesce(F.col(position), F.lit(-1))
    order = F.col(first_by) if first_by else F.lit(0)
    rows = stream.select(
        *passed,
        F.col(part).alias("_part"),
        block_of(position).alias("_block"),
        F.pmod(place, F.lit(POSITIONS_PER_BLOCK)).cast("int").alias("_place"),
        order.cast("long").alias("_order"),
    )
    schema = T.StructType([T.StructField(f.name, T.LongType() if f.name in times else f.dataType) for f in fields])

    def unseen(_, frames, state):
        seen = np.zeros(POSITIONS_PER_BLOCK, dtype=bool)
        if state.exists:
            seen = np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8)).astype(bool)
        if first_by:
            frames = [pd.concat(list(frames), ignore_index=True).sort_values("_order", kind="stable")]
        for frame in frames:
            places = frame["_place"].to_numpy()
            new = ~seen[places] & ~frame["_place"].duplicated().to_numpy()
            seen[places] = True
            # Spark would turn an empty frame into a row of nulls.
            if new.any():
                yield frame.loc[new, columns]
        state.update((np.packbits(seen).tobytes(),))

    once = rows.groupBy("_part", "_block").applyInPandasWithState(unseen, schema, "seen binary", "append", "NoTimeout")
    return once.select(*[F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in columns])


def split_late(stream: DataFrame, columns: list[str], time: str = "ts") -> DataFrame:
    """``columns`` and ``late`` of one row per producer's send; ``stream`` needs a watermark on ``time``.

    A send is late if its ``time`` lies behind the watermark and no copy of it
    is remembered. Late rows are marked, not lost, so one pass over the stream
    feeds both a result and its quarantine. A producer's blocks are dealt out
    over a fixed number of lanes. New rows in a lane make it forget the blocks
    whose last row the watermark has passed; a copy that comes after that is late.
    """
    fields = [stream.schema[c] for c in columns]
    times = {f.name for f in fields if isinstance(f.dataType, T.TimestampType)}
    block = F.floor(F.col("producer_seq") / POSITIONS_PER_BLOCK).cast("long")
    rows = stream.select(
        *[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in columns],
        F.col(time).alias("_event"),
        F.unix_micros(time).alias("_micros"),
        F.col("producer_id").alias("_part"),
        F.pmod(block, F.lit(LANES)).alias("_lane"),
        block.alias("_block"),
        F.pmod("producer_seq", F.lit(POSITIONS_PER_BLOCK)).cast("int").alias("_place"),
        F.col("seq").alias("_order"),
    )
    schema = T.StructType([T.StructField(f.name, T.LongType() if f.name in times else f.dataType) for f in fields])
    schema = schema.add("late", T.BooleanType())

    def unseen(_, frames, state):
        watermark, known = state.getCurrentWatermarkMs() * 1000, {}
        if state.exists:
            blocks, places = (np.frombuffer(b, dtype=t) for b, t in zip(state.get, (np.int64, np.uint8)))
            bits = np.unpackbits(places).astype(bool).reshape(-1, POSITIONS_PER_BLOCK)
            known = {int(b): (int(last), seen) for (b, last), seen in zip(blocks.reshape(-1, 2), bits)}
        rows = pd.concat(list(frames), ignore_index=True).sort_values("_order", kind="stable")
        for number, part in rows.groupby("_block"):
            last, seen = known.get(number, (0, np.zeros(POSITIONS_PER_BLOCK, dtype=bool)))
            places = part["_place"].to_numpy()
            new = ~seen[places] & ~part["_place"].duplicated().to_numpy()
            seen[places] = True
            known[number] = max(last, int(part["_micros"].max())), seen
            if new.any():
                yield part.loc[new, columns].assign(late=part["_micros"] < watermark)
        kept = [(b, last, seen) for b, (last, seen) in known.items() if last >= watermark]
        blocks = np.array([(b, last) for b, last, _ in kept], dtype=np.int64)
        places = np.packbits(np.array([seen for *_, seen in kept], dtype=bool))
        state.update((blocks.tobytes(), places.tobytes()))

    once = rows.groupBy("_part", "_lane").applyInPandasWithState(
        unseen, schema, "blocks binary, places binary", "append", "NoTimeout"
    )
    return once.select(*[F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in columns], "late")


def drop_resent(stream: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of one row per producer's send: the lowest ``seq`` of the batch that brings it first."""
    return drop_copies(stream, columns, "producer_id", "producer_seq", first_by="seq")
