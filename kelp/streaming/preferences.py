"""Every change of the users-per-colour counts, from a stream of votes.

A change needs two things from before: the colour its user had, and the counts
of all users. The colour is kept as keyed state. A batch's votes pass through
with the last vote before them, so that the predecessor of every vote is found
in the batch itself, in blocks, however often a user votes. The counts at
the end of each batch are published with its changes, and the next batch
starts from them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelp.functions.votes import ALLOWED_COLOURS
from kelp.operators.lanes import lane, newest, pack, unpack
from kelp.operators.ordered import previous_value
from kelp.plans.votes import kept_votes, preference_changes
from kelp.sources.outputs import completed_batch, materialize, write_batch_updates

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("colour", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
TOTALS_SCHEMA = "colour string, count long"


def _with_last_vote(_, frames, state):
    """A lane's new votes, chunk by chunk, and the last vote so far of their users, which is marked."""
    columns = ["seq", "user", "colour"]
    held = unpack(state.get[0]) if state.exists else pd.DataFrame({"seq": pd.Series(dtype="int64"), "user": [], "colour": []})
    users, latest, passed = pd.Index(held["user"]), [held], np.zeros(len(held), dtype=bool)
    for votes in frames:
        # Votes arrive in order, so an earlier one is a copy.
        place = users.get_indexer(votes["user"])
        known = place >= 0
        new = ~known
        new[known] = votes["seq"].to_numpy()[known] > held["seq"].to_numpy()[place[known]]
        if new.any():
            before = np.unique(place[new & known])
            before = before[~passed[before]]
            passed[before] = True
            fresh = votes.loc[new, columns]
            latest.append(newest([fresh], ["user"]))
            yield pd.concat([held.iloc[before].assign(carried=True), fresh.assign(carried=False)])
    state.update((pack(newest(latest, ["user"])[columns]),))


def votes_with_last(stream: DataFrame, allowed=ALLOWED_COLOURS) -> DataFrame:
    """``seq, user, colour, carried``: kept votes of a stream, and for each user the one before the batch."""
    kept = kept_votes(stream, allowed).select("seq", "user", "colour", lane("user").alias("lane"))
    return kept.groupBy("lane").applyInPandasWithState(
        _with_last_vote, "seq long, user string, colour string, carried boolean", "latest binary", "append", "NoTimeout"
    )


def write_changes(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Publish a batch's changes under ``<sink>/changes`` and the counts after it under ``<sink>/totals``.

    It starts from the counts of the batch before, so a repeated attempt gives the same rows.
    """
    spark = batch.sparkSession
    changes, totals = os.path.join(sink, "changes"), os.path.join(sink, "totals")
    before = spark.createDataFrame([], TOTALS_SCHEMA)
    if batch_id > 0:
        attempt = completed_batch(spark, totals, batch_id - 1)
        if attempt is None:
            raise ValueError(f"{totals} lacks the counts after batch {batch_id - 1}; a checkpoint needs its own sink")
        before = spark.read.schema(TOTALS_SCHEMA).parquet(attempt)
    votes = materialize(batch.distinct())
    known = previous_value(votes, ["user"], "seq", "colour", "old").where(~F.col("carried"))
    counted = preference_changes(known).join(F.broadcast(before.withColumnRenamed("count", "start")), "colour", "left")
    counted = materialize(counted.select("seq", "step", "colour", (F.col("count") + F.coalesce("start", F.lit(0))).alias("count")))
    write_batch_updates(counted, batch_id, changes)
    # One row for each colour of the allow-list at most.
    last = counted.groupBy("colour").agg(F.max_by("count", F.struct("seq", "step")).alias("now"))
    after = before.join(last, "colour", "full").select("colour", F.coalesce("now", "count").alias("count"))
    write_batch_updates(after.coalesce(1), batch_id, totals)


def publish_changes(stream: DataFrame, sink: str, checkpoint: str, after_write: Callable[[int], None] | None = None) -> None:
    """Run the changes of all available votes to their end."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, sink)
        if after_write:
            after_write(batch_id)

    writer = votes_with_last(stream).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer.foreachBatch(write).trigger(availableNow=True).start().awaitTermination()


def published_changes(spark: SparkSession, sink: str) -> DataFrame:
    """All changes from completed batches."""
    from kelp.streaming.jobs import read_appended

    return read_appended(spark, os.path.join(sink, "changes"), CHANGES_SCHEMA)
