"""Keyed state for users per current colour, with retractions.

Spark rejects a streaming aggregate over the output of another aggregate
(latest vote per user, then count per colour), and the second aggregate would
never see the old colour leave. Instead each user's current colour and the
``seq`` of the vote that set it are kept as keyed state, and every change is
emitted as signed deltas: -1 for the colour the user leaves, +1 for the one
they join, and 0 for every colour a vote names (so a colour everyone left, or
one only named by a superseded vote, still reports 0). A built-in streaming
``sum`` of the deltas per colour gives the counts.

Votes may arrive out of ``seq`` order across micro-batches: a vote older than
the state's ``seq`` never replaces the current colour. The colours of many
users are kept together (``kelp.operators.lanes``), and their deltas are added
up before they are emitted.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.operators.lanes import lane, newest, pack, unpack

DELTA_SCHEMA = "colour string, delta long"
CURRENT = ["user", "colour", "seq"]


def _apply_votes(_, frames, state):
    """How many of a lane's users leave and join each colour, and 0 for each colour named."""
    latest, named = [], set()
    for votes in frames:
        named.update(votes["colour"])
        latest.append(newest([votes[CURRENT]], ["user"]))
    held = unpack(state.get[0]) if state.exists else latest[0].iloc[:0]
    current = newest([held, *latest], ["user"])
    state.update((pack(current),))
    # Rows are numbered from the held ones on, so later numbers are new votes.
    joined = current[current.index >= len(held)]
    left = held[held["user"].isin(joined["user"])]
    deltas = pd.concat([pd.Series(0, index=sorted(named)), -left["colour"].value_counts(), joined["colour"].value_counts()])
    yield pd.DataFrame({"colour": deltas.index, "delta": deltas.to_numpy()})


def _latest_per_chunk(chunks):
    """Each chunk's latest vote per user, so a busy user sends few rows on, and a vote for each colour named."""
    for votes in chunks:
        votes = votes.sort_values("seq", ascending=False, kind="stable")
        yield votes[~votes["user"].duplicated() | ~votes["colour"].duplicated()]


def colour_deltas(kept: DataFrame) -> DataFrame:
    """Signed per-colour deltas from a stream of kept ``(seq, user, colour)`` votes.

    Per micro-batch each user's rows are reduced to their highest-``seq``
    vote, so a user leaves and joins a colour once per batch at most.
    """
    latest = kept.select("user", "colour", "seq").mapInPandas(_latest_per_chunk, "user string, colour string, seq long")
    return latest.withColumn("lane", lane("user")).groupBy("lane").applyInPandasWithState(
        _apply_votes, DELTA_SCHEMA, "latest binary", "append", "NoTimeout"
    )


def users_per_colour_stream(kept: DataFrame) -> DataFrame:
    """Streaming users per current colour, to run in ``update`` output mode."""
    return colour_deltas(kept).groupBy("colour").agg(F.sum("delta").alias("count"))
