"""Joins of two streams of which neither is ever complete.

``agreement_counts`` joins two tables that both change: the colour that users
voted for last, and the one stored for them. ``vote_followups`` joins two logs
by time. Both keep what they need of each side in keyed state, take
records in any order, and correct earlier results, so nothing is lost for
being late.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelp.operators.lanes import lane, newest, pack, unpack
from kelp.plans.votes import kept_votes
from kelp.streaming.jobs import read_appended, read_updated

VOTED, STORED = 0, 1

AGREEMENT_SCHEMA = T.StructType(
    [T.StructField("voted", T.StringType()), T.StructField("stored", T.StringType()), T.StructField("users", T.LongType())]
)

HOUR = 3_600_000_000
DAY = 24 * HOUR
#: Groups among which the users of one day are divided.
LANES_A_DAY = 64

FOLLOWUP_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("colour", T.StringType()),
        T.StructField("change_seq", T.LongType()),
        T.StructField("stored", T.StringType()),
        T.StructField("delay", T.LongType()),
    ]
)


def _latest_per_chunk(chunks):
    """Each chunk's latest record per user and side, so a busy user sends few rows on."""
    for rows in chunks:
        yield newest([rows], ["user", "side"])


def _moves(_, frames, state):
    """How many users of a lane joined or left each pair of values; users with neither are in no pair."""
    new = pd.concat(list(frames), ignore_index=True)
    held = unpack(state.get[0]) if state.exists else new.iloc[:0]
    latest = newest([held, new], ["user", "side"])
    state.update((pack(latest),))
    users = new["user"].unique()

    def pairs(rows):
        sides = [rows[rows["side"] == side].set_index("user")["value"] for side in (VOTED, STORED)]
        values = [side.astype(object).reindex(users) for side in sides]
        return Counter(zip(*[side.where(side.notna(), None) for side in values]))

    moved = pairs(latest)
    moved.subtract(pairs(held))
    moves = [(*pair, users) for pair, users in moved.items() if users and pair != (None, None)]
    if moves:
        yield pd.DataFrame(moves, columns=["voted", "stored", "delta"])


def agreement_counts(votes: DataFrame, changelog: DataFrame) -> DataFrame:
    """``voted, stored, users`` from streams of both logs, to run in ``update`` mode.

    A pair that its last user has left is published with 0 users.
    """
    voted = kept_votes(votes).select("user", F.lit(VOTED).alias("side"), "seq", F.col("colour").alias("value"))
    stored = changelog.select(F.col("key").alias("user"), F.lit(STORED).alias("side"), "seq", "value")
    sides = voted.unionByName(stored).mapInPandas(_latest_per_chunk, "user string, side int, seq long, value string")
    moves = sides.withColumn("lane", lane("user")).groupBy("lane").applyInPandasWithState(
        _moves, "voted string, stored string, delta long", "latest binary", "append", "NoTimeout"
    )
    return moves.groupBy("voted", "stored").agg(F.sum("delta").alias("users"))


def published_agreement(spark: SparkSession, sink: str) -> DataFrame:
    """The pairs that users have now."""
    return read_updated(spark, sink, ["voted", "stored"], AGREEMENT_SCHEMA).where("users > 0")


def _followed(_, frames, state):
    """The votes of one lane and day whose first change within an hour is new or has changed.

    The state holds the votes with the change found so far, and the changes.
    """
    rows = pd.concat(list(frames), ignore_index=True)
    votes = rows.loc[rows["side"] == VOTED, ["seq", "user", "at", "value"]].drop_duplicates("seq")
    votes = votes.assign(fresh=True, followed=False, change=0)
    changes = rows.loc[rows["side"] == STORED, ["user", "at", "seq", "value"]]
    if state.exists:
        known, before = map(unpack, state.get)
        votes = pd.concat([known.assign(fresh=False), votes[~votes["seq"].isin(known["seq"])]])
        changes = pd.concat([before, changes])
    votes = votes.sort_values("at", ignore_index=True)
    changes = changes.drop_duplicates().sort_values(["at", "seq"], ignore_index=True)
    place = np.full(len(votes), -1)
    if len(votes) and len(changes):
        places = changes[["user", "at"]].assign(place=changes.index)
        found = pd.merge_asof(votes[["user", "at"]], places, on="at", by="user", direction="forward", tolerance=HOUR)
        place = found["place"].fillna(-1).astype(int).to_numpy()
    followed = place >= 0
    first = changes.reindex(place[followed])
    change = np.zeros(len(votes), dtype=np.int64)
    change[followed] = first["seq"]
    told = votes["fresh"] | (followed & (~votes["followed"] | (change != votes["change"])))
    made = votes[["seq", "user"]].assign(colour=votes["value"], change_seq=pd.array(change, dtype="Int64"), stored=None, delay=pd.array(change, dtype="Int64"))
    made.loc[followed, "stored"] = first["value"].to_numpy()
    made.loc[followed, "delay"] = first["at"].to_numpy() - votes.loc[followed, "at"].to_numpy()
    made.loc[~followed, ["change_seq", "delay"]] = pd.NA
    state.update((pack(votes.drop(columns="fresh").assign(followed=followed, change=change)), pack(changes)))
    if told.any():
        yield made[told]


def vote_followups(votes: DataFrame, changelog: DataFrame) -> DataFrame:
    """Each kept vote, and the first change of the user's stored colour within an hour, as far as it is known.

    Users share lanes (``kelp.operators.lanes``), whose records are kept day by
    day. A change can follow votes of the hour before, so a vote of a day's last
    hour is kept in the next day too. Rows are corrected by later ones; see
    ``published_followups``.
    """
    at = F.unix_micros("ts")
    day, later = (F.floor((at + wait) / F.lit(DAY)).cast("long") for wait in (0, HOUR))
    kept = kept_votes(votes, keep=("seq", "ts"))
    voted = kept.select("user", F.lit(VOTED).alias("side"), "seq", at.alias("at"), F.col("colour").alias("value"), F.explode(F.array_distinct(F.array(day, later))).alias("day"))
    stored = changelog.select(F.col("key").alias("user"), F.lit(STORED).alias("side"), "seq", at.alias("at"), "value", day.alias("day"))
    dealt = voted.unionByName(stored).withColumn("lane", F.pmod(lane("user"), F.lit(LANES_A_DAY)))
    return dealt.groupBy("lane", "day").applyInPandasWithState(_followed, FOLLOWUP_SCHEMA, "votes binary, changes binary", "append", "NoTimeout")


def published_followups(spark: SparkSession, sink: str) -> DataFrame:
    """One row per vote with its first change: ``seq, user, colour, change_seq, stored, delay``.

    ``delay`` is in microseconds. The last three are null if no change followed within an hour.
    """
    rows = read_appended(spark, sink, FOLLOWUP_SCHEMA)
    first = F.min(F.when(F.col("change_seq").isNotNull(), F.struct("delay", "change_seq", "stored"))).alias("first")
    best = rows.groupBy("seq").agg(F.max("user").alias("user"), F.max("colour").alias("colour"), first)
    return best.select("seq", "user", "colour", "first.change_seq", "first.stored", "first.delay")
