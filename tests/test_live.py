"""Jobs over several streams: equal to plain Python over the whole logs, however they are cut."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from kelp.plans import live, votes
from kelp.plans.balances import accepted_transactions
from kelp.plans.votes import kept_votes
from kelp.sources.logs import read_log
from kelp.sources.outputs import compact_updates
from kelp.streaming import joins, preferences, rolling, state
from test_streaming import stage, work

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def kept(spark, odd_dir):
    """Every allowed vote of the odd tables once, as ``seq: (user, colour, ts)``."""
    rows = kept_votes(read_log(spark, odd_dir, "colour_votes"), keep=("seq", "ts")).collect()
    return {r.seq: (r.user, r.colour, r.ts) for r in rows}


@pytest.fixture(scope="module")
def changes(spark, odd_dir):
    return read_log(spark, odd_dir, "preference_changelog").collect()


def test_preference_updates_equal_batch_after_a_failure(spark, odd_dir, work):
    src, sink, checkpoint, rejects = work("src", "sink", "checkpoint", "rejects")
    stage(spark, odd_dir, "colour_votes", src, [0.2, 0.6])
    # A segment of the first part is read again in the last batch.
    log = read_log(spark, odd_dir, "colour_votes")
    log.where("seq < 300").coalesce(1).write.mode("append").parquet(os.path.join(src, "colour_votes.parquet"))
    failed = []

    def fail_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("failure injected after the batch output was written")

    with pytest.raises(StreamingQueryException):
        live.run_preference_updates_stream(spark, src, sink, checkpoint, 1, rejects, fail_once)
    live.run_preference_updates_stream(spark, src, sink, checkpoint, 1, rejects)
    expected = spark_rows(votes.current_preference_updates(spark, odd_dir))
    assert_same_rows(spark_rows(preferences.published_changes(spark, sink)), expected, "changes")
    assert_same_rows(spark_rows(spark.read.parquet(rejects)), spark_rows(votes.rejected_votes(spark, odd_dir)), "rejects")


def test_agreement_with_both_logs_out_of_order(spark, odd_dir, work, kept, changes):
    src, sink, checkpoint = work("src", "sink", "checkpoint")
    stage(spark, odd_dir, "colour_votes", src, [0.5], reverse=True)
    stage(spark, odd_dir, "preference_changelog", src, [0.3, 0.7], reverse=True)
    live.run_agreement_stream(spark, src, sink, checkpoint, 1)
    pairs = defaultdict(lambda: [None, None])
    for seq in sorted(kept):
        pairs[kept[seq][0]][0] = kept[seq][1]
    for change in sorted(changes, key=lambda c: c.seq):
        pairs[change.key][1] = change.value
    counted = defaultdict(int)
    for pair in pairs.values():
        if pair != [None, None]:
            counted[tuple(pair)] += 1
    expected = [(*pair, n) for pair, n in counted.items()]
    assert_same_rows(spark_rows(joins.published_agreement(spark, sink)), expected, "agreement")
    # A snapshot holds the same, pairs without users included.
    assert compact_updates(spark, sink, ["voted", "stored"], joins.AGREEMENT_SCHEMA) is not None
    assert compact_updates(spark, sink, ["voted", "stored"], joins.AGREEMENT_SCHEMA) is None
    assert_same_rows(spark_rows(joins.published_agreement(spark, sink)), expected, "agreement from a snapshot")


def test_followups_with_both_logs_out_of_order(spark, odd_dir, work, kept, changes):
    src, sink, checkpoint = work("src", "sink", "checkpoint")
    stage(spark, odd_dir, "preference_changelog", src, [0.4], reverse=True)
    stage(spark, odd_dir, "colour_votes", src, [0.5])
    live.run_followups_stream(spark, src, sink, checkpoint, 1)
    by_user, expected = defaultdict(list), []
    for change in changes:
        by_user[change.key].append((change.ts, change.seq, change.value))
    for seq, (user, colour, ts) in kept.items():
        found = min((c[:2] + (c[2],) for c in by_user[user] if ts <= c[0] <= ts + HOUR), key=lambda c: c[:2], default=None)
        after = (found[1], found[2], (found[0] - ts) // dt.timedelta(microseconds=1)) if found else (None,) * 3
        expected.append((seq, user, colour, *after))
    assert any(row[3] is not None for row in expected)
    assert_same_rows(spark_rows(joins.published_followups(spark, sink)), expected, "followups")


def test_rolling_totals_across_cuts(spark, odd_dir, work):
    src, accepted, sink, checkpoint, rejects = work("src", "accepted", "sink", "checkpoint", "rejects")
    stage(spark, odd_dir, "bank_transactions", src, [0.3, 0.8])
    live.run_rolling_totals_stream(spark, src, accepted, sink, checkpoint, 1, rejects)
    windows = defaultdict(lambda: [0, 0, 0])
    for row in accepted_transactions(spark, odd_dir).collect():
        end = row.time.replace(minute=0, second=0, microsecond=0)
        for i in range(1, 25):
            total = windows[row.key, end + i * HOUR]
            total[0] += 1
            total[1 if row.amount > 0 else 2] += abs(row.amount)
    expected = [(*place, *total) for place, total in windows.items()]
    assert_same_rows(spark_rows(rolling.published_rolling_totals(spark, sink)), expected, "rolling totals")
    assert spark.read.parquet(rejects).where(F.col("reason").isNull()).count() == 0


class Memory:
    """The state of one call, as Spark would hand it over."""

    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_equal_windows_in_a_row_are_one_row():
    memory = Memory()

    def runs(hours):
        new = pd.DataFrame({"key": "a", "hour": hours, "count": 1, "paid_in": 5, "paid_out": 0})
        return [tuple(r) for made in rolling._windows((0, 0), [new], memory) for r in made.itertuples(index=False)]

    assert runs([10]) == [("a", 11, 34, 1, 5, 0)]
    # The windows from 11 to 12 stay as they are, and those after the block belong to the next one.
    assert runs([12, 160]) == [("a", 13, 34, 2, 10, 0), ("a", 35, 36, 1, 5, 0), ("a", 161, 168, 1, 5, 0)]


def test_users_leave_and_join_colours_together():
    memory = Memory()

    def counts(*votes):
        """The counts that a batch changes; its votes are made up."""
        frames = state._latest_per_chunk([pd.DataFrame(votes, columns=["user", "colour", "seq"])])
        (deltas,) = state._apply_votes((0,), frames, memory)
        return deltas.groupby("colour")["delta"].sum().to_dict()

    assert counts(("ann", "red", 5), ("bob", "red", 6), ("ann", "blue", 2)) == {"red": 2, "blue": 0}
    # Ann's vote is older than the one held, and Bob's second one is a copy.
    assert counts(("ann", "green", 4), ("bob", "blue", 7), ("bob", "blue", 7)) == {"red": -1, "blue": 1, "green": 0}
    assert counts(("bob", "blue", 7)) == {"blue": 0}
