"""Live jobs that combine several logs, or need more than one aggregate, on streams.

As in ``kelp.plans.streams``, each ``run_*`` function reads what is available
and stops; run again with the same checkpoint, it goes on where it stopped.
The ``(spark, source_dir)`` jobs run once over everything with a fresh sink.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kelp.plans.votes import vote_rejects
from kelp.sources.logs import read_log_stream
from kelp.sources.outputs import fresh_dir
from kelp.streaming import jobs, joins, preferences, rolling
from kelp.streaming.copies import drop_copies

# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = (
    "current_preference_updates_stream",
    "preference_agreement_stream",
    "vote_followups_stream",
    "rolling_account_totals_stream",
)


def run_preference_updates_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    quarantine: str | None = None,
    after_write: Callable[[int], None] | None = None,
) -> None:
    """Publish every change of the users-per-colour counts, for votes read in ``seq`` order.

    With ``quarantine``, votes that cannot be split are appended there with a reason.
    """
    votes = read_log_stream(spark, source_dir, "colour_votes", max_files_per_trigger)
    preferences.publish_changes(votes, sink, checkpoint, after_write)
    if quarantine:
        rejects = drop_copies(vote_rejects(votes, keep=("log_partition", "seq")), ["seq", "reason"])
        jobs.append(rejects, quarantine, checkpoint + "-quarantine")


def current_preference_updates_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of the users-per-colour counts, computed on a stream.

    Columns ``seq, step, colour, count``, as in ``current_preference_updates``:
    a vote takes its user out of the old colour (step 0) and into the new one (step 1).
    """
    root = fresh_dir(spark, "preference-updates")
    sink = os.path.join(root, "sink")
    run_preference_updates_stream(spark, source_dir, sink, os.path.join(root, "checkpoint"), quarantine=os.path.join(root, "rejects"))
    return preferences.published_changes(spark, sink)


def run_agreement_stream(
    spark: SparkSession, source_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Publish how many users have each pair of voted and stored colour, as both logs grow."""
    votes = read_log_stream(spark, source_dir, "colour_votes", max_files_per_trigger)
    changelog = read_log_stream(spark, source_dir, "preference_changelog", max_files_per_trigger)
    jobs.run_to_end(joins.agreement_counts(votes, changelog), sink, checkpoint, "update")


def preference_agreement_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per pair of latest voted and stored colour. Columns ``voted, stored, users``.

    ``voted`` is null for users without an allowed vote, ``stored`` for those
    without a stored colour.
    """
    root = fresh_dir(spark, "agreement")
    sink = os.path.join(root, "sink")
    run_agreement_stream(spark, source_dir, sink, os.path.join(root, "checkpoint"))
    return joins.published_agreement(spark, sink)


def run_followups_stream(
    spark: SparkSession, source_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Publish the change of the stored colour that follows each vote within an hour."""
    votes = read_log_stream(spark, source_dir, "colour_votes", max_files_per_trigger)
    changelog = read_log_stream(spark, source_dir, "preference_changelog", max_files_per_trigger)
    jobs.run_to_end(joins.vote_followups(votes, changelog), sink, checkpoint, "append")


def vote_followups_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each allowed vote with the change that stored it, if one followed within an hour.

    Columns ``seq, user, colour, change_seq, stored, delay`` (microseconds).
    """
    root = fresh_dir(spark, "followups")
    sink = os.path.join(root, "sink")
    run_followups_stream(spark, source_dir, sink, os.path.join(root, "checkpoint"))
    return joins.published_followups(spark, sink)


def run_rolling_totals_stream(
    spark: SparkSession,
    source_dir: str,
    accepted: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    quarantine: str | None = None,
) -> None:
    """Append accepted transactions to ``accepted``, each send once, and publish 24-hour totals from there.

    With ``quarantine``, unusable records are appended there with a reason.
    """
    stream = read_log_stream(spark, source_dir, "bank_transactions", max_files_per_trigger)
    once = jobs.accepted_sends(stream, accepted, os.path.join(checkpoint, "accepted"))
    jobs.run_to_end(rolling.rolling_totals(once), sink, os.path.join(checkpoint, "totals"), "append")
    if quarantine:
        jobs.append(jobs.transaction_rejects(stream), quarantine, os.path.join(checkpoint, "quarantine"))


def rolling_account_totals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money in and out per account over the 24 hours before each full hour.

    Columns ``key, window_end, count, paid_in, paid_out``, for every hour with a
    transaction in the 24 hours before it.
    """
    root = fresh_dir(spark, "rolling-totals")
    accepted, sink, checkpoint, rejects = (os.path.join(root, p) for p in ("accepted", "sink", "checkpoint", "rejects"))
    run_rolling_totals_stream(spark, source_dir, accepted, sink, checkpoint, quarantine=rejects)
    return rolling.published_rolling_totals(spark, sink)
