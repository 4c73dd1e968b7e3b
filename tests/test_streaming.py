"""Streaming jobs: equal to batch however the log is cut, resumable, exactly once."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from kelp.plans import balances, streams, votes, words
from kelp.sources.logs import read_log, read_log_stream


def stage(spark, source_dir, name, folder, cuts, reverse=False):
    """Copy a log into files that arrive one after another, cut at ``cuts`` (fractions of seq).

    Each range is one file in log order, so with one file per batch the
    records arrive in order (or the ranges in reverse with ``reverse``).
    """
    log = read_log(spark, source_dir, name)
    top = log.agg(F.max("seq")).first()[0]
    bounds = [-1, *[int(top * c) for c in cuts], top]
    parts = list(zip(bounds, bounds[1:]))
    if reverse:
        parts.reverse()
    for lo, hi in parts:
        part = log.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).sortWithinPartitions("seq")
        part.write.mode("append").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
        time.sleep(1.1)
    return folder


@pytest.fixture()
def work(tmp_path):
    def paths(*names):
        return [str(tmp_path / n) for n in names]

    return paths


def test_word_count_stream_equals_batch_across_cuts(spark, odd_dir, work):
    src, sink, ckpt = work("src", "sink", "ckpt")
    stage(spark, odd_dir, "text_lines", src, [0.1, 0.5, 0.9])
    streams.run_word_count_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    assert_same_rows(
        spark_rows(streams.published_word_counts(spark, sink)),
        spark_rows(words.word_count(spark, odd_dir)),
        "word count stream",
    )


def test_word_count_resumes_without_loss_or_double_count(spark, odd_dir, work):
    src, sink, ckpt = work("src", "sink", "ckpt")
    lines = read_log(spark, odd_dir, "text_lines")
    stop = int(lines.agg(F.max("seq")).first()[0] * 0.3)
    lines.where(F.col("seq") <= stop).write.parquet(os.path.join(src, "text_lines.parquet"))
    streams.run_word_count_stream(spark, src, sink, ckpt)
    lines.where(F.col("seq") > stop).write.mode("append").parquet(os.path.join(src, "text_lines.parquet"))
    streams.run_word_count_stream(spark, src, sink, ckpt)
    assert_same_rows(
        spark_rows(streams.published_word_counts(spark, sink)),
        spark_rows(words.word_count(spark, odd_dir)),
        "resumed word count",
    )


def test_balance_stream_survives_failure_between_write_and_commit(spark, odd_dir, work):
    src, sink, ckpt = work("src", "sink", "ckpt")
    stage(spark, odd_dir, "bank_transactions", src, [0.25, 0.5, 0.75])
    failed = []

    def fail_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("failure injected after the batch output was written")

    with pytest.raises(StreamingQueryException):
        streams.run_balance_stream(spark, src, sink, ckpt, max_files_per_trigger=1, after_write=fail_once)
    streams.run_balance_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    assert failed == [1]
    assert_same_rows(
        spark_rows(streams.published_balances(spark, sink)),
        spark_rows(balances.account_balance(spark, odd_dir)),
        "exactly-once balances",
    )


def test_readers_skip_unfinished_attempts_and_use_one_per_batch(spark, work):
    from kelp.sources.outputs import read_latest_updates

    (sink,) = work("sink")
    schema = spark.createDataFrame([], "word string, count long").schema

    def attempt(batch, name, rows, complete):
        folder = os.path.join(sink, f"batch_id={batch}", f"attempt={name}")
        spark.createDataFrame(rows, schema).write.parquet(folder)
        if complete:
            open(os.path.join(folder, "_COMPLETE"), "w").close()

    attempt(0, "a", [("a", 1), ("b", 1)], True)
    attempt(0, "b", [("a", 1), ("b", 1)], True)  # a replayed batch: same rows again
    attempt(1, "a", [("a", 99)], False)  # crashed before its marker
    got = read_latest_updates(spark, sink, ["word"], schema)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 1)]


def test_preference_stream_with_batches_out_of_order(spark, odd_dir, work):
    src, sink, ckpt = work("src", "sink", "ckpt")
    stage(spark, odd_dir, "colour_votes", src, [0.3, 0.6], reverse=True)
    streams.run_preference_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    from kelp.streaming import jobs

    got = jobs.read_updated(spark, sink, ["colour"], jobs.COLOUR_COUNT_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(votes.current_preference_count(spark, odd_dir)), "users per colour")


def test_vote_and_flag_streams_equal_batch(spark, odd_dir, work):
    src, vsink, vckpt, fsink, fckpt = work("src", "vsink", "vckpt", "fsink", "fckpt")
    stage(spark, odd_dir, "colour_votes", src, [0.5])
    stage(spark, odd_dir, "text_lines", src, [0.5])
    streams.run_vote_count_stream(spark, src, vsink, vckpt, max_files_per_trigger=1)
    from kelp.streaming import jobs

    votes_got = jobs.read_updated(spark, vsink, ["colour"], jobs.COLOUR_COUNT_SCHEMA)
    assert_same_rows(spark_rows(votes_got), spark_rows(votes.vote_count(spark, odd_dir)), "vote tally")
    streams.run_flag_stream(spark, src, fsink, fckpt, max_files_per_trigger=1)
    streams.run_flag_stream(spark, src, fsink, fckpt, max_files_per_trigger=1)
    flags = jobs.read_appended(spark, fsink, jobs.FLAGGED_SCHEMA)
    assert_same_rows(spark_rows(flags), spark_rows(words.flag_messages(spark, odd_dir)), "flagged log")


def test_redelivery_dedup_keeps_one_copy_per_send(spark, sf_small):
    got = streams.redelivery_dedup_within_watermark(spark, sf_small)
    assert got.groupBy("producer_id", "producer_seq").count().where("count > 1").count() == 0
    sends = read_log(spark, sf_small, "bank_transactions").select("producer_id", "producer_seq").distinct()
    assert got.count() <= sends.count()


def test_stream_quarantine_collects_null_lines(spark, odd_dir, work):
    sink, ckpt, quarantine = work("sink", "ckpt", "quarantine")
    streams.run_word_count_stream(spark, odd_dir, sink, ckpt, quarantine=quarantine)
    got = sorted(r.seq for r in spark.read.parquet(quarantine).collect())
    expected = sorted(
        r.seq for r in words.line_rejects(words.read_lines(spark, odd_dir)).collect()
    )
    assert got == expected and got


def test_stage_through_stream_equals_batch(spark, odd_dir, work):
    src, staged, sink, ckpt = work("src", "staged", "sink", "ckpt")
    stage(spark, odd_dir, "colour_votes", src, [0.5])
    streams.run_stage_through_stream(spark, src, staged, sink, ckpt, max_files_per_trigger=1)
    got = streams.published_user_table(spark, sink)
    assert_same_rows(spark_rows(got), spark_rows(votes.stage_through(spark, odd_dir)), "stage through")


def test_fan_out_stream_equals_batch(spark, odd_dir, work):
    from kelp.streaming import jobs

    src, cleaned, vsink, usink, ckpt = work("src", "cleaned", "vsink", "usink", "ckpt")
    stage(spark, odd_dir, "colour_votes", src, [0.5])
    streams.run_fan_out_stream(spark, src, cleaned, vsink, usink, ckpt, max_files_per_trigger=1)
    got = [("votes", *r) for r in spark_rows(jobs.read_updated(spark, vsink, ["colour"], jobs.COLOUR_COUNT_SCHEMA))]
    got += [("users", *r) for r in spark_rows(jobs.read_updated(spark, usink, ["colour"], jobs.COLOUR_COUNT_SCHEMA))]
    assert_same_rows(got, spark_rows(votes.fan_out(spark, odd_dir)), "fan out")


def test_stream_reads_a_folder_given_as_uri(spark, odd_dir, work):
    src, sink, ckpt = work("src", "sink", "ckpt")
    stage(spark, odd_dir, "text_lines", src, [0.5])
    streams.run_word_count_stream(spark, "file:" + src, "file:" + sink, ckpt)
    assert_same_rows(
        spark_rows(streams.published_word_counts(spark, "file:" + sink)),
        spark_rows(words.word_count(spark, odd_dir)),
        "stream from a URI folder",
    )


def test_running_balance_stream_equals_batch(spark, odd_dir, work):
    src, out, ckpt = work("src", "out", "ckpt")
    stage(spark, odd_dir, "bank_transactions", src, [0.3, 0.7])
    streams.run_running_balance_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(out)
    assert_same_rows(spark_rows(got), spark_rows(balances.running_balance_updates(spark, odd_dir)), "running stream")


def test_snapshot_of_published_updates(spark, odd_dir, work):
    from kelp.sources.outputs import snapshot_updates

    src, sink, ckpt, snap = work("src", "sink", "ckpt", "snap")
    stage(spark, odd_dir, "text_lines", src, [0.5])
    streams.run_word_count_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    snapshot_updates(spark, sink, ["word"], snap)
    assert_same_rows(
        spark_rows(spark.read.parquet(snap)),
        spark_rows(words.word_count(spark, odd_dir)),
        "snapshot",
    )


def test_vote_and_balance_stream_quarantines(spark, odd_dir, work):
    vsink, vckpt, vq, bsink, bckpt, bq = work("vsink", "vckpt", "vq", "bsink", "bckpt", "bq")
    streams.run_vote_count_stream(spark, odd_dir, vsink, vckpt, quarantine=vq)
    expected_votes = votes.vote_rejects(votes.read_votes(spark, odd_dir), comma_filter=False)
    assert_same_rows(spark_rows(spark.read.parquet(vq)), spark_rows(expected_votes), "vote quarantine")
    streams.run_balance_stream(spark, odd_dir, bsink, bckpt, quarantine=bq)
    assert_same_rows(
        spark_rows(spark.read.parquet(bq)),
        spark_rows(balances.rejected_transactions(spark, odd_dir)),
        "transaction quarantine",
    )


def test_hourly_totals_stream_equals_batch(spark, odd_dir, work):
    src, sink, ckpt = work("src", "sink", "ckpt")
    stage(spark, odd_dir, "bank_transactions", src, [0.5], reverse=True)
    streams.run_hourly_totals_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    assert_same_rows(
        spark_rows(streams.published_hourly_totals(spark, sink)),
        spark_rows(balances.hourly_account_totals(spark, odd_dir)),
        "hourly totals stream",
    )


def test_daily_word_count_stream_equals_batch(spark, odd_dir, work):
    src, sink, ckpt = work("src", "sink", "ckpt")
    stage(spark, odd_dir, "text_lines", src, [0.4], reverse=True)
    streams.run_daily_word_count_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    assert_same_rows(
        spark_rows(streams.published_daily_word_counts(spark, sink)),
        spark_rows(words.daily_word_count(spark, odd_dir)),
        "daily word count stream",
    )


def test_latest_by_key_stream_equals_batch_in_any_order(spark, odd_dir, work):
    from kelp.plans import tables

    src, sink, ckpt = work("src", "sink", "ckpt")
    stage(spark, odd_dir, "preference_changelog", src, [0.3, 0.6], reverse=True)
    streams.run_latest_by_key_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    assert_same_rows(
        spark_rows(streams.published_latest_by_key(spark, sink)),
        spark_rows(tables.latest_by_key(spark, odd_dir)),
        "latest by key stream",
    )


def test_transactions_are_dealt_out_before_they_are_decoded(spark, odd_dir):
    from kelp.streaming import jobs

    balances_of_log = jobs.balances(read_log(spark, odd_dir, "bank_transactions"))
    plan = balances_of_log._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("parseJson") < plan.index("RepartitionByExpression")


def test_transactions_are_shuffled_once_to_find_their_copies(spark, odd_dir, work):
    from kelp.streaming import jobs

    (checkpoint,) = work("checkpoint")
    sends = jobs.usable_sends(read_log_stream(spark, odd_dir, "bank_transactions"), ["seq"])
    writer = sends.writeStream.format("noop").option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query._jsq.explainInternal(False).count("Exchange") == 1
