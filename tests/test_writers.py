"""Batch writers: outputs, quarantines and idempotent appends."""

from pyspark.sql import functions as F

from kelp.plans import balances, votes, words


def test_write_events_append_is_idempotent(spark, sf_small, tmp_path):
    out, quarantine = str(tmp_path / "events"), str(tmp_path / "rejects")
    balances.run_write_events(spark, sf_small, out, quarantine)
    first = spark.read.parquet(out).count()
    balances.run_write_events(spark, sf_small, out, quarantine)
    assert spark.read.parquet(out).count() == first == balances.write_events(spark, sf_small).count()
    assert spark.read.parquet(quarantine).count() == balances.rejected_transactions(spark, sf_small).count()


def test_word_count_writer_with_quarantine(spark, odd_dir, tmp_path):
    out, quarantine = str(tmp_path / "counts"), str(tmp_path / "rejects")
    words.run_word_count(spark, odd_dir, out, quarantine)
    total = spark.read.parquet(out).agg(F.sum("count")).first()[0]
    assert total == words.tokens_of(words.read_lines(spark, odd_dir)).count()
    assert spark.read.parquet(quarantine).where("reason = 'null_value'").count() > 0


def test_preference_writer_counts_from_staged_log(spark, odd_dir, tmp_path):
    out, quarantine = str(tmp_path / "counts"), str(tmp_path / "rejects")
    votes.run_current_preference_count(spark, odd_dir, out, quarantine, str(tmp_path / "staged"))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in votes.current_preference_count(spark, odd_dir).collect())
    counts = dict(got)
    assert all(n >= 0 for n in counts.values())


def test_flag_messages_append_is_idempotent(spark, odd_dir, tmp_path):
    out = str(tmp_path / "flags")
    words.run_flag_messages(spark, odd_dir, out)
    words.run_flag_messages(spark, odd_dir, out)
    assert spark.read.parquet(out).count() == words.flag_messages(spark, odd_dir).count()


def test_fan_out_writes_each_branch(spark, odd_dir, tmp_path):
    votes_out, users_out = str(tmp_path / "votes"), str(tmp_path / "users")
    votes.run_fan_out(spark, odd_dir, votes_out, users_out)
    written = [("votes", *r) for r in spark.read.parquet(votes_out).collect()]
    written += [("users", *r) for r in spark.read.parquet(users_out).collect()]
    assert sorted(written) == sorted(tuple(r) for r in votes.fan_out(spark, odd_dir).collect())


def test_writers_never_replace_an_existing_output(spark, odd_dir, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    out, quarantine = str(tmp_path / "counts"), str(tmp_path / "rejects")
    words.run_word_count(spark, odd_dir, out, quarantine)
    with pytest.raises(AnalysisException):
        words.run_word_count(spark, odd_dir, out, str(tmp_path / "other"))
