"""The command-line runner lists and runs jobs."""

from kelp.__main__ import jobs, main


def test_every_listed_job_exists():
    registry = jobs()
    assert "account_balance" in registry and "word_count_stream" in registry
    assert all(callable(f) for f in registry.values())


def test_run_writes_a_new_location(spark, sf_small, tmp_path, capsys):
    out = str(tmp_path / "counts")
    assert main(["run", "vote_count", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0
    assert "vote_count" in capsys.readouterr().out
