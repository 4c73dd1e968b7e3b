"""Vote parsing, tallies and users per current colour."""

from helpers import log_rows
from kelp.plans import votes

# Sample votes (made-up users), each with a space after the comma.
SAMPLE = ["gavin, blue", "tim, green", "alice, red", "gavin, red"]


def _counts(df):
    return {r["colour"]: r["count"] for r in df.collect()}


def test_vote_count_keeps_spaces(spark, tables):
    src = tables(colour_votes=log_rows(SAMPLE))
    assert _counts(votes.vote_count(spark, src)) == {" blue": 1, " green": 1, " red": 2}


def test_untrimmed_sample_has_no_allowed_colour(spark, tables):
    src = tables(colour_votes=log_rows(SAMPLE))
    assert _counts(votes.current_preference_count(spark, src)) == {}


def test_trimmed_sample_moves_gavin(spark, tables):
    src = tables(colour_votes=log_rows(SAMPLE))
    assert _counts(votes.current_preference_count_trimmed(spark, src)) == {"blue": 0, "green": 1, "red": 2}


def test_edge_inputs(spark, tables):
    # Made-up dirty vote lines.
    lines = ["Tim,GREEN", "tim,red,extra", ",red", "tim,,red", "nocomma", "tim,", ",", None, "ann,red", "ann,yellow"]
    rows = log_rows(lines)
    rows.append(rows[-1])  # a re-read copy
    src = tables(colour_votes=rows)
    assert _counts(votes.vote_count(spark, src)) == {"green": 1, "red": 3, "": 1, "yellow": 1}
    assert _counts(votes.current_preference_count(spark, src)) == {"red": 3, "green": 0}
    pairs = sorted(tuple(r) for r in votes.extract_pairs(spark, src).collect())
    assert pairs[:4] == [(0, "tim", "green"), (1, "tim", "red"), (2, "", "red"), (3, "tim", "")]
    rejects = sorted(tuple(r) for r in votes.rejected_votes(spark, src).collect())
    assert rejects == [(5, "no_colour"), (6, "no_colour"), (7, "null_value")]


def test_repeated_vote_counts_user_once(spark, tables):
    src = tables(colour_votes=log_rows(["tim,red", "tim,red", "tim,yellow"]))
    assert _counts(votes.current_preference_count(spark, src)) == {"red": 1}
    assert _counts(votes.vote_count(spark, src)) == {"red": 2, "yellow": 1}


def test_per_record_updates_follow_the_sample(spark, tables):
    src = tables(colour_votes=log_rows(["gavin,blue", "tim,green", "alice,red", "gavin,red"]))
    got = sorted(tuple(r) for r in votes.current_preference_updates(spark, src).collect())
    assert got == [
        (0, 1, "blue", 1),
        (1, 1, "green", 1),
        (2, 1, "red", 1),
        (3, 0, "blue", 0),
        (3, 1, "red", 2),
    ]


def test_stage_through_reads_back_latest_vote(spark, tables, tmp_path):
    src = tables(colour_votes=log_rows(["a,red", "b,blue", "a,green", "a,pink"]))
    got = sorted(tuple(r) for r in votes.stage_through(spark, src, str(tmp_path / "staged")).collect())
    assert got == [("a", "green", 2), ("b", "blue", 1)]


def test_fan_out_branches(spark, tables):
    src = tables(colour_votes=log_rows(["a,red", "b,Red", "a,blue", "c,pink"]))
    got = sorted(tuple(r) for r in votes.fan_out(spark, src).collect())
    assert got == [
        ("users", "blue", 1), ("users", "red", 1),
        ("votes", "blue", 1), ("votes", "pink", 1), ("votes", "red", 2),
    ]


def test_vote_count_fail_mode(spark, tables):
    import pytest

    src = tables(colour_votes=log_rows(["a,red", "no comma here"]))  # made-up votes
    assert _counts(votes.vote_count(spark, src)) == {"red": 1}
    with pytest.raises(Exception, match="unusable record at seq 1: no_colour"):
        votes.vote_count(spark, src, on_error="fail").collect()
