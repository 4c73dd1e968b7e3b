"""Plan shapes the jobs rely on to scale: partial aggregation, pruned scans,
windows split by block, and no cartesian products."""

import re

import pytest

from kelp.plans import balances, quality, tables, votes, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    words.word_count, words.tokenize_lines, words.daily_word_count, words.coalesced_updates,
    votes.vote_count, votes.current_preference_count, votes.votes_join_preferences,
    balances.account_balance, balances.hourly_account_totals,
    tables.latest_by_key, tables.apply_tombstones, tables.count_table_groups, tables.regroup_changes,
    tables.drop_redeliveries, quality.late_record_report,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_pairs_are_ever_formed(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_counts_combine_map_side_and_read_only_needed_columns(spark, sf_small):
    plan = plan_of(words.word_count(spark, sf_small))
    assert "partial_count" in plan
    assert "ReadSchema: struct<seq:bigint,log_partition:int,value:string>" in plan


def test_balances_combine_map_side(spark, sf_small):
    plan = plan_of(balances.account_balance(spark, sf_small))
    assert "partial_count" in plan and "partial_sum" in plan and "partial_max" in plan
    assert "log_partition" not in re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)


def test_latest_per_key_combines_map_side(spark, sf_small):
    for job in (tables.latest_by_key, votes.current_preference_count):
        assert "partial_max" in plan_of(job(spark, sf_small))


def test_running_windows_are_split_by_block(spark, sf_small):
    for job in (balances.running_balance_updates, votes.current_preference_updates, tables.regroup_changes):
        plan = plan_of(job(spark, sf_small))
        partitions = [
            [re.sub(r"#\d+L?", "", k).strip() for k in keys.split(",")]
            for keys in re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
        ]
        # The rows' own windows are partitioned by (key, block); a window over
        # a bare key only sees one summary row per block.
        assert any("_blk" in names and len(names) >= 2 for names in partitions), (job.__name__, partitions)
