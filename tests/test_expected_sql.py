"""Each job against the expected-result SQL stated beside it, on the dirty test tables."""

import pytest

from helpers import assert_same_rows, duck_rows, spark_rows
from kelp.plans import balances, tables, votes, words

CASES = [
    (words, "word_count"), (words, "word_count_nonempty"), (words, "tokenize_lines"),
    (words, "daily_word_count"), (words, "merge_streams"), (words, "coalesced_updates"),
    (words, "flag_messages"), (words, "word_count_records"), (words, "marked_lines"),
    (votes, "vote_count"), (votes, "current_preference_count"), (votes, "current_preference_count_trimmed"),
    (votes, "extract_pairs"), (votes, "allowed_votes"), (votes, "rejected_votes"), (votes, "current_preference_updates"),
    (votes, "fan_out"), (votes, "stage_through"), (votes, "votes_join_preferences"),
    (balances, "account_balance"), (balances, "balance_json_records"), (balances, "running_balance_updates"),
    (balances, "write_events"), (balances, "rejected_transactions"), (balances, "hourly_account_totals"),
    (balances, "account_sessions"),
    (tables, "latest_by_key"), (tables, "apply_tombstones"), (tables, "compact_log"),
    (tables, "apply_retention"), (tables, "log_maintenance"), (tables, "regroup_changes"),
    (tables, "count_table_groups"), (tables, "drop_redeliveries"), (tables, "drop_reread_records"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_expected_sql(spark, module, name, folder):
    from conftest import data_root
    import os

    source = os.path.join(data_root(), folder)
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(job(spark, source)), duck_rows(source, sql), name)
