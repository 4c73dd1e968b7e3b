"""User record processors and keyed-state folds."""

import datetime as dt

from helpers import assert_same_rows, log_rows, spark_rows
from kelp.operators.processors import RecordProcessor, run_processor
from kelp.plans import balances, processing, words


def test_process_records_equals_declarative_flagging(spark, odd_dir):
    assert_same_rows(
        spark_rows(processing.process_records(spark, odd_dir)),
        spark_rows(words.flag_messages(spark, odd_dir)),
        "processor vs declarative",
    )


def test_setup_and_teardown_once_per_task(spark):
    setups = spark.sparkContext.accumulator(0)
    teardowns = spark.sparkContext.accumulator(0)

    class Counting(RecordProcessor):
        def setup(self):
            setups.add(1)

        def process(self, record):
            yield record
            yield record.with_value((record.value or "") + "!")

        def teardown(self):
            teardowns.add(1)

    df = spark.createDataFrame([(i, "k", str(i), None) for i in range(50)], "seq long, key string, value string, ts timestamp").repartition(5)
    out = run_processor(df, Counting)
    assert out.count() == 100
    assert setups.value == teardowns.value == 5


def test_between_steps_rewrites_timestamps_and_headers(spark, tables):
    rows = log_rows(["hello", "", None], key="src-1", start=dt.datetime(2026, 3, 1, 0, 0, 42))
    src = tables(text_lines=rows)
    got = sorted(processing.process_between_steps(spark, src).collect())
    assert [(r.seq, r.value, r.chars) for r in got] == [(0, "hello", 5), (1, "", 0), (2, None, 0)]
    assert got[0].ts == dt.datetime(2026, 3, 1, 0, 0) and got[0].headers == {"chars": "5", "source": "src-1"}


def test_keyed_fold_matches_brute_force(spark, sf_small):
    got = {r.seq: (r.balance, r.lowest, r.overdrafts) for r in processing.process_with_state(spark, sf_small).collect()}
    accepted = sorted((r.key, r.seq, r.amount) for r in balances.accepted_transactions(spark, sf_small).collect())
    expected, state = {}, {}
    for key, seq, amount in accepted:
        balance, lowest, overdrafts = state.get(key, (0, 0, 0))
        after = balance + amount
        overdrafts += 1 if balance >= 0 > after else 0
        lowest = min(lowest, after)
        state[key] = (after, lowest, overdrafts)
        expected[seq] = state[key]
    assert got == expected
