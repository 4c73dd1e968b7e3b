"""Balances carried forward while their transactions expire."""

import datetime as dt
import os

import pytest

from conftest import data_root
from helpers import assert_same_rows, duck_rows, spark_rows
from kelp.plans import balances, carried
from kelp.sources.logs import SCHEMAS

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 3, 1)


def record(seq, key, amount, day, send, producer=1):
    value = '{"amount": %d, "time": "2026-03-01T00:00:00Z"}' % amount
    return {
        "seq": seq, "log_partition": 0, "key": key, "value": value, "ts": START + day * DAY,
        "producer_id": producer, "producer_seq": send,
    }


@pytest.fixture()
def write(spark, tmp_path):
    """Write a source folder whose transactions are kept for two days."""

    def write(name, records):
        folder = str(tmp_path / name)
        schema = SCHEMAS["bank_transactions"]
        names = [f.name for f in schema.fields]
        spark.createDataFrame([tuple(r[n] for n in names) for r in records], schema).write.parquet(f"{folder}/bank_transactions.parquet")
        config = {"source_table": "bank_transactions", "cleanup_policy": "delete", "retention_ms": 2 * 86_400_000}
        fields = SCHEMAS["topic_configs"].fields
        spark.createDataFrame([tuple(config.get(f.name) for f in fields)], SCHEMAS["topic_configs"]).write.parquet(f"{folder}/topic_configs.parquet")
        return folder

    return write


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    got = spark_rows(carried.carry_forward_balances(spark, source))
    assert_same_rows(got, duck_rows(source, carried.CARRY_FORWARD_BALANCES_SQL))


def test_balance_does_not_depend_on_the_day(spark, sf_small):
    expected = [(r.key, r.balance) for r in balances.account_balance(spark, sf_small).collect()]
    for as_of in (dt.datetime(1999, 1, 1), dt.datetime(2099, 1, 1)):
        rows = carried.carry_forward_balances(spark, sf_small, as_of).collect()
        assert_same_rows([(r.key, r.balance) for r in rows], expected)


def test_later_runs_count_nothing_twice(spark, write, tmp_path):
    path = str(tmp_path / "carried")
    first = [record(0, "a", 5, 0, 0), record(1, "a", 7, 3, 1), record(2, "b", 1, 4, 32769)]

    def run(folder, **args):
        carried.carry_forward(spark, folder, path, **args)
        return sorted(tuple(r) for r in carried.carried_balances(spark, path).collect())

    source = write("first", first)
    expected = [("a", 1, 5, 1, 7, 12), ("b", 0, 0, 1, 1, 1)]
    assert run(source) == expected
    assert run(source) == expected
    assert run(source, as_of=START) == expected
    # The source has dropped its oldest records; a send comes again, another comes late.
    later = [record(3, "a", 5, 0, 0), record(4, "b", 1, 4, 32769), record(5, "b", 10, 0, 2), record(6, "c", 3, 6, 3)]
    assert run(write("later", later)) == [("a", 2, 12, 0, 0, 12), ("b", 1, 10, 1, 1, 11), ("c", 0, 0, 1, 3, 3)]


def test_an_unfinished_run_is_ignored(spark, write, tmp_path):
    path = str(tmp_path / "carried")
    with pytest.raises(ValueError):
        carried.carried_balances(spark, path)
    carried.carry_forward(spark, write("only", [record(0, "a", 5, 0, 0)]), path)
    os.makedirs(os.path.join(path, "version=2", "attempt=x", "carried"))
    assert [tuple(r) for r in carried.carried_balances(spark, path).collect()] == [("a", 0, 0, 1, 5, 5)]
