"""Numbers, times and nested members of JSON payloads, case by case and against Python's decimals."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kelp.functions.transactions import whole_number
from kelp.plans import balances, tables as table_jobs

T0 = dt.datetime(2026, 3, 1)

NUMBERS = [
    "4.9999999999", "-4.9999999999", "0.99999999999999999999999", "31", "+31", "-0", "007.5", ".5", "5.", "1e3", "1.5E+3", "-1.23456789012e3",
    "123456e-3", "5e-400", "0e99999999999", "9223372036854775807", "9223372036854775807.9", "-9223372036854775808", "1e18",
    "0.00000000000000000000012e23", "000000000000000000000000000000000000000000000000000000000000000000000012", "1234567.891e-4",
]


def test_whole_numbers_match_decimals(spark):
    got = spark.createDataFrame([(n,) for n in NUMBERS], "n string").select("n", whole_number(F.col("n"))).collect()
    assert {r[0]: r[1] for r in got} == {n: 0 if "99999999999" in n and n.startswith("0e") else int(Decimal(n)) for n in NUMBERS}


def test_what_is_no_number_or_too_large(spark):
    texts = ["", ".", "-", "1e", "abc", "1 2", "0x1", "9223372036854775808", "1e19", "1e99999999999", "NaN"]
    got = spark.createDataFrame([(n,) for n in texts], "n string").select(whole_number(F.col("n"))).collect()
    assert [r[0] for r in got] == [None] * len(texts)


def _log(values):
    return [(i, 0, f"k{i}", v, T0, 1, i) for i, v in enumerate(values)]


@pytest.fixture()
def payloads(spark, tables):
    """Payloads with repeated members, offsets in every form, and nested members; made up for the test."""
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    return tables(bank_transactions=_log([
        '{"amount":"4.9999999999","time":"2026-01-01T10:00:00+01"}',
        '{"amount":1,"time":"2026-01-01T10:00:00.25-0130"}',
        '{"amount":1,"amount":2,"time":"2026-01-01T10:00:00+00:00"}',
        '{"amount":{"b":1,"a":[1.0,2]},"time":"2026-01-01T10:00:00+1"}',
        '{"Name":["é", {"z" : 1.50, "y" : null}],"amount":47.00,"time":null}',
    ]))


def test_amounts_and_offsets(spark, payloads):
    got = {r.key: (r.amount, r.time) for r in balances.write_events(spark, payloads).collect()}
    day = dt.datetime(2026, 1, 1)
    assert got == {
        "k0": (4, day.replace(hour=9)),
        "k1": (1, day.replace(hour=11, minute=30, microsecond=250000)),
        "k2": (2, day.replace(hour=10)),
    }
    assert {tuple(r) for r in balances.rejected_transactions(spark, payloads).collect()} == {(3, "bad_time"), (4, "bad_time")}


def test_nested_members_keep_their_text(spark, payloads):
    got = {r.seq: (r.name, r.amount_json) for r in table_jobs.ingest_json(spark, payloads).collect()}
    assert got[0] == (None, '"4.9999999999"')
    assert got[2] == (None, "2")
    assert got[3] == (None, '{"b":1,"a":[1.0,2]}')
    assert got[4] == ('["é",{"z":1.5,"y":null}]', "47.0")
