"""Transaction decoding, balances and their JSON form."""

import datetime as dt
import json
import re

import pytest

from kelp.functions.transactions import decode_transaction_values, parse_json_documents
from kelp.plans import balances
from kelp.sources.logs import read_log

T0 = dt.datetime(2026, 3, 1)


def _tx(rows):
    """Rows of (key, value, producer_id, producer_seq) as a transaction log."""
    return [
        (i, 0, key, value, T0 + dt.timedelta(minutes=i), pid, pseq)
        for i, (key, value, pid, pseq) in enumerate(rows)
    ]


def _value(amount_json, time):
    time_part = "" if time is None else f',"time":"{time}"'
    return '{"Name":"x","amount":' + amount_json + time_part + "}"


# The worked sequence: late records count, decimals truncate, text amounts
# parse, JSON null adds 0, times floor to 1970 and to whole milliseconds.
# Account names and values are made up for the test.
WORKED = [
    ("john", _value("42", "2023-04-21T15:30:45.123Z"), 1, 0),
    ("john", _value("-2", "2023-04-21T15:00:00Z"), 1, 1),
    ("john", _value("4.9", "2023-04-21T16:00:00.000999Z"), 1, 2),
    ("maria", _value('"7"', "1969-12-31T00:00:00Z"), 1, 3),
    ("maria", _value("null", "2023-04-21T15:00:00Z"), 1, 4),
    (None, _value("5", "2023-04-21T15:00:00Z"), 1, 5),
]


def test_worked_sequence_balances(spark, tables):
    src = tables(bank_transactions=_tx(WORKED))
    got = {r["key"]: (r["count"], r["balance"], r["time"]) for r in balances.account_balance(spark, src).collect()}
    assert got == {
        "john": (3, 44, dt.datetime(2023, 4, 21, 16, 0, 0)),
        "maria": (2, 7, dt.datetime(2023, 4, 21, 15, 0, 0)),
    }


def test_worked_sequence_running_updates(spark, tables):
    src = tables(bank_transactions=_tx(WORKED))
    got = sorted(tuple(r) for r in balances.running_balance_updates(spark, src).collect())
    assert got == [
        (0, "john", 1, 42, dt.datetime(2023, 4, 21, 15, 30, 45, 123000)),
        (1, "john", 2, 40, dt.datetime(2023, 4, 21, 15, 30, 45, 123000)),
        (2, "john", 3, 44, dt.datetime(2023, 4, 21, 16, 0, 0)),
        (3, "maria", 1, 7, dt.datetime(1970, 1, 1)),
        (4, "maria", 2, 7, dt.datetime(2023, 4, 21, 15, 0, 0)),
    ]


def test_json_records_drop_zero_fraction(spark, tables):
    src = tables(bank_transactions=_tx(WORKED))
    got = {r["key"]: r["value"] for r in balances.balance_json_records(spark, src).collect()}
    assert got["john"] == '{"count":3,"balance":44,"time":"2023-04-21T16:00:00Z"}'
    assert json.loads(got["maria"]) == {"count": 2, "balance": 7, "time": "2023-04-21T15:00:00Z"}


def test_reject_reasons_in_order(spark, tables):
    # Deliberately malformed values, made up for the test.
    rows = [
        ("a", "not json", 2, 0),
        ("a", "", 2, 1),
        ("a", "[1,2]", 2, 2),
        ("a", '{"Amount":1,"time":"2023-04-21T15:00:00Z"}', 2, 3),
        ("a", '{"amount":1}', 2, 4),
        ("a", '{"amount":1,"time":"2025-07-19T05:24:52"}', 2, 5),
        ("a", '{"amount":1,"time":"2025-07-19"}', 2, 6),
        ("a", '{"amount":1,"time":"2025-07-19 05:24:52Z"}', 2, 7),
        ("a", '{"amount":1,"time":null}', 2, 8),
        ("a", '{"amount":1,"time":"2025-07-19T05:24:52+02:00"}', 2, 9),
        ("a", '{"amount":1,"time":"2025-07-19T05:24:52Z"} trailing', 2, 10),
        ("a", None, 2, 11),
        (None, "garbage", 2, 12),
    ]
    src = tables(bank_transactions=_tx(rows))
    got = sorted(tuple(r) for r in balances.rejected_transactions(spark, src).collect())
    assert got == [
        (0, "bad_json"), (1, "bad_json"), (2, "not_object"), (3, "no_amount"), (4, "no_time"),
        (5, "bad_time"), (6, "bad_time"), (7, "bad_time"), (8, "bad_time"), (10, "bad_json"),
    ]
    accepted = balances.write_events(spark, src).collect()
    assert [(r.seq, r.time) for r in accepted] == [(9, dt.datetime(2025, 7, 19, 3, 24, 52))]


def test_amount_coercion(spark, tables):
    # Made-up amount encodings, including ones a lenient reader coerces.
    amounts = ['"31"', "4.9", "-2.7", "74e0", "true", "false", "null", '"abc"', '{"v":1}', '"1e3"', "3000000000"]
    rows = [(f"k{i}", _value(a, "2026-03-01T00:00:00Z"), 3, i) for i, a in enumerate(amounts)]
    src = tables(bank_transactions=_tx(rows))
    got = {r["key"]: r["amount"] for r in balances.write_events(spark, src).collect()}
    assert [got[f"k{i}"] for i in range(len(amounts))] == [31, 4, -2, 74, 1, 0, 0, 0, 0, 1000, 3000000000]


def test_retried_send_counts_once_and_keeps_lowest_seq(spark, tables):
    value = _value("10", "2026-03-01T00:00:00Z")
    rows = [("acc", value, 7, 1), ("acc", value, 7, 2), ("acc", value, 7, 1), ("acc", value, 8, 1)]
    src = tables(bank_transactions=_tx(rows))
    assert [tuple(r)[:3] for r in balances.account_balance(spark, src).collect()] == [("acc", 3, 30)]
    assert sorted(r.seq for r in balances.write_events(spark, src).collect()) == [0, 1, 3]


def test_sessions_split_on_gaps_over_thirty_minutes(spark, tables):
    times = ["2026-03-01T00:00:00Z", "2026-03-01T00:30:00Z", "2026-03-01T01:00:00.001Z", "2026-03-01T00:10:00Z"]
    rows = [("acc", _value("1", t), 4, i) for i, t in enumerate(times)]
    src = tables(bank_transactions=_tx(rows))
    got = sorted(tuple(r) for r in balances.account_sessions(spark, src).collect())
    assert got == [
        ("acc", dt.datetime(2026, 3, 1, 0, 0), dt.datetime(2026, 3, 1, 1, 0), 3, 3),
        ("acc", dt.datetime(2026, 3, 1, 1, 0, 0, 1000), dt.datetime(2026, 3, 1, 1, 30, 0, 1000), 1, 1),
    ]


def test_hourly_totals(spark, tables):
    rows = [("acc", _value("2", "2026-03-01T10:59:59.999Z"), 5, 0), ("acc", _value("3", "2026-03-01T11:00:00Z"), 5, 1)]
    src = tables(bank_transactions=_tx(rows))
    got = sorted(tuple(r) for r in balances.hourly_account_totals(spark, src).collect())
    assert got == [(dt.datetime(2026, 3, 1, 10), "acc", 1, 2), (dt.datetime(2026, 3, 1, 11), "acc", 1, 3)]


def test_fail_mode_stops_at_the_first_unusable_record(spark, tables):
    import pytest

    # A made-up malformed value.
    rows = [("a", _value("1", "2026-03-01T00:00:00Z"), 9, 0), ("a", "{broken", 9, 1)]
    src = tables(bank_transactions=_tx(rows))
    assert balances.account_balance(spark, src).count() == 1
    with pytest.raises(Exception, match="unusable record at seq 1: bad_json"):
        balances.account_balance(spark, src, on_error="fail").collect()


@pytest.mark.parametrize(
    "value,well_formed",
    [
        ('{"a":1}', True),
        (' [1, 2] \n', True),
        ("null", True),
        ('"x"', True),
        ('{"a":1} }', False),
        ('{"a":1}{"x":1}', False),
        ('{"a":1} junk}', False),
        ("1,2", False),
        ("1]", False),
        ('"a', False),
        ("", False),
    ],
)
def test_text_after_a_document_is_not_json(spark, value, well_formed):
    df = parse_json_documents(spark.createDataFrame([(value,)], "value string"))
    assert df.where("kind is not null").count() == int(well_formed)


@pytest.mark.parametrize(
    "amount,expected",
    [('"12d"', 0), ('"0x1p3"', 0), ('"9007199254740993.5"', 9007199254740993), ('"-3.9"', -3), ("2.5", 2), ("1e2", 100), ('"1e2"', 100), ("true", 1)],
)
def test_amounts_are_read_as_plain_numbers(spark, amount, expected):
    value = f'{{"amount":{amount},"time":"2026-01-01T00:00:00Z"}}'
    assert decode_transaction_values(spark.createDataFrame([(value,)], "value string")).first().amount == expected


def test_decoding_is_small_enough_to_be_compiled(spark, odd_dir):
    # The JVM only interprets methods of more than 8000 bytes, which is many times slower.
    decoded = balances.decode_transactions(read_log(spark, odd_dir, "bank_transactions"))
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    code = debug.codegenString(decoded._jdf.queryExecution().executedPlan())
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
