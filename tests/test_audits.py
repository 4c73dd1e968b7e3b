"""Delivery, history and preference audits, and statements, on small logs."""

import datetime as dt
from functools import partial

from kelp.plans import audits, balances

AT = dt.datetime(2026, 3, 1)


def test_lost_and_conflicting_sends(spark, tables, monkeypatch):
    monkeypatch.setattr(audits, "SENDS_PER_BLOCK", 4)
    sends = [(1, 0, "a"), (1, 0, None), (1, 3, "b"), (1, 3, "b"), (1, 4, None), (1, 11, "c"), (2, 5, "d")]
    src = tables(bank_transactions=[(i, 0, "k", v, AT, p, n) for i, (p, n, v) in enumerate(sends)])
    got = sorted(tuple(r) for r in audits.delivery_audit(spark, src).collect())
    assert got == [(1, 4, 2, 1, 0, 11, 8), (2, 1, 0, 0, 5, 5, 0)]
    assert sorted(tuple(r) for r in audits.missing_sends(spark, src).collect()) == [(1, 1, 2), (1, 5, 10)]


def test_history_and_stored_preferences(spark, tables):
    log = [("ann", "red"), ("ann", "red"), ("ann", None), ("ann", "red"), ("bob", "blue"), ("cid", None), ("dan", "")]
    src = tables(
        preference_changelog=[(i, 0, k, v, AT) for i, (k, v) in enumerate(log)],
        colour_votes=[(i, 0, None, v, AT) for i, v in enumerate(["ann,green", "Ann,RED", "bob,red", "cid,blue", "eve,pink"])],
    )
    history = sorted((r.key, r.value, r.from_seq, r.to_seq) for r in audits.preference_history(spark, src).collect())
    assert history == [("ann", "red", 0, 2), ("ann", "red", 3, None), ("bob", "blue", 4, None), ("dan", "", 6, None)]
    got = sorted(tuple(r) for r in audits.stored_preference_audit(spark, src).collect())
    assert got == [("ann", "red", "red", "same"), ("bob", "red", "blue", "different"), ("cid", "blue", None, "not_stored"), ("dan", None, "", "no_vote")]


def test_history_is_ordered_in_blocks(spark, tables, monkeypatch):
    monkeypatch.setattr(audits, "previous_value", partial(audits.previous_value, block_size=3))
    values = ["red", "red", None, "blue", "blue", "blue", "blue", "blue", "red", None, None, "red"]
    src = tables(preference_changelog=[(i, 0, k, v, AT) for k, first in ((None, 0), ("ann", 20)) for i, v in enumerate(values, first)])
    history = sorted((r.from_seq, r.key, r.value, r.to_seq) for r in audits.preference_history(spark, src).collect())
    runs = [(0, "red", 2), (3, "blue", 8), (8, "red", 9), (11, "red", None)]
    assert history == [(a + first, k, v, b and b + first) for k, first in ((None, 0), ("ann", 20)) for a, v, b in runs]


def test_statements_carry_the_balance_on(spark, tables):
    entries = [(5, "2026-03-01T10:00:00Z"), (-7, "2026-03-03T00:00:00Z"), (2, "2026-03-01T23:59:59Z"), (4, "1969-12-31T23:00:00Z")]
    rows = [(i, 0, "k", f'{{"amount":{a},"time":"{t}"}}', AT, 1, i) for i, (a, t) in enumerate(entries)]
    got = sorted(tuple(r) for r in balances.account_statements(spark, tables(bank_transactions=rows)).collect())
    assert got == [
        ("k", dt.date(1969, 12, 31), 1, 0, 4, 0, 4),
        ("k", dt.date(2026, 3, 1), 2, 4, 7, 0, 11),
        ("k", dt.date(2026, 3, 3), 1, 11, 0, 7, 4),
    ]
