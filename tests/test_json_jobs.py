"""JSON jobs checked against plain Python over the whole test tables."""

import datetime as dt
import json
import os
import re

import duckdb
import pytest

from conftest import data_root
from kelp.plans import balances, tables

INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$")


def _rows(source, sql):
    return duckdb.sql(sql.format(src=source)).fetchall()


def _strict_loads(text):
    def reject(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject)


def _kind(doc):
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(doc), "number")


def _text(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _valid_instant(text):
    if not (isinstance(text, str) and INSTANT.match(text)):
        return False
    try:
        dt.datetime.fromisoformat(re.sub(r"(\.\d{6})\d+", r"\1", text).replace("Z", "+00:00"))
    except ValueError:
        return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_rejects_match_python(spark, folder):
    source = os.path.join(data_root(), folder)
    rows = _rows(source, "SELECT seq, key, value FROM '{src}/bank_transactions.parquet'")
    ingest, rejects = {}, {}
    for seq, key, value in rows:
        doc, ok = None, True
        if value is not None:
            try:
                doc = _strict_loads(value)
            except ValueError:
                ok = False
        if value is None or ok:
            obj = isinstance(doc, dict)
            ingest[seq] = (
                key, value is None, None if value is None else _kind(doc),
                *[_text(doc[m]) if obj and m in doc else None for m in ("Name", "amount", "time")],
            )
        if key is None or value is None:
            continue
        if not ok:
            rejects[seq] = "bad_json"
        elif not isinstance(doc, dict):
            rejects[seq] = "not_object"
        elif "amount" not in doc:
            rejects[seq] = "no_amount"
        elif "time" not in doc:
            rejects[seq] = "no_time"
        elif not _valid_instant(doc["time"]):
            rejects[seq] = "bad_time"
    got = {r.seq: (r.key, r.is_null, r.kind, r.name, r.amount_json, r.time_json)
           for r in tables.ingest_json(spark, source).collect()}
    assert got == ingest
    assert {r.seq: r.reason for r in balances.rejected_transactions(spark, source).collect()} == rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_json_matches_python(spark, folder):
    source = os.path.join(data_root(), folder)
    rows = _rows(source, "SELECT seq, key, value FROM '{src}/preference_changelog.parquet'")
    expected = {seq: (key, None if value is None else _text({"user": key, "colour": value})) for seq, key, value in rows}
    got = {r.seq: (r.key, r.value) for r in tables.export_json(spark, source).collect()}
    assert got == expected
    for _, text in got.values():
        if text is not None:
            assert set(json.loads(text)) == {"user", "colour"}
