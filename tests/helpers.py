"""Comparison helpers: Spark results against DuckDB SQL or Python brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = (
    "text_lines",
    "colour_votes",
    "bank_transactions",
    "preference_changelog",
    "topic_configs",
    "documents",
)


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = norm_rows(actual), norm_rows(expected)
    if a != e:
        sa, se = set(a), set(e)
        missing = list(se - sa)[:5]
        extra = list(sa - se)[:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; missing {missing!r}; unexpected {extra!r}"
        )


def log_rows(values, key=None, start=None, partition=0):
    """Envelope rows ``(seq, log_partition, key, value, ts)`` for plain values."""
    import datetime as _dt

    base = start or _dt.datetime(2026, 3, 1)
    return [(i, partition, key, v, base + _dt.timedelta(minutes=i)) for i, v in enumerate(values)]
