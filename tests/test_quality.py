"""Data-quality reports: quarantine summary and late records."""

import datetime as dt
import os

import pytest

from conftest import data_root
from helpers import assert_same_rows, duck_rows, spark_rows
from kelp.plans import quality

T0 = dt.datetime(2026, 3, 1)


def test_late_records_per_partition(spark, tables):
    rows = [
        (0, 0, None, "a", T0),
        (1, 0, None, "b", T0 + dt.timedelta(hours=3)),
        (2, 0, None, "c", T0 + dt.timedelta(hours=1)),
        (3, 1, None, "d", T0),
        (4, 0, None, "e", T0 + dt.timedelta(hours=2, minutes=30)),
    ]
    src = tables(
        text_lines=rows,
        colour_votes=rows,
        preference_changelog=[(0, 0, "k", "v", T0)],
        bank_transactions=[(0, 0, "a", "{}", T0, 1, 0)],
    )
    report = {(r.source, r.log_partition): (r.records, r.late, r.max_lateness_ms)
              for r in quality.late_record_report(spark, src).collect()}
    assert report[("text_lines", 0)] == (4, 1, 2 * 3_600_000)
    assert report[("text_lines", 1)] == (1, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["quarantine_summary", "late_record_report"])
def test_reports_match_expected_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    got = spark_rows(getattr(quality, name)(spark, source))
    assert_same_rows(got, duck_rows(source, getattr(quality, f"{name.upper()}_SQL")), name)
