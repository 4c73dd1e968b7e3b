"""Landing records whose offsets restart in every partition."""

import datetime as dt

from kelp.sources.landing import read_landed, run_landing

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def text(data):
    return None if data is None else data.decode(errors="replace")


def test_each_record_lands_once_across_restarts(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("fetched", "landed", "checkpoint"))
    rows = [
        (topic, part, offset, f"{topic}{part}".encode(), f"ß{offset}".encode(), T0 + dt.timedelta(seconds=offset))
        for topic in ("a", "b", "a/1") for part in (0, 1, 2) for offset in (0, 1, 5000)
    ]
    rows += [("a", 0, 7, None, None, T0), ("a", 0, 8, b"", b"", T0), ("b", 0, 9, b"k", b"\xff", T0)]
    # The first part is fetched again later: within the same batch, and after a restart.
    for part in (rows[:12] + rows[:3], rows[6:] + rows[:2]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_landing(spark.readStream.schema(SCHEMA).parquet(source), out, checkpoint)
    expected = [(t, p, o, text(k), text(v), ts) for t, p, o, k, v, ts in rows]
    assert sorted(map(tuple, read_landed(spark, out).collect()), key=str) == sorted(expected, key=str)
