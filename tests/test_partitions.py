"""Logs whose positions restart in every partition."""

import datetime as dt
import os

from kelp.plans import streams, votes, words
from kelp.sources.logs import from_kafka_records
from kelp.streaming import copies, jobs

KAFKA = "key binary, value binary, partition int, offset long, timestamp timestamp"


def land(spark, folder, name, values):
    """Each value at the same offset of three partitions, and one partition read twice."""
    at = dt.datetime(2026, 3, 1)
    rows = [(None, v.encode(), p, i, at) for i, v in enumerate(values) for p in (0, 1, 2, 2)]
    from_kafka_records(spark.createDataFrame(rows, KAFKA)).write.parquet(f"{folder}/{name}.parquet")


def test_equal_offsets_of_partitions_are_different_records(spark, tmp_path):
    src = str(tmp_path / "src")
    land(spark, src, "text_lines", ["a b", "a"])
    land(spark, src, "colour_votes", ["ann,red", "bob,blue"])
    expected_words, expected_votes = {"a": 6, "b": 3}, {"red": 3, "blue": 3}
    assert {r.word: r["count"] for r in words.word_count(spark, src).collect()} == expected_words
    assert {r.colour: r["count"] for r in votes.vote_count(spark, src).collect()} == expected_votes
    assert {r.word: r["count"] for r in streams.word_count_stream(spark, src).collect()} == expected_words
    assert {r.colour: r["count"] for r in streams.vote_count_stream(spark, src).collect()} == expected_votes


def test_copies_in_later_batches_are_dropped(spark, tmp_path):
    src, sink, checkpoint = (str(tmp_path / n) for n in ("src", "sink", "checkpoint"))
    row = (None, b"again", 1, 7, dt.datetime(2026, 3, 1))
    for _ in range(2):
        from_kafka_records(spark.createDataFrame([row, row], KAFKA)).write.mode("append").parquet(f"{src}/text_lines.parquet")
        streams.run_word_count_stream(spark, src, sink, checkpoint)
    got = jobs.read_updated(spark, sink, ["word"], jobs.WORD_COUNT_SCHEMA)
    assert [tuple(r) for r in got.collect()] == [("again", 1)]


def test_late_sends_are_set_apart(spark, tmp_path):
    src, out, checkpoint = (str(tmp_path / n) for n in ("src", "out", "checkpoint"))
    schema = "seq long, log_partition int, key string, value string, ts timestamp, producer_id long, producer_seq long"
    # The last one is a copy of a send that is remembered.
    for seq, (day, send) in enumerate([(1, 0), (20, 1), (21, 2), (2, 3), (20, 1)]):
        row = (seq, 0, "k", "{}", dt.datetime(2026, 3, day), 1, send)
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{src}/bank_transactions.parquet")
        streams.run_redelivery_dedup_stream(spark, src, out, checkpoint)
    assert sorted((r.seq, r.ts.day) for r in streams.sends(spark, out).collect()) == [(0, 1), (1, 20), (2, 21)]
    assert [r.seq for r in streams.sends(spark, out, late=True).collect()] == [3]


def test_blocks_of_sends_are_forgotten_behind_the_watermark(spark, tmp_path):
    src, out, checkpoint = (str(tmp_path / n) for n in ("src", "out", "checkpoint"))
    schema = "seq long, ts timestamp, producer_id long, producer_seq long"
    far = copies.POSITIONS_PER_BLOCK * copies.LANES
    for seq, (day, send) in enumerate([(1, 0), (20, far), (21, 2 * far), (22, 3 * far), (1, 0)]):
        row = (seq, dt.datetime(2026, 3, day), 1, send)
        spark.createDataFrame([row], schema).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src).withWatermark("ts", "3 days")
        query = copies.split_late(stream, ["seq"]).writeStream.format("parquet").trigger(availableNow=True)
        query.option("checkpointLocation", checkpoint).start(out).awaitTermination()
    written = spark.read.schema("seq long, late boolean").parquet(out)
    # The first send's copy is no longer known, so it is marked instead of dropped.
    assert sorted(map(tuple, written.collect())) == [(0, False), (1, False), (2, False), (3, False), (4, True)]


def test_a_batch_of_copies_adds_no_row(spark, tmp_path):
    src, out, checkpoint = (str(tmp_path / n) for n in ("src", "out", "checkpoint"))
    schema = "seq long, log_partition int, value string"
    for _ in range(2):
        spark.createDataFrame([(7, 0, "a")], schema).write.mode("append").parquet(src)
        once = copies.drop_copies(spark.readStream.schema(schema).parquet(src), ["seq", "value"])
        query = once.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
        query.start(out).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(7, "a")]


def test_small_files_share_a_batch(spark, tmp_path):
    src = str(tmp_path / "src")
    schema = "seq long, log_partition int, key string, value string, ts timestamp, producer_id long, producer_seq long"
    rows = [(i, 0, "k", "{}", dt.datetime(2026, 3, 1), 1, i) for i in range(4)]
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{src}/bank_transactions.parquet")
    streams.run_redelivery_dedup_stream(spark, src, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert streams.sends(spark, str(tmp_path / "out")).count() == 4
    assert [name for name in os.listdir(tmp_path / "checkpoint" / "commits") if name.isdigit()] == ["0"]
