"""Log sources: fixed schemas, Kafka record layout."""

import datetime as dt

from pyspark.sql import functions as F

from kelp.sources.logs import from_kafka_records, read_log, to_kafka_records


def test_kafka_layout_round_trip(spark):
    rows = [(b"k1", "grün".encode("utf-8"), 0, 5, dt.datetime(2026, 3, 1)), (None, None, 2, 6, dt.datetime(2026, 3, 2))]
    kafka = spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp")
    envelope = from_kafka_records(kafka)
    assert envelope.columns == ["seq", "log_partition", "key", "value", "ts"]
    got = sorted(tuple(r) for r in envelope.collect())
    assert got == [(5, 0, "k1", "grün", dt.datetime(2026, 3, 1)), (6, 2, None, None, dt.datetime(2026, 3, 2))]
    back = to_kafka_records(envelope).orderBy(F.col("value").isNull()).collect()
    assert bytes(back[0]["value"]) == "grün".encode("utf-8") and back[1]["value"] is None


def test_invalid_utf8_is_replaced_not_fatal(spark):
    # Made-up bytes that are not valid UTF-8.
    kafka = spark.createDataFrame([(b"k", b"ok\xff", 0, 1, None)], "key binary, value binary, partition int, offset long, timestamp timestamp")
    assert from_kafka_records(kafka).first()["value"] == "ok�"


def test_filters_reach_the_scan(spark, sf_mid):
    df = read_log(spark, sf_mid, "bank_transactions").where(F.col("seq") > 10).select("seq", "key")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(seq), GreaterThan(seq,10)]" in plan
    assert "ReadSchema: struct<seq:bigint,key:string>" in plan


def test_jobs_read_logs_landed_as_json_lines(spark, odd_dir, tmp_path):
    from helpers import assert_same_rows, spark_rows
    from kelp.plans import balances, words

    for name in ("text_lines", "bank_transactions"):
        read_log(spark, odd_dir, name).write.json(str(tmp_path / f"{name}.json"))
    src = str(tmp_path)
    assert_same_rows(spark_rows(words.word_count(spark, src)), spark_rows(words.word_count(spark, odd_dir)), "json words")
    assert_same_rows(
        spark_rows(balances.account_balance(spark, src)),
        spark_rows(balances.account_balance(spark, odd_dir)),
        "json balances",
    )
