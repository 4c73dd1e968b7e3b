"""Jobs that run user code: record processors and keyed-state folds.

- ``process_records``: the marker-and-upper-case processor over the text log.
- ``process_between_steps``: a processor placed between declarative steps; it
  rewrites each record's timestamp (to the start of its minute) and sets
  headers, which the next declarative step reads.
- ``process_with_state``: a keyed fold with state kept across micro-batches
  (running balance, lowest balance and overdraft count per account).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.operators.processors import (
    KeyedFold,
    MarkerUpperCase,
    Record,
    RecordProcessor,
    fold_with_state,
    run_processor,
)
from kelp.plans.words import read_lines
from kelp.sources.logs import read_log_stream
from kelp.sources.outputs import fresh_dir
from kelp.streaming import jobs


# Jobs of this module runnable as ``job(spark, source_dir)``.
JOBS = (
    "process_records",
    "process_between_steps",
    "process_with_state",
)


def process_records(spark: SparkSession, source_dir: str, marker: str = "important") -> DataFrame:
    """Records forwarded by the marker-and-upper-case processor.

    Columns ``seq, key, value``. The processor is set up and torn down once
    per task.
    """
    lines = read_lines(spark, source_dir, ("seq", "key", "value"))
    return run_processor(lines, lambda: MarkerUpperCase(marker))


class MinuteStamper(RecordProcessor):
    """Rewrite the timestamp to the start of its minute and add headers.

    Headers: ``source`` (the record key, or ``none``) and ``chars`` (the
    value's length in code points).
    """

    def process(self, record: Record):
        stamped = record.ts.replace(second=0, microsecond=0) if record.ts is not None else None
        headers = {"source": record.key or "none", "chars": str(len(record.value or ""))}
        yield Record(record.seq, record.key, record.value, stamped, {**record.headers, **headers})


def process_between_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declarative cleaning, then a user processor, then declarative steps.

    1. declarative: drop re-read copies;
    2. processor: ``MinuteStamper`` rewrites ``ts`` and sets headers;
    3. declarative: turn the ``chars`` header into a number.

    Columns ``seq, key, value, ts, headers, chars`` (``headers`` a map), one
    row per record.
    """
    lines = read_lines(spark, source_dir, ("seq", "key", "value", "ts"))
    processed = run_processor(
        lines,
        MinuteStamper,
        out_fields=("seq", "key", "value", "ts", "headers"),
        out_schema="seq long, key string, value string, ts timestamp, headers map<string,string>",
    )
    return processed.withColumn("chars", F.col("headers")["chars"].cast("int"))


class OverdraftFold(KeyedFold):
    """Per account, in log order: running balance, lowest balance, overdrafts.

    An overdraft is a transaction that takes the balance from zero or above
    to below zero. State: (balance, lowest, overdrafts).
    """

    state_schema = "balance long, lowest long, overdrafts long"

    def initial(self):
        return (0, 0, 0)

    def step(self, state, row):
        balance, lowest, overdrafts = state
        after = balance + int(row["amount"])
        if balance >= 0 > after:
            overdrafts += 1
        lowest = min(lowest, after)
        return (after, lowest, overdrafts), (row["seq"], row["key"], int(row["amount"]), after, lowest, overdrafts)


FOLD_COLUMNS = ["seq", "key", "amount", "balance", "lowest", "overdrafts"]
FOLD_SCHEMA = "seq long, key string, amount long, balance long, lowest long, overdrafts long"


def process_with_state(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the overdraft fold as a stream over the transaction log.

    Accepted transactions are first logged, each send once. The state (per
    account) lives in the checkpoint; each micro-batch continues from it. Columns ``seq, key, amount, balance, lowest,
    overdrafts``, one row per accepted transaction.
    """
    work = work_dir or fresh_dir(spark, "fold")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    stream = read_log_stream(spark, source_dir, "bank_transactions")
    sends = jobs.accepted_sends(stream, os.path.join(work, "sends"), os.path.join(checkpoint, "sends"))
    folded = fold_with_state(sends.select("seq", "key", "amount"), "key", "seq", OverdraftFold(), FOLD_SCHEMA, FOLD_COLUMNS)
    jobs.append(folded, out, os.path.join(checkpoint, "fold"))
    return spark.read.schema(FOLD_SCHEMA).parquet(out)
