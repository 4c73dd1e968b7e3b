"""User record processors with setup and teardown, and keyed-state folds.

A ``RecordProcessor`` sees one record at a time and forwards zero or more
records. It runs inside ``mapInPandas``: Spark hands each task an iterator of
Arrow batches, the processor's ``setup`` runs once before the first batch and
``teardown`` once after the last, and the records it forwards are collected
per batch into a pandas frame. Timestamps and headers are ordinary fields of
the record, so a processor may rewrite them.

A ``KeyedFold`` reads and writes state per key. On a stream it runs in
``applyInPandasWithState``, many keys in one call (``kelp.operators.lanes``):
the fold sees each key's new records in ``seq`` order and the state that
earlier batches left for the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.operators.lanes import lane

#: Rows that a fold turns into Python objects at a time.
ROWS_AT_ONCE = 10_000


@dataclass
class Record:
    """One log record as a processor sees it."""

    seq: int
    key: str | None
    value: str | None
    ts: dt.datetime | None = None
    headers: dict[str, str] = field(default_factory=dict)

    def with_value(self, value: str | None) -> "Record":
        return replace(self, value=value)


class RecordProcessor:
    """Base class: override ``process``; ``setup`` and ``teardown`` are optional."""

    def setup(self) -> None:
        """Runs once per task before its first record."""

    def process(self, record: Record) -> Iterable[Record]:
        raise NotImplementedError

    def teardown(self) -> None:
        """Runs once per task after its last record, also on failure."""


class MarkerUpperCase(RecordProcessor):
    """Forward records whose value contains ``marker``, upper-cased.

    Python's ``str.upper`` applies the full Unicode mapping (``ß`` becomes
    ``SS``), the same as the built-in ``upper``.
    """

    def __init__(self, marker: str = "important"):
        self.marker = marker

    def process(self, record: Record) -> Iterable[Record]:
        if record.value is not None and self.marker in record.value:
            yield record.with_value(record.value.upper())


_FIELDS = ("seq", "key", "value", "ts", "headers")


def run_processor(
    df: DataFrame,
    make_processor,
    out_fields: tuple[str, ...] = ("seq", "key", "value"),
    out_schema: str = "seq long, key string, value string",
) -> DataFrame:
    """Apply a record processor to every row of ``df``.

    ``make_processor`` builds one processor per task (it must be picklable,
    for example a class). ``df`` must have ``seq, key, value`` and may have
    ``ts`` and ``headers``; ``out_fields`` are the record fields returned.
    Works on batch and streaming DataFrames.
    """
    present = [c for c in _FIELDS if c in df.columns]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = make_processor()
        processor.setup()
        try:
            for pdf in batches:
                out = []
                for row in pdf[present].itertuples(index=False, name=None):
                    fields = dict(zip(present, row))
                    if "ts" in fields and fields["ts"] is not None and pd.isna(fields["ts"]):
                        fields["ts"] = None
                    if "headers" in fields and fields["headers"] is None:
                        fields["headers"] = {}
                    for rec in processor.process(Record(**fields)):
                        out.append(tuple(getattr(rec, f) for f in out_fields))
                yield pd.DataFrame(out, columns=list(out_fields))
        finally:
            processor.teardown()

    return df.select(*present).mapInPandas(apply, out_schema)


class KeyedFold:
    """Base class for a per-key fold over records in ``seq`` order.

    ``initial`` gives a new key's state (a tuple matching ``state_schema``);
    ``step`` takes the state and one row (a dict) and returns the new state
    and the output row (a tuple matching the output schema), or None.
    """

    state_schema: str = ""

    def initial(self) -> tuple:
        raise NotImplementedError

    def step(self, state: tuple, row: dict) -> tuple[tuple, tuple | None]:
        raise NotImplementedError


def fold_with_state(
    df: DataFrame,
    key: str,
    order: str,
    fold: KeyedFold,
    out_schema: str,
    out_columns: list[str],
) -> DataFrame:
    """Run ``fold`` per key on a streaming DataFrame, keeping its state.

    Each micro-batch's rows are folded in the order of ``order``, from the
    states left by earlier batches; the new states are saved for the next.
    Output rows are appended, one per ``step`` that returns a row.
    """

    def apply(_, frames, state):
        states = {key: tuple(held) for key, held in state.get[0]} if state.exists else {}
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        for start in range(0, len(rows), ROWS_AT_ONCE):
            out = []
            for row in rows.iloc[start : start + ROWS_AT_ONCE].to_dict("records"):
                name = row.pop("_name")
                before = states[name] if name in states else fold.initial()
                states[name], emitted = fold.step(before, row)
                if emitted is not None:
                    out.append(emitted)
            # Spark would turn an empty frame into a row of nulls.
            if out:
                yield pd.DataFrame(out, columns=out_columns)
        state.update((list(states.items()),))

    named = df.withColumn("_name", F.col(key).cast("string")).withColumn("_lane", lane(key))
    return named.groupBy("_lane").applyInPandasWithState(
        apply, out_schema, f"states array<struct<name string, state struct<{fold.state_schema}>>>", "append", "NoTimeout"
    )
