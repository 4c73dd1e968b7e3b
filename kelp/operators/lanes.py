"""Keyed streaming state for many keys at a time.

Most keys get few rows in a batch, so a Python call for each key costs far more
than its rows. Keys are therefore dealt out to a fixed number of lanes: one
call gets a lane's new rows and keeps the state of all its keys as one table.
The number of lanes is part of a checkpoint and must not change with it.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 256


def lane(key: Column | str) -> Column:
    """The lane of a key; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(LANES)).cast("int")


def pack(table: pd.DataFrame) -> bytes:
    """A table as bytes for a state of type ``binary``."""
    data, out = pa.Table.from_pandas(table, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, data.schema) as writer:
        writer.write_table(data)
    return out.getvalue().to_pybytes()


def unpack(data: bytes) -> pd.DataFrame:
    """The table that ``pack`` made into ``data``."""
    with pa.ipc.open_stream(data) as reader:
        return reader.read_pandas()


def newest(tables: list[pd.DataFrame], keys: list[str]) -> pd.DataFrame:
    """The row with the highest ``seq`` for each of ``keys``; the first one where equal."""
    rows = pd.concat(tables, ignore_index=True)
    return rows.sort_values("seq", ascending=False, kind="stable").drop_duplicates(keys)
