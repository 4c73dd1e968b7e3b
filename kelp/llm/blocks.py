"""Work on groups of rows that may be of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, group: str, member: str, size: int, least: int = 2) -> DataFrame:
    """Rows with ``low`` and ``high``, once for each pair of blocks that theirs belongs to.

    A group of at most ``size`` members is one block. A larger one is cut into
    blocks by the hash of ``member``, and any two of its rows meet in one pair
    of blocks. Groups of fewer than ``least`` members are left out.
    """
    counts = rows.groupBy(group).agg(F.count("*").alias("members")).where(F.col("members") >= least)
    blocks = F.ceil(F.col("members") / size).cast("int")
    placed = rows.join(counts, group).withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int")).withColumn("blocks", blocks)
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return other.withColumns(pair).drop("members", "block", "blocks", "other")


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[dict[str, np.ndarray]], Iterable[tuple]], columns: str, together: int = 1
) -> DataFrame:
    """The tuples that ``work`` returns for each group of ``keys``, as ``columns``.

    ``work`` gets the group's columns as arrays. With ``together``, small
    groups that follow each other are passed as one until they have that many
    rows.
    """
    names = [part.split()[0] for part in columns.split(", ")]

    def cut(held: dict[str, np.ndarray], start: int, end: int | None) -> dict[str, np.ndarray]:
        return {name: values[start:end] for name, values in held.items()}

    def run(batches):
        # Rows come sorted by group; a group may go on in the next batch.
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            new = {name: batch[name].to_numpy() for name in batch}
            held = {name: np.concatenate([held[name], new[name]]) for name in new} if held else new
            changes = np.zeros(len(held[keys[0]]), dtype=bool)
            for key in keys:
                changes[1:] |= held[key][1:] != held[key][:-1]
            starts, made, at = np.flatnonzero(changes).tolist(), [], 0
            for start in starts:
                if start - at >= together or start == starts[-1]:
                    made += work(cut(held, at, start))
                    at = start
            held = cut(held, at, None)
            yield pd.DataFrame(made, columns=names)
        if held:
            yield pd.DataFrame(list(work(held)), columns=names)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, columns)
