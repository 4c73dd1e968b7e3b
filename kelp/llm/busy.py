"""Joining facts to rows when a few keys hold most of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is busy from this share of all rows on, so there are fewer busy keys than this.
SHARE = 1000


def with_facts(rows: DataFrame, facts: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """All ``rows`` with the columns of ``facts``, which has each of ``keys`` once.

    ``facts`` gives in ``count`` how many rows its key has among the
    ``total`` ones; that column is left out. The facts of busy keys are sent
    to every task, as they are few. The rest is joined by key, and the rows
    that need nothing any more are dealt out evenly. Rows without facts have nulls.
    """
    names = [c for c in facts.columns if c not in (*keys, count)]
    busy = facts.where(F.col(count) * SHARE > total).select(*keys, F.struct(*names).alias("busy_"))
    # One key of all columns: else Spark would keep the facts' own partitioning, which puts a busy key in one place.
    place = F.struct(*keys, F.lit(0).alias("spread_")).alias("place_")
    rest = facts.where(F.col(count) * SHARE <= total).select(place, F.struct(*names).alias("rest_"))
    settled = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.col("busy_").isNotNull())
    spread = F.when(settled, 1 + F.pmod(F.monotonically_increasing_id(), F.lit(1 << 16))).otherwise(0).cast("int")
    placed = rows.join(F.broadcast(busy), keys, "left").withColumn("place_", F.struct(*keys, spread.alias("spread_")))
    joined = placed.join(rest, "place_", "left")
    found = [F.coalesce(F.col(f"busy_.{c}"), F.col(f"rest_.{c}")).alias(c) for c in names]
    return joined.select(*rows.columns, *found)
