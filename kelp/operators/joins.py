"""As-of join: enrich each row with the latest matching record at its time.

Spark has no native as-of join. This one is a composition of an aggregate, an
equi-join and windows. It never pairs left rows with right rows, copies none,
and spreads a busy key over many tasks:

1. Time is cut into short buckets. The left and right rows of one key and
   bucket are put in order of time (right before left at equal time); a running
   ``max`` of the right rows' ``struct(time, order, value)`` gives the best
   match inside the bucket.
2. One summary row per key and bucket carries the best right record of all
   earlier buckets.
3. The answer is the greater of the two.

A window holds one key's rows of one bucket, or one row per bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    right_order: str,
    right_value: str,
    out_name: str,
    bucket_micros: int = MINUTE_MICROS,
) -> DataFrame:
    """Left rows plus ``out_name``: the matching right record's value.

    The match for a left row is the right row with an equal key and the
    greatest ``right_time`` not after ``left_time``; ties go to the higher
    ``right_order``. No match gives null. Every left row is kept once.
    """
    left_cols = left.columns

    def bucket(t):
        return F.floor(F.unix_micros(t) / F.lit(bucket_micros)).cast("bigint")

    lrows = left.select(
        F.col(left_key).alias("_k"),
        bucket(F.col(left_time)).alias("_b"),
        F.unix_micros(F.col(left_time)).alias("_t"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
    )
    rrows = right.where(F.col(right_key).isNotNull()).select(
        F.col(right_key).alias("_k"),
        bucket(F.col(right_time)).alias("_b"),
        F.unix_micros(F.col(right_time)).alias("_t"),
        F.struct(
            F.unix_micros(F.col(right_time)).alias("t"),
            F.col(right_order).alias("o"),
            F.col(right_value).alias("v"),
        ).alias("_cand"),
    )
    cand_type = rrows.schema["_cand"].dataType
    left_type = lrows.schema["_left"].dataType

    merged = lrows.select(
        "_k", "_b", "_t", F.lit(1).alias("_side"), F.lit(None).cast(cand_type).alias("_cand"), "_left"
    ).unionByName(
        rrows.select("_k", "_b", "_t", F.lit(0).alias("_side"), "_cand", F.lit(None).cast(left_type).alias("_left"))
    )
    buckets = merged.groupBy("_k", "_b").agg(F.max("_cand").alias("_best"))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("_k", "_b", F.max("_best").over(earlier).alias("_carried"))

    within = (
        Window.partitionBy("_k", "_b")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = merged.withColumn("_inside", F.max("_cand").over(within)).where(F.col("_side") == 1)
    # Rows without a key find no bucket here, and so no match.
    matched = in_bucket.join(carried, on=["_k", "_b"], how="left")
    best = F.greatest(F.col("_carried"), F.col("_inside"))
    return matched.select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols],
        best.getField("v").alias(out_name),
    )
