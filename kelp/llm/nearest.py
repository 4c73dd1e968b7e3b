"""Exact top-k search over vectors by selecting on score histograms.

Every query is scored against every vector, several times, but only counts
travel. Each pass divides a query's open range of scores into equal bins and
sums the bins over all tasks; the bin that holds the k-th best score is the
next pass's range, until it is one score wide. Then the scores at or above it
are taken and ties are cut by identifier.

Queries and vectors are packed into blocks, and each block of queries meets
each block of vectors as one matrix product, so no table is held whole in a
task or on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelp.llm.texts import read_table
from kelp.sources.outputs import materialize

BIN_BITS = 16
VECTORS_PER_BLOCK = 4096
#: Queries are copied once to each lane of vector blocks. Large tables fill their lanes with many blocks.
MOST_LANES, BLOCKS_PER_LANE = 512, 64
QUERIES_PER_BLOCK = 512


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``id, vector array<long>`` packed into blocks of at most ``size`` vectors of one length."""

    def block(width, part):
        data = np.array([v for _, v in part], dtype=np.int64).reshape(len(part), width)
        # The smallest type that holds every component.
        kind = next(t for t in ("i2", "i4", "i8") if not data.size or (np.iinfo(t).min <= data.min() and data.max() <= np.iinfo(t).max))
        norm = float(np.sqrt((data.astype(float) ** 2).sum(axis=1)).max())
        ids = np.array([i for i, _ in part], dtype=np.int64)
        data = data.astype(kind).tobytes()
        return pd.DataFrame({"width": [width], "ids": [ids.tobytes()], "kind": [kind], "data": [data], "norm": [norm]})

    def pack(batches):
        held: dict[int, list] = {}
        for batch in batches:
            for i, vector in zip(batch["id"], batch["vector"]):
                part = held.setdefault(len(vector), [])
                part.append((i, vector))
                if len(part) == size:
                    yield block(len(vector), held.pop(len(vector)))
        for width, part in held.items():
            yield block(width, part)

    packed = rows.mapInPandas(pack, "width int, ids binary, kind string, data binary, norm double")
    return packed.withColumn("block", F.monotonically_increasing_id())


def _scored(batches):
    """Query block, query ids, lows, vector ids and scores of each pair of blocks.

    A vector's score with itself is the lowest whole number. Products are made
    in floating point where every sum fits into its 53 bits.
    """
    for batch in batches:
        for row in batch.itertuples():
            queries, vectors = (np.frombuffer(x, dtype=np.int64) for x in (row.query_ids, row.ids))
            left = np.frombuffer(row.query_data, dtype=row.query_kind).reshape(len(queries), row.width)
            right = np.frombuffer(row.data, dtype=row.kind).reshape(len(vectors), row.width)
            if row.query_norm * row.norm < 2**52:
                scores = (left.astype(float) @ right.astype(float).T).astype(np.int64)
            else:
                scores = left.astype(np.int64) @ right.astype(np.int64).T
            scores[queries[:, None] == vectors[None, :]] = np.iinfo(np.int64).min
            yield row.query_block, queries, _lows(queries, row.ranges), vectors, scores


def _lows(queries: np.ndarray, ranges: list) -> np.ndarray:
    """The start of each query's range, in the order of the block."""
    low = {r["query_id"]: r["low"] for r in ranges}
    return np.array([low[q] for q in queries.tolist()], dtype=np.int64)


def _count_bins(pairs: DataFrame, k: int, width: int, bin_width: int) -> DataFrame:
    """``query_block, query_id, bin, count`` of scores in each query's range ``[low, low + width)``.

    Of each pair of blocks only the ``k`` best scores in the range are
    counted. Those left out rank behind ``k`` others, so the bin of the k-th
    best over all blocks, and every count above it, stay the same.
    """

    def count(batches):
        for block, queries, lows, _, scores in _scored(batches):
            out = []
            for query, low, own in zip(queries, lows, scores):
                own = own[(own >= low) & (own - low < width)]
                if len(own) > k:
                    own = np.partition(own, len(own) - k)[-k:]
                bins, counts = np.unique((own - low) // bin_width, return_counts=True)
                out.append(pd.DataFrame({"query_block": block, "query_id": query, "bin": bins, "count": counts}))
            yield pd.concat(out)

    counted = pairs.mapInPandas(count, "query_block long, query_id long, bin long, count long")
    return counted.groupBy("query_block", "query_id", "bin").agg(F.sum("count").alias("count"))


def _narrowed(bins: DataFrame, ranges: DataFrame, k: int, bin_width: int) -> DataFrame:
    """Each query's range cut down to the bin that holds its k-th best score, or its lowest one."""
    best_first = Window.partitionBy("query_block", "query_id").orderBy(F.desc("bin"))
    reached = bins.withColumn("reached", F.sum("count").over(best_first))
    found = reached.join(ranges, ["query_block", "query_id"]).groupBy("query_block", "query_id", "low", "above")
    enough = F.col("above") + F.col("reached") >= k
    last = F.coalesce(F.max(F.when(enough, F.col("bin"))), F.min("bin"))
    counts = F.max_by(F.struct("bin", "reached", "count"), F.when(enough, F.col("bin")))
    return found.agg(last.alias("bin"), counts.alias("at")).select(
        "query_block",
        "query_id",
        (F.col("low") + F.col("bin") * bin_width).alias("low"),
        (F.col("above") + F.coalesce(F.col("at.reached") - F.col("at.count"), F.lit(0))).alias("above"),
    )


def _take(pairs: DataFrame, k: int, id_col: str) -> DataFrame:
    """The vectors at or above each query's k-th best score, cut to ``k`` by score and identifier."""

    def take(batches):
        for _, queries, lows, vectors, scores in _scored(batches):
            for query, low, own in zip(queries, lows, scores):
                at = np.flatnonzero((own >= low) & (own > np.iinfo(np.int64).min))
                # Of many equal scores only the smallest identifiers can count.
                at = at[np.lexsort((vectors[at], -own[at]))[:k]]
                yield pd.DataFrame({"query_id": query, id_col: vectors[at], "score": own[at]})

    found = pairs.mapInPandas(take, f"query_id long, `{id_col}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col(id_col))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_col, "score")


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id, rank, <id_col>, score`` of each query's ``k`` best vectors but itself.

    ``vector_col`` holds whole numbers; the score is their inner product (below 2**61), so
    results are exact. Equal scores go to the smaller identifier. Rows whose
    identifier or vector is null, or with a null component, take no part, and
    vectors are compared with those of their own length. Of rows that share an
    identifier the smallest vector counts, as a query if one of the rows asks.
    With fewer than ``k`` others, all are returned.
    """
    vector = F.col(vector_col).cast("array<long>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    rows = rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
    blocks = materialize(_blocks(rows, VECTORS_PER_BLOCK))
    asked = materialize(_blocks(rows.where("asks"), QUERIES_PER_BLOCK))
    size = blocks.agg(F.count("*"), F.max("norm")).first()
    lanes = max(1, min(size[0], MOST_LANES), size[0] // BLOCKS_PER_LANE)
    queries = asked.select(
        "width",
        F.col("block").alias("query_block"),
        F.col("ids").alias("query_ids"),
        F.col("kind").alias("query_kind"),
        F.col("data").alias("query_data"),
        F.col("norm").alias("query_norm"),
    )
    laned = blocks.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)))

    def pairs(ranges: DataFrame) -> DataFrame:
        """Every block of queries beside every block of vectors; a lane holds a few blocks of vectors."""
        lows = ranges.groupBy("query_block").agg(F.collect_list(F.struct("query_id", "low")).alias("ranges"))
        placed = queries.join(lows, "query_block").withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
        return placed.join(laned.drop("block"), ["lane", "width"])

    # Scores lie within the largest product of norms; whole numbers of bins cover that range.
    bound = int((size[1] or 0.0) ** 2) + 2
    bits = -(-(2 * bound).bit_length() // BIN_BITS) * BIN_BITS
    ranges = asked.select(F.col("block").alias("query_block"), "ids").mapInPandas(_ids, "query_block long, query_id long")
    ranges = ranges.select("query_block", "query_id", F.lit(-bound).alias("low"), F.lit(0).cast("long").alias("above"))
    while bits:
        width, bits = min(1 << bits, 1 << 62), bits - BIN_BITS
        bins = _count_bins(pairs(ranges), k, width, 1 << bits)
        ranges = materialize(_narrowed(bins, ranges, k, 1 << bits))
    return _take(pairs(ranges), k, id_col)


def _ids(batches):
    for batch in batches:
        for block, ids in zip(batch["query_block"], batch["ids"]):
            yield pd.DataFrame({"query_block": block, "query_id": np.frombuffer(ids, dtype=np.int64)})


def scaled(column: str, scale: int = 1024) -> Column:
    """A vector's components times ``scale``, rounded down; null if one is null or not finite."""
    values = F.col(column).cast("array<double>")
    usable = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    return top_k(rows, F.col("vec_id") % 100 == 0, k=10)
