"""Connected components of large graphs given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.llm.busy import with_facts
from kelp.llm.texts import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is its smallest node.

    Each round ties all neighbours of a node to the smallest of them, first
    the larger ones and then the smaller ones, which keeps components whole
    and shortens every path until only stars are left. The number of rounds
    grows with the logarithm of the longest path. Edges are written after each
    round; only their number and a checksum reach the driver. A node with very
    many neighbours is dealt out over all tasks.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(ordered, "edges"), None
    while True:
        checksum = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if checksum == before:
            break
        before, count = checksum, checksum[0]
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"), F.count("*").alias("rows"))
        larger = with_facts(both, lowest, ["a"], "rows", 2 * count).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.unionByName(lowest.where("a > low").select("a", F.col("low").alias("b"))), "edges")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("rows"))
        smaller = with_facts(larger, lowest, ["a"], "rows", 2 * count).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
