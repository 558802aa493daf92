"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """From `links(a, b)` of long ids, one row (`node`, `component`) per linked node, where the
    component is the smallest id reachable.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its
    larger ones, then to its smaller ones. That ends in one star per component after about as
    many rounds as the logarithm of the longest path, and no step gathers a node's neighbours.
    Each step is written to the shared folder. All joins sort and merge: the tables grow with the
    documents, so none is sent whole through the driver.
    """
    def lowest(pairs):
        return stored(pairs.groupBy("a").agg(F.min("b").alias("low")))

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = lowest(both)
        larger = both.join(low.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = stored(larger.distinct())
        low = lowest(larger)
        smaller = larger.join(low.hint("merge"), "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
