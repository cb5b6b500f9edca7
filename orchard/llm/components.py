"""Connected components of a large undirected graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.common import materialise


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Columns node and root (the smallest node reachable) of every node in ``links`` (columns a, b; longs).

    Each round hangs all larger neighbours of a node under its smallest one, then does the same for smaller
    neighbours. Rounds grow with the logarithm of the longest path, and no round makes more links than it gets.
    A node with very many links costs one aggregated row and a skew-splittable join, never a collected list. The joins
    are merged, as tables sent whole to every executor would pile up in the driver round after round.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return (pairs.join(least.hint("merge"), "node")
                .select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
                .unionByName(least.select(F.col("node").alias("a"), F.least("node", "least").alias("b")))
                .where("a <> b").distinct())

    links = materialise(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.where("other > node").join(least.hint("merge"), "node")
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        links = materialise(spark, hang(larger).select("a", "b"), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
