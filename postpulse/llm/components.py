"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.staging import stage


def pairs(a, b, links: DataFrame) -> DataFrame:
    """Distinct links from the greater to the smaller node."""
    chosen = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    return chosen.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    The component is the smallest node that can be reached.  In turns every node
    hands its smallest neighbour to its greater and to its smaller ones, until each
    node is linked with its component alone.  The number of turns grows with the
    logarithm of the longest path, not with its length.
    """
    current, state = stage(pairs(F.col("a"), F.col("b"), links), "links"), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        greater = current.select(F.col("b").alias("a"), F.col("a").alias("b")).join(nearest, "a")
        greater = pairs(F.col("b"), F.col("least"), greater)
        nearest = greater.groupBy("a").agg(F.min("b").alias("least"))
        smaller = greater.join(nearest, "a")
        own = nearest.select("a", F.col("least").alias("b"))
        current = stage(pairs(F.col("b"), F.col("least"), smaller).unionByName(own).distinct(), "links")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
