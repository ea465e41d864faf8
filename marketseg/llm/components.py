"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketseg.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (columns a and b, longs) with the smallest node it can reach.

    Returns node and root, without the roots themselves. Each round points all neighbours of a node
    at the smallest of them, first the larger ones, then the smaller; the number of rounds grows
    with the logarithm of the longest path. Only minima are gathered per node, never its neighbours.
    """
    edges, before = saved(links.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links"), None
    while before != (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("least"))
        large = both.join(least, F.col("a") == F.col("node")).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = saved(large, "links")
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("node")).filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(small.union(least.select("node", "least")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
