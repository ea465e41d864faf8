"""How well clusters are separated: silhouettes under squared distances, in one pass over the points.

The mean squared distance from a point to a cluster's members is its squared distance to their mean
plus their variance. So each cluster's size, mean and variance replace the comparison of all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_scores(assigned: DataFrame, problem: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per clustering (`problem`): segments (clusters with members), inertia and mean silhouette.

    `assigned` has the columns cluster and distance (squared, to the assigned centroid). A point that
    is alone in its cluster, has no other cluster to compare with, or equals all points of its own and the next one counts 0.
    """
    problem = list(problem)
    clusters = assigned.groupBy(*problem, "cluster").agg(
        F.count("*").alias("n"), F.array(*(F.avg(f) for f in features)).alias("mean"), sum(F.var_pop(f) for f in features).alias("variance"))
    # One row per clustering, with as many entries as it has clusters.
    described = clusters.groupBy(*problem).agg(F.collect_list(F.struct("cluster", "n", "mean", "variance")).alias("clusters"))

    def apart(c):
        return sum((F.col(f) - c["mean"][i]) * (F.col(f) - c["mean"][i]) for i, f in enumerate(features)) + c["variance"]

    own = F.filter("clusters", lambda c: c["cluster"] == F.col("cluster"))[0]
    others = F.filter("clusters", lambda c: c["cluster"] != F.col("cluster"))
    compared = (assigned.join(F.broadcast(described), problem)
                .withColumn("a", F.when(own["n"] > 1, apart(own) * own["n"] / (own["n"] - 1)))
                .withColumn("b", F.array_min(F.transform(others, apart))))
    silhouette = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    return compared.withColumn("silhouette", F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), silhouette).otherwise(0.0)).groupBy(*problem).agg(
        F.first(F.size("clusters")).alias("segments"), F.sum("distance").alias("inertia"), F.avg("silhouette").alias("silhouette"))
