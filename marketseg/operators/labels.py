"""Stable names for arbitrary cluster ids: rank clusters by a metric and label the ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_by_rank(
    assigned: DataFrame, metric: str, labels: Sequence[str], groups: Sequence[str] = (), cluster: str = "cluster"
) -> DataFrame:
    """Per (groups, cluster): mean metric, tier (rank by ascending mean, ties by id) and label.

    Fails when some group has fewer non-empty clusters than labels. The ranking
    window runs over the k rows of a group only.
    """
    groups = list(groups)
    means = assigned.groupBy(*groups, cluster).agg(F.avg(metric).alias(f"mean_{metric}"))
    w = Window.partitionBy(*groups).orderBy(f"mean_{metric}", cluster) if groups else Window.orderBy(
        f"mean_{metric}", cluster
    )
    ranked = means.withColumn("tier", (F.row_number().over(w) - 1).cast("int"))
    ranked = ranked.withColumn("segment", F.get(F.array(*[F.lit(x) for x in labels]), F.col("tier")))
    ranked = ranked.cache()
    short = ranked.groupBy(*groups).agg(F.count("*").alias("_k")).where(F.col("_k") < len(labels))
    if not short.isEmpty():
        raise ValueError(f"fewer than {len(labels)} non-empty clusters to label")
    return ranked


def legend_position(segment: Column, labels_cheapest_first: Sequence[str]) -> Column:
    """Legend position, dearest label first; any other text gives NULL."""
    dearest_first = list(reversed(labels_cheapest_first))
    pos = F.array_position(F.array(*[F.lit(x) for x in dearest_first]), segment)
    return F.when(pos > 0, (pos - 1).cast("int"))
