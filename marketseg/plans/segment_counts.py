"""How many segments cities and districts really form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.operators.kmeans import hash_seed_centroids_by, lloyd, standardize
from marketseg.operators.silhouette import cluster_scores
from marketseg.plans.cities import CITY_FEATURES, CITY_SEED, CITY_Z, city_affordability_frame
from marketseg.plans.districts import DISTRICT_SEED, DISTRICT_Z, district_segmentation
from marketseg.session import loop_copy

COUNTS = tuple(range(2, 11))
SCORES_SCHEMA = "k int, segments int, inertia double, silhouette double"


def scores_by_count(points: DataFrame, key: str, features: Sequence[str], seed: int, counts: Sequence[int] = COUNTS) -> DataFrame:
    """k, segments, inertia and silhouette of seeded k-means for each k in `counts`, all fitted in the same passes.

    Each k starts from the first k points in one hash order of `key`. A k above the number of points is left out.
    """
    runs = points.select(key, *features, F.lit(seed).alias("seed"), F.explode(F.array(*map(F.lit, counts))).alias("k"))
    stored, loop = loop_copy(runs)
    starts = hash_seed_centroids_by(stored, ["k"], key, features, max(counts), "seed")
    init = {(k,): first[:k] for (k,), first in starts.items() if len(first) >= k}
    if not init:
        return points.sparkSession.createDataFrame([], SCORES_SCHEMA)
    fitted = lloyd(stored, features, init, ["k"], loop=loop)
    return cluster_scores(fitted.assignments(), ["k"], features)


def segment_count_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of two to ten segments of cities and of districts, with the best number of each marked."""
    cities, _ = standardize(city_affordability_frame(spark, tables_dir), CITY_FEATURES, CITY_Z)
    scores = [scores_by_count(cities, "city", CITY_Z, CITY_SEED).select(F.lit("city").alias("market"), "*"),
              scores_by_count(district_segmentation(spark, tables_dir).points, "code", DISTRICT_Z, DISTRICT_SEED).select(F.lit("district").alias("market"), "*")]
    # Equal clusterings may differ in the last digits of their sums.
    best_first = Window.partitionBy("market").orderBy(F.round("silhouette", 12).desc(), "k")
    return scores[0].unionByName(scores[1]).withColumn("best", F.row_number().over(best_first) == 1)
