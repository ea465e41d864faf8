"""Approximate summaries for very large inputs: rank-bounded quantiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.dates import is_rental
from marketseg.plans import offers as offer_jobs

# percentile_approx accuracy: rank error at most n / ACCURACY (0.01 n needs 100; we keep margin).
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (well inside a 5% error bound).
DISTINCT_RSD = 0.01
DECILES = tuple(range(1, 10))


def approx_city_price_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = offer_jobs.filter_price_outliers(spark, tables_dir)
    return clean.groupBy("city").agg(
        F.count("*").alias("offers"),
        F.percentile_approx("unit_price", 0.5, ACCURACY).alias("approx_median_unit_price"),
    )


def approx_distinct_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = offer_jobs.offers(spark, tables_dir).where(~is_rental(F.col("file_name")))
    return rows.groupBy("city").agg(
        F.count("*").alias("lines"), F.approx_count_distinct("id", DISTINCT_RSD).alias("approx_offers")
    )


def approx_unit_price_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = offer_jobs.filter_price_outliers(spark, tables_dir).where(F.col("city").isNotNull())
    qs = clean.groupBy("city").agg(
        F.percentile_approx("unit_price", [d / 10 for d in DECILES], ACCURACY).alias("q")
    )
    return qs.select("city", F.posexplode("q").alias("pos", "value")).select(
        "city", (F.col("pos") + 1).cast("int").alias("decile"), "value"
    )
