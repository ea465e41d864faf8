"""Where the input tables live and the fixed vocabularies of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# Tier labels of cities, cheapest first (tier 0, 1, 2).
CITY_LABELS = ("Affordable and local markets", "Growth markets", "Unaffordable metropolises")

# Segment labels of districts, least liquid first (tier 0, 1, 2).
DISTRICT_LABELS = ("Small, low-liquidity markets", "Developing markets", "Metropolitan trading centres")

# Plot and map colours by tier 0, 1, 2; centroids are drawn in black.
TIER_COLORS = ("#4daf4a", "#377eb8", "#e41a1c")
CENTROID_COLOR = "#000000"

# Marker colour names by tier 0, 1, 2.
MARKER_COLORS = ("green", "blue", "red")
