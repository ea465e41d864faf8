"""What a flat should cost by its surroundings: asking prices beside those of the nearest comparable flats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.operators.nearest import with_nearest
from marketseg.plans.offers import clean_offers, latest_offers
from marketseg.plans.tables import table_path
from marketseg.session import stored
from marketseg.sources.snapshots import OFFER_COLUMNS, read_offer_table

COMPARABLES = 10


def fair_prices(offer_rows: DataFrame) -> DataFrame:
    """One row per located sale offer: the median unit price of the ten nearest offers in its city with as many rooms, and the gap to it.

    An offer without a city or number of rooms has no comparables, and then no fair price. A gap below 0 means cheaper than the surroundings.
    """
    located = clean_offers(latest_offers(offer_rows, ("rooms",)), ("rooms",)).dropna(subset=["latitude", "longitude"])
    offers = stored(located.select("id", "city", "rooms", "latitude", "longitude", "unit_price"), "priced-offers")
    compared = with_nearest(offers, ("city", "rooms"), "id", "unit_price", COMPARABLES).withColumns(
        {"comparables": F.size("nearest"), "prices": F.array_sort(F.col("nearest.value"))})
    # Both middle prices are the same one when their number is odd.
    middle = lambda half: F.get("prices", F.floor(half).cast("int"))
    fair = compared.withColumn("fair_unit_price", (middle((F.col("comparables") - 1) / 2) + middle(F.col("comparables") / 2)) / 2)
    return fair.select("id", "city", "unit_price", "comparables", (F.get("nearest", F.col("comparables") - 1)["metres"] / 1000).alias("radius_km"),
                       "fair_unit_price", (F.col("unit_price") / F.col("fair_unit_price") - 1).alias("price_gap"))


def fair_offer_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each flat on offer is cheap or dear beside the nearest comparable flats."""
    return fair_prices(read_offer_table(spark, table_path(tables_dir, "offer_snapshots"), (*OFFER_COLUMNS, "rooms")))
