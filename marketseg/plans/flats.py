"""Flats behind the offers: the same flat offered again under another id, for sale or for rent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.numbers import nan_to_null
from marketseg.operators.components import connected_components
from marketseg.operators.nearby import near_pairs
from marketseg.plans.offers import clean_offers, latest_offers
from marketseg.plans.rents import newest_rentals
from marketseg.plans.tables import table_path
from marketseg.session import stored
from marketseg.sources.snapshots import OFFER_COLUMNS, read_offer_table

SAME_PLACE_METRES = 10.0
AREA_SHARE = 0.99
FACTS = ("rooms", "floor", "build_year")


def located_offers(offer_rows: DataFrame) -> DataFrame:
    """The newest plausible row of every sale and rental offer with an id and a position."""
    columns = ["id", "price", "area", "latitude", "longitude", "snapshot_date", "loaded_at", *FACTS]
    sales = clean_offers(latest_offers(offer_rows, FACTS), ("loaded_at", *FACTS)).select(*columns, F.lit(False).alias("rental"))
    rentals = newest_rentals(offer_rows, ("latitude", "longitude", *FACTS)).select(*columns, F.lit(True).alias("rental"))
    return (sales.unionByName(rentals).withColumns({c: nan_to_null(F.col(c)) for c in ("latitude", "longitude")})
            .dropna(subset=["id", "latitude", "longitude"]))


def same_flats(located: DataFrame) -> DataFrame:
    """The offers with flat, a number that all offers of one flat share.

    Offers with equal ids show one flat. So do offers at most ten metres apart whose areas differ by
    less than one percent and whose rooms, floor and year of building agree wherever both are known,
    also through others. Offers alike in all of this count as one before any are compared, so a
    flat offered a thousand times costs no more than one offered twice.
    """
    alike = ["latitude", "longitude", "area", *FACTS]
    rows = stored(located.withColumn("shape", F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in alike)))
                  .withColumn("own", F.xxhash64(F.lit("id"), "id")), "located-offers")
    # The lowest offer stands for all that are alike, so only repeated offers make links.
    shapes = rows.groupBy("shape").agg(F.min("own").alias("own"), F.max("own").alias("last"), *(F.first(c).alias(c) for c in alike))
    repeated = shapes.where("own < last").select("shape", F.col("own").alias("b"))
    agree = (F.least("p.area", "q.area") > AREA_SHARE * F.greatest("p.area", "q.area"))
    for fact in FACTS:
        agree = agree & F.coalesce(F.col(f"p.{fact}") == F.col(f"q.{fact}"), F.lit(True))
    links = near_pairs(shapes.select("own", *alike), "own", SAME_PLACE_METRES, agree).unionByName(
        rows.select("shape", F.col("own").alias("a")).join(repeated, "shape").select("a", "b"))
    roots = connected_components(links)
    return rows.join(roots, F.col("own") == F.col("node"), "left").withColumn("flat", F.coalesce("root", "own")).drop("node", "root", "own", "shape")


def repeated_offers(offer_rows: DataFrame) -> DataFrame:
    """One row per flat with two or more offers: their numbers, newest prices, and yearly rent against the asking price."""
    newest = lambda rental: F.max(F.when(F.col("rental") == rental, F.struct("snapshot_date", "loaded_at", "id", "price")))["price"]
    flats = same_flats(located_offers(offer_rows)).groupBy("flat").agg(
        F.min("id").alias("flat_id"), F.count_if(~F.col("rental")).alias("sale_offers"), F.count_if("rental").alias("rental_offers"),
        newest(False).alias("last_price"), newest(True).alias("last_rent"))
    return flats.where(F.col("sale_offers") + F.col("rental_offers") > 1).select(
        "flat_id", "sale_offers", "rental_offers", "last_price", "last_rent", F.try_divide(12 * F.col("last_rent"), "last_price").alias("gross_yield"))


def relisted_flats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flats offered more than once, and what yearly rent they bring against their asking price."""
    return repeated_offers(read_offer_table(spark, table_path(tables_dir, "offer_snapshots"), (*OFFER_COLUMNS, *FACTS)))
