"""Rents of the market cities, against wages and purchase prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.dates import is_rental, snapshot_date
from marketseg.functions.numbers import nan_to_null
from marketseg.operators.dedup import latest_per_key
from marketseg.operators.quantiles import exact_medians
from marketseg.plans.cities import city_affordability_frame
from marketseg.plans.offers import AREA_BOUNDS, NEWEST_ORDER, offers

# Names of rental files have one more word before the year: apartments_pl_rent_2024_03.csv.
RENTAL_YEAR_TOKEN = 3


def newest_rentals(offer_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each rental offer's newest row, if its rent and area are plausible: id, city, price (monthly), area, and what orders versions."""
    name = F.col("file_name")
    rentals = offer_rows.where(is_rental(name)).withColumn("snapshot_date", snapshot_date(name, year_token=RENTAL_YEAR_TOKEN))
    newest = latest_per_key(rentals.select("id", "city", "price", "square_meters", *NEWEST_ORDER, *extra), ["id"], NEWEST_ORDER)
    price, area = nan_to_null(F.col("price")), nan_to_null(F.col("square_meters"))
    return newest.where((price > 0) & (area > AREA_BOUNDS[0]) & (area < AREA_BOUNDS[1])).select(
        "id", "city", "price", F.col("square_meters").alias("area"), *NEWEST_ORDER, *extra)


def newest_rents(offer_rows: DataFrame) -> DataFrame:
    """city and monthly rent per square metre of each rental offer's newest row."""
    return newest_rentals(offer_rows).select("city", (F.col("price") / F.col("area")).alias("rent"))


def city_rent_and_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market city: the median rent, its share of a net wage, and how many years of rent buy a flat."""
    rents = exact_medians(newest_rents(offers(spark, tables_dir)), ["city"], "rent").select(
        "city", "n", F.col("median").alias("median_rent_per_sqm"))
    rent = F.col("median_rent_per_sqm")
    return city_affordability_frame(spark, tables_dir).join(rents, "city", "left").select(
        "city", "median_unit_price", "net_wage", F.coalesce("n", F.lit(0)).alias("rents"), rent,
        F.try_divide(rent, "net_wage").alias("rent_wage_share"),
        (F.col("median_unit_price") / (12 * rent)).alias("years_to_buy"))


NEWEST_RENTS_SQL = """
WITH named AS (
  SELECT *, string_split(regexp_replace(file_name, '\\.csv$', ''), '_') AS t
  FROM offer_snapshots WHERE contains(file_name, 'rent')
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(t[4], '[0-9]{4}') AND regexp_full_match(t[5], '0?[1-9]|1[0-2]')
                 THEN make_date(CAST(t[4] AS INT), CAST(t[5] AS INT), 1) ELSE DATE '2024-01-01' END AS snapshot_date
  FROM named
), newest AS (
  SELECT * FROM dated QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY snapshot_date DESC, loaded_at DESC, row_no DESC, file_name DESC) = 1
)
SELECT city, price / square_meters AS rent FROM newest
WHERE price > 0 AND NOT isnan(price) AND square_meters > 10 AND square_meters < 500"""
