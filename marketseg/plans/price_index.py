"""How asking prices move, told from the same flats in neighbouring months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.plans.offers import MONTHLY_CLEAN_CTE_SQL, MONTHLY_CTE_SQL, SALE_CTE_SQL, monthly_clean, offers


def chained_index(rows: DataFrame) -> DataFrame:
    """Price index per city and month from rows with id, city, snapshot_date and price, one per id and month.

    A pair is an offer's price in a month and in the calendar month before, in the same city. Their
    ratios' geometric mean moves the index, which starts at 100 in the city's first month and ends
    (null) with the first later month that has no pairs. Rows without a city or an id take no part.
    """
    of_offer = Window.partitionBy("id").orderBy("snapshot_date")
    follows = (F.lag("snapshot_date").over(of_offer) == F.add_months("snapshot_date", -1)) & (F.lag("city").over(of_offer) == F.col("city"))
    moved = rows.filter("id IS NOT NULL").select("city", "snapshot_date", F.when(follows, F.ln(F.col("price") / F.lag("price").over(of_offer))).alias("move"))
    months = moved.filter("city IS NOT NULL").groupBy("city", "snapshot_date").agg(F.count("move").alias("pairs"), F.avg("move").alias("move"))
    # One row per city and month, so a city's window stays small.
    so_far = Window.partitionBy("city").orderBy("snapshot_date")
    broken = F.count_if(F.col("move").isNull()).over(so_far) > 1
    return months.select("city", "snapshot_date", "pairs", F.exp("move").alias("month_ratio"),
                         F.when(~broken, 100 * F.exp(F.coalesce(F.sum("move").over(so_far), F.lit(0.0)))).alias("price_index"))


def city_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price index of each city, undisturbed by which flats happen to be on offer."""
    return chained_index(monthly_clean(offers(spark, tables_dir)))


CITY_PRICE_INDEX_SQL = f"""
WITH {SALE_CTE_SQL}, {MONTHLY_CTE_SQL}, {MONTHLY_CLEAN_CTE_SQL},
listed AS (SELECT * FROM mclean WHERE city IS NOT NULL AND id IS NOT NULL),
months AS (
  SELECT b.city, b.snapshot_date, count(a.price) AS pairs, exp(avg(ln(b.price / a.price))) AS month_ratio
  FROM listed b LEFT JOIN listed a ON a.id = b.id AND a.city = b.city AND a.snapshot_date = b.snapshot_date - INTERVAL 1 MONTH
  GROUP BY b.city, b.snapshot_date)
SELECT city, snapshot_date, pairs, month_ratio,
       CASE WHEN count(*) FILTER (WHERE pairs = 0) OVER w <= 1 THEN 100 * exp(coalesce(sum(ln(month_ratio)) OVER w, 0)) END AS price_index
FROM months WINDOW w AS (PARTITION BY city ORDER BY snapshot_date)"""
