"""Median prices over the last months, answered from a stored summary per city and month.

The store keeps each month's newest offer rows and one quantile sketch per city. A load rewrites only
the months that its rows fall into: late rows may replace earlier ones, which a sketch alone could not
undo. Windows of several months merge the sketches and read no offers. New months become visible
together, when the list of stored months is committed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.operators.dedup import latest_per_key
from marketseg.plans.offers import offers, plausible_prices
from marketseg.plans.price_history import load_months
from marketseg.session import work_dir
from marketseg.sources.sinks import latest_path, publish
from marketseg.sources.snapshots import sale_rows

# Items a sketch keeps at its top level. Ranks are then off by about 0.3 % of the rows, and exact for small groups.
SKETCH_SIZE = 2000
PRICE_COLUMNS = ("id", "file_name", "row_no", "city", "snapshot_date", "price", "square_meters", "loaded_at")
SUMMARY_SCHEMA = "city string, snapshot_date date, offers bigint, sketch binary"


def _months(spark: SparkSession, root: str) -> dict[dt.date, tuple[str, str]]:
    """The folders with the rows and the summaries of each stored month, as last committed."""
    path = latest_path(spark, root, "months")
    return {} if path is None else {r.month: (r.rows, r.summaries) for r in spark.read.parquet(path).collect()}


def summarize_prices(rows: DataFrame) -> DataFrame:
    """Offers and a sketch of their unit prices, per city and month; implausible rows and rows without a city are left out."""
    return plausible_prices(rows).filter("city IS NOT NULL").groupBy("city", "snapshot_date").agg(
        F.count("*").alias("offers"), F.kll_sketch_agg_double("unit_price", F.lit(SKETCH_SIZE)).alias("sketch"))


def load_rows(spark: SparkSession, root: str, batch: DataFrame) -> list[dt.date]:
    """Merge the offer rows of one load into the store under `root`, and return the months renewed."""
    rows, held = sale_rows(batch).select(*PRICE_COLUMNS), _months(spark, root)
    touched = sorted(r.snapshot_date for r in rows.select("snapshot_date").distinct().collect())
    if not touched:
        return []
    # New and stored rows are compared in one go, so that each moves once.
    seen = rows
    if stored := [held[m][0] for m in touched if m in held]:
        seen = rows.unionByName(spark.read.schema(rows.schema).parquet(*stored))
    merged = latest_per_key(seen, ["id", "snapshot_date"], ("loaded_at", "row_no", "file_name"))
    folder, month = f"{root}/loads/{uuid.uuid4().hex}", F.col("snapshot_date").alias("month")
    merged.select("*", month).write.partitionBy("month").parquet(f"{folder}/rows")
    # A row without a city stands for each month, so that a month without plausible offers has a folder as well.
    marks = spark.createDataFrame([(None, m, 0, None) for m in touched], SUMMARY_SCHEMA)
    summaries = summarize_prices(spark.read.schema(rows.schema).parquet(f"{folder}/rows")).unionByName(marks)
    summaries.select("*", month).repartition("month").write.partitionBy("month").parquet(f"{folder}/summaries")
    listed = held | {m: (f"{folder}/rows/month={m}", f"{folder}/summaries/month={m}") for m in touched}
    publish(spark, root, "months", lambda path: spark.createDataFrame(
        [(m, *paths) for m, paths in sorted(listed.items())], "month date, rows string, summaries string").coalesce(1).write.parquet(path))
    return touched


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries as last committed: city, snapshot_date, offers and sketch."""
    paths = [summaries for _, summaries in _months(spark, root).values()]
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SUMMARY_SCHEMA)
    return stored.filter("city IS NOT NULL")


def rolling_medians(summaries: DataFrame, months: int = 3) -> DataFrame:
    """Offers and their median unit price in the `months` calendar months up to each city's month with offers."""
    ends = F.explode(F.array(*(F.add_months("snapshot_date", i) for i in range(months)))).alias("end")
    merged = summaries.select("*", ends).groupBy("city", "end").agg(
        F.max("snapshot_date").alias("snapshot_date"), F.sum("offers").alias("offers"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.filter("snapshot_date = end").select(
        "city", "snapshot_date", "offers", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_unit_price"))


def rolling_city_medians(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all snapshot rows month by month, as they arrived, into the store under `root`, and return the three-month medians."""
    root, rows = root or work_dir(spark, "rolling_city_medians"), offers(spark, tables_dir)
    for start, end in load_months(rows):
        load_rows(spark, root, rows.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))))
    return rolling_medians(read_summaries(spark, root))
