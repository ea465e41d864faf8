"""Streaming upkeep of current offers, city affordability and arrival counts.

Snapshot rows are read as a file stream in any arrival order. Per-offer state
is Spark's own streaming aggregation (the newest version of each id is the
maximum of a struct led by the ordering columns), kept in the state store
under the query's checkpoint, so a restarted query resumes without losing or
doubling rows. Each micro-batch writes a new committed version of its result
table; a replayed batch id resolves to its first commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.dates import is_rental, late_threshold, snapshot_date
from marketseg.operators.joins import join_null_safe
from marketseg.plans import offers as offer_jobs
from marketseg.plans.cities import CITY_AFFORDABILITY_SQL, affordability_rows, city_net_wages, city_profile
from marketseg.plans.offers import LATEST_CTE_SQL, SALE_CTE_SQL
from marketseg.session import work_dir
from marketseg.sources.sinks import latest_path, publish, read_latest_parquet
from marketseg.sources.snapshots import OFFER_SCHEMA

# The snapshot table inside a tables folder, as a pattern: a stream takes a single file only by one. It also matches a folder of part files.
SNAPSHOT_TABLE = "offer_snapshots[.]parquet"

CURRENT_COLUMNS = ("id", "city", "snapshot_date", "price", "square_meters", "loaded_at", "row_no",
                   "file_name", "latitude", "longitude")


def read_snapshot_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sale rows of the snapshot parquet files arriving in `folder`, dated from their file names."""
    reader = spark.readStream.schema(OFFER_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(folder)
    return rows.where(~is_rental(F.col("file_name"))).withColumn("snapshot_date", snapshot_date(F.col("file_name")))


def newest_per_offer(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest row of every id (NULL id is one id)."""
    order = offer_jobs.NEWEST_ORDER
    rest = [c for c in CURRENT_COLUMNS if c not in ("id",) + order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return stream.groupBy("id").agg(F.max(packed).alias("r")).select("id", "r.*")


def _merge_current(spark: SparkSession, root: str, updates: DataFrame, batch_id: int) -> None:
    prev = latest_path(spark, root, "current")
    table = updates.select(*CURRENT_COLUMNS)
    if prev:
        kept = join_null_safe(spark.read.parquet(prev), updates.select("id"), ["id"], "left_anti")
        table = kept.select(*CURRENT_COLUMNS).unionByName(table)
    publish(spark, root, "current", lambda p: table.write.parquet(p), batch_id)


def run_current_offers(
    spark: SparkSession, folder: str, root: str, wages: DataFrame | None = None, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process all available snapshot files, keeping the current-offers table under `root`.

    With `wages`, every batch also publishes the city affordability of the
    current offers (recomputed from the table, since a newer version can
    remove an offer counted before).
    """
    updates = newest_per_offer(read_snapshot_stream(spark, folder, file_glob, max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_current(spark, root, batch, batch_id)
        if wages is not None:
            current = read_latest_parquet(spark, root, "current")
            clean = offer_jobs.clean_offers(current)
            profile = city_profile(affordability_rows(clean, wages))
            publish(spark, root, "city_affordability", lambda p: profile.write.parquet(p), batch_id)

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_current_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_current_offers")
    run_current_offers(spark, f"{tables_dir}/{SNAPSHOT_TABLE}", root)
    return read_latest_parquet(spark, root, "current").select(
        "id", "city", "snapshot_date", "price", "square_meters", "loaded_at", "row_no"
    )


def stream_city_affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_city_affordability")
    wages = city_net_wages(spark, tables_dir).select("city", "net_wage").cache()
    run_current_offers(spark, f"{tables_dir}/{SNAPSHOT_TABLE}", root, wages=wages)
    return read_latest_parquet(spark, root, "city_affordability").select(
        "city", "offers", "median_unit_price", "median_wages_per_sqm", "mean_latitude", "mean_longitude", "net_wage"
    )


def arrival_counts(stream: DataFrame) -> DataFrame:
    """Streaming per-month counts of on-time and late rows and the latest load time."""
    late = F.col("loaded_at") >= late_threshold(F.col("snapshot_date"))
    return stream.groupBy("snapshot_date").agg(
        F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"),
        F.max("loaded_at").alias("max_loaded_at"),
    )


def run_arrivals(
    spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> None:
    counts = arrival_counts(read_snapshot_stream(spark, folder, file_glob, max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        publish(spark, root, "arrivals", lambda p: batch.write.parquet(p), batch_id)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_snapshot_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_snapshot_arrivals")
    run_arrivals(spark, f"{tables_dir}/{SNAPSHOT_TABLE}", root)
    return read_latest_parquet(spark, root, "arrivals")


# ------------------------------------------------------------------ reference SQL (DuckDB)
STREAM_CURRENT_OFFERS_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}
SELECT id, city, snapshot_date, price, square_meters, loaded_at, row_no FROM latest"""

STREAM_CITY_AFFORDABILITY_SQL = CITY_AFFORDABILITY_SQL

STREAM_SNAPSHOT_ARRIVALS_SQL = f"""
WITH {SALE_CTE_SQL},
flagged AS (
  SELECT snapshot_date, loaded_at,
         loaded_at >= (snapshot_date + INTERVAL 1 MONTH + INTERVAL 30 DAY) AT TIME ZONE 'UTC' AS late
  FROM sale)
SELECT snapshot_date, count(*) FILTER (WHERE NOT late) AS on_time_rows, count(*) FILTER (WHERE late) AS late_rows,
       max(loaded_at) AS max_loaded_at
FROM flagged GROUP BY snapshot_date"""
