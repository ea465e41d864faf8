"""Offer snapshot jobs: file dating, landing, newest versions, outliers and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.dates import date_from_name_valid, is_rental, late_threshold, snapshot_date
from marketseg.functions.numbers import nan_to_null
from marketseg.operators.dedup import latest_per_key
from marketseg.operators.quantiles import exact_medians
from marketseg.plans.tables import table_path
from marketseg.session import keep_small, work_dir
from marketseg.sources.snapshots import nulls_for_nan, read_offer_table, sale_rows

# Newest version of an offer: latest snapshot month, then load time, line and file.
NEWEST_ORDER = ("snapshot_date", "loaded_at", "row_no", "file_name")

# Plausible unit price (PLN per m2) and floor area (m2); all bounds are strict.
UNIT_PRICE_BOUNDS = (1000.0, 50000.0)
AREA_BOUNDS = (10.0, 500.0)

LATEST_COLUMNS = ("id", "file_name", "row_no", "city", "snapshot_date", "price",
                  "square_meters", "latitude", "longitude", "loaded_at")


def offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_offer_table(spark, table_path(tables_dir, "offer_snapshots"))


# ------------------------------------------------------------------ file dates
def file_dates(offer_rows: DataFrame) -> DataFrame:
    """One row per snapshot file: rental flag, month it stands for and its row count."""
    name = F.col("file_name")
    return offer_rows.groupBy("file_name").agg(F.count("*").alias("rows")).select(
        "file_name",
        is_rental(name).alias("is_rental"),
        snapshot_date(name).alias("snapshot_date"),
        date_from_name_valid(name).alias("date_from_name"),
        "rows",
    )


def snapshot_file_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_dates(offers(spark, tables_dir))


# ------------------------------------------------------------------ landing
def landing_rows(offer_rows: DataFrame) -> DataFrame:
    """Typed sale rows with their snapshot month; NaN becomes NULL, exact copies kept."""
    rows = nulls_for_nan(sale_rows(offer_rows), ["price", "square_meters", "latitude", "longitude"])
    return rows.select("file_name", "row_no", "id", "city", "snapshot_date", "price",
                       F.col("square_meters").alias("area"), "latitude", "longitude", "loaded_at")


def write_landing(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write landing rows partitioned by snapshot month; fails when there is nothing to write."""
    if rows.isEmpty():
        raise ValueError("no sale snapshot rows to load")
    rows.write.mode("errorifexists").partitionBy("snapshot_date").parquet(out_dir)
    return rows.sparkSession.read.parquet(out_dir).select(*rows.columns)


def load_offer_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every sale snapshot row as a date-partitioned table in the shared work folder."""
    return write_landing(landing_rows(offers(spark, tables_dir)), work_dir(spark, "offer_landing"))


# ------------------------------------------------------------------ newest versions
def latest_offers(offer_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The newest sale row of each offer id, whole and before any outlier filtering."""
    rows = sale_rows(offer_rows).select(*LATEST_COLUMNS, *extra)
    return latest_per_key(rows, ["id"], NEWEST_ORDER)


def keep_latest_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_offers(offers(spark, tables_dir))


def _unit_price() -> F.Column:
    return F.try_divide(nan_to_null(F.col("price")), nan_to_null(F.col("square_meters")))


def _in_bounds() -> F.Column:
    up, area = _unit_price(), nan_to_null(F.col("square_meters"))
    lo, hi = UNIT_PRICE_BOUNDS
    alo, ahi = AREA_BOUNDS
    return F.coalesce((up > lo) & (up < hi) & (area > alo) & (area < ahi), F.lit(False))


def plausible_prices(rows: DataFrame) -> DataFrame:
    """The rows with a plausible unit price and area, and their unit_price."""
    return rows.where(_in_bounds()).withColumn("unit_price", _unit_price())


def clean_offers(latest: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Newest rows with a plausible unit price and area (deduplicate first, then filter)."""
    return latest.where(_in_bounds()).select(
        "id", "city", "snapshot_date", "price", F.col("square_meters").alias("area"),
        _unit_price().alias("unit_price"),
        nan_to_null(F.col("latitude")).alias("latitude"),
        nan_to_null(F.col("longitude")).alias("longitude"), *extra,
    )


def filter_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_offers(latest_offers(offers(spark, tables_dir)))


def rejected_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest rows dropped by the outlier filter, with the first reason that applies."""
    latest = latest_offers(offers(spark, tables_dir))
    area, price = nan_to_null(F.col("square_meters")), nan_to_null(F.col("price"))
    up = _unit_price()
    lo, hi = UNIT_PRICE_BOUNDS
    alo, ahi = AREA_BOUNDS
    reason = (
        F.when(area.isNull(), F.lit("missing_area"))
        .when(price.isNull(), F.lit("missing_price"))
        .when((area <= alo) | (area >= ahi), F.lit("area"))
        .when(up.isNull() | (up <= lo) | (up >= hi), F.lit("unit_price"))
    )
    sm = F.col("square_meters")
    shown = F.when(sm.isNull() | (sm == 0), F.lit(None).cast("double")).otherwise(F.col("price") / sm)
    return latest.where(~_in_bounds()).select(
        "id", "city", "price", "square_meters", shown.alias("unit_price"), reason.alias("reason")
    )


def count_clean_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows, newest offers and clean offers, as one row."""
    rows = offers(spark, tables_dir)
    latest = latest_offers(rows)
    none = F.lit(None).cast("long")
    sale = rows.where(~is_rental(F.col("file_name"))).agg(
        F.count("*").alias("sale_rows"), none.alias("offers_latest"), none.alias("offers_clean")
    )
    counted = latest.agg(
        none.alias("sale_rows"), F.count("*").alias("offers_latest"), F.count_if(_in_bounds()).alias("offers_clean")
    )
    # Two one-row aggregates folded into one row without a join.
    return sale.unionByName(counted).agg(
        F.max("sale_rows").alias("sale_rows"),
        F.max("offers_latest").alias("offers_latest"),
        F.max("offers_clean").alias("offers_clean"),
    )


# ------------------------------------------------------------------ quality
def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file, counts of the defects that cleaning has to handle."""
    rows = offers(spark, tables_dir)
    price, area = F.col("price"), F.col("square_meters")
    up = F.try_divide(price, area)
    lo, hi = UNIT_PRICE_BOUNDS
    alo, ahi = AREA_BOUNDS
    has_values = price.isNotNull() & area.isNotNull()
    fails = ~F.coalesce((up > lo) & (up < hi) & (area > alo) & (area < ahi), F.lit(False))
    late = F.col("loaded_at") >= late_threshold(snapshot_date(F.col("file_name")))
    per_line = rows.groupBy("file_name", "row_no").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("city").isNull()).alias("null_city"),
        F.count_if(price.isNull()).alias("null_price"),
        F.count_if(F.isnan(price)).alias("nan_price"),
        F.count_if(area.isNull()).alias("null_area"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("null_position"),
        F.count_if(has_values & fails).alias("out_of_bounds"),
        F.count_if(late).alias("late_rows"),
    )
    sums = ["null_id", "null_city", "null_price", "nan_price", "null_area", "null_position",
            "out_of_bounds", "late_rows"]
    return per_line.groupBy("file_name").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count("*")).alias("repeated_lines"),
        *[F.sum(c).alias(c) for c in sums],
    )


# ------------------------------------------------------------------ months
def monthly_versions(offer_rows: DataFrame) -> DataFrame:
    """The newest sale row of each (offer id, snapshot month)."""
    rows = sale_rows(offer_rows).select(*LATEST_COLUMNS)
    return latest_per_key(rows, ["id", "snapshot_date"], ("loaded_at", "row_no", "file_name"))


def monthly_clean(offer_rows: DataFrame) -> DataFrame:
    return clean_offers(monthly_versions(offer_rows))


def monthly_city_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: offers, exact median and mean unit price."""
    rows = monthly_clean(offers(spark, tables_dir)).where(F.col("city").isNotNull())
    rows = rows.select("city", "snapshot_date", "unit_price").persist()
    med = exact_medians(rows, ["city", "snapshot_date"], "unit_price",
                        extra={"mean_unit_price": F.avg("unit_price")})
    prices = keep_small(med.select(
        "city", "snapshot_date", F.col("n").alias("offers"),
        F.col("median").alias("median_unit_price"), "mean_unit_price",
    ))
    rows.unpersist()
    return prices


def offer_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer: months listed, first and last price, and the number of price changes.

    Versions are first reduced to one per (id, month), so every id holds at
    most one row per snapshot month before the window over its dates.
    """
    from pyspark.sql import Window

    v = monthly_versions(offers(spark, tables_dir)).withColumn("price", nan_to_null(F.col("price")))
    w = Window.partitionBy("id").orderBy("snapshot_date")
    prev = F.lag("price").over(w)
    changed = v.withColumn("_chg", F.coalesce((prev.isNotNull() & F.col("price").isNotNull() & (prev != F.col("price"))), F.lit(False)))
    return changed.groupBy("id").agg(
        F.max_by("city", "snapshot_date").alias("city"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count("*").alias("months"),
        F.min_by("price", "snapshot_date").alias("first_price"),
        F.max_by("price", "snapshot_date").alias("last_price"),
        F.count_if("_chg").alias("price_changes"),
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the tables registered as views under their own
# names, what the job of the same name returns. Tests compare the two.

SNAPSHOT_DATE_VALID_SQL = r"""coalesce(
    regexp_full_match(string_split(regexp_replace(file_name, '\.csv$', ''), '_')[3], '[0-9]{4}')
    AND regexp_full_match(string_split(regexp_replace(file_name, '\.csv$', ''), '_')[4], '[0-9]{1,2}')
    AND TRY_CAST(string_split(regexp_replace(file_name, '\.csv$', ''), '_')[4] AS INTEGER) BETWEEN 1 AND 12,
    false)"""

SNAPSHOT_DATE_SQL = f"""CASE WHEN {SNAPSHOT_DATE_VALID_SQL}
    THEN make_date(TRY_CAST(string_split(regexp_replace(file_name, '\\.csv$', ''), '_')[3] AS INTEGER),
                   TRY_CAST(string_split(regexp_replace(file_name, '\\.csv$', ''), '_')[4] AS INTEGER), 1)
    ELSE DATE '2024-01-01' END"""

SALE_CTE_SQL = f"""sale AS (
  SELECT *, {SNAPSHOT_DATE_SQL} AS snapshot_date
  FROM offer_snapshots WHERE NOT contains(file_name, 'rent'))"""

LATEST_CTE_SQL = """latest AS (
  SELECT id, file_name, row_no, city, snapshot_date, price, square_meters, latitude, longitude, loaded_at
  FROM sale
  QUALIFY row_number() OVER (PARTITION BY id
                             ORDER BY snapshot_date DESC, loaded_at DESC, row_no DESC, file_name DESC) = 1)"""

IN_BOUNDS_SQL = """coalesce(NOT isnan(price) AND NOT isnan(square_meters)
    AND square_meters > 10 AND square_meters < 500
    AND price / square_meters > 1000 AND price / square_meters < 50000, false)"""


def clean_cte_sql(name: str, source: str) -> str:
    return f"""{name} AS (
  SELECT id, city, snapshot_date, price, square_meters AS area, price / square_meters AS unit_price,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude
  FROM {source} WHERE {IN_BOUNDS_SQL})"""


CLEAN_CTE_SQL = clean_cte_sql("clean", "latest")

MONTHLY_CTE_SQL = """mv AS (
  SELECT id, file_name, row_no, city, snapshot_date, price, square_meters, latitude, longitude, loaded_at
  FROM sale
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_date
                             ORDER BY loaded_at DESC, row_no DESC, file_name DESC) = 1)"""

MONTHLY_CLEAN_CTE_SQL = clean_cte_sql("mclean", "mv")

SNAPSHOT_FILE_DATES_SQL = f"""
SELECT file_name, contains(file_name, 'rent') AS is_rental, {SNAPSHOT_DATE_SQL} AS snapshot_date,
       {SNAPSHOT_DATE_VALID_SQL} AS date_from_name, count(*) AS rows
FROM offer_snapshots GROUP BY file_name"""

LOAD_OFFER_SNAPSHOTS_SQL = f"""
WITH {SALE_CTE_SQL}
SELECT file_name, row_no, id, city, snapshot_date,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CASE WHEN isnan(square_meters) THEN NULL ELSE square_meters END AS area,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude, loaded_at
FROM sale"""

KEEP_LATEST_OFFERS_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}
SELECT * FROM latest"""

FILTER_PRICE_OUTLIERS_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}, {CLEAN_CTE_SQL}
SELECT * FROM clean"""

COUNT_CLEAN_OFFERS_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}, {CLEAN_CTE_SQL}
SELECT (SELECT count(*) FROM sale) AS sale_rows, (SELECT count(*) FROM latest) AS offers_latest,
       (SELECT count(*) FROM clean) AS offers_clean"""

REJECTED_OFFERS_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}
SELECT id, city, price, square_meters,
       CASE WHEN square_meters IS NULL OR square_meters = 0 THEN NULL ELSE price / square_meters END AS unit_price,
       CASE WHEN square_meters IS NULL OR isnan(square_meters) THEN 'missing_area'
            WHEN price IS NULL OR isnan(price) THEN 'missing_price'
            WHEN square_meters <= 10 OR square_meters >= 500 THEN 'area'
            ELSE 'unit_price' END AS reason
FROM latest WHERE NOT {IN_BOUNDS_SQL}"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
SELECT file_name, count(*) AS rows, count(*) - count(DISTINCT row_no) AS repeated_lines,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) FILTER (WHERE square_meters IS NULL) AS null_area,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_position,
       count(*) FILTER (WHERE price IS NOT NULL AND square_meters IS NOT NULL AND NOT {IN_BOUNDS_SQL}) AS out_of_bounds,
       count(*) FILTER (WHERE loaded_at >= ({SNAPSHOT_DATE_SQL} + INTERVAL 1 MONTH + INTERVAL 30 DAY)
                                           AT TIME ZONE 'UTC') AS late_rows
FROM offer_snapshots GROUP BY file_name"""

MONTHLY_CITY_PRICES_SQL = f"""
WITH {SALE_CTE_SQL}, {MONTHLY_CTE_SQL}, {MONTHLY_CLEAN_CTE_SQL}
SELECT city, snapshot_date, count(*) AS offers, median(unit_price) AS median_unit_price,
       avg(unit_price) AS mean_unit_price
FROM mclean WHERE city IS NOT NULL GROUP BY city, snapshot_date"""

OFFER_LIFETIMES_SQL = f"""
WITH {SALE_CTE_SQL}, {MONTHLY_CTE_SQL},
lagged AS (
  SELECT id, city, snapshot_date, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         lag(CASE WHEN isnan(price) THEN NULL ELSE price END) OVER (PARTITION BY id ORDER BY snapshot_date) AS prev
  FROM mv)
SELECT id, arg_max_null(city, snapshot_date) AS city, min(snapshot_date) AS first_seen,
       max(snapshot_date) AS last_seen, count(*) AS months,
       arg_min_null(price, snapshot_date) AS first_price, arg_max_null(price, snapshot_date) AS last_price,
       count(*) FILTER (WHERE prev IS NOT NULL AND price IS NOT NULL AND prev <> price) AS price_changes
FROM lagged GROUP BY id"""
