"""Offer snapshot sources.

Snapshots arrive as one table of offer lines, each tagged with the monthly file
it came from, or as the raw monthly CSV files. Both are read with a declared
schema and matched by column name, never by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketseg.functions.dates import is_rental, snapshot_date
from marketseg.functions.numbers import nan_to_null

OFFER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("square_meters", T.DoubleType()),
        T.StructField("rooms", T.LongType()),
        T.StructField("floor", T.LongType()),
        T.StructField("floor_count", T.LongType()),
        T.StructField("build_year", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("centre_distance", T.DoubleType()),
        T.StructField("ownership", T.StringType()),
        T.StructField("building_condition", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Columns the jobs use; the rest of the schema is read only when asked for.
OFFER_COLUMNS = (
    "file_name", "row_no", "id", "city", "square_meters",
    "latitude", "longitude", "price", "loaded_at",
)

# Column names of the raw monthly CSV files mapped to the table's names.
CSV_RENAMES = {"squareMeters": "square_meters", "centreDistance": "centre_distance",
               "floorCount": "floor_count", "buildYear": "build_year",
               "buildingCondition": "building_condition"}


def read_offer_table(spark: SparkSession, path: str, columns: Sequence[str] = OFFER_COLUMNS) -> DataFrame:
    """Read the offer snapshot table with the declared schema (parquet matches by name)."""
    return spark.read.schema(OFFER_SCHEMA).parquet(path).select(*columns)


def sale_rows(offers: DataFrame) -> DataFrame:
    """Rows of sale files only, each with the snapshot month taken from its file name."""
    return offers.where(~is_rental(F.col("file_name"))).withColumn(
        "snapshot_date", snapshot_date(F.col("file_name"))
    )


def nulls_for_nan(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in columns})


def _numbered(records: DataFrame) -> DataFrame:
    """Add file_name and row_no, each record's position in its file from 1.

    Records are numbered within their part of the file and moved on by the
    records of the parts before it, so no file passes through one task.
    """
    placed = records.withColumns({
        "_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start"), "_at": F.monotonically_increasing_id()})
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_file", "_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "_file", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(parts, ["_file", "_start"]).withColumns({
        "file_name": F.regexp_extract("_file", r"[^/]*$", 0), "row_no": F.col("_at") + F.col("_shift")}).drop("_file", "_start", "_at", "_shift")


def read_snapshot_csvs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw monthly snapshot CSV files into the offer table layout.

    Spark reads multi-file CSV by position, so files whose headers differ in
    order would be silently mixed up. Files are therefore grouped by their
    header line (reading it takes only each file's first line), each group is
    read as text in one scan, the groups are stacked by column name, and only
    then cast to the declared schema. A scan per header layout rather than per
    file keeps the plan small and lets Spark pack many small files into one
    task. Rental files are skipped; an empty selection is an error.
    file_name is the base name; row_no counts a file's records from 1, whatever else is read.
    """
    sale = [p for p in paths if "rent" not in p.rsplit("/", 1)[-1]]
    if not sale:
        raise FileNotFoundError("no sale snapshot file to read")
    reader = spark.read.option("header", True).option("inferSchema", False)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path in sale:
        layouts.setdefault(tuple(reader.csv(path).columns), []).append(path)
    frames = []
    for group in layouts.values():
        raw = reader.csv(group)
        raw = raw.withColumnsRenamed({k: v for k, v in CSV_RENAMES.items() if k in raw.columns})
        frames.append(_numbered(raw))
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    cols = []
    for field in OFFER_SCHEMA.fields:
        if field.name in stacked.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return stacked.select(*cols)
