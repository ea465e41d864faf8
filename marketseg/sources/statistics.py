"""Published statistics tables: one row per territorial unit, values as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every column is read as text; numbers are parsed later so that bad values
# can be quarantined instead of failing the read.
STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("unit_code", T.StringType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
)

# The three tables by the measure they publish.
STATISTICS_TABLES = {
    "flat_sale_stats": "transactions",
    "floor_area_stats": "total_area",
    "wage_stats": "gross_wage",
}


def read_statistics_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one statistics table with an all-text schema."""
    return spark.read.schema(STATISTICS_SCHEMA).parquet(path)


def read_statistics_csv(spark: SparkSession, path: str, measure_header: str) -> DataFrame:
    """Read a published ';'-separated statistics file into the same layout.

    The files quote their headers, which themselves contain ';', and end every
    line with ';', which makes an empty trailing column. The measure column is
    picked by its full header text and all values stay text.
    """
    raw = spark.read.option("sep", ";").option("header", True).option("inferSchema", False).csv(path)
    return raw.select(
        F.col("Kod").alias("unit_code"),
        F.col("Nazwa").alias("unit_name"),
        F.col(f"`{measure_header}`").alias("value_text"),
    )


def unit_code(col):
    """Unit code as a number: zero-padded digits compare as integers."""
    return col.cast("long")
