"""Yearly district figures from the published files that hold several years side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.plans.districts import measures
from marketseg.plans.tables import read_table
from marketseg.sources.statistics import unit_code

# A field with the semicolon that ends it; quoted fields may hold semicolons.
FIELD = r'("[^"]*(?:""[^"]*)*"|[^;"]*);'
# Column names end in the year and the unit, and the unit tells which statistic it is.
YEAR_AND_UNIT = r";([0-9]{4});\[([^\]]+)\]$"
UNITS = {"zł": "wage_stats", "szt.": "flat_sale_stats", "m2": "floor_area_stats"}


def _fields(line: Column) -> Column:
    quoted = F.regexp_extract_all(line, F.lit(FIELD), F.lit(1))
    return F.transform(quoted, lambda f: F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"')))


def published_values(files: DataFrame) -> DataFrame:
    """source, code, year, unit_name and value_text of every value in files with file_id and content.

    Where files or lines repeat a value, that of the highest file_id and then the last line counts.
    """
    # The header is parsed before the lines are spread out, so once a file instead of once a line.
    whole = files.select("file_id", F.split(F.regexp_replace("content", "^\uFEFF", ""), "\r?\n").alias("lines"))
    headed = whole.select("file_id", "lines", _fields(F.col("lines")[0]).alias("names"))
    rows = headed.select("file_id", "names", F.posexplode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line_no", "line"))
    rows = rows.where(F.col("line") != "").withColumn("cells", _fields(F.col("line")))

    def cell(name: str) -> Column:
        return F.get("cells", (F.array_position("names", name) - 1).cast("int"))

    values = rows.select("file_id", "line_no", unit_code(cell("Kod")).alias("code"), cell("Nazwa").alias("unit_name"),
                         F.posexplode(F.arrays_zip("names", "cells")).alias("column_no", "value"))
    unit = F.regexp_extract("value.names", YEAR_AND_UNIT, 2)
    source = F.coalesce(*(F.when(unit == u, F.lit(s)) for u, s in UNITS.items()))
    newest = F.max_by(F.struct("unit_name", F.col("value.cells").alias("value_text")), F.struct("file_id", "line_no", "column_no"))
    return (values.withColumn("source", source).where(F.col("source").isNotNull())
            .groupBy("source", "code", F.regexp_extract("value.names", YEAR_AND_UNIT, 1).cast("int").alias("year"))
            .agg(newest.alias("newest")).select("source", "code", "year", "newest.*"))


def yearly_growth(column: str) -> Column:
    """Growth since the row of the calendar year before; null without one, or if its value is 0."""
    years = Window.partitionBy("code").orderBy("year")
    return F.when(F.lag("year").over(years) == F.col("year") - 1, F.try_divide(F.col(column), F.lag(column).over(years)) - 1)


def district_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district and year: sales, flat size, net wage, income per square metre, and yearly growth."""
    yearly = measures(published_values(read_table(spark, tables_dir, "statistic_files")), ("code", "year"))
    return yearly.select("code", "year", "name", "transactions", "total_area", "net_wage", "mean_area", "income_per_area",
                         yearly_growth("net_wage").alias("wage_growth"), yearly_growth("transactions").alias("sales_growth"))
