"""Global positions without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned by the ordering column, each partition
counts its rows, the (tiny) list of partition counts gives each partition's
offset, and rows are numbered within their partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketseg.session import materialize


def add_ordinal(df: DataFrame, order_col: str, name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add `name`: the 0-based position of each row when ordered by `order_col`.

    `order_col` must be unique and not NULL.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range boundaries come from a sample, so the rows are written once: counting and numbering must see the same partitions.
    ranged = materialize(df.repartitionByRange(n, F.col(order_col)).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)))
    return (
        local.join(offsets, "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") - 1).cast("long"))
        .drop("_part", "_local", "_offset")
    )
