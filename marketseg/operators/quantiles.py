"""Exact per-group medians that stay distributed under skew.

Spark's `median` keeps every distinct value of a group in one buffer, so a
group with a third of all rows would have to fit in a single task. Here one
aggregate sketches the values and gives two bounds close around the middle
rank. Counting the rows below the lower bound then leaves only the few values
between the bounds to be ranked. Groups of all sizes take the same steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketseg.operators.joins import join_null_safe

# The sketch's ranks are off by at most n / ACCURACY. The bounds lie four times as far from the middle.
ACCURACY = 1000


def exact_medians(df: DataFrame, groups: Sequence[str], value: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per group: n, lower and upper middle values and their mean (the exact median).

    Returns `groups` + [n, lower_middle, upper_middle, median] + the `extra`
    aggregates (name -> aggregate expression over the group's rows that have
    a value). NULL values are ignored; groups without values are absent. NULL
    group keys form their own group.
    """
    groups, extra = list(groups), extra or {}
    valued = df.where(F.col(value).isNotNull())
    near = [0.5 - 4 / ACCURACY, 0.5 + 4 / ACCURACY]
    profile = valued.groupBy(*groups).agg(
        F.count("*").alias("n"), F.percentile_approx(value, near, ACCURACY).alias("_near"), *[agg.alias(name) for name, agg in extra.items()]
    ).where("n > 0")
    bounds = profile.select(*groups, "n", "_near")
    below = F.col(value) < F.col("_near")[0]
    counted = (join_null_safe(valued.select(*groups, value), bounds, groups) if groups else valued.select(value).crossJoin(bounds)).where(
        F.col(value) <= F.col("_near")[1]).groupBy(*groups, F.when(~below, F.col(value)).alias("_v")).agg(F.count("*").alias("_c"), F.first("n").alias("n"))
    # The rows below the lower bound have no _v and come first.
    in_order = Window.partitionBy(*groups).orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_end", F.sum("_c").over(in_order)).where("_v IS NOT NULL")

    def value_at(rank: Column) -> Column:
        found = F.max(F.when((F.col("_end") - F.col("_c") <= rank) & (rank < F.col("_end")), F.col("_v")))
        return F.coalesce(found, F.raise_error(F.lit("the middle value lies outside the sketched bounds")))

    middles = ranked.groupBy(*groups).agg(
        value_at(F.floor((F.col("n") - 1) / 2)).alias("lower_middle"), value_at(F.floor(F.col("n") / 2)).alias("upper_middle"))
    result = join_null_safe(middles, profile, groups) if groups else middles.crossJoin(profile)
    return result.select(*groups, "n", "lower_middle", "upper_middle", ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias("median"), *extra)
