"""Display text: fixed decimals without grouping, rounded half to even on the double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(col: Column, digits: int) -> Column:
    """The value with a fixed number of decimals and no thousands separator.

    Infinity prints as 'inf' or '-inf'; NULL stays NULL.
    """
    text = F.regexp_replace(F.format_number(col, digits), ",", "")
    return (
        F.when(col == F.lit(float("inf")), F.lit("inf"))
        .when(col == F.lit(float("-inf")), F.lit("-inf"))
        .when(F.isnan(col), F.lit("nan"))
        .otherwise(text)
    )
