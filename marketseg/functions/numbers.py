"""Numeric expressions: published-number parsing, rounding and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketseg.functions.text import remove_unicode_space

# A plain decimal number after white space removal and comma-to-point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Share of a gross wage left after tax and contributions.
NET_WAGE_FACTOR = 0.72


def normalized_decimal_text(col: Column) -> Column:
    """Published value text with all white space removed and the decimal comma as a point."""
    return F.translate(remove_unicode_space(col), ",", ".")


def parse_decimal_text(col: Column) -> Column:
    """Parse published text ('10 250,75') to a double; anything else gives NULL."""
    text = normalized_decimal_text(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def parse_status(col: Column) -> Column:
    """'ok', 'null' for missing text, or 'invalid' for text that is not a number."""
    text = normalized_decimal_text(col)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(text.rlike(PLAIN_DECIMAL), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def nan_to_null(col: Column) -> Column:
    """Turn NaN into NULL so that filters and averages skip it."""
    return F.when(~F.isnan(col), col)


def round_half_even(col: Column, digits: int) -> Column:
    """Round by scaling the double, rounding half to even and unscaling (as NumPy does)."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def net_wage(gross: Column, factor: float = NET_WAGE_FACTOR) -> Column:
    """Net monthly wage: gross times the factor, rounded half to even to 2 decimals."""
    return round_half_even(gross * F.lit(factor), 2)


def ratio_with_infinity(num: Column, den: Column) -> Column:
    """num / den where x / 0 is a signed infinity and 0 / 0 is NULL."""
    inf = F.lit(float("inf"))
    return (
        F.when(den.isNull() | num.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num > 0, inf)
        .when(num < 0, -inf)
    )
