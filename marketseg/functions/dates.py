"""Date expressions: snapshot month from a file name and the late-arrival rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month given to files whose name carries no usable year and month.
DEFAULT_SNAPSHOT_DATE = dt.date(2024, 1, 1)

# A row is late when loaded this many days or more after its month has ended.
LATE_AFTER_DAYS = 30


def _name_tokens(file_name: Column) -> Column:
    return F.split(F.regexp_replace(file_name, r"\.csv$", ""), "_")


def date_from_name_valid(file_name: Column, year_token: int = 2) -> Column:
    """True when the '_' token at `year_token` (from 0) is a 4-digit year and the next one a month 1 to 12."""
    tokens = _name_tokens(file_name)
    year, month = F.get(tokens, year_token), F.get(tokens, year_token + 1)
    month_ok = month.rlike(r"^[0-9]{1,2}$") & F.coalesce(
        F.when(month.rlike(r"^[0-9]{1,2}$"), month.cast("int").between(1, 12)), F.lit(False)
    )
    return F.coalesce(year.rlike(r"^[0-9]{4}$") & month_ok, F.lit(False))


def snapshot_date(file_name: Column, default: dt.date = DEFAULT_SNAPSHOT_DATE, year_token: int = 2) -> Column:
    """First day of the month named by 'prefix_pl_YYYY_MM[...].csv', else the default."""
    tokens = _name_tokens(file_name)
    parsed = F.make_date(F.get(tokens, year_token).cast("int"), F.get(tokens, year_token + 1).cast("int"), F.lit(1))
    return F.when(date_from_name_valid(file_name, year_token), parsed).otherwise(F.lit(default))


def is_rental(file_name: Column) -> Column:
    """Rental files carry monthly rents, not sale prices; their names contain 'rent'."""
    return file_name.contains("rent")


def late_threshold(snapshot: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """UTC instant from which a row of the snapshot month counts as loaded late."""
    next_month = F.add_months(snapshot, 1)
    start = F.make_timestamp(
        F.year(next_month), F.month(next_month), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    return start + F.make_interval(days=F.lit(days))
