"""Column expressions on small hand-made rows, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketseg.functions.dates import date_from_name_valid, is_rental, late_threshold, snapshot_date
from marketseg.functions.formatting import fixed_decimals
from marketseg.functions.numbers import net_wage, parse_decimal_text, parse_status, ratio_with_infinity, round_half_even
from marketseg.functions.text import capitalize_first, district_label, is_upper_case_name, name_key


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_snapshot_dates(spark):
    names = ["apartments_pl_2024_03.csv", "apartments_pl_2024_03_v2.csv", "apartments_pl_old.csv",
             "apartments_pl_2024_xx.csv", "apartments_pl_2023_8.csv", "apartments_pl_2024_13.csv",
             "apartments_pl_rent_2024_03.csv"]
    got = one_col(spark, names, "string", snapshot_date)
    d = dt.date
    assert got == [d(2024, 3, 1), d(2024, 3, 1), d(2024, 1, 1), d(2024, 1, 1), d(2023, 8, 1), d(2024, 1, 1), d(2024, 1, 1)]
    assert one_col(spark, names, "string", date_from_name_valid) == [True, True, False, False, True, False, False]
    assert one_col(spark, names, "string", is_rental) == [False] * 6 + [True]


def test_late_threshold_is_utc_instant(spark):
    got = one_col(spark, [dt.date(2024, 3, 1)], "date", late_threshold)[0]
    assert got.replace(tzinfo=None) == dt.datetime(2024, 5, 1)


def test_parse_decimal_text(spark):
    texts = ["10 250,75", "10 250,75", "10 250,75", None, "-", "b.d.", "", "7", "1.234,5", "\t12,5 "]
    assert one_col(spark, texts, "string", parse_decimal_text) == [
        10250.75, 10250.75, 10250.75, None, None, None, None, 7.0, None, 12.5]
    assert one_col(spark, texts, "string", parse_status) == [
        "ok", "ok", "ok", "null", "invalid", "invalid", "invalid", "ok", "invalid", "ok"]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [0.125, 0.545, 1.015, 2.675, 5923.745, -0.125]
    got = one_col(spark, values, "double", lambda c: round_half_even(c, 2))
    assert got == [float(np.round(v, 2)) for v in values]
    assert got[:3] == [0.12, 0.55, 1.01]
    assert one_col(spark, [8227.43], "double", net_wage) == [5923.75]


def test_ratio_with_infinity(spark):
    df = spark.createDataFrame([(60000.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (10.0, 4.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(ratio_with_infinity(F.col("a"), F.col("b"))).collect()]
    assert got == [float("inf"), None, float("-inf"), 2.5, None]


def test_name_keys(spark):
    names = ["Powiat m. st. Warszawa", "Powiat m. Łódź", None, "\tPowiat brzeski  ", "POWIAT Radom", ""]
    assert one_col(spark, names, "string", name_key) == ["warszawa", "łódź", "", "brzeski", "radom", ""]


def test_display_labels(spark):
    assert one_col(spark, ["zielona gora", "warszawa"], "string", capitalize_first) == ["Zielona gora", "Warszawa"]
    labels = one_col(spark, ["Powiat m. st. Warszawa", "Powiat m. Łódź", "Powiat brzeski"], "string", district_label)
    assert labels == ["Warszawa", "Łódź", "brzeski"]


def test_upper_case_names(spark):
    names = ["ŁÓDZKIE", "KUJAWSKO-POMORSKIE", "123", "Powiat x", ""]
    assert one_col(spark, names, "string", is_upper_case_name) == [True, True, False, False, False]


@pytest.mark.parametrize("value,digits,text", [(1000.25, 1, "1000.2"), (2.675, 2, "2.67"), (16765.79, 0, "16766"),
                                               (float("inf"), 1, "inf"), (1234567.891, 2, "1234567.89")])
def test_fixed_decimals(spark, value, digits, text):
    assert one_col(spark, [value], "double", lambda c: fixed_decimals(c, digits)) == [text]
