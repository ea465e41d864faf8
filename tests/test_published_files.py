"""Jobs on raw offer files and multi-year statistics, rents and the price model. All file contents here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketseg.plans import offer_files, price_model, rents, trends
from marketseg.plans.offers import offers
from marketseg.sources.boundaries import parse_features
from tests.oracle import assert_same, duckdb_over


def test_offer_records(spark, tmp_path):
    content = ('﻿id,price,city,squareMeters,address,latitude,other\r\n'
               'a,100.5,lodz,50,"Long 1, flat ""2""\nrear",51.5,x\r\n'
               '\r\n'
               'b,cheap,lodz,50,,51.5,x\r\n'
               'c,1,lodz\r\n'
               'c,,,.5,"",-1.,\r\n')
    files = [(1, "in/rent/apartments_pl_2023_09.csv", content), (2, "in/apartments_pl_rent_2023_09.csv", content), (3, "x.csv", "")]
    spark.createDataFrame(files, "file_id long, path string, content string").write.parquet(f"{tmp_path}/offer_files.parquet")
    day = dt.date(2023, 9, 1)
    found = offer_files.load_offer_files(spark, str(tmp_path)).orderBy("record_no").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, "a", "lodz", day, 100.5, 50.0, 51.5, None, 'Long 1, flat "2"\nrear'), (1, 4, "c", None, day, None, 0.5, -1.0, None, None)]
    records = offer_files.offer_records(spark.createDataFrame([(1, "f_pl_2023_09.csv", content)], "file_id long, file_name string, content string"))
    assert {r.record_no: r.reason for r in records.collect() if r.reason} == {2: "price is not a number", 3: "3 fields instead of 7"}


def test_only_rental_files_fail(spark, tmp_path):
    spark.createDataFrame([(1, "a/rent.csv", "id")], "file_id long, path string, content string").write.parquet(f"{tmp_path}/offer_files.parquet")
    with pytest.raises(ValueError, match="no sale files"):
        offer_files.load_offer_files(spark, str(tmp_path))


def test_district_trends(spark, tmp_path):
    def file(unit, years, *lines):
        return "\n".join([";".join(['"Kod"', '"Nazwa"', *(f'"all;{y};[{unit}]"' for y in years)]) + ";", *lines, ""])

    files = [(1, file("zł", [2021, 2022, 2024], '0000000;"LAND";1;1;1;', '0201000;"District; a";1 000,00;2000;3000;')),
             (2, file("szt.", [2024, 2022, 2021], '0201000;"District a";30;20;10;', "0202000;District b;-;;5;")),
             (3, file("m2", [2021, 2022, 2024], "0201000;x;500;1000;1;")), (4, file("m2", [2024], "0201000;x;2;", "0201000;x;1500;"))]
    spark.createDataFrame(files, "file_id long, content string").write.parquet(f"{tmp_path}/statistic_files.parquet")
    found = trends.district_trends(spark, str(tmp_path)).orderBy("year").collect()
    assert [(r.code, r.year, r.name, r.transactions, r.total_area, r.net_wage, r.mean_area, r.income_per_area, r.wage_growth, r.sales_growth) for r in found] == [
        (201000, 2021, "District a", 10, 500, 720, 50, 172.8, None, None), (201000, 2022, "District a", 20, 1000, 1440, 50, 345.6, 1, 1),
        (201000, 2024, "District a", 30, 1500, 2160, 50, 518.4, None, None)]


def test_newest_rents_match_reference_sql(spark, sf001):
    assert_same(rents.newest_rents(offers(spark, sf001)), duckdb_over(sf001), rents.NEWEST_RENTS_SQL)


def test_city_rents(spark, sf001):
    by_city = {}
    for r in rents.newest_rents(offers(spark, sf001)).collect():
        by_city.setdefault(r.city, []).append(r.rent)
    for r in rents.city_rent_and_price(spark, sf001).collect():
        own = by_city.get(r.city, [])
        assert r.rents == len(own)
        assert (r.median_rent_per_sqm, r.years_to_buy) == pytest.approx((np.median(own), r.median_unit_price / 12 / np.median(own)))


def test_price_model_equals_least_squares_on_one_matrix(spark, sf001):
    rows = np.array([list(r) for r in price_model.price_terms(spark, sf001).collect()])
    for model, width in (("wage", 1), ("full", 5)):
        found = [r for r in price_model.wages_explain_prices(spark, sf001).collect() if r.model == model]
        terms = np.column_stack([np.ones(len(rows)), rows[:, 1:1 + width]])
        expected, left, *_ = np.linalg.lstsq(terms, rows[:, 0])
        assert [r.coefficient for r in found] == pytest.approx(expected, rel=1e-6)
        assert found[0].r_squared == pytest.approx(1 - left[0] / ((rows[:, 0] - rows[:, 0].mean()) ** 2).sum())
        assert found[0].offers == len(rows)


def test_dependent_terms_fail():
    x = np.array([[1.0, 2, 4], [2, 3, 6], [4, 1, 2], [0, 0, 0]])
    off = x - x.mean(axis=0)
    with pytest.raises(ValueError, match="not unique"):
        price_model.least_squares(x.mean(axis=0), off.T @ off)


def test_objects_of_another_type_are_no_features(spark):
    texts = [' {"type":"Feature","properties":{"nazwa":"a"}}', '{"type":"Topology","properties":{"nazwa":"b"}}', "[1]", "{", None]
    rows = parse_features(spark.createDataFrame([(t,) for t in texts], "feature string")).collect()
    assert [(r.is_object, r.is_feature, r.name) for r in rows] == [
        (True, True, "a"), (True, False, "b"), (False, False, ""), (False, False, ""), (False, False, "")]
