"""Every job that has reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from marketseg.plans import boundaries, cities, districts, ingest, map_districts, offers, price_history, price_index
from marketseg.streaming import offers as streaming
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_over

CASES = {
    "snapshot_file_dates": (offers.snapshot_file_dates, offers.SNAPSHOT_FILE_DATES_SQL),
    "load_offer_snapshots": (offers.load_offer_snapshots, offers.LOAD_OFFER_SNAPSHOTS_SQL),
    "keep_latest_offers": (offers.keep_latest_offers, offers.KEEP_LATEST_OFFERS_SQL),
    "filter_price_outliers": (offers.filter_price_outliers, offers.FILTER_PRICE_OUTLIERS_SQL),
    "count_clean_offers": (offers.count_clean_offers, offers.COUNT_CLEAN_OFFERS_SQL),
    "rejected_offers": (offers.rejected_offers, offers.REJECTED_OFFERS_SQL),
    "snapshot_quality_report": (offers.snapshot_quality_report, offers.SNAPSHOT_QUALITY_REPORT_SQL),
    "monthly_city_prices": (offers.monthly_city_prices, offers.MONTHLY_CITY_PRICES_SQL),
    "offer_lifetimes": (offers.offer_lifetimes, offers.OFFER_LIFETIMES_SQL),
    "city_net_wages": (cities.city_net_wages, cities.CITY_NET_WAGES_SQL),
    "offer_affordability": (cities.offer_affordability, cities.OFFER_AFFORDABILITY_SQL),
    "city_affordability": (cities.city_affordability, cities.CITY_AFFORDABILITY_SQL),
    "unmatched_offer_cities": (cities.unmatched_offer_cities, cities.UNMATCHED_OFFER_CITIES_SQL),
    "monthly_city_affordability": (cities.monthly_city_affordability, cities.MONTHLY_CITY_AFFORDABILITY_SQL),
    "drop_rollup_units": (districts.drop_rollup_units, districts.DROP_ROLLUP_UNITS_SQL),
    "parse_statistic_values": (districts.parse_statistic_values, districts.PARSE_STATISTIC_VALUES_SQL),
    "load_district_statistics": (districts.load_district_statistics, districts.LOAD_DISTRICT_STATISTICS_SQL),
    "district_measures": (districts.district_measures, districts.DISTRICT_MEASURES_SQL),
    "top_volume_districts": (districts.top_volume_districts, districts.TOP_VOLUME_DISTRICTS_SQL),
    "standardize_district_features": (districts.standardize_district_features, districts.STANDARDIZE_DISTRICT_FEATURES_SQL),
    "district_seed_centroids": (districts.district_seed_centroids, districts.DISTRICT_SEED_CENTROIDS_SQL),
    "assign_nearest_centroid": (districts.assign_nearest_centroid, districts.ASSIGN_NEAREST_CENTROID_SQL),
    "update_centroids_once": (districts.update_centroids_once, districts.UPDATE_CENTROIDS_ONCE_SQL),
    "refresh_current_offers": (ingest.refresh_current_offers, ingest.REFRESH_CURRENT_OFFERS_SQL),
    "resume_snapshot_ingest": (ingest.resume_snapshot_ingest, ingest.RESUME_SNAPSHOT_INGEST_SQL),
    "stream_current_offers": (streaming.stream_current_offers, streaming.STREAM_CURRENT_OFFERS_SQL),
    "stream_city_affordability": (streaming.stream_city_affordability, streaming.STREAM_CITY_AFFORDABILITY_SQL),
    "stream_snapshot_arrivals": (streaming.stream_snapshot_arrivals, streaming.STREAM_SNAPSHOT_ARRIVALS_SQL),
    "duplicate_name_keys": (boundaries.duplicate_name_keys, boundaries.DUPLICATE_NAME_KEYS_SQL),
    "contained_name_pairs": (boundaries.contained_name_pairs, boundaries.CONTAINED_NAME_PAIRS_SQL),
    "district_affordability": (map_districts.district_affordability, map_districts.DISTRICT_AFFORDABILITY_SQL),
    "neighbouring_districts": (map_districts.neighbouring_districts, map_districts.NEIGHBOURING_DISTRICTS_SQL),
    "offer_price_history": (price_history.offer_price_history, price_history.OFFER_PRICE_HISTORY_SQL),
    "city_price_index": (price_index.city_price_index, price_index.CITY_PRICE_INDEX_SQL),
    "display_names": (boundaries.display_names, boundaries.DISPLAY_NAMES_SQL),
}


_CONNECTIONS: dict = {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    con = _CONNECTIONS.setdefault(folder, duckdb_over(tables))
    job, sql = CASES[name]
    assert_same(job(spark, tables), con, sql)
