"""End-to-end jobs on the small tables: laws, brute-force checks and round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketseg.functions.text import name_key
from marketseg.operators.dedup import latest_per_key
from marketseg.plans import approx, boundaries, cities, districts, ingest, layers, offers
from marketseg.plans.districts import DistrictSegmentation
from marketseg.streaming import offers as streaming


def test_keep_latest_is_idempotent(spark, sf001):
    latest = offers.keep_latest_offers(spark, sf001)
    again = latest_per_key(latest, ["id"], offers.NEWEST_ORDER)
    assert latest.exceptAll(again).isEmpty() and again.exceptAll(latest).isEmpty()
    assert latest.count() == latest.select("id").distinct().count()


def test_segment_cities_laws(spark, sf001):
    seg = cities.city_segments(spark, sf001)
    table = seg.table().collect()
    assert {r["tier"] for r in table} == {0, 1, 2}
    cents = seg.result.centroids[seg.key]
    by_city = {r["city"]: r for r in seg.cities.collect()}
    for r in by_city.values():
        d = [(r["z_median_unit_price"] - c[0]) ** 2 + (r["z_median_wages_per_sqm"] - c[1]) ** 2 for c in cents]
        assert d[r["cluster"]] == min(d)
    real = sorted(seg.centroids_real().collect(), key=lambda r: r["tier"])
    prices = [r["mean_unit_price"] for r in real]
    assert prices == sorted(prices)
    summaries = {r["tier"]: r for r in cities.summarize_segments(seg.table()).collect()}
    for r in real:
        assert r["mean_unit_price"] == pytest.approx(summaries[r["tier"]]["mean_median_unit_price"], rel=1e-9)
        assert r["cities"] == len(summaries[r["tier"]]["cities"])


def test_district_kmeans_laws(spark, sf001):
    measured = districts.district_measures(spark, sf001)
    a = DistrictSegmentation(measured.repartition(1))
    b = DistrictSegmentation(measured.repartition(7))
    inertia = [t[1] for t in a.result.trace[()]]
    assert all(later <= earlier + 1e-9 for earlier, later in zip(inertia, inertia[1:]))
    assert a.result.passes == b.result.passes
    for ca, cb in zip(a.result.centroids[()], b.result.centroids[()]):
        assert ca == pytest.approx(cb, rel=1e-9, abs=1e-12)
    assert len(a.result.trace[()]) == a.result.passes[()] + 1 or a.result.passes[()] == 100


def test_segment_changes_match_separate_fits(spark, sf001):
    measured = districts.district_measures(spark, sf001)
    got = {(r["code"], r["variant"]): (r["base_segment"], r["variant_segment"])
           for r in districts.district_segment_changes(spark, sf001).collect()}
    fits = []
    for least, seed in districts.SEGMENT_VARIANTS:
        seg = DistrictSegmentation(measured.where(F.col("transactions") >= least), seed=seed)
        fits.append({r["code"]: r["segment"] for r in seg.table().collect()})
    want = {}
    for v, fit in enumerate(fits[1:], start=1):
        for code, segment in fits[0].items():
            if fit.get(code) != segment:
                want[(code, v)] = (segment, fit.get(code))
    assert got == want
    assert any(v == 3 for _, v in got)


def test_tier_changes_match_brute_force(spark, sf001):
    segments = cities.monthly_city_segments(spark, sf001).persist()
    got = sorted(tuple(r) for r in cities.tier_changes(segments).collect())
    by_city = {}
    for r in segments.collect():
        by_city.setdefault(r["city"], []).append(r)
    want = []
    for rows in by_city.values():
        rows.sort(key=lambda r: r["snapshot_date"])
        for before, now in zip(rows, rows[1:]):
            if before["tier"] != now["tier"]:
                want.append((now["city"], now["snapshot_date"], before["snapshot_date"], before["tier"], now["tier"],
                             before["segment"], now["segment"]))
    segments.unpersist()
    assert got == sorted(want)


def test_tier_changes_skip_gaps_and_unchanged_months(spark):
    rows = [("radom", "2024-01-01", 0, "a"), ("radom", "2024-03-01", 1, "b"), ("radom", "2024-04-01", 1, "b"),
            ("lodz", "2024-01-01", 2, "c")]
    df = spark.createDataFrame(rows, "city string, snapshot_date string, tier int, segment string").withColumn(
        "snapshot_date", F.to_date("snapshot_date"))
    got = [tuple(r) for r in cities.tier_changes(df).collect()]
    assert got == [("radom", dt.date(2024, 3, 1), dt.date(2024, 1, 1), 0, 1, "a", "b")]


def test_boundary_matches_brute_force(spark, sf0001):
    bm = boundaries.BoundaryMatching(spark, sf0001)
    keys = sorted((r["code"], r["name_key"]) for r in bm.keys.collect())
    got = {r["shape_id"]: (r["match_kind"], r["matched_code"]) for r in bm.matches.collect()}
    feats = bm.features.select("shape_id", "name_key").collect()
    exact = {k: c for c, k in keys}
    for f in feats:
        key = f["name_key"]
        if key in exact:
            want = ("exact", exact[key])
        else:
            hits = [c for c, k in keys if key in k or k in key]
            want = ("substring", hits[0]) if hits else ("none", None)
        assert got[f["shape_id"]] == want


def test_enrich_boundaries_keeps_features_and_geometry(spark, sf001):
    shapes = spark.read.parquet(os.path.join(sf001, "district_shapes.parquet"))
    enriched = boundaries.enrich_boundaries(spark, sf001)
    assert enriched.count() == shapes.count()
    raw = {r["shape_id"]: r["feature"] for r in shapes.collect()}
    for r in enriched.select("shape_id", "geometry", "match_kind", "name", "name_key").collect():
        try:
            geometry = json.loads(raw[r["shape_id"]]).get("geometry")
        except (json.JSONDecodeError, AttributeError):
            geometry = None
        assert (json.loads(r["geometry"]) if r["geometry"] else None) == geometry
        if r["match_kind"] != "exact":
            continue
    keys = {r["name_key"] for r in boundaries.district_name_keys(spark, sf001).collect()}
    exact = enriched.where(F.col("match_kind") == "exact").select("name_key").collect()
    assert all(r["name_key"] in keys for r in exact)


def test_publish_layers_round_trip(spark, sf0001):
    rows = layers.publish_market_layers(spark, sf0001)
    counts = {r["layer"]: r["count"] for r in rows.groupBy("layer").count().collect()}
    assert counts["cities"] == cities.segment_cities(spark, sf0001).count()
    assert counts["districts"] == spark.read.parquet(os.path.join(sf0001, "district_shapes.parquet")).count()
    for r in rows.collect():
        feature = json.loads(r["feature_json"])
        assert feature["type"] == "Feature"
        if r["layer"] == "cities":
            assert feature["geometry"]["type"] == "Point"


def _write_arrivals(spark, tables, folder, groups):
    rows = spark.read.parquet(os.path.join(tables, "offer_snapshots.parquet"))
    for group in groups:
        rows.where(F.col("file_name").isin(group)).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_equals_batch(spark, sf0001):
    files = sorted(r[0] for r in spark.read.parquet(os.path.join(sf0001, "offer_snapshots.parquet"))
                   .select("file_name").distinct().collect())
    groups = [files[i::4] for i in range(4)]
    folder, root = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="state-")
    arrivals_root = tempfile.mkdtemp(prefix="counts-")
    _write_arrivals(spark, sf0001, folder, groups[:2])
    streaming.run_current_offers(spark, folder, root, max_files_per_trigger=1)
    streaming.run_arrivals(spark, folder, arrivals_root, max_files_per_trigger=1)
    _write_arrivals(spark, sf0001, folder, groups[2:] + groups[:1])
    streaming.run_current_offers(spark, folder, root, max_files_per_trigger=1)
    streaming.run_arrivals(spark, folder, arrivals_root, max_files_per_trigger=1)
    from marketseg.sources.sinks import read_latest_parquet

    cols = ["id", "city", "snapshot_date", "price", "square_meters", "loaded_at", "row_no"]
    current = read_latest_parquet(spark, root, "current").select(*cols)
    want = offers.keep_latest_offers(spark, sf0001).select(*cols)
    assert current.exceptAll(want).isEmpty() and want.exceptAll(current).isEmpty()
    # A file group arrived twice, so counts cover it twice; compare with the same doubled input.
    counts = {r["snapshot_date"]: r["on_time_rows"] + r["late_rows"]
              for r in read_latest_parquet(spark, arrivals_root, "arrivals").collect()}
    landing = offers.landing_rows(spark.read.parquet(folder))
    want_counts = {r["snapshot_date"]: r["count"] for r in landing.groupBy("snapshot_date").count().collect()}
    assert counts == want_counts


def test_resume_ingest_equals_uninterrupted_load(spark, sf0001):
    root = tempfile.mkdtemp(prefix="ingest-")
    landing = offers.landing_rows(offers.offers(spark, sf0001))
    with pytest.raises(ingest.IngestInterrupted):
        ingest.ingest_files(spark, landing, root, files_per_commit=3, stop_after=2)
    with pytest.raises(ingest.IngestInterrupted):
        ingest.ingest_files(spark, landing, root, files_per_commit=2, stop_after=1)
    ingest.ingest_files(spark, landing, root, files_per_commit=5)
    got = ingest.read_ingested(spark, root).select(*landing.columns)
    assert got.exceptAll(landing).isEmpty() and landing.exceptAll(got).isEmpty()


def test_refresh_replay_is_harmless(spark, sf0001):
    root = tempfile.mkdtemp(prefix="current-")
    landing = offers.landing_rows(offers.offers(spark, sf0001))
    first, second = landing.where(F.col("snapshot_date") < "2024-01-01"), landing.where(F.col("snapshot_date") >= "2024-01-01")
    ingest.merge_batch(spark, root, second, 0)
    ingest.merge_batch(spark, root, first, 1)
    with pytest.raises(ValueError, match="is taken"):
        ingest.merge_batch(spark, root, second, 1)
    # A later run into the kept table needs no version.
    path = ingest.merge_batch(spark, root, second)
    table = spark.read.parquet(path)
    latest = offers.keep_latest_offers(spark, sf0001)
    assert table.count() == latest.count()
    versions = landing.groupBy("id").agg(F.countDistinct("file_name", "row_no").alias("v"))
    joined = table.join(versions, table["id"].eqNullSafe(versions["id"]))
    assert joined.where(F.col("versions") != F.col("v")).isEmpty()


def test_refresh_ignores_lines_of_uncommitted_merges(spark, sf0001):
    root = tempfile.mkdtemp(prefix="current-")
    landing = offers.landing_rows(offers.offers(spark, sf0001))
    first, second = landing.where(F.col("snapshot_date") < "2024-01-01"), landing.where(F.col("snapshot_date") >= "2024-01-01")
    ingest.merge_batch(spark, root, first, 0)
    # Lines of the second batch left by a merge that stopped before its commit.
    stray = second.select("id", "file_name", "row_no").withColumn("merge", F.lit("v=1-stopped"))
    stray.write.mode("append").partitionBy("merge", "file_name").parquet(f"{root}/lines")
    table = spark.read.parquet(ingest.merge_batch(spark, root, second, 1))
    versions = landing.groupBy("id").agg(F.countDistinct("file_name", "row_no").alias("v"))
    joined = table.join(versions, table["id"].eqNullSafe(versions["id"]))
    assert table.count() == offers.keep_latest_offers(spark, sf0001).count()
    assert joined.where(F.col("versions") != F.col("v")).isEmpty()


def test_refresh_grouping_does_not_change_the_table(spark, sf0001):
    landing = offers.landing_rows(offers.offers(spark, sf0001))
    files = sorted(r[0] for r in landing.select("file_name").distinct().collect())
    by_month = spark.read.parquet(ingest.merge_batch(spark, tempfile.mkdtemp(prefix="current-"), landing, 0))
    root, path = tempfile.mkdtemp(prefix="current-"), None
    # Newest files first, two files per batch, the last batch replayed.
    groups = [files[::-1][i:i + 2] for i in range(0, len(files), 2)]
    for v, group in enumerate(groups + groups[-1:]):
        path = ingest.merge_batch(spark, root, landing.where(F.col("file_name").isin(group)), v)
    by_file = spark.read.parquet(path)
    assert by_file.exceptAll(by_month).isEmpty() and by_month.exceptAll(by_file).isEmpty()


def test_small_batch_leaves_other_offers_in_place(spark, sf0001, monkeypatch):
    landing = offers.landing_rows(offers.offers(spark, sf0001))
    late, aggregate, stored_rows = F.col("row_no") % 50 == 0, ingest._current_table, []

    def counted(rows, added, state):
        stored_rows.append(0 if state is None else state.count())
        return aggregate(rows, added, state)

    monkeypatch.setattr(ingest, "_current_table", counted)
    tables = []
    for few in (ingest.FEW_ROWS, 0):
        monkeypatch.setattr(ingest, "FEW_ROWS", few)
        root = tempfile.mkdtemp(prefix="current-")
        for batch in (landing.where(~late), landing.where(late), landing.where(late)):
            path = ingest.merge_batch(spark, root, batch)
        tables.append(spark.read.parquet(path))
    once = spark.read.parquet(ingest.merge_batch(spark, tempfile.mkdtemp(prefix="current-"), landing))
    for table in tables:
        assert table.exceptAll(once).isEmpty() and once.exceptAll(table).isEmpty()
    assert 0 < stored_rows[1] <= landing.where(late).select("id").distinct().count() < stored_rows[4]


def test_approximations_within_bounds(spark, sf001):
    clean = offers.filter_price_outliers(spark, sf001).collect()
    by_city: dict = {}
    for r in clean:
        by_city.setdefault(r["city"], []).append(r["unit_price"])
    for r in approx.approx_city_price_medians(spark, sf001).collect():
        vals = sorted(by_city[r["city"]])
        n = len(vals)
        ranks = [i for i, v in enumerate(vals) if v == r["approx_median_unit_price"]]
        assert ranks and min(abs(i - n / 2) for i in ranks) <= 0.01 * n + 1
    for r in approx.approx_unit_price_deciles(spark, sf001).collect():
        vals = sorted(by_city[r["city"]])
        n = len(vals)
        ranks = [i for i, v in enumerate(vals) if v == r["value"]]
        assert ranks and min(abs(i - r["decile"] * n / 10) for i in ranks) <= 0.01 * n + 1
    sale = offers.offers(spark, sf001).where(~F.col("file_name").contains("rent"))
    exact = {r["city"]: r["n"] for r in sale.groupBy("city").agg(F.countDistinct("id").alias("n")).collect()}
    for r in approx.approx_distinct_offers(spark, sf001).collect():
        assert math.isclose(r["approx_offers"], exact[r["city"]], rel_tol=0.05)


def test_city_kmeans_seeded_and_monthly_segments(spark, sf001):
    seeded = cities.city_kmeans_seeded(spark, sf001).collect()
    assert {r["tier"] for r in seeded} == {0, 1, 2}
    monthly = cities.monthly_city_segments(spark, sf001)
    per_month = monthly.groupBy("snapshot_date").agg(F.countDistinct("tier").alias("t"), F.count("*").alias("n"))
    assert per_month.where((F.col("t") != 3) | (F.col("n") < 3)).isEmpty()


def test_name_key_of_feature_names(spark):
    df = spark.createDataFrame([("  Powiat m. Łąka ",)], "n string")
    assert df.select(name_key(F.col("n"))).first()[0] == "łąka"
