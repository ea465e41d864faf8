"""Values of jobs without reference SQL, worked out again from their inputs, and what jobs write beside their results."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketseg.operators.spelling import closest_spellings
from marketseg.plans import boundaries, cities, districts, layers, offers
from marketseg.plans.tables import CITY_LABELS, TIER_COLORS
from marketseg.session import work_dir
from marketseg.sources.sinks import latest_path


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(words, entries, most):
    found = set()
    for word in words:
        distances = {entry: edits(word, entry) for entry in entries}
        least = min(distances.values())
        found |= {(word, entry, d) for entry, d in distances.items() if d == least <= most}
    return found


def test_closest_spellings_equal_brute_force(spark):
    entries = ["łódzki", "lodzki", "x", "ab", "kraków wschodni", "krakow zachodni", "aaaaaaaa", "warszawski", "żż", "😀b😀"]
    words = ["lódzki", "łodzki", "", "y", "ba", "kraków zachodni", "aaaa", "aaaaaaaaaaa", "wraszawski", "warszawskizachodni", "ż", "😀😀", "zupełnie inny"]
    frames = spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([(e,) for e in entries], "entry string")
    for most in (1, 3):
        assert {tuple(r) for r in closest_spellings(*frames, "word", "entry", most).collect()} == closest(words, entries, most)


def test_misspelled_district_names(spark, sf001):
    keys = defaultdict(list)
    for r in boundaries.drop_rollups(boundaries.statistics_rows(spark, sf001)).filter("source = 'flat_sale_stats'").select(
            "code", boundaries.name_key(F.col("unit_name")).alias("k")).collect():
        keys[r.k].append(r.code)
    names = Counter(r.name_key for r in boundaries.load_features(spark, sf001).select("name_key").collect())
    unknown = {n for n in names if n and n not in keys}
    expected = {(n, names[n], s, d, min(keys[s])) for n, s, d in closest(unknown, [k for k in keys if k], 3)}
    expected |= {(n, names[n], None, None, None) for n in unknown - {e[0] for e in expected}}
    assert len(expected) > 3 and {tuple(r) for r in boundaries.misspelled_district_names(spark, sf001).collect()} == expected


def test_offers_take_their_citys_segment(spark, sf0001):
    segments = {r.city: (r.tier, r.segment) for r in cities.segment_cities(spark, sf0001).collect()}
    expected = sorted(str((r.id, r.city, *segments.get(r.city, (None, None)))) for r in offers.filter_price_outliers(spark, sf0001).collect())
    found = cities.offer_segments(spark, sf0001).collect()
    assert sorted(str((r.id, r.city, r.tier, r.segment)) for r in found) == expected
    assert {(r.segment, r.legend_position) for r in found if r.segment} == {(s, 2 - CITY_LABELS.index(s)) for _, s in segments.values()}


def test_district_centroids_and_scatter_layer(spark, sf001):
    table = {r.code: r for r in districts.segment_districts(spark, sf001).collect()}
    members = defaultdict(list)
    for r in table.values():
        members[r.cluster].append(r)
    spread = lambda values: math.sqrt(sum((v - sum(values) / len(values)) ** 2 for v in values) / len(values))
    scale = spread([math.log1p(r.transactions) for r in table.values()]), spread([r.mean_area for r in table.values()])
    centroids = {r.cluster: r for r in districts.district_centroids_real(spark, sf001).collect()}
    for cluster, own in members.items():
        found = centroids[cluster]
        assert (found.tier, found.segment) == (own[0].tier, own[0].segment)
        # The last pass may leave a centroid a hundredth of a deviation from its members' mean.
        assert abs(math.log1p(found.transactions) - sum(math.log1p(r.transactions) for r in own) / len(own)) <= 0.01 * scale[0]
        assert abs(found.mean_area - sum(r.mean_area for r in own) / len(own)) <= 0.01 * scale[1]

    largest = {r.code for r in sorted(table.values(), key=lambda r: (-r.transactions, r.code))[:6]}
    layer = layers.district_scatter_layer(spark, sf001).collect()
    assert sorted(r.id for r in layer if r.kind == "district") == sorted(table)
    for r in layer:
        if r.kind == "centroid":
            assert (r.x, r.y, r.tier) == (centroids[r.id].transactions, centroids[r.id].mean_area, centroids[r.id].tier) and r.label is None
            continue
        of = table[r.id]
        assert (r.x, r.y, r.tier, r.color) == (of.transactions, of.mean_area, of.tier, TIER_COLORS[of.tier])
        assert (r.label is not None) == (r.id in largest)
        if r.label is not None:
            assert r.label in of.name and not r.label.startswith("Powiat") and (r.label_x, r.label_y) == (pytest.approx(1.15 * of.transactions), of.mean_area)


def test_values_that_are_no_numbers_are_set_aside(spark, sf001):
    out = work_dir(spark, "quarantine-test")
    rows = districts.parse_statistic_values(spark, sf001, f"{out}/values").filter("status = 'invalid'")
    kept = spark.read.parquet(f"{out}/values/quarantine")
    assert sorted((r.source, r.value_text) for r in rows.collect()) == sorted((r.table_name, r.value_text) for r in kept.collect()) != []
    districts.segment_districts(spark, sf001, f"{out}/segments")
    assert 0 < spark.read.parquet(f"{out}/segments/quarantine").count() <= kept.count()


def test_a_layer_published_again_replaces_the_last_one(spark, sf0001):
    root = work_dir(spark, "layers-test")
    first = layers.publish_market_layers(spark, sf0001, root)
    before = {name: latest_path(spark, root, name) for name in ("cities", "districts")}
    again = layers.publish_market_layers(spark, sf0001, root)
    for name, path in before.items():
        now = latest_path(spark, root, name)
        lines = sorted(r.value for r in spark.read.text(now).collect())
        assert now != path and lines == sorted(r.feature_json for r in again.filter(F.col("layer") == name).collect())
        assert lines == sorted(r.feature_json for r in first.filter(F.col("layer") == name).collect()) and json.loads(lines[0])["type"] == "Feature"
