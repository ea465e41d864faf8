"""Nearest rows and fair prices, against brute force over whole groups."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketseg.operators import nearest
from marketseg.operators.nearest import with_nearest
from marketseg.plans import fair_prices
from marketseg.plans.offers import clean_offers, latest_offers
from marketseg.sources.snapshots import OFFER_COLUMNS, read_offer_table


def metres(p, q):
    (a, b), (c, d) = (tuple(map(math.radians, x)) for x in (p, q))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1.0)))


def brute_force(rows, count):
    """Neighbours of each row of (group, key, latitude, longitude, value), nearest first."""
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    return {r[1]: [] if r[0] is None else sorted(((metres(r[2:4], q[2:4]), q[1] is not None, q[1] or "", q[4]) for q in groups[r[0]] if q[1] != r[1]))[:count]
            for r in rows}


def assert_same(found, expected):
    assert len(found) == len(expected)
    for r in found:
        own = expected[r.key]
        assert [(e.key, e.value) for e in r.nearest] == [(k if known else None, v) for _, known, k, v in own], r
        assert [e.metres for e in r.nearest] == pytest.approx([m for m, *_ in own], abs=1e-3)


def test_nearest_rows_around_the_globe(spark):
    draw, rows = random.Random(3), []
    spots = [(52.2, 21.0, 0.05), (52.2, 21.4, 1e-4), (0.0, 0.0, 2.0), (-17.0, 179.99, 0.5), (-17.0, -179.99, 0.01), (88.9, 10.0, 1.0), (-89.99, 0.0, 0.005)]
    for n in range(700):
        lat, lon, spread = spots[n % len(spots)]
        lon = (lon + draw.uniform(-spread, spread) + 180) % 360 - 180
        rows.append((None if n % 97 == 0 else "a" if n % 3 else "b", f"k{n:03}", lat + draw.uniform(-spread, spread), lon, float(n)))
    rows += [("a", f"same{n:02}", 52.2, 21.0, float(n)) for n in range(40)] + [("a", None, 52.2, 21.0, -1.0), ("alone", "x", 1.0, 1.0, 1.0)]
    rows += [("few", f"few{n}", 10.0 * n, 40.0 * n, float(n)) for n in range(4)]
    frame = spark.createDataFrame(rows, "kind string, key string, latitude double, longitude double, value double")
    assert_same(with_nearest(frame, ["kind"], "key", "value", 5).collect(), brute_force(rows, 5))
    assert with_nearest(frame.limit(0), ["kind"], "key", "value", 5).count() == 0


def test_nearest_rows_across_many_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CROWDED", 6)
    draw, rows = random.Random(5), []
    for n in range(900):
        spread = 10.0 ** -draw.uniform(0, 5)
        rows.append(("a" if n % 4 else "b", f"k{n:03}", 52.2 + draw.gauss(0, spread), draw.choice([0.0, 179.999, -179.999]) + draw.uniform(0, spread), float(n)))
    rows += [("a", f"grid{n:02}", 10.0 + n // 8, 20.0, float(n)) for n in range(64)] + [("a", "beyond", 91.0, 10.0, 1.0), ("a", "pole", 90.0, 180.0, 2.0)]
    frame = spark.createDataFrame(rows, "kind string, key string, latitude double, longitude double, value double")
    assert_same(with_nearest(frame, ["kind"], "key", "value", 5).collect(), brute_force(rows, 5))


def test_each_place_visits_few_tiles(spark):
    draw = random.Random(7)
    spots = [(draw.uniform(50, 51), draw.uniform(20, 21)) for _ in range(20_000)]
    frame = spark.createDataFrame([("a", *s, [1]) for s in spots], "kind string, latitude double, longitude double, first array<int>")
    places = frame.withColumns({"group": F.xxhash64("kind"), **nearest._grid_position()})
    crowded = nearest._crowded_tiles(places, nearest.CROWDED)
    at = places.select("group", "row", "column").toPandas().to_numpy().T
    tiles = nearest._own_tiles(*at, crowded)
    # Eleven of 20,000 places lie within about 1.6 km.
    around = nearest._tiles_around(*at, np.full(len(spots), 1600.0), crowded)
    assert max(np.unique(tiles, return_counts=True)[1]) <= nearest.CROWDED
    assert all(t in a for t, a in zip(tiles, around)) and sum(map(len, around)) < 2 * len(spots)


def test_fair_prices_equal_brute_force(spark, sf001):
    table = read_offer_table(spark, f"{sf001}/offer_snapshots.parquet", (*OFFER_COLUMNS, "rooms"))
    rows = clean_offers(latest_offers(table, ("rooms",)), ("rooms",)).dropna(subset=["latitude", "longitude"]).collect()
    expected = brute_force([(None if r.city is None or r.rooms is None else (r.city, r.rooms), r.id, r.latitude, r.longitude, r.unit_price) for r in rows], 10)
    found = fair_prices.fair_offer_prices(spark, sf001).collect()
    assert len(found) == len(rows) > 1000
    for r in found:
        own = expected[r.id]
        assert r.comparables == len(own)
        if own:
            fair = statistics.median(v for *_, v in own)
            assert (r.radius_km, r.fair_unit_price, r.price_gap) == pytest.approx((own[-1][0] / 1000, fair, r.unit_price / fair - 1), abs=1e-6)
        else:
            assert (r.radius_km, r.fair_unit_price, r.price_gap) == (None, None, None)
