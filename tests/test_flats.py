"""Offers of the same flat, against brute force over all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from pyspark.sql import functions as F

from marketseg.operators.nearby import near_pairs
from marketseg.plans import flats
from marketseg.sources.snapshots import OFFER_COLUMNS, read_offer_table


def metres(a, b):
    p, q = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q[0] - p[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((q[1] - p[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_near_pairs_at_all_latitudes(spark):
    draw, places = random.Random(1), []
    for lat, lon in ((52.2, 21.0), (0.0, 0.0), (-33.9, -70.6), (78.2, 15.6), (0.00004, 179.0)):
        places += [(lat + draw.uniform(-2e-4, 2e-4), lon + draw.uniform(-2e-4, 2e-4) / math.cos(math.radians(lat))) for _ in range(60)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "n int, latitude double, longitude double")
    found = near_pairs(frame, "n", 10.0, F.lit(True)).collect()
    expected = {(i, j) for (i, p), (j, q) in itertools.combinations(enumerate(places), 2) if metres(p, q) <= 10}
    assert len(expected) > 100 and sorted(map(tuple, found)) == sorted(expected)


def brute_force_flats(rows):
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for (i, p), (j, q) in itertools.combinations(enumerate(rows), 2):
        alike = abs(p.latitude - q.latitude) < 1e-3 and min(p.area, q.area) > 0.99 * max(p.area, q.area) and all(
            p[f] is None or q[f] is None or p[f] == q[f] for f in ("rooms", "floor", "build_year"))
        if p.id == q.id or alike and metres((p.latitude, p.longitude), (q.latitude, q.longitude)) <= 10:
            group[root(i)] = root(j)
    found = {}
    for i, r in enumerate(rows):
        found.setdefault(root(i), []).append(r)
    result = set()
    for own in (g for g in found.values() if len(g) > 1):
        last = {rental: max(((r.snapshot_date, r.loaded_at, r.id, r.price) for r in own if r.rental == rental), default=(None,))[-1] for rental in (False, True)}
        both = last[False] and last[True]
        result.add((min(r.id for r in own), sum(not r.rental for r in own), sum(r.rental for r in own), last[False], last[True],
                    round(12 * last[True] / last[False], 9) if both else None))
    return result


def test_relisted_flats_equal_brute_force(spark, sf0001):
    table = read_offer_table(spark, f"{sf0001}/offer_snapshots.parquet", (*OFFER_COLUMNS, *flats.FACTS))
    rows = flats.located_offers(table).collect()
    found = {(*r[:5], r.gross_yield and round(r.gross_yield, 9)) for r in flats.relisted_flats(spark, sf0001).collect()}
    assert len(found) > 3 and found == brute_force_flats(rows)


def test_relisted_flats_link_through_others(spark):
    step = 8 / 111_195
    rows = [(f"apartments_pl_{'rent_' if kind == 'r' else ''}2024_01.csv", i, offer, "c", price, area, lat, 21.0, 2, floor, None, dt.datetime(2024, 1, 2))
            for i, (kind, offer, price, area, lat, floor) in enumerate([
                ("s", "b", 500_000.0, 50.0, 52.0, 1), ("s", "a", 510_000.0, 50.2, 52.0 + step, None), ("r", "c", 2500.0, 50.3, 52.0 + 2 * step, 1),
                ("s", "d", 500_000.0, 50.0, 52.0 + 5 * step, 1), ("s", "e", 500_000.0, 50.0, 52.0 + 5 * step, 2), ("r", "d", 2000.0, 80.0, 52.9, 3),
                ("s", None, 500_000.0, 50.0, 52.0, 1), ("s", "f", 500_000.0, 50.0, None, 1)])]
    frame = spark.createDataFrame(rows, "file_name string, row_no bigint, id string, city string, price double, square_meters double, latitude double, "
                                        "longitude double, rooms bigint, floor bigint, build_year bigint, loaded_at timestamp")
    found = {r.flat_id: tuple(r)[1:5] for r in flats.repeated_offers(frame).collect()}
    assert found == {"a": (2, 1, 500_000.0, 2500.0), "d": (1, 1, 500_000.0, 2000.0)}
    assert flats.repeated_offers(frame.limit(0)).count() == 0
