"""Rolling medians from stored summaries and the scores of segment counts, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from marketseg.plans import offers, rolling_prices, segment_counts
from marketseg.session import work_dir
from tests.test_price_history import SCHEMA, row


def held_laws(medians, rows):
    """Whether each median has at most 51 % of its three months' rows on either side."""
    prices = {}
    for r in rows:
        for later in range(3):
            prices.setdefault((r.city, r.snapshot_date.year * 12 + r.snapshot_date.month + later), []).append(r.unit_price)
    months = {(r.city, r.snapshot_date.year * 12 + r.snapshot_date.month) for r in rows}
    assert {(m.city, m.snapshot_date.year * 12 + m.snapshot_date.month) for m in medians} == months and len(medians) == len(months)
    for m in medians:
        held = prices[m.city, m.snapshot_date.year * 12 + m.snapshot_date.month]
        assert m.offers == len(held)
        assert sum(p < m.median_unit_price for p in held) <= 0.51 * len(held) >= sum(p > m.median_unit_price for p in held)


def test_rolling_medians_of_the_tables(spark, sf001):
    rows = offers.monthly_clean(offers.offers(spark, sf001)).filter("city IS NOT NULL").collect()
    held_laws(rolling_prices.rolling_city_medians(spark, sf001).collect(), rows)


def test_late_rows_replace_earlier_ones(spark):
    draw = random.Random(5)
    loads = [[row(m, f"o{i}", draw.uniform(3e5, 9e5), load, i) for m in months for i in range(9000 if m == 1 else 7)]
             for load, months in ((1, [1]), (4, [2, 4]), (8, [1, 8]))]
    # The last load leaves month 2 without a plausible price.
    loads.append([row(2, f"o{i}", float("nan"), 9, i) for i in range(7)])
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in loads]
    root = work_dir(spark, "rolling-test")
    touched = [[m.month for m in rolling_prices.load_rows(spark, root, frame)] for frame in frames]
    assert touched == [[1], [2, 4], [1, 8], [2]]
    every = spark.createDataFrame(sum(loads, []), SCHEMA)
    once = offers.monthly_clean(every).collect()
    medians = lambda: sorted(rolling_prices.rolling_medians(rolling_prices.read_summaries(spark, root)).collect())
    held_laws(medians(), once)
    assert [m.snapshot_date for m in medians()] == [dt.date(2024, m, 1) for m in (1, 4, 8)]
    rolling_prices.load_rows(spark, root, frames[1])
    held_laws(medians(), once)
    assert rolling_prices.load_rows(spark, root, frames[0].limit(0)) == []


def test_scores_equal_all_pairs(spark):
    draw = random.Random(3)
    places = [(i, draw.gauss(5 * (i % 3), 1), draw.gauss(0, 1)) for i in range(40)] + [(100 + i, 20.0, 20.0) for i in range(4)]
    frame = spark.createDataFrame(places, "key int, x double, y double")
    found = {r.k: r for r in segment_counts.scores_by_count(frame, "key", ["x", "y"], 42).collect()}
    assert sorted(found) == list(range(2, 11))

    def fitted(k):
        """Lloyd's passes from the first k points in hash order: the last assignment and its inertia."""
        from hashlib import md5
        centres = [(x, y) for _, x, y in sorted(places, key=lambda p: md5(f"42:{p[0]}".encode()).hexdigest())[:k]]
        while True:
            far = [[(x - a) ** 2 + (y - b) ** 2 for a, b in centres] for _, x, y in places]
            nearest = [d.index(min(d)) for d in far]
            members = [[places[i][1:] for i, c in enumerate(nearest) if c == j] for j in range(k)]
            means = [tuple(sum(v) / len(m) for v in zip(*m)) if m else (0.0, 0.0) for m in members]
            if max((a - c) ** 2 + (b - d) ** 2 for (a, b), (c, d) in zip(centres, means)) < 1e-4:
                return nearest, sum(map(min, far))
            centres = means

    for k, r in found.items():
        nearest, inertia = fitted(k)
        total = 0.0
        for i, (_, x, y) in enumerate(places):
            pairs = sorted((nearest[j], (x - u) ** 2 + (y - v) ** 2) for j, (_, u, v) in enumerate(places) if j != i)
            means = {c: sum(d for _, d in group) / nearest_n for c, group, nearest_n in
                     ((c, list(g), sum(p[0] == c for p in pairs)) for c, g in groupby(pairs, key=lambda p: p[0]))}
            a = means.pop(nearest[i], None)
            if a is not None and means and max(a, *means.values()) > 0:
                total += (min(means.values()) - a) / max(a, min(means.values()))
        assert r.segments == len(set(nearest))
        assert abs(r.inertia - inertia) < 1e-6 and abs(r.silhouette - total / len(places)) < 1e-9


def test_counts_above_the_number_of_points(spark):
    frame = spark.createDataFrame([(i, float(i), 0.0) for i in range(3)], "key int, x double, y double")
    assert sorted(r.k for r in segment_counts.scores_by_count(frame, "key", ["x", "y"], 42).collect()) == [2, 3]
    assert segment_counts.scores_by_count(frame.limit(1), "key", ["x", "y"], 42).count() == 0
