"""The lighter map: borders stay shared, no dropped position strays, and nothing more could go."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest

from marketseg.plans import light_map
from marketseg.session import work_dir
from marketseg.sources.sinks import latest_path
from tests.conftest import data_root


def rings_of(geometry):
    shape = geometry and json.loads(geometry)
    if not shape:
        return []
    polygons = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
    return [[tuple(p) for p in ring] for polygon in polygons for ring in polygon]


def apart(p, a, b):
    length = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    share = 0 if not length else max(0, min(1, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length))
    return math.dist(p, (a[0] + share * (b[0] - a[0]), a[1] + share * (b[1] - a[1])))


def fits(ring, gone, error):
    """Whether an open ring keeps three positions without `gone`, all others lying near the segments in their place."""
    stay = [i for i, p in enumerate(ring) if p not in gone]
    if len(stay) < 3:
        return False
    return all(apart(ring[i % len(ring)], ring[a], ring[b % len(ring)]) <= error
               for a, b in zip(stay, [*stay[1:], stay[0] + len(ring)]) for i in range(a + 1, b))


def check_laws(before, after, error):
    """`before` and `after` list the closed rings of all features in the same order."""
    ways, holders = defaultdict(set), defaultdict(list)
    for ring in before:
        for a, b in zip(ring, ring[1:]):
            ways[a].add(b)
            ways[b].add(a)
        for p in set(ring):
            holders[p].append(ring[:-1])
    left = {p for ring in after for p in ring}
    gone = set(ways) - left
    assert len(before) == len(after)
    for old, new in zip(before, after):
        assert new[0] == new[-1] and len(new) >= 4
        assert new[:-1] == [p for p in old[:-1] if p not in gone]
        assert fits(old[:-1], gone, error)
    assert all(len(ways[p]) == 2 for p in gone)
    assert not [p for p in left if len(ways[p]) == 2 and all(fits(ring, gone | {p}, error) for ring in holders[p])]
    return gone


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_map_keeps_its_laws(spark, folder):
    tables, root = os.path.join(data_root(), folder), work_dir(spark, "light-map-test")
    found = {(r.file_id, r.feature_no): r for r in light_map.simplify_boundaries(spark, tables, root).collect()}
    lines = [json.loads(r.value) for r in spark.read.text(latest_path(spark, root, "light_map")).collect()]
    before, after, properties = [], [], []
    for r in spark.read.parquet(f"{tables}/boundary_files.parquet").collect():
        for number, feature in enumerate(json.loads(r.content)["features"]):
            row, old = found.pop((r.file_id, number)), rings_of(json.dumps(feature["geometry"]))
            new = rings_of(row.geometry)
            assert (row.positions_before, row.positions_after) == (sum(map(len, old)), sum(map(len, new)))
            before, after = before + old, after + new
            properties.append(json.dumps([feature["properties"], row.geometry and json.loads(row.geometry)], sort_keys=True))
    assert not found
    assert check_laws(before, after, light_map.ERROR_DEGREES)
    assert sorted(json.dumps([f["properties"], f["geometry"]], sort_keys=True) for f in lines) == sorted(properties)


def test_small_rings_and_shared_borders(spark):
    def circle(x, y, radius, n):
        ring = [[x + radius * math.cos(2 * math.pi * i / n), y + radius * math.sin(2 * math.pi * i / n)] for i in range(n)]
        return [*ring, ring[0]]

    middle = [[0.001 * i, 0.0] for i in range(11)]
    upper = [*middle, [0.005, 0.004], [0.0, 0.0]]
    lower = [*middle[::-1], [0.005, -0.004], [0.01, 0.0]]
    lake = circle(1, 1, 0.2, 60)
    shapes = [[upper], [lower], [circle(5, 5, 0.001, 12)], [circle(1, 1, 0.5, 90), lake], [lake[::-1]], None]
    rows = [(1, i, None if s is None else json.dumps({"type": "Polygon", "coordinates": s})) for i, s in enumerate(shapes)]
    # Another file draws the lake from elsewhere on its shore.
    rows.append((2, 0, json.dumps({"type": "MultiPolygon", "coordinates": [[[*lake[20:-1], *lake[:21]]]]})))
    frame = spark.createDataFrame(rows, "file_id bigint, feature_no bigint, geometry string")
    found = {(r.file_id, r.feature_no): r for r in light_map.simplified(frame).collect()}
    assert (found[1, 5].geometry, found[1, 5].positions_before, found[1, 5].positions_after) == (None, 0, 0)
    pairs = [(rings_of(g), rings_of(found[f, i].geometry)) for f, i, g in rows]
    assert check_laws([ring for old, _ in pairs for ring in old], [ring for _, new in pairs for ring in new], light_map.ERROR_DEGREES)
    assert found[1, 2].positions_after == 4 and found[1, 3].positions_after < found[1, 3].positions_before / 2
    assert light_map.simplified(frame.limit(0)).count() == 0
