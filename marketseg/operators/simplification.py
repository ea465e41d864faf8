"""Fewer positions on the borders of polygons, without gaps between neighbours.

Rings are cut into lines at the positions where other than two border segments meet. These stay, and
every ring that holds a line gets it back thinned in the same way, because equal lines are thinned
once. Rings with fewer than three such ends must keep enough positions within their lines. All lines
of such a ring run between the same two ends, so lines are grouped by their ends and each group is
thinned by itself, in any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketseg.operators.containment import ring_edges

POSITION = "struct<x: double, y: double>"
PIECES_SCHEMA = f"first {POSITION}, last {POSITION}, ends int, lines array<struct<line: array<{POSITION}>>>"


def _turning_points(edges: DataFrame) -> DataFrame:
    """x and y of the positions where other than two different border segments meet."""
    back = edges.select(F.col("x2").alias("x1"), F.col("y2").alias("y1"), F.col("x1").alias("x2"), F.col("y1").alias("y2"))
    ways = edges.select("x1", "y1", "x2", "y2").unionByName(back).distinct()
    return ways.groupBy(F.col("x1").alias("x"), F.col("y1").alias("y")).agg(F.count("*").alias("ways")).filter("ways != 2").select("x", "y")


def _open_positions(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ring position but the closing one, with its polygon, ring, place i, x, y and whole position."""
    rings = (polygons.select(*keys, F.posexplode("polygons").alias("polygon", "rings"))
             .select(*keys, "polygon", F.posexplode("rings").alias("ring", "positions")))
    last = F.element_at("positions", -1)
    opened = F.when((F.size("positions") > 1) & (F.get("positions", F.lit(0)) == last), F.slice("positions", 1, F.size("positions") - 1)).otherwise(F.col("positions"))
    return (rings.select(*keys, "polygon", "ring", F.posexplode(opened).alias("i", "position"))
            .select("*", F.col("position")[0].alias("x"), F.col("position")[1].alias("y")))


def _lines(ring: list[tuple[float, float]], ends: list[int]) -> list[list[tuple[float, float]]]:
    """A ring cut at its ends, each line in the direction that sorts first; a ring without ends starts at its least position."""
    cuts = ends or [ring.index(min(ring))]
    pieces = [[ring[i % len(ring)] for i in range(a, b + 1)] for a, b in zip(cuts, [*cuts[1:], cuts[0] + len(ring)])]
    return [min(piece, piece[::-1]) for piece in pieces]


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What must be thinned together: single lines, or all lines of a ring with fewer than three ends."""
    for batch in batches:
        found = []
        for places in batch["places"]:
            ring = [(p["x"], p["y"]) for p in places]
            ends = [i for i, p in enumerate(places) if p["is_end"]]
            lines = _lines(ring, ends)
            for together in [sorted(lines)] if len(ends) < 3 else [[line] for line in lines if len(line) > 2]:
                first, last = together[0][0], together[0][-1]
                found.append((first, last, min(len(ends), 3), together))
        as_rows = [({"x": a[0], "y": a[1]}, {"x": b[0], "y": b[1]}, ends, [{"line": [{"x": x, "y": y} for x, y in line]} for line in lines]) for a, b, ends, lines in found]
        yield pd.DataFrame(as_rows, columns=["first", "last", "ends", "lines"])


def _farthest(between: np.ndarray, a: np.ndarray, b: np.ndarray) -> float:
    """The largest distance of some positions from the segment a to b."""
    along = b - a
    length = float(along @ along)
    share = np.clip((between - a) @ along / length, 0, 1) if length else np.zeros(len(between))
    return float(np.sqrt(((between - a - share[:, None] * along) ** 2).sum(axis=1)).max())


def thinned(line: Sequence[tuple[float, float]], error: float, spare: int, closed: bool = False) -> list[int]:
    """The places of a line's positions that stay when up to `spare` of them go, until no further one can.

    Every position that goes lies within `error` of the segment in its place. A `closed` line leads
    from its last position back to its first, and may lose both; another keeps them.
    """
    n = len(line)
    points = np.array([*line, *line] if closed else line)
    kept, margin, before = list(range(n)), 0 if closed else 1, None
    while spare > 0 and len(kept) != before:
        before, at = len(kept), margin
        while spare > 0 and at < len(kept) - margin:
            a, b = kept[at - 1], kept[(at + 1) % len(kept)]
            b += n if b <= a else 0
            if _farthest(points[a + 1:b], points[a], points[b]) <= error:
                del kept[at]
                spare -= 1
            else:
                at += 1
    return kept


def _dropped(error: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def drop(group: pd.DataFrame) -> pd.DataFrame:
        rings = [(ends, [tuple((p["x"], p["y"]) for p in held["line"]) for held in lines]) for ends, lines in zip(group["ends"], group["lines"])]
        gone: list[tuple[float, float]] = []
        inner = {line: len(line) - 2 for _, lines in rings for line in lines}
        small = [(ends, lines) for ends, lines in rings if 0 < ends < 3]
        for line in {lines[0]: None for ends, lines in rings if ends == 0}:
            loop = line[:-1]
            # A ring that runs round twice keeps all its positions.
            stay = set(thinned(loop, error, len(loop) - 3, closed=True)) if len(set(loop)) == len(loop) else set(range(len(loop)))
            gone += [p for i, p in enumerate(loop) if i not in stay]
            del inner[line]
        for line in inner:
            spare = min([len(line) - 2, *((ends + sum(inner[other] for other in lines) - 3) // lines.count(line) for ends, lines in small if line in lines)])
            stay = set(thinned(line, error, spare))
            gone += [p for i, p in enumerate(line) if i not in stay]
            inner[line] = len(stay) - 2
        return pd.DataFrame(gone, columns=["x", "y"], dtype="float64")

    return drop


def spare_positions(polygons: DataFrame, keys: Sequence[str], error: float) -> DataFrame:
    """x and y of the positions that can go from all rings at once, each at most `error` from the segment in its place.

    Positions where other than two different border segments meet stay, and every ring keeps three
    positions and the closing one. No further position could go.
    """
    ends = _turning_points(ring_edges(polygons, keys)).withColumn("is_end", F.lit(True))
    places = _open_positions(polygons, keys).join(ends, ["x", "y"], "left")
    rings = places.groupBy(*keys, "polygon", "ring").agg(
        F.sort_array(F.collect_list(F.struct("i", "x", "y", F.coalesce("is_end", F.lit(False)).alias("is_end")))).alias("places"))
    # Neighbours, and copies of a map, bring the same lines.
    pieces = rings.select("places").mapInPandas(_pieces, PIECES_SCHEMA).distinct()
    return pieces.groupBy("first", "last").applyInPandas(_dropped(error), "x double, y double").distinct()


def without_positions(polygons: DataFrame, keys: Sequence[str], gone: DataFrame) -> DataFrame:
    """`keys` and polygons, without the positions in `gone` (x, y); rings are closed again."""
    left = _open_positions(polygons, keys).join(gone, ["x", "y"], "left_anti").repartition(*keys)

    def in_order(place: str, value: Column | str) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.struct(place, F.col(value).alias("value")))), lambda e: e["value"])

    rings = left.groupBy(*keys, "polygon", "ring").agg(in_order("i", "position").alias("positions")).withColumn(
        "positions", F.concat("positions", F.slice("positions", 1, 1)))
    return rings.groupBy(*keys, "polygon").agg(in_order("ring", "positions").alias("rings")).groupBy(*keys).agg(in_order("polygon", "rings").alias("polygons"))
