"""Which polygons contain which points, by a grid over the polygons' edges.

A point lies in a ring if a line from it to the east crosses the ring's edges an odd number of times.
Each grid cell that a polygon may reach keeps the edges that such lines can meet, while edges that
all of the cell's lines cross are only counted. So a point meets few polygons and few edges, and a
cell inside or outside a polygon needs no edge at all. Points and edges meet in a sorted join on
the cell, whose crowded cells adaptive execution may split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 0.05


def ring_edges(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The edges of all rings, from position x1, y1 to the different next one x2, y2, with `keys` and the numbers polygon and ring.

    `polygons` has a column polygons: per row an array of polygons, each an array of rings of positions.
    """
    rings = (polygons.select(*keys, F.posexplode("polygons").alias("polygon", "rings"))
             .select(*keys, "polygon", F.posexplode("rings").alias("ring", "positions")))
    pairs = F.arrays_zip(F.slice("positions", 1, F.greatest(F.size("positions") - 1, F.lit(0))).alias("a"),
                         F.slice("positions", 2, F.greatest(F.size("positions") - 1, F.lit(0))).alias("b"))
    edges = rings.select(*keys, "polygon", "ring", F.explode(pairs).alias("e"))
    return (edges.select(*keys, "polygon", "ring", *(F.col(f"e.{p}")[i].alias(f"{c}{n}") for n, p in ((1, "a"), (2, "b")) for i, c in enumerate("xy")))
            .filter("x1 != x2 OR y1 != y2"))


def edge_grid(polygons: DataFrame, keys: Sequence[str], cell: float = CELL_DEGREES) -> DataFrame:
    """One row per `keys` and grid cell (row, column) that may hold points inside: per polygon its crossings and edges, in cell units."""
    west = F.array_min(F.transform(F.flatten("polygons"), lambda ring: F.array_min(F.transform(ring, lambda p: p[0])))) / cell
    edges = ring_edges(polygons.select(*keys, "polygons", west.alias("west")), [*keys, "west"])
    # Edges run north, so both neighbours of a border compute the same crossing. Level edges are never crossed.
    turned = F.col("y1") > F.col("y2")
    low = lambda axis: F.when(turned, F.col(f"{axis}2")).otherwise(F.col(f"{axis}1")) / cell
    high = lambda axis: F.when(turned, F.col(f"{axis}1")).otherwise(F.col(f"{axis}2")) / cell
    edges = edges.filter("y1 != y2").select(*keys, "polygon", "west", low("x").alias("x1"), low("y").alias("y1"), high("x").alias("x2"), high("y").alias("y2"))
    cells = (edges.withColumn("row", F.explode(F.sequence(F.floor("y1"), F.floor("y2"))))
             .withColumn("column", F.explode(F.sequence(F.floor("west"), F.floor(F.greatest("x1", "x2"))))))
    always = (F.least("x1", "x2") >= F.col("column") + 1) & (F.col("y1") <= F.col("row")) & (F.col("y2") >= F.col("row") + 1)
    parts = cells.groupBy(*keys, "polygon", "row", "column").agg(
        F.count_if(always).alias("crossings"), F.collect_list(F.when(~always, F.struct("x1", "y1", "x2", "y2"))).alias("edges"))
    return (parts.filter((F.size("edges") > 0) | (F.col("crossings") % 2 == 1))
            .groupBy(*keys, "row", "column").agg(F.collect_list(F.struct("crossings", "edges")).alias("parts")))


def containing(points: DataFrame, polygons: DataFrame, keys: Sequence[str], x: str = "longitude", y: str = "latitude",
               cell: float = CELL_DEGREES) -> DataFrame:
    """The points, once for each row of `polygons` that contains them, with that row's `keys`.

    Inner rings are holes, and any of a row's polygons counts. Points without both coordinates drop
    out; one exactly on a border belongs to one side.
    """
    px, py = F.col(x) / cell, F.col(y) / cell
    crossed = lambda e: (e["y1"] <= py) & (py < e["y2"]) & (px < e["x1"] + (py - e["y1"]) / (e["y2"] - e["y1"]) * (e["x2"] - e["x1"]))
    inside = F.exists("parts", lambda p: (p["crossings"] + F.size(F.filter(p["edges"], crossed))) % 2 == 1)
    grid = edge_grid(polygons, keys, cell)
    placed = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    # The planner takes the grid for as small as the text of the polygons, so it would broadcast it at any size.
    return (placed.join(grid.hint("merge"), (F.floor(px) == F.col("column")) & (F.floor(py) == F.col("row")))
            .filter(inside).drop("row", "column", "parts"))
