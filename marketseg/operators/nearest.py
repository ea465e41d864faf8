"""The nearest rows of every row within its own group, exact and without comparing whole groups.

Each group's map is cut into square tiles, again and again where rows are dense, so that no tile holds
many places. A place first looks around in its own tile. That gives a distance within which its nearest
rows lie, and only the few tiles that this circle touches are searched for them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketseg.operators.nearby import EARTH_METRES
from marketseg.session import stored

# Tiles of level n are 180 / 2^n degrees wide and high: half the globe at 0, about five metres at 22.
FINEST = 22
SIDE = 180 / 2 ** FINEST

# Tiles with more places than this are cut into four.
CROWDED = 400

# Tiles finer than this level are counted only inside crowded ones.
MIDDLE = 14

# Distances worked out at a time.
AT_ONCE = 2 ** 18


def _grid_position() -> dict[str, Column]:
    """Row and column of a place among the finest tiles; latitudes beyond a pole come down on its other side."""
    latitude = F.degrees(F.asin(F.sin(F.radians("latitude"))))
    longitude = F.col("longitude") + F.when(F.cos(F.radians("latitude")) < 0, 360).otherwise(180)
    index = lambda degrees, most: F.least(F.floor(degrees / SIDE), F.lit(most - 1)).cast("long")
    return {"row": index(latitude + 90, 2 ** FINEST), "column": index(F.pmod(longitude, F.lit(360.0)), 2 ** (FINEST + 1))}


def _tile(level, row, column):
    """One number for a tile, of its level and its row and column on that level."""
    return level * 2 ** 50 + row * 2 ** 25 + column


def _crowded_tiles(places: DataFrame, most: int) -> np.ndarray:
    """Marks of all tiles with more than `most` places, sorted: far fewer than there are places."""
    up = lambda name: F.expr(f"shiftright(`{name}`, {FINEST} - level)")

    def crowded(rows: DataFrame, low: int, high: int) -> DataFrame:
        tiles = rows.withColumn("level", F.explode(F.sequence(F.lit(low), F.lit(high))))
        return tiles.groupBy("group", _tile(F.col("level"), up("row"), up("column")).alias("tile")).count().where(F.col("count") > most).select("group", "tile")

    coarse = stored(crowded(places, 0, MIDDLE), "crowded-tiles")
    inside = places.withColumn("level", F.lit(MIDDLE)).withColumn("tile", _tile(F.col("level"), up("row"), up("column"))).join(coarse, ["group", "tile"], "left_semi")
    found = coarse.unionByName(crowded(inside, MIDDLE + 1, FINEST - 1)).toArrow()
    return np.sort(_marks(found["group"].to_numpy(), found["tile"].to_numpy()))


def _marks(group: np.ndarray, tile: np.ndarray) -> np.ndarray:
    return group ^ (tile * np.int64(-7046029254386353131))


def _among(marks: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, marks), len(known) - 1)] == marks if len(known) else np.zeros(len(marks), bool)


def _own_tiles(group: np.ndarray, row: np.ndarray, column: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """The tile of each place: the largest around it that is not crowded."""
    own, inside = np.zeros(len(row), np.int64), np.ones(len(row), bool)
    for level in range(FINEST + 1):
        tile = _tile(level, row >> (FINEST - level), column >> (FINEST - level))
        own = np.where(inside, tile, own)
        inside &= _among(_marks(group, tile), crowded)
    return own


def _tiles_around(group: np.ndarray, row: np.ndarray, column: np.ndarray, reach: np.ndarray, crowded: np.ndarray) -> list[np.ndarray]:
    """The tiles that the circle of `reach` metres around each place touches."""
    latitude, longitude = (row + 0.5) * SIDE - 90, (column + 0.5) * SIDE
    # One finest tile more makes up for the place's position inside its own.
    angle = np.minimum(np.degrees(reach / EARTH_METRES) + SIDE, 360)
    polar = np.abs(latitude) + angle >= 90
    sine = np.sin(np.radians(np.where(polar, 0, angle))) / np.cos(np.radians(latitude))
    wide = np.where(polar, 360, np.degrees(np.arcsin(np.minimum(sine, 1))) + SIDE)
    place, r, c = np.repeat(np.arange(len(row)), 2), np.zeros(2 * len(row), np.int64), np.tile(np.arange(2), len(row))
    found = []
    for level in range(FINEST + 1):
        side = 180 / 2 ** level
        near = np.abs((r + 0.5) * side - 90 - latitude[place]) <= angle[place] + side / 2
        near &= np.abs(((c + 0.5) * side - longitude[place] + 180) % 360 - 180) <= wide[place] + side / 2
        place, r, c = place[near], r[near], c[near]
        tile = _tile(level, r, c)
        cut = _among(_marks(group[place], tile), crowded)
        found.append((place[~cut], tile[~cut]))
        place, r, c = (np.repeat(x[cut], 4) for x in (place, 2 * r, 2 * c))
        r, c = r + np.tile([0, 0, 1, 1], len(r) // 4), c + np.tile([0, 1, 0, 1], len(c) // 4)
    place, tile = (np.concatenate(x) for x in zip(*found))
    return np.split(tile[np.argsort(place, kind="stable")], np.cumsum(np.bincount(place, minlength=len(row)))[:-1])


def _nearest(seekers: pa.Table, places: pa.Table, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of each seeker with its `count` nearest places, nearest first and then in the order of `places`: both row numbers and metres."""
    angles = lambda t: [np.radians(t[c].to_numpy()) for c in ("latitude", "longitude")]
    (lat, lon), (lats, lons) = angles(seekers), angles(places)
    last, step, found = min(count, len(lats)) - 1, max(1, AT_ONCE // len(lats)), []
    for start in range(0, len(lat), step):
        a, o = lat[start:start + step, None], lon[start:start + step, None]
        h = np.sin((lats - a) / 2) ** 2 + np.cos(a) * np.cos(lats) * np.sin((lons - o) / 2) ** 2
        metres = 2 * EARTH_METRES * np.arcsin(np.sqrt(np.clip(h, 0, 1)))
        seeker, place = np.nonzero(metres <= np.partition(metres, last, axis=1)[:, last:last + 1])
        far = metres[seeker, place]
        order = np.lexsort((far, seeker))
        seeker, place, far = seeker[order], place[order], far[order]
        first = np.arange(len(seeker)) - np.searchsorted(seeker, seeker) < count
        found.append((seeker[first] + start, place[first], far[first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _reach(places: pa.Table, count: int) -> pa.Table:
    """The places of one tile, each with a distance within which `count` places lie; infinite when the group may have fewer."""
    seeker, _, metres = _nearest(places, places, count)
    level = places["tile"][0].as_py() >> 50
    # The tile above is crowded, and nothing in it is farther away than its height and width together.
    reach = np.full(len(places), np.inf if level == 0 else np.radians(4 * 180 / 2 ** level) * EARTH_METRES)
    full = np.bincount(seeker, minlength=len(places)) == count
    farthest = np.zeros(len(places))
    np.maximum.at(farthest, seeker, metres)
    return places.drop_columns("tile").append_column("reach", pa.array(np.where(full, farthest * 1.000001 + 0.001, reach)))


def _look_around(visits: pa.Table, places: pa.Table, count: int, spot: Sequence[str]) -> pa.Table:
    """Each place that visits a tile, with those of the tile's places within its reach, the nearest `count` at most, and their rows."""
    if not len(visits) or not len(places):
        return visits.select(spot).slice(0, 0).append_column("around", pa.array([], pa.list_(pa.struct([("metres", pa.float64()), ("first", places["first"].type)]))))
    places = places.take(pc.array_sort_indices(places["lead"].combine_chunks(), null_placement="at_start"))
    seeker, found, metres = _nearest(visits, places, count)
    within = metres <= visits["reach"].to_numpy()[seeker]
    seeker, found, metres = seeker[within], found[within], metres[within]
    entries = pa.StructArray.from_arrays([pa.array(metres), places["first"].combine_chunks().take(pa.array(found))], ["metres", "first"])
    starts = np.concatenate([[0], np.cumsum(np.bincount(seeker, minlength=len(visits)))])
    return visits.select(spot).append_column("around", pa.ListArray.from_arrays(pa.array(starts, pa.int32()), entries))


def with_nearest(rows: DataFrame, by: Sequence[str], key: str, value: str, count: int) -> DataFrame:
    """Each row with `nearest`: the `count` nearest other rows that agree in all columns of `by`, nearest first.

    An entry has metres (great circle), key and value. Equal distances go by `key`, nulls first; keys
    are unique. Fewer entries mean that the group has no more rows. Rows with a null in `by` or in their
    position have none and are nobody's neighbour.

    At one place only the first `count` + 1 rows can be among anyone's nearest, so a place that
    holds very many rows is searched, and found, as one.
    """
    by, place, wanted = list(by), [*by, "latitude", "longitude"], count + 1
    # Text for the position, since grouping and joining by fractions would each shuffle the lists. Adding zero makes -0.0 the same place as 0.0.
    spot, position_text = [*by, "spot"], F.concat_ws(" ", F.col("latitude") + F.lit(0.0), F.col("longitude") + F.lit(0.0))
    one_place = Window.partitionBy(*place).orderBy(F.col(key).asc_nulls_first())
    first = rows.select(*place, F.struct(F.col(key).alias("key"), F.col(value).alias("value")).alias("entry"), key).dropna(subset=place)
    places = stored(first.withColumn("n", F.row_number().over(one_place)).where(F.col("n") <= wanted)
                    .groupBy(*place).agg(F.array_sort(F.collect_list("entry")).alias("first"))
                    .withColumns({"lead": F.get("first", F.lit(0))["key"], "group": F.xxhash64(*by), "spot": position_text, **_grid_position()}), "places")
    crowded = _crowded_tiles(places, max(CROWDED, wanted))

    @F.pandas_udf("bigint")
    def own_tile(group: pd.Series, row: pd.Series, column: pd.Series) -> pd.Series:
        return pd.Series(_own_tiles(group.to_numpy(), row.to_numpy(), column.to_numpy(), crowded))

    @F.pandas_udf("array<bigint>")
    def tiles_around(group: pd.Series, row: pd.Series, column: pd.Series, reach: pd.Series) -> pd.Series:
        return pd.Series(_tiles_around(*(x.to_numpy() for x in (group, row, column, reach)), crowded))

    tile, position = [*by, "tile"], ["group", "row", "column"]
    tiled = places.withColumn("tile", own_tile(*position))
    seekers = tiled.select(*place, "spot", *position, "tile")
    reached = seekers.groupBy(*tile).applyInArrow(lambda t: _reach(t, wanted), seekers.drop("tile").schema.add("reach", "double"))
    visits = reached.select(*place, "spot", "reach", F.explode(tiles_around(*position, "reach")).alias("tile"))
    shape = places.select(*spot).schema.add("around", T.ArrayType(T.StructType([T.StructField("metres", T.DoubleType()), places.schema["first"]])))
    around = visits.groupBy(*tile).cogroup(tiled.select(*place, "tile", "lead", "first").groupBy(*tile)).applyInArrow(
        lambda v, p: _look_around(v, p, wanted, spot), shape)
    # Within a tile places come in order, but rows of places equally far away do not.
    in_order = lambda entries: F.slice(F.array_sort(F.flatten(entries)), 1, wanted)
    entries = F.transform("around", lambda a: F.transform(a["first"], lambda e: F.struct(a["metres"].alias("metres"), e["key"].alias("key"), e["value"].alias("value"))))
    lists = around.select(*spot, in_order(entries).alias("around")).groupBy(*spot).agg(in_order(F.collect_list("around")).alias("around"))
    others = F.slice(F.filter("around", lambda e: ~e["key"].eqNullSafe(F.col(key))), 1, count)
    located = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), position_text)
    return rows.withColumn("spot", located).join(lists.hint("merge"), spot, "left").select(*rows.columns, F.coalesce(others, F.array()).alias("nearest"))
