"""Pairs of places within a few metres of each other, without comparing all places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0


def great_circle_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on the sphere by the haversine formula, exact also for small distances."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def near_pairs(places: DataFrame, key: str, metres: float, also: Column) -> DataFrame:
    """Pairs (a, b) of keys, a < b, of places at most `metres` apart for which `also` holds.

    `places` has latitude and longitude; `also` compares the structs p and q of two places' columns.
    The map is cut into rows as high as the distance, and each row into cells about as wide. A place
    lives in one cell and visits all cells that its circle can touch: mostly six, more towards the poles.
    """
    step = F.lit(metres / EARTH_METRES * 180 / 3.141592653589793 * 1.0001)
    # The narrowest parallel that a row and its neighbours touch decides how many degrees the distance can span there.
    span = lambda row: step / F.greatest(F.cos(F.radians(F.least((F.abs(row) + 2) * step, F.lit(89.9)))), F.lit(1e-3))
    row = F.floor(F.col("latitude") / step)
    home = places.select(F.struct("*").alias("p"), row.alias("row"), F.floor(F.col("longitude") / span(row)).alias("cell"))
    visits = (places.select(F.struct("*").alias("q"), F.explode(F.sequence(row - 1, row + 1)).alias("row"))
              .select("q", "row", F.explode(F.sequence(F.floor((F.col("q.longitude") - span(F.col("row"))) / span(F.col("row"))),
                                                       F.floor((F.col("q.longitude") + span(F.col("row"))) / span(F.col("row"))))).alias("cell")))
    distance = great_circle_metres(F.col("p.latitude"), F.col("p.longitude"), F.col("q.latitude"), F.col("q.longitude"))
    return (home.join(visits, ["row", "cell"]).where((F.col(f"p.{key}") < F.col(f"q.{key}")) & also & (distance <= metres))
            .select(F.col(f"p.{key}").alias("a"), F.col(f"q.{key}").alias("b")))
