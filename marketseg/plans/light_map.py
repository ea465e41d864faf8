"""The district map with fewer positions, light enough for a browser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.operators.simplification import spare_positions, without_positions
from marketseg.plans.map_districts import FEATURE
from marketseg.plans.tables import read_table
from marketseg.session import shared_dir, stored
from marketseg.sources.boundaries import collection_features, parse_features, polygons_of
from marketseg.sources.sinks import publish

ERROR_DEGREES = 0.01


def _positions(polygons: Column | str) -> Column:
    rings = F.flatten(polygons)
    return F.coalesce(F.aggregate(rings, F.lit(0).cast("long"), lambda n, ring: n + F.size(ring)), F.lit(0).cast("long"))


def simplified(features: DataFrame, error: float = ERROR_DEGREES) -> DataFrame:
    """Features of map files (file_id, feature_no, geometry as text, and more) with lighter geometry.

    Adds positions_before and positions_after. Borders that features share, in any file, stay the
    same in all of them. Geometries that are null or no polygons are left as they are and count 0.
    """
    drawn = features.withColumn("before", polygons_of(F.col("geometry")))
    shapes = stored(drawn.filter("before IS NOT NULL").select(*FEATURE, F.col("before").alias("polygons")), "map-shapes")
    lighter = without_positions(shapes, FEATURE, stored(spare_positions(shapes, FEATURE, error), "map-positions"))
    one = F.get_json_object("geometry", "$.type") == "Polygon"
    text = F.when(one, F.to_json(F.struct(F.lit("Polygon").alias("type"), F.col("polygons")[0].alias("coordinates")))).otherwise(
        F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), F.col("polygons").alias("coordinates"))))
    return (drawn.join(lighter, list(FEATURE), "left")
            .withColumn("geometry", F.when(F.col("polygons").isNull(), F.col("geometry")).otherwise(text))
            .withColumn("positions_before", _positions("before")).withColumn("positions_after", _positions("polygons")).drop("before", "polygons"))


def feature_lines(features: DataFrame) -> DataFrame:
    """GeoJSON text of each feature, with its id and properties as they were."""
    number = F.to_json(F.try_variant_get(F.try_parse_json("feature"), "$.id", "variant"))
    return features.select(F.concat(
        F.lit('{"type":"Feature",'), F.coalesce(F.concat(F.lit('"id":'), number, F.lit(",")), F.lit("")),
        F.lit('"properties":'), F.coalesce("properties_json", F.lit("null")), F.lit(',"geometry":'), F.coalesce("geometry", F.lit("null")), F.lit("}")).alias("value"))


def simplify_boundaries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The features of all map files with lighter geometry, also published under `root` as layer "light_map", one feature per line."""
    features = parse_features(collection_features(read_table(spark, tables_dir, "boundary_files")))
    light = stored(simplified(features.select(*FEATURE, "name", "feature", "geometry", "properties_json")), "light-map")
    publish(spark, root or shared_dir(spark, "market_layers"), "light_map", lambda path: feature_lines(light).write.text(path))
    return light.select(*FEATURE, "name", "positions_before", "positions_after", "geometry")
