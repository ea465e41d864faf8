"""District boundary features stored as one GeoJSON Feature text per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketseg.functions.text import name_key

BOUNDARY_SCHEMA = T.StructType(
    [
        T.StructField("shape_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("feature_no", T.LongType()),
        T.StructField("feature", T.StringType()),
    ]
)

# Property holding the district name.
NAME_PROPERTY = "nazwa"


def read_boundary_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BOUNDARY_SCHEMA).parquet(path)


def _collection(text: Column, name: Column) -> Column:
    """The features of a GeoJSON collection's text, each as text of its own."""
    return F.coalesce(F.from_json(text, "features array<string>")["features"],
                      F.raise_error(F.concat(F.lit("not a feature collection: "), name.cast("string"))))


def collection_features(files: DataFrame) -> DataFrame:
    """Features of whole collection files (file_id, content): file_id, feature_no from 0 in each file, and feature."""
    return files.select("file_id", F.posexplode(_collection(F.col("content"), F.col("file_id"))).alias("feature_no", "feature")).withColumn(
        "feature_no", F.col("feature_no").cast("long"))


def polygons_of(geometry: Column) -> Column:
    """The polygons of a GeoJSON geometry text, each an array of rings of positions; NULL for other geometries."""
    shape = F.try_parse_json(geometry)
    kind = F.try_variant_get(shape, "$.type", "string")
    return (F.when(kind == "Polygon", F.array(F.try_variant_get(shape, "$.coordinates", "array<array<array<double>>>")))
            .when(kind == "MultiPolygon", F.try_variant_get(shape, "$.coordinates", "array<array<array<array<double>>>>")))


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Features of GeoJSON collection files in the boundary table's layout; feature_no counts from 0 in each file.

    One task reads a whole file, because JSON cannot be split. A file that is
    no collection is an error.
    """
    features = _collection(F.col("value"), F.col("_metadata.file_path"))
    rows = spark.read.text(path, wholetext=True).select(
        F.regexp_extract("_metadata.file_path", r"[^/]*$", 0).alias("source_file"), F.posexplode(features).alias("feature_no", "feature"))
    return rows.select(F.xxhash64("source_file", "feature_no").alias("shape_id"), "source_file", F.col("feature_no").cast("long"), "feature")


def _member(v: Column, path: str) -> Column:
    """A JSON member as variant, NULL when absent or JSON null."""
    m = F.try_variant_get(v, path, "variant")
    return F.when(~F.is_variant_null(m), m)


def parse_features(features: DataFrame, name_property: str = NAME_PROPERTY) -> DataFrame:
    """Parse feature text into typed columns.

    Adds: is_object (text is a JSON object), is_feature (an object of type
    Feature), name (the name property as
    text, '' when absent or null), name_key, geometry_type, polygon_count,
    vertex_count, geometry (JSON text of the geometry member, NULL for a null
    geometry) and properties_json.
    """
    v = F.try_parse_json(F.col("feature"))
    geometry = _member(v, "$.geometry")
    gtype = F.try_variant_get(geometry, "$.type", "string")
    # Positions stay variants: counting them needs no conversion of coordinates to numbers.
    poly_rings = F.try_variant_get(geometry, "$.coordinates", "array<array<variant>>")
    multi_rings = F.try_variant_get(geometry, "$.coordinates", "array<array<array<variant>>>")

    def ring_positions(rings: Column) -> Column:
        return F.aggregate(rings, F.lit(0), lambda acc, ring: acc + F.size(ring))

    vertex_count = (
        F.when(gtype == "Polygon", ring_positions(poly_rings))
        .when(gtype == "MultiPolygon",
              F.aggregate(multi_rings, F.lit(0), lambda acc, poly: acc + ring_positions(poly)))
    )
    polygon_count = (
        F.when(gtype == "Polygon", F.lit(1))
        .when(gtype == "MultiPolygon", F.size(multi_rings))
    )
    name = F.coalesce(F.try_variant_get(v, f"$.properties.{name_property}", "string"), F.lit(""))
    properties = _member(v, "$.properties")
    return (
        features.withColumn("_v", v)
        .withColumn("is_object", F.col("_v").isNotNull() & F.ltrim(F.col("feature"), F.lit(" \t\r\n")).startswith("{"))
        .withColumn("is_feature", F.coalesce(F.col("is_object") & (F.try_variant_get(F.col("_v"), "$.type", "string") == "Feature"), F.lit(False)))
        .withColumn("name", F.when(F.col("is_object"), name).otherwise(F.lit("")))
        .withColumn("name_key", name_key(F.col("name")))
        .withColumn("geometry_type", gtype)
        .withColumn("polygon_count", polygon_count.cast("int"))
        .withColumn("vertex_count", vertex_count.cast("int"))
        .withColumn("geometry", F.to_json(geometry))
        .withColumn("properties_json", F.to_json(properties))
        .drop("_v")
    )
