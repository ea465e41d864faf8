"""Plot- and map-ready tables for any renderer, and their GeoJSON publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.formatting import fixed_decimals
from marketseg.functions.text import capitalize_first, district_label
from marketseg.plans.boundaries import BoundaryMatching, district_feature_lines
from marketseg.plans.cities import city_segments
from marketseg.plans.districts import district_segmentation, top_volume
from marketseg.plans.tables import CENTROID_COLOR, MARKER_COLORS, TIER_COLORS
from marketseg.session import shared_dir
from marketseg.sources.sinks import publish

# Label anchor offsets of the city scatter (price units, index units) and the
# district scatter (factor on volume).
CITY_LABEL_OFFSET = (120.0, 0.015)
DISTRICT_LABEL_FACTOR = 1.15

# Marker radius and size divisors, and popup suffixes.
RADIUS_DIVISOR = 500.0
SIZE_DIVISOR = 30.0
PRICE_SUFFIX = " zł/m²"
INDEX_SUFFIX = " pensji"


def _tier_color(palette=TIER_COLORS):
    return F.get(F.array(*[F.lit(c) for c in palette]), F.col("tier"))


def city_scatter(seg) -> DataFrame:
    cities = seg.table().select(
        F.lit("city").alias("kind"), F.col("city").alias("name"), "tier",
        F.col("median_unit_price").alias("x"), F.col("median_wages_per_sqm").alias("y"),
        _tier_color().alias("color"), capitalize_first(F.col("city")).alias("label"),
    ).withColumn("label_x", F.col("x") + CITY_LABEL_OFFSET[0]).withColumn("label_y", F.col("y") + CITY_LABEL_OFFSET[1])
    cents = seg.centroids_real().select(
        F.lit("centroid").alias("kind"), F.col("segment").alias("name"), "tier",
        F.col("mean_unit_price").alias("x"), F.col("mean_wages_per_sqm").alias("y"),
        F.lit(CENTROID_COLOR).alias("color"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("label_x"), F.lit(None).cast("double").alias("label_y"),
    )
    return cities.unionByName(cents)


def city_scatter_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_scatter(city_segments(spark, tables_dir))


def district_scatter_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = district_segmentation(spark, tables_dir)
    table = seg.table()
    top = top_volume(table).select("code", F.lit(True).alias("_top"))
    districts = table.join(top, "code", "left").select(
        F.lit("district").alias("kind"), F.col("code").alias("id"), "tier",
        F.col("transactions").alias("x"), F.col("mean_area").alias("y"), _tier_color().alias("color"),
        F.when(F.col("_top"), district_label(F.col("name"))).alias("label"),
        F.when(F.col("_top"), F.col("transactions") * DISTRICT_LABEL_FACTOR).alias("label_x"),
        F.when(F.col("_top"), F.col("mean_area")).alias("label_y"),
    )
    cents = seg.centroids_real().select(
        F.lit("centroid").alias("kind"), F.col("cluster").cast("long").alias("id"), "tier",
        F.col("transactions").alias("x"), F.col("mean_area").alias("y"), F.lit(CENTROID_COLOR).alias("color"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("label_x"),
        F.lit(None).cast("double").alias("label_y"),
    )
    return districts.unionByName(cents)


def marker_layer(cities: DataFrame) -> DataFrame:
    point = F.struct(F.lit("Point").alias("type"), F.array("mean_longitude", "mean_latitude").alias("coordinates"))
    return cities.select(
        "city", capitalize_first(F.col("city")).alias("title"), "tier", "segment", point.alias("point"),
        F.get(F.array(*[F.lit(c) for c in MARKER_COLORS]), F.col("tier")).alias("color"),
        (F.col("median_unit_price") / RADIUS_DIVISOR).alias("radius"),
        (F.col("median_unit_price") / SIZE_DIVISOR).alias("size"),
        F.concat(fixed_decimals(F.col("median_unit_price"), 0), F.lit(PRICE_SUFFIX)).alias("price_text"),
        F.concat(fixed_decimals(F.col("median_wages_per_sqm"), 2), F.lit(INDEX_SUFFIX)).alias("index_text"),
    )


def city_marker_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marker_layer(city_segments(spark, tables_dir).table())


def city_feature_lines(markers: DataFrame) -> DataFrame:
    """GeoJSON Point Feature text per city marker."""
    props = F.struct(*[c for c in markers.columns if c != "point"])
    feature = F.struct(F.lit("Feature").alias("type"), F.col("city").alias("id"), props.alias("properties"),
                       F.col("point").alias("geometry"))
    return markers.select(F.lit("cities").alias("layer"), F.col("city").alias("feature_id"),
                          F.to_json(feature).alias("feature_json"))


def publish_market_layers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the cities and districts layers, one GeoJSON feature per line, each in place of its last published version.

    Without `root` the layers live in one fixed folder of the shared work folder. Renderers find the
    current version of a layer with `sinks.latest_path`.
    """
    root = root or shared_dir(spark, "market_layers")
    cities = city_feature_lines(marker_layer(city_segments(spark, tables_dir).table()))
    districts = district_feature_lines(BoundaryMatching(spark, tables_dir).enriched())
    paths = {}
    for name, lines in (("cities", cities), ("districts", districts)):
        paths[name] = publish(spark, root, name, lambda p, lines=lines: lines.select("feature_json").write.text(p))
    read = [
        spark.read.text(path).select(
            F.lit(name).alias("layer"),
            F.coalesce(F.get_json_object("value", "$.id"), F.lit("")).alias("feature_id"),
            F.col("value").alias("feature_json"),
        )
        for name, path in paths.items()
    ]
    return read[0].unionByName(read[1])
