"""Districts as drawn on the map: the offers inside their boundaries and the districts next to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.numbers import net_wage, parse_decimal_text
from marketseg.functions.text import name_key
from marketseg.operators.containment import containing, ring_edges
from marketseg.operators.quantiles import exact_medians
from marketseg.plans.boundaries import NAME_KEY_SQL
from marketseg.plans.districts import (
    DISTRICT_ROWS_CTE_SQL, MEASURES_CTE_SQL, PARSE_VALUE_SQL, STATS_CTE_SQL, district_measures, drop_rollups,
)
from marketseg.plans.offers import CLEAN_CTE_SQL, LATEST_CTE_SQL, SALE_CTE_SQL, filter_price_outliers
from marketseg.plans.tables import read_table
from marketseg.session import stored
from marketseg.sources.boundaries import collection_features, parse_features, polygons_of
from marketseg.sources.statistics import read_statistics_table, unit_code

FEATURE = ("file_id", "feature_no")


def map_features(files: DataFrame) -> DataFrame:
    """The features of all map files: file_id, feature_no, name, name_key and polygons."""
    parsed = parse_features(collection_features(files))
    return parsed.select(*FEATURE, "name", "name_key", polygons_of(F.col("geometry")).alias("polygons"))


def _first_by_name(districts: DataFrame) -> DataFrame:
    """The district with the lowest code of each name key; an empty key matches nothing."""
    keyed = districts.withColumn("name_key", name_key(F.col("name"))).filter("name_key != ''")
    others = [c for c in districts.columns if c != "name"]
    return keyed.groupBy("name_key").agg(F.min_by(F.struct(*others), "code").alias("d")).select("name_key", "d.*")


def affordability_inside(offers: DataFrame, features: DataFrame, wages: DataFrame) -> DataFrame:
    """Per feature that holds offers: their number, median unit price, and that price in the district's net wages."""
    # Stored, because the medians read it twice.
    placed = stored(containing(offers.select("unit_price", "latitude", "longitude"), features, FEATURE).select(*FEATURE, "unit_price"), "placed-offers")
    prices = exact_medians(placed, FEATURE, "unit_price")
    return (prices.join(features.select(*FEATURE, "name", "name_key"), list(FEATURE))
            .join(_first_by_name(wages), "name_key", "left")
            .select(*FEATURE, "name", F.col("n").alias("offers"), F.col("median").alias("median_unit_price"), "code", "net_wage",
                    F.try_divide("median", "net_wage").alias("median_wages_per_sqm")))


def district_affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many net monthly wages buy one square metre in each district of the map, from the offers inside its boundary."""
    stats = drop_rollups(read_statistics_table(spark, f"{tables_dir}/wage_stats.parquet").withColumn("code", unit_code(F.col("unit_code"))))
    wages = stats.select("code", F.col("unit_name").alias("name"), net_wage(parse_decimal_text(F.col("value_text"))).alias("net_wage")).filter("net_wage IS NOT NULL")
    return affordability_inside(filter_price_outliers(spark, tables_dir), map_features(read_table(spark, tables_dir, "boundary_files")), wages)


def shared_borders(features: DataFrame) -> DataFrame:
    """Pairs of features (their keys, and those of the neighbour as other_...) that have a border segment in common, both ways."""
    a, b = F.array("x1", "y1"), F.array("x2", "y2")
    held = ring_edges(features, FEATURE).select(*FEATURE, F.least(a, b).alias("start"), F.greatest(a, b).alias("end")).distinct()
    other = held.select(*(F.col(c).alias(f"other_{c}") for c in FEATURE), "start", "end")
    return (held.join(other, ["start", "end"]).filter("file_id != other_file_id OR feature_no != other_feature_no")
            .select(*FEATURE, "other_file_id", "other_feature_no").distinct())


def beside_neighbours(features: DataFrame, measured: DataFrame) -> DataFrame:
    """Each feature with a measured district, beside the means of those that border it.

    wage_likeness is the feature's standardised wage times its neighbours' mean one: above 0 where
    wages are on the same side of the average.
    """
    known = features.join(_first_by_name(measured.select("code", "name", "net_wage", "mean_area")), "name_key")
    spread = known.agg(F.avg("net_wage").alias("mean"), F.stddev_pop("net_wage").alias("deviation"))
    scored = known.crossJoin(F.broadcast(spread)).withColumn("z", F.when(F.col("deviation") > 0, (F.col("net_wage") - F.col("mean")) / F.col("deviation")))
    around = (shared_borders(known).join(scored.select(*(F.col(c).alias(f"other_{c}") for c in FEATURE), "net_wage", "mean_area", "z"),
                                         ["other_file_id", "other_feature_no"])
              .groupBy(*FEATURE).agg(F.count("*").alias("neighbours"), F.avg("net_wage").alias("neighbour_wage"),
                                     F.avg("mean_area").alias("neighbour_area"), F.avg("z").alias("neighbour_z")))
    return scored.join(around, list(FEATURE), "left").select(
        *FEATURE, "name", "code", "net_wage", "mean_area", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        "neighbour_wage", "neighbour_area", (F.col("z") * F.col("neighbour_z")).alias("wage_likeness"))


def neighbouring_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wages and flat sizes of each district on the map, beside those of the districts that border it."""
    return beside_neighbours(map_features(read_table(spark, tables_dir, "boundary_files")), district_measures(spark, tables_dir))


# ------------------------------------------------------------------ reference SQL (DuckDB)
MAP_CTE_SQL = f"""collections AS (SELECT file_id, json_extract(content, '$.features[*]') AS features FROM boundary_files),
features AS (SELECT file_id, generate_subscripts(features, 1) - 1 AS feature_no, unnest(features) AS feature FROM collections),
named AS (SELECT *, coalesce(feature->'properties'->>'nazwa', '') AS unit_name FROM features),
drawn AS (SELECT file_id, feature_no, unit_name AS name, {NAME_KEY_SQL} AS name_key,
       CASE feature->'geometry'->>'type' WHEN 'Polygon' THEN [CAST(feature->'geometry'->'coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN CAST(feature->'geometry'->'coordinates' AS DOUBLE[][][][]) END AS polygons FROM named),
polygons AS (SELECT file_id, feature_no, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings FROM drawn),
rings AS (SELECT file_id, feature_no, polygon, unnest(rings) AS ring FROM polygons),
places AS (SELECT *, unnest(range(1, len(ring))) AS i FROM rings),
edges AS (SELECT file_id, feature_no, polygon, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2 FROM places)"""

DISTRICT_AFFORDABILITY_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}, {CLEAN_CTE_SQL}, {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {MAP_CTE_SQL},
inside AS (
  SELECT DISTINCT c.id, c.unit_price, e.file_id, e.feature_no FROM clean c JOIN edges e
  ON (e.y1 <= c.latitude) <> (e.y2 <= c.latitude) AND c.longitude < e.x1 + (c.latitude - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1)
  GROUP BY c.id, c.unit_price, e.file_id, e.feature_no, e.polygon HAVING count(*) % 2 = 1),
wages AS (
  SELECT {NAME_KEY_SQL} AS name_key, code, round_even({PARSE_VALUE_SQL} * 0.72::DOUBLE * 100, 0) / 100 AS net_wage
  FROM districts_only WHERE source = 'wage_stats' AND {PARSE_VALUE_SQL} IS NOT NULL),
first_wages AS (SELECT * FROM wages WHERE name_key <> '' QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY code) = 1)
SELECT file_id, feature_no, any_value(name) AS name, count(*) AS offers, median(unit_price) AS median_unit_price,
       any_value(code) AS code, any_value(net_wage) AS net_wage, median(unit_price) / any_value(net_wage) AS median_wages_per_sqm
FROM inside JOIN drawn USING (file_id, feature_no) LEFT JOIN first_wages USING (name_key) GROUP BY file_id, feature_no"""

NEIGHBOURING_DISTRICTS_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {MEASURES_CTE_SQL}, {MAP_CTE_SQL},
keyed AS (SELECT {NAME_KEY_SQL} AS name_key, code, net_wage, mean_area FROM (SELECT *, name AS unit_name FROM dm)),
known AS (
  SELECT file_id, feature_no, name, code, net_wage, mean_area FROM drawn JOIN (
    SELECT * FROM keyed WHERE name_key <> '' QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY code) = 1) USING (name_key)),
scored AS (SELECT *, (net_wage - avg(net_wage) OVER ()) / nullif(stddev_pop(net_wage) OVER (), 0) AS z FROM known),
beside AS (
  SELECT DISTINCT a.file_id, a.feature_no, b.file_id AS other_file, b.feature_no AS other_feature FROM edges a JOIN edges b
  ON ((a.x1, a.y1, a.x2, a.y2) = (b.x1, b.y1, b.x2, b.y2) OR (a.x1, a.y1, a.x2, a.y2) = (b.x2, b.y2, b.x1, b.y1))
     AND (a.x1, a.y1) <> (a.x2, a.y2) AND (a.file_id, a.feature_no) <> (b.file_id, b.feature_no)),
around AS (
  SELECT b.file_id, b.feature_no, count(*) AS neighbours, avg(net_wage) AS neighbour_wage, avg(mean_area) AS neighbour_area, avg(z) AS neighbour_z
  FROM beside b JOIN scored s ON s.file_id = other_file AND s.feature_no = other_feature GROUP BY ALL)
SELECT file_id, feature_no, name, code, net_wage, mean_area, coalesce(neighbours, 0) AS neighbours, neighbour_wage, neighbour_area,
       z * neighbour_z AS wage_likeness
FROM scored LEFT JOIN around USING (file_id, feature_no)"""
