"""Boundary jobs: feature parsing, district name keys, matching, tooltips and styles."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.formatting import fixed_decimals
from marketseg.functions.text import UNICODE_SPACE, capitalize_first, district_label, name_key
from marketseg.operators.matching import containment_pairs, first_related_key
from marketseg.operators.ordinal import add_ordinal
from marketseg.operators.spelling import closest_spellings
from marketseg.plans.districts import (
    DISTRICT_ROWS_CTE_SQL, STATS_CTE_SQL, DistrictSegmentation, district_measures, drop_rollups, statistics_rows,
)
from marketseg.plans.tables import TIER_COLORS, read_table
from marketseg.session import materialize, stored, work_dir
from marketseg.sources.boundaries import parse_features, read_boundary_table

# Tooltip texts of a feature with no matched district, in display order:
# segment, volume, mean area, net wage, index.
UNMATCHED_TEXTS = ("Odrzucony (Płynność < 10 szt.)", "Brak danych", "Nie dotyczy", "Brak danych", "Nie dotyczy")

# Suffixes of the tooltip texts of a matched district.
VOLUME_SUFFIX = " szt."
AREA_SUFFIX = " m²"
WAGE_SUFFIX = " zł netto"
INDEX_SUFFIX = " pkt (Dochód roczny / m² produktu)"

# Polygon style: matched fill opacity and line weight; unmatched grey fill, opacity, weight.
MATCHED_STYLE = (0.7, 1.2)
UNMATCHED_STYLE = ("#d9d9d9", 0.3, 0.6)
OUTLINE_COLOR = "#2c3e50"

# Edits at most between a misspelled name and its suggestion.
MOST_EDITS = 3

MATCH_KINDS = ("exact", "substring", "none")


def load_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_features(read_boundary_table(spark, f"{tables_dir}/district_shapes.parquet"))


def load_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table with name, key, geometry facts; non-object text goes to quarantine."""
    feats = load_features(spark, tables_dir)
    out = work_dir(spark, "boundaries")
    feats.where(~F.col("is_object")).select("shape_id", "source_file", "feature_no", "feature").write.parquet(
        f"{out}/quarantine"
    )
    feats.select("shape_id", "name", "name_key", "geometry_type", "polygon_count", "vertex_count", "geometry").write.parquet(
        f"{out}/features"
    )
    return spark.read.parquet(f"{out}/features")


def first_district_per_key(districts: DataFrame) -> DataFrame:
    """One row per cleaned district name key: its lowest code and how many districts share it.

    Keys in code order are keys in ordinal order, so matching can take the
    lowest code wherever it needs the first key.
    """
    keyed = districts.select("code", name_key(F.col("name")).alias("name_key"))
    return keyed.groupBy("name_key").agg(F.min("code").alias("code"), F.count("*").alias("duplicates"))


def district_keys(districts: DataFrame) -> DataFrame:
    """One row per cleaned district name key: lowest code, its ordinal by code, and duplicates."""
    keys = first_district_per_key(districts)
    return add_ordinal(keys, "code").select("name_key", "code", "ordinal", "duplicates")


class BoundaryMatching:
    """Matches boundary features to segmented districts by their distinct names, computed once per job.

    Names and districts grow with the map, and the planner takes them for smaller than they are: all
    joins sort both sides, so that none collects one on the driver to broadcast it.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.features = load_features(spark, tables_dir)
        self.measured = district_measures(spark, tables_dir)

    @cached_property
    def keys(self) -> DataFrame:
        # Segmentation keeps every measured district, so names need no clustering.
        return stored(first_district_per_key(self.measured), "district-keys")

    def exact(self) -> DataFrame:
        k = self.keys.select("name_key", F.col("code").alias("matched_code"))
        return self.features.select("shape_id", "name_key").join(k.hint("merge"), "name_key", "left")

    @cached_property
    def name_matches(self) -> DataFrame:
        """One row per distinct feature name: how it matches, and the matched district's figures."""
        names = self.features.select("name_key").distinct()
        exact = stored(names.join(self.keys.select("name_key", F.col("code").alias("exact_code")).hint("merge"), "name_key", "left"), "feature-names")
        misses = exact.where(F.col("exact_code").isNull()).select("name_key")
        fallback = first_related_key(misses, self.keys).withColumnRenamed("code", "substring_code")
        kind = (
            F.when(F.col("exact_code").isNotNull(), F.lit("exact"))
            .when(F.col("substring_code").isNotNull(), F.lit("substring"))
            .otherwise(F.lit("none"))
        )
        matched = exact.join(fallback.hint("merge"), "name_key", "left").select(
            "name_key", kind.alias("match_kind"), F.coalesce("exact_code", "substring_code").alias("matched_code"))
        d = DistrictSegmentation(self.measured).table().select(
            F.col("code").alias("matched_code"), "segment", "tier", "transactions", "mean_area", "net_wage",
            "income_per_area",
        )
        return stored(matched.join(d.hint("merge"), "matched_code", "left"), "name-matches")

    @cached_property
    def matches(self) -> DataFrame:
        """Every feature with its match. Geometry is read only by the jobs that select it."""
        feats = self.features.select("shape_id", "name", "name_key", "is_feature", "geometry", "properties_json")
        return feats.join(self.name_matches.hint("merge"), "name_key")

    def tooltips(self) -> DataFrame:
        m = self.matches
        hit = F.col("match_kind") != "none"
        texts = [
            F.col("segment"),
            F.concat(F.col("transactions").cast("long").cast("string"), F.lit(VOLUME_SUFFIX)),
            F.concat(fixed_decimals(F.col("mean_area"), 2), F.lit(AREA_SUFFIX)),
            F.concat(fixed_decimals(F.col("net_wage"), 2), F.lit(WAGE_SUFFIX)),
            F.concat(fixed_decimals(F.col("income_per_area"), 1), F.lit(INDEX_SUFFIX)),
        ]
        names = ["segment_text", "transactions_text", "area_text", "wage_text", "index_text"]
        return m.select(
            "*", *[F.when(hit, t).otherwise(F.lit(u)).alias(n) for t, u, n in zip(texts, UNMATCHED_TEXTS, names)]
        )

    def styles(self, df: DataFrame | None = None) -> DataFrame:
        m = self.matches if df is None else df
        hit = F.col("match_kind") != "none"
        colour = F.get(F.array(*[F.lit(c) for c in TIER_COLORS]), F.col("tier"))
        return m.select(
            "*",
            F.when(hit, colour).otherwise(F.lit(UNMATCHED_STYLE[0])).alias("fill_color"),
            F.when(hit, F.lit(MATCHED_STYLE[0])).otherwise(F.lit(UNMATCHED_STYLE[1])).alias("fill_opacity"),
            F.when(hit, F.lit(MATCHED_STYLE[1])).otherwise(F.lit(UNMATCHED_STYLE[2])).alias("weight"),
            F.lit(OUTLINE_COLOR).alias("outline_color"),
        )

    def enriched(self) -> DataFrame:
        return self.styles(self.tooltips()).select(
            "shape_id", "name", "name_key", "match_kind", "matched_code", "segment_text", "transactions_text",
            "area_text", "wage_text", "index_text", "fill_color", "fill_opacity", "weight", "outline_color",
            "properties_json", "geometry",
        )

    def report(self) -> DataFrame:
        kinds = self.spark.createDataFrame([(k,) for k in MATCH_KINDS], "match_kind string")
        counts = self.matches.groupBy("match_kind").agg(F.count("*").alias("features"))
        summary = kinds.join(counts, "match_kind", "left").select(
            F.lit("summary").alias("kind"), "match_kind", F.lit(None).cast("long").alias("shape_id"),
            F.lit(None).cast("string").alias("name"), F.coalesce("features", F.lit(0)).alias("features"),
        )
        unmatched = self.matches.where(F.col("match_kind") == "none").select(
            F.lit("unmatched").alias("kind"), "match_kind", "shape_id", "name", F.lit(1).cast("long").alias("features")
        )
        return summary.unionByName(unmatched)


def district_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_keys(district_measures(spark, tables_dir))


def boundary_exact_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BoundaryMatching(spark, tables_dir).exact()


def boundary_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BoundaryMatching(spark, tables_dir).matches.select("shape_id", "name_key", "match_kind", "matched_code", "segment")


def boundary_tooltips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BoundaryMatching(spark, tables_dir).tooltips().select(
        "shape_id", "segment_text", "transactions_text", "area_text", "wage_text", "index_text"
    )


def boundary_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BoundaryMatching(spark, tables_dir).styles().select(
        "shape_id", "fill_color", "fill_opacity", "weight", "outline_color"
    )


def boundary_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BoundaryMatching(spark, tables_dir).report()


def district_feature_lines(enriched: DataFrame) -> DataFrame:
    """GeoJSON Feature text per enriched boundary: original properties plus display and style fields."""
    added = F.to_json(F.struct(
        "name", "name_key", "match_kind", "matched_code", "segment_text", "transactions_text", "area_text",
        "wage_text", "index_text", "fill_color", "fill_opacity", "weight", "outline_color",
    ))
    props = F.col("properties_json")
    merged = F.when(props.isNull() | (props == "{}"), added).otherwise(
        F.concat(F.expr("substring(properties_json, 1, length(properties_json) - 1)"), F.lit(","), F.substr(added, F.lit(2)))
    )
    line = F.concat(
        F.lit('{"type":"Feature","id":'), F.col("shape_id").cast("string"),
        F.lit(',"properties":'), merged,
        F.lit(',"geometry":'), F.coalesce(F.col("geometry"), F.lit("null")), F.lit("}"),
    )
    return enriched.select(F.lit("districts").alias("layer"), F.col("shape_id").cast("string").alias("feature_id"),
                           line.alias("feature_json"))


def enrich_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched features; writes quarantine, one GeoJSON feature per line, and match counts."""
    bm = BoundaryMatching(spark, tables_dir)
    out = work_dir(spark, "enrich_boundaries")
    # Display and style columns are projections of the stored name matches, so
    # the two writes and the result recompute them instead of saving another copy.
    enriched = bm.enriched()
    bm.features.where(~F.col("is_feature")).select("shape_id", "feature").write.parquet(f"{out}/quarantine")
    district_feature_lines(enriched).select("feature_json").write.text(f"{out}/features")
    bm.report().write.parquet(f"{out}/match_report")
    return enriched


def duplicate_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys shared by several district units of the flat sales table."""
    rows = drop_rollups(statistics_rows(spark, tables_dir)).where(F.col("source") == "flat_sale_stats")
    keyed = rows.select("code", name_key(F.col("unit_name")).alias("name_key"))
    return keyed.groupBy("name_key").agg(
        F.count("*").alias("units"), F.sort_array(F.collect_list("code")).alias("codes"), F.min("code").alias("kept_code")
    ).where(F.col("units") >= 2)


def contained_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct district keys where one is a proper substring of another."""
    rows = drop_rollups(statistics_rows(spark, tables_dir)).where(F.col("source") == "flat_sale_stats")
    keys = rows.select(name_key(F.col("unit_name")).alias("k")).where(F.col("k") != "").distinct()
    keys = materialize(keys)
    pairs = containment_pairs(keys, keys, "k", "k")
    return pairs.where(F.col("inner") != F.col("outer")).select(
        F.col("inner").alias("inner_key"), F.col("outer").alias("outer_key")
    )


def misspelled_district_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each feature name that no district has: how many features bear it, and the districts spelled most alike, if any."""
    districts = drop_rollups(statistics_rows(spark, tables_dir)).where(F.col("source") == "flat_sale_stats")
    keys = districts.select(name_key(F.col("unit_name")).alias("suggestion"), "code").where("suggestion != ''").groupBy("suggestion").agg(F.min("code").alias("code"))
    keys = stored(keys, "district-keys")
    features = load_features(spark, tables_dir).where("name_key != ''").groupBy("name_key").agg(F.count("*").alias("features"))
    unknown = stored(features.join(keys, F.col("name_key") == F.col("suggestion"), "left_anti"), "unknown-names")
    close = closest_spellings(unknown, keys, "name_key", "suggestion", MOST_EDITS)
    return unknown.join(close, "name_key", "left").join(keys, "suggestion", "left").select("name_key", "features", "suggestion", "distance", "code")


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels for city slugs and district names."""
    slugs = read_table(spark, tables_dir, "city_slugs")
    flats = read_table(spark, tables_dir, "flat_sale_stats").where(F.col("unit_name").isNotNull())
    cities = slugs.select(F.lit("city").alias("kind"), F.col("city").alias("source"),
                          capitalize_first(F.col("city")).alias("label"))
    districts = flats.select(F.lit("district").alias("kind"), F.col("unit_name").alias("source"),
                             district_label(F.col("unit_name")).alias("label"))
    return cities.unionByName(districts)


# ------------------------------------------------------------------ reference SQL (DuckDB)
NAME_KEY_SQL = (
    "regexp_replace(replace(replace(replace(lower(coalesce(unit_name, '')), 'powiat ', ''), 'm. st. ', ''), 'm. ', ''), "
    f"'^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g')"
)

FLAT_KEYS_CTE_SQL = f"""keyed AS (
  SELECT code, {NAME_KEY_SQL} AS name_key FROM districts_only WHERE source = 'flat_sale_stats')"""

DUPLICATE_NAME_KEYS_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {FLAT_KEYS_CTE_SQL}
SELECT name_key, count(*) AS units, list(code ORDER BY code) AS codes, min(code) AS kept_code
FROM keyed GROUP BY name_key HAVING count(*) >= 2"""

CONTAINED_NAME_PAIRS_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {FLAT_KEYS_CTE_SQL},
k AS (SELECT DISTINCT name_key FROM keyed WHERE name_key <> '')
SELECT a.name_key AS inner_key, b.name_key AS outer_key
FROM k a JOIN k b ON contains(b.name_key, a.name_key) AND a.name_key <> b.name_key"""

DISPLAY_NAMES_SQL = """
SELECT 'city' AS kind, city AS source, upper(substr(city, 1, 1)) || lower(substr(city, 2)) AS label FROM city_slugs
UNION ALL
SELECT 'district', unit_name,
       replace(replace(replace(unit_name, 'Powiat m. st. ', ''), 'Powiat m. ', ''), 'Powiat ', '')
FROM flat_sale_stats WHERE unit_name IS NOT NULL"""
