"""City jobs: net wages, affordability, k-means tiers and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.functions.numbers import net_wage, parse_decimal_text
from marketseg.functions.text import capitalize_first
from marketseg.operators.kmeans import best_of_restarts, empty_or_short_check, hash_seed_centroids, lloyd, standardize
from marketseg.operators.labels import label_by_rank, legend_position
from marketseg.operators.quantiles import exact_medians
from marketseg.plans import offers as offer_jobs
from marketseg.plans.districts import PARSE_VALUE_SQL
from marketseg.plans.offers import CLEAN_CTE_SQL, LATEST_CTE_SQL, MONTHLY_CLEAN_CTE_SQL, MONTHLY_CTE_SQL, SALE_CTE_SQL
from marketseg.plans.tables import CITY_LABELS, read_table
from marketseg.session import keep_small, materialize, work_dir
from marketseg.sources.statistics import read_statistics_table, unit_code

CITY_FEATURES = ("median_unit_price", "median_wages_per_sqm")
CITY_Z = ("z_median_unit_price", "z_median_wages_per_sqm")

# Clustering settings of the city segmentation.
CITY_K = 3
CITY_RESTARTS = 10
CITY_SEED = 42


# ------------------------------------------------------------------ wages
def net_wages(wages: DataFrame, slugs: DataFrame) -> DataFrame:
    """Net wage of each market city: exact official-name lookup, parsed, times 0.72, rounded."""
    matched = wages.join(slugs, wages["unit_name"] == slugs["official_name"], "inner")
    gross = parse_decimal_text(F.col("value_text"))
    return matched.select(
        "city", "official_name", unit_code(F.col("unit_code")).alias("code"), gross.alias("gross_wage")
    ).where(F.col("gross_wage").isNotNull()).withColumn("net_wage", net_wage(F.col("gross_wage")))


def city_net_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    wages = read_statistics_table(spark, f"{tables_dir}/wage_stats.parquet")
    return net_wages(wages, read_table(spark, tables_dir, "city_slugs"))


# ------------------------------------------------------------------ affordability
def affordability_rows(clean: DataFrame, wages: DataFrame) -> DataFrame:
    """Clean offers in cities with a wage row, with wages needed per square metre."""
    joined = clean.join(wages.select("city", "net_wage"), "city", "inner")
    return joined.withColumn("wages_per_sqm", F.col("unit_price") / F.col("net_wage"))


def offer_affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = offer_jobs.filter_price_outliers(spark, tables_dir)
    rows = affordability_rows(clean, city_net_wages(spark, tables_dir))
    return rows.select("id", "city", "unit_price", "net_wage", "wages_per_sqm")


def city_profile(rows: DataFrame, groups: tuple[str, ...] = ("city",)) -> DataFrame:
    """Per group: offers, exact medians of unit price and wages per m2, mean position, net wage.

    The net wage is one positive number per city and division by it keeps the
    order of values, so the two middle unit prices also give the two middle
    ratios; one exact-median pass serves both medians, and its first aggregate
    also takes the means. The rows are cached while the median passes read
    them and released once the small per-group result is computed and cached.
    """
    rows = rows.persist()
    med = exact_medians(rows, list(groups), "unit_price", extra={
        "mean_latitude": F.avg("latitude"),
        "mean_longitude": F.avg("longitude"),
        "net_wage": F.max("net_wage"),
    })
    w = F.col("net_wage")
    profile = keep_small(med.select(
        *groups,
        F.col("n").alias("offers"),
        F.col("median").alias("median_unit_price"),
        ((F.col("lower_middle") / w + F.col("upper_middle") / w) / 2).alias("median_wages_per_sqm"),
        "mean_latitude", "mean_longitude", "net_wage",
    ))
    rows.unpersist()
    return profile


def city_affordability_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = offer_jobs.filter_price_outliers(spark, tables_dir)
    return city_profile(affordability_rows(clean, city_net_wages(spark, tables_dir)))


def city_affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_affordability_frame(spark, tables_dir).select(
        "city", "offers", "median_unit_price", "median_wages_per_sqm", "mean_latitude", "mean_longitude", "net_wage"
    )


def unmatched_offer_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with clean offers but no wage row; the affordability join drops their offers."""
    clean = offer_jobs.filter_price_outliers(spark, tables_dir)
    wages = city_net_wages(spark, tables_dir).select("city")
    return clean.join(wages, "city", "left_anti").groupBy("city").agg(F.count("*").alias("offers"))


# ------------------------------------------------------------------ segmentation
class CitySegments:
    """City tiers from k-means++ with restarts, with everything later steps need."""

    def __init__(self, profile: DataFrame, k: int = CITY_K, restarts: int = CITY_RESTARTS, seed: int = CITY_SEED,
                 labels=CITY_LABELS):
        if profile.count() < k:
            raise ValueError(f"city segmentation needs at least {k} cities")
        scaled, self.stats = standardize(profile, CITY_FEATURES, CITY_Z)
        self.result, best = best_of_restarts(scaled, "city", CITY_Z, k=k, restarts=restarts, seed=seed)
        self.run = best[()]
        key = (self.run,)
        empty_or_short_check(self.result.members[key], k)
        self.key = key
        assigned = self.result.assignments().where(F.col("run") == self.run).drop("run")
        self.labels = label_by_rank(assigned, "median_unit_price", labels)
        self.cities = materialize(assigned.join(self.labels.select("cluster", "tier", "segment"), "cluster"))

    def table(self) -> DataFrame:
        return self.cities.select(
            "city", "median_unit_price", "median_wages_per_sqm", "mean_latitude", "mean_longitude",
            F.col("tier").cast("int"), "segment",
        )

    def centroids(self) -> DataFrame:
        """Scaled centroids of the winning run: cluster, z features, members, total inertia."""
        spark = self.cities.sparkSession
        cents = self.result.centroids[self.key]
        members = self.result.members[self.key]
        inertia = self.result.total_inertia(self.key)
        rows = [(j, float(c[0]), float(c[1]), int(members[j]), inertia) for j, c in enumerate(cents)]
        return spark.createDataFrame(
            rows, "cluster int, z_median_unit_price double, z_median_wages_per_sqm double, members bigint, inertia double"
        )

    def centroids_real(self) -> DataFrame:
        """Tier centroids unscaled to price and wage units."""
        cents = self.centroids().join(self.labels.select("cluster", "tier", "segment"), "cluster")
        s = self.stats.first()
        real = {}
        for f, z in zip(CITY_FEATURES, CITY_Z):
            real[f] = F.col(z) * F.lit(s[f"{f}_scale"]) + F.lit(s[f"{f}_mean"])
        return cents.select(
            F.col("tier").cast("int").alias("tier"), "segment",
            real["median_unit_price"].alias("mean_unit_price"),
            real["median_wages_per_sqm"].alias("mean_wages_per_sqm"),
            F.col("members").alias("cities"),
        )


def city_segments(spark: SparkSession, tables_dir: str) -> CitySegments:
    return CitySegments(city_affordability_frame(spark, tables_dir))


def segment_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City tiers; writes the city table and the real-unit tier centroids to the work folder."""
    seg = city_segments(spark, tables_dir)
    out = work_dir(spark, "segment_cities")
    seg.table().write.parquet(f"{out}/cities")
    seg.centroids_real().write.parquet(f"{out}/tier_centroids")
    return spark.read.parquet(f"{out}/cities")


def city_kmeans_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_segments(spark, tables_dir).centroids()


def city_centroids_real(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_segments(spark, tables_dir).centroids_real()


def summarize_segments(cities: DataFrame) -> DataFrame:
    """Per tier: member cities in order and unweighted means of their medians."""
    return cities.groupBy("tier", "segment").agg(
        F.sort_array(F.collect_list("city")).alias("cities"),
        F.avg("median_unit_price").alias("mean_median_unit_price"),
        F.avg("median_wages_per_sqm").alias("mean_median_wages_per_sqm"),
    )


def segment_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_segments(city_segments(spark, tables_dir).table())


def offer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean offer with its city's tier; offers of unsegmented cities get NULL."""
    clean = offer_jobs.filter_price_outliers(spark, tables_dir)
    cities = city_segments(spark, tables_dir).table().select("city", "tier", "segment")
    joined = clean.join(cities, "city", "left")
    return joined.select("id", "city", "unit_price", "tier", "segment",
                         legend_position(F.col("segment"), CITY_LABELS).alias("legend_position"))


def segment_legend_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend position of every city segment label, dearest first, with its city count."""
    cities = city_segments(spark, tables_dir).table()
    known = spark.createDataFrame([(lab,) for lab in CITY_LABELS], "segment string")
    counts = cities.groupBy("segment").agg(F.count("*").alias("cities"))
    labels = counts.select("segment").unionByName(known).distinct()
    return labels.join(counts, "segment", "left").select(
        "segment", legend_position(F.col("segment"), CITY_LABELS).alias("position"),
        F.coalesce("cities", F.lit(0)).alias("cities"),
    )


def city_kmeans_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City tiers by seeded Lloyd k-means (hash-chosen starts), fully reproducible."""
    profile = city_affordability_frame(spark, tables_dir)
    scaled, _ = standardize(profile, CITY_FEATURES, CITY_Z)
    scaled = materialize(scaled, rebalance=True)
    seeds = hash_seed_centroids(scaled, "city", CITY_Z, CITY_K, CITY_SEED).orderBy("cluster").collect()
    init = {(): [[r[z] for z in CITY_Z] for r in seeds]}
    res = lloyd(scaled, CITY_Z, init, max_iter=100, eps=1e-4)
    empty_or_short_check(res.members[()], CITY_K)
    assigned = res.assignments()
    labels = label_by_rank(assigned, "median_unit_price", CITY_LABELS)
    return assigned.join(labels.select("cluster", "tier", "segment"), "cluster").select(
        "city", "cluster", F.col("tier").cast("int"), "segment", *CITY_Z
    )


# ------------------------------------------------------------------ months
def monthly_affordability_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = offer_jobs.monthly_clean(offer_jobs.offers(spark, tables_dir))
    return affordability_rows(clean, city_net_wages(spark, tables_dir))


def monthly_city_affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: median wages per m2 and its change from the previous calendar month."""
    prof = city_profile(monthly_affordability_rows(spark, tables_dir), ("city", "snapshot_date"))
    w = Window.partitionBy("city").orderBy("snapshot_date")
    prev_date, prev_val = F.lag("snapshot_date").over(w), F.lag("median_wages_per_sqm").over(w)
    change = F.when(prev_date == F.add_months(F.col("snapshot_date"), -1), F.col("median_wages_per_sqm") - prev_val)
    return prof.select("city", "snapshot_date", "offers", "median_wages_per_sqm", change.alias("change"))


def monthly_city_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City tiers per snapshot month (k-means++ restarts within each month)."""
    prof = city_profile(monthly_affordability_rows(spark, tables_dir), ("city", "snapshot_date"))
    enough = prof.groupBy("snapshot_date").agg(F.count("*").alias("_n")).where(F.col("_n") >= CITY_K)
    prof = prof.join(enough.select("snapshot_date"), "snapshot_date")
    scaled, _ = standardize(prof, CITY_FEATURES, CITY_Z, groups=["snapshot_date"])
    res, best = best_of_restarts(scaled, "city", CITY_Z, k=CITY_K, restarts=CITY_RESTARTS, seed=CITY_SEED,
                                 problem=["snapshot_date"])
    winners = spark.createDataFrame([(k[0], v) for k, v in best.items()], "snapshot_date date, run int")
    assigned = res.assignments().join(F.broadcast(winners), ["snapshot_date", "run"])
    labels = label_by_rank(assigned, "median_unit_price", CITY_LABELS, groups=["snapshot_date"])
    return assigned.join(labels.select("snapshot_date", "cluster", "tier", "segment"), ["snapshot_date", "cluster"]).select(
        "snapshot_date", "city", "median_unit_price", "median_wages_per_sqm", F.col("tier").cast("int"), "segment"
    )


def tier_changes(segments: DataFrame) -> DataFrame:
    """Rows of monthly city tiers where a city's tier differs from its tier in its previous clustered month.

    Tiers are named by the rank of the month's median prices, so they compare
    across months. The previous month is the city's latest earlier month with
    a tier, whether or not it is the calendar month before. One row per
    city-month is small, so the window by city stays cheap.
    """
    w = Window.partitionBy("city").orderBy("snapshot_date")
    prev = segments.select(
        "city", "snapshot_date", "tier", "segment",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("tier").over(w).alias("previous_tier"),
        F.lag("segment").over(w).alias("previous_segment"),
    )
    return prev.where(F.col("previous_date").isNotNull() & (F.col("previous_tier") != F.col("tier"))).select(
        "city", "snapshot_date", "previous_date", "previous_tier", "tier", "previous_segment", "segment"
    )


def city_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose monthly affordability tier changes from one clustered month to the next."""
    return tier_changes(monthly_city_segments(spark, tables_dir))


# ------------------------------------------------------------------ reference SQL (DuckDB)

WAGES_CTE_SQL = f"""wages AS (
  SELECT s.city, s.official_name, CAST(w.unit_code AS BIGINT) AS code,
         {PARSE_VALUE_SQL} AS gross_wage,
         round_even({PARSE_VALUE_SQL} * 0.72::DOUBLE * 100, 0) / 100 AS net_wage
  FROM wage_stats w JOIN city_slugs s ON w.unit_name = s.official_name
  WHERE {PARSE_VALUE_SQL} IS NOT NULL)"""

AFFORDABILITY_CTE_SQL = """aff AS (
  SELECT c.*, w.net_wage, c.unit_price / w.net_wage AS wages_per_sqm
  FROM clean c JOIN wages w ON c.city = w.city)"""

CITY_NET_WAGES_SQL = f"""
WITH {WAGES_CTE_SQL}
SELECT * FROM wages"""

OFFER_AFFORDABILITY_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}, {CLEAN_CTE_SQL}, {WAGES_CTE_SQL}, {AFFORDABILITY_CTE_SQL}
SELECT id, city, unit_price, net_wage, wages_per_sqm FROM aff"""

CITY_AFFORDABILITY_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}, {CLEAN_CTE_SQL}, {WAGES_CTE_SQL}, {AFFORDABILITY_CTE_SQL}
SELECT city, count(*) AS offers, median(unit_price) AS median_unit_price,
       median(wages_per_sqm) AS median_wages_per_sqm, avg(latitude) AS mean_latitude,
       avg(longitude) AS mean_longitude, max(net_wage) AS net_wage
FROM aff GROUP BY city"""

UNMATCHED_OFFER_CITIES_SQL = f"""
WITH {SALE_CTE_SQL}, {LATEST_CTE_SQL}, {CLEAN_CTE_SQL}, {WAGES_CTE_SQL}
SELECT city, count(*) AS offers FROM clean
WHERE NOT EXISTS (SELECT 1 FROM wages w WHERE w.city = clean.city)
GROUP BY city"""

MONTHLY_CITY_AFFORDABILITY_SQL = f"""
WITH {SALE_CTE_SQL}, {MONTHLY_CTE_SQL}, {MONTHLY_CLEAN_CTE_SQL}, {WAGES_CTE_SQL},
g AS (
  SELECT c.city, c.snapshot_date, count(*) AS offers, median(c.unit_price / w.net_wage) AS m
  FROM mclean c JOIN wages w ON c.city = w.city GROUP BY c.city, c.snapshot_date)
SELECT g.city, g.snapshot_date, g.offers, g.m AS median_wages_per_sqm, g.m - p.m AS change
FROM g LEFT JOIN g p ON p.city = g.city AND p.snapshot_date = CAST(g.snapshot_date - INTERVAL 1 MONTH AS DATE)"""
