"""District jobs: statistics parsing, measures, seeded k-means and liquidity segments."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.numbers import (
    PLAIN_DECIMAL, net_wage, parse_decimal_text, parse_status, ratio_with_infinity, round_half_even,
)
from marketseg.functions.text import UNICODE_SPACE, district_label, is_upper_case_name
from marketseg.operators.kmeans import (
    empty_or_short_check, hash_seed_centroids, hash_seed_centroids_by, lloyd, standardize,
)
from marketseg.operators.labels import label_by_rank
from marketseg.plans.tables import DISTRICT_LABELS
from marketseg.session import materialize, work_dir
from marketseg.sources.statistics import STATISTICS_TABLES, read_statistics_table, unit_code

# Markets with fewer flats sold than this are not segmented.
MIN_TRANSACTIONS = 10.0
DISTRICT_FEATURES = ("log_transactions", "mean_area")
DISTRICT_Z = ("z_log_transactions", "z_mean_area")
DISTRICT_K = 3
DISTRICT_SEED = 42
MAX_UPDATES = 100
SHIFT_EPS = 1e-4
TOP_N = 6

# Settings of the stability check, the standard one first: (least flats sold, seed).
SEGMENT_VARIANTS = ((MIN_TRANSACTIONS, DISTRICT_SEED), (MIN_TRANSACTIONS, 43), (MIN_TRANSACTIONS, 44),
                    (20.0, DISTRICT_SEED))


def statistics_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three statistics tables stacked, tagged by `source`, with a numeric code."""
    frames = [
        read_statistics_table(spark, f"{tables_dir}/{name}.parquet").withColumn("source", F.lit(name))
        for name in STATISTICS_TABLES
    ]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.withColumn("code", unit_code(F.col("unit_code")))


def is_rollup(code, name):
    """Country total (code 0) or a province rollup (an upper-case name)."""
    return (code == 0) | F.coalesce(is_upper_case_name(name), F.lit(False))


def drop_rollups(rows: DataFrame) -> DataFrame:
    """District rows only: not code 0, a name present and not upper-case."""
    return rows.where((F.col("code") != 0) & F.col("unit_name").isNotNull() & ~is_upper_case_name(F.col("unit_name")))


def drop_rollup_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_rollups(statistics_rows(spark, tables_dir)).select("source", "code", "unit_name", "value_text")


def parsed_values(rows: DataFrame) -> DataFrame:
    return rows.withColumn("value", parse_decimal_text(F.col("value_text"))).withColumn(
        "status", parse_status(F.col("value_text"))
    )


def parse_statistic_values(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every published value as a number with its status; text that is not a number also goes to a quarantine table in `out`."""
    rows = parsed_values(statistics_rows(spark, tables_dir))
    quarantine(rows).write.parquet(f"{out or work_dir(spark, 'statistic_values')}/quarantine")
    return rows.select("source", "code", "value_text", "value", "status")


def _pivot_measures(rows: DataFrame, keys: tuple[str, ...] = ("code",)) -> DataFrame:
    """One row per key with each table's name and value; one shuffle instead of joins."""
    aggs = []
    for name, measure in STATISTICS_TABLES.items():
        mine = F.col("source") == name
        aggs += [
            F.max(F.when(mine, F.lit(True))).alias(f"in_{measure}"),
            F.max(F.when(mine, F.col("unit_name"))).alias(f"name_{measure}"),
            F.max(F.when(mine, F.col("value"))).alias(measure),
        ]
    return rows.groupBy(*keys).agg(*aggs)


def quarantine(rows: DataFrame) -> DataFrame:
    """Rows whose value text is present but not a number, with their table and reason."""
    return rows.where(F.col("status") == "invalid").select(
        F.col("source").alias("table_name"), "unit_code", "unit_name", "value_text",
        F.lit("value text is not a number").alias("reason"),
    )


def unit_table(rows: DataFrame) -> DataFrame:
    """One typed row per unit code present in any table."""
    wide = _pivot_measures(rows)
    name = F.coalesce("name_transactions", "name_total_area", "name_gross_wage")
    return wide.select("code", name.alias("name"), "transactions", "total_area", "gross_wage",
                       is_rollup(F.col("code"), name).alias("is_rollup"))


def load_district_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed unit table; invalid values go to a quarantine table, both in the work folder."""
    rows = parsed_values(statistics_rows(spark, tables_dir))
    out = work_dir(spark, "district_statistics")
    quarantine(rows).write.parquet(f"{out}/quarantine")
    unit_table(rows).write.parquet(f"{out}/units")
    return spark.read.parquet(f"{out}/units")


def measures(rows: DataFrame, keys: tuple[str, ...] = ("code",)) -> DataFrame:
    """Per district (and any further keys) with at least ten flats sold: volume, area, wages, mean size, income per m2."""
    wide = _pivot_measures(parsed_values(drop_rollups(rows)), keys)
    in_all = F.col("in_transactions") & F.col("in_total_area") & F.col("in_gross_wage")
    m = wide.where(F.coalesce(in_all, F.lit(False))).where(F.col("transactions") >= MIN_TRANSACTIONS)
    m = m.select(
        *keys, F.col("name_transactions").alias("name"), "transactions", "total_area", "gross_wage",
        net_wage(F.col("gross_wage")).alias("net_wage"),
    ).withColumn("mean_area", F.try_divide(F.col("total_area"), F.col("transactions")))
    income = ratio_with_infinity(F.lit(12.0) * F.col("net_wage"), F.col("mean_area"))
    m = m.withColumn("income_per_area", round_half_even(income, 2))
    return m.dropna()


def district_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures(statistics_rows(spark, tables_dir))


def top_volume(measured: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n districts with most flats sold, ties by code; a distributed top-k."""
    top = measured.orderBy(F.desc("transactions"), "code").limit(n)
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("transactions"), "code")).cast("int"))


def top_volume_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_volume(district_measures(spark, tables_dir)).select(
        "rank", "code", "name", district_label(F.col("name")).alias("label"), "transactions", "mean_area"
    )


class DistrictSegmentation:
    """Seeded Lloyd k-means over scaled (log volume, mean area), with labels by volume."""

    def __init__(self, measured: DataFrame, k: int = DISTRICT_K, seed: int = DISTRICT_SEED,
                 max_iter: int = MAX_UPDATES, eps: float = SHIFT_EPS, labels=DISTRICT_LABELS):
        self.k, self.seed, self.max_iter, self.eps, self.labels_text = k, seed, max_iter, eps, labels
        feats = measured.withColumn("log_transactions", F.log(F.lit(1.0) + F.col("transactions")))
        scaled, stats = standardize(feats, DISTRICT_FEATURES, DISTRICT_Z)
        self.points = materialize(scaled, rebalance=True)
        self.stats = stats.first()

    def standardized(self) -> DataFrame:
        return self.points.select("code", "log_transactions", "mean_area", *DISTRICT_Z)

    @cached_property
    def seeds(self) -> DataFrame:
        return hash_seed_centroids(self.points, "code", DISTRICT_Z, self.k, self.seed)

    @cached_property
    def init(self) -> dict:
        rows = self.seeds.orderBy("cluster").collect()
        return {(): [[r[z] for z in DISTRICT_Z] for r in rows]}

    @cached_property
    def result(self):
        return lloyd(self.points, DISTRICT_Z, self.init, max_iter=self.max_iter, eps=self.eps)

    @cached_property
    def assigned(self) -> DataFrame:
        return self.result.assignments()

    @cached_property
    def labels(self) -> DataFrame:
        empty_or_short_check(self.result.members[()], self.k)
        return label_by_rank(self.assigned, "transactions", self.labels_text)

    def first_assignment(self) -> DataFrame:
        from marketseg.operators.kmeans import assign

        return assign(self.points, [], list(DISTRICT_Z), self.init)

    def table(self) -> DataFrame:
        return self.assigned.join(self.labels.select("cluster", "tier", "segment"), "cluster").select(
            "code", "name", "transactions", "total_area", "net_wage", "mean_area", "income_per_area",
            F.col("cluster").cast("int"), F.col("tier").cast("int"), "segment",
        )

    def centroids(self) -> DataFrame:
        r = self.result
        rows = [(j, float(c[0]), float(c[1]), int(r.members[()][j]), float(r.inertia[()][j]), int(r.passes[()]))
                for j, c in enumerate(r.centroids[()])]
        return self.points.sparkSession.createDataFrame(
            rows, "cluster int, z_log_transactions double, z_mean_area double, members bigint, inertia double, passes int"
        )

    def centroids_real(self) -> DataFrame:
        s = self.stats
        log_real = F.col("z_log_transactions") * F.lit(s["log_transactions_scale"]) + F.lit(s["log_transactions_mean"])
        area_real = F.col("z_mean_area") * F.lit(s["mean_area_scale"]) + F.lit(s["mean_area_mean"])
        return self.centroids().join(self.labels.select("cluster", "tier", "segment"), "cluster").select(
            "cluster", F.col("tier").cast("int"), "segment", F.expm1(log_real).alias("transactions"),
            area_real.alias("mean_area"),
        )


def district_segmentation(spark: SparkSession, tables_dir: str) -> DistrictSegmentation:
    return DistrictSegmentation(district_measures(spark, tables_dir))


def standardize_district_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_segmentation(spark, tables_dir).standardized()


def district_seed_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_segmentation(spark, tables_dir).seeds.select("cluster", "code", *DISTRICT_Z)


def assign_nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = district_segmentation(spark, tables_dir)
    return seg.first_assignment().select("code", F.col("cluster").cast("int"), "distance")


def update_centroids_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member means of the first assignment; an empty cluster gets the origin."""
    seg = district_segmentation(spark, tables_dir)
    start = seg.init[()]
    got = {r["cluster"]: r for r in seg.first_assignment().groupBy("cluster").agg(
        F.count("*").alias("n"), *[F.avg(z).alias(z) for z in DISTRICT_Z]).collect()}
    rows = []
    for j in range(seg.k):
        r = got.get(j)
        mean = [float(r[z]) for z in DISTRICT_Z] if r else [0.0, 0.0]
        shift = sum((a - b) * (a - b) for a, b in zip(start[j], mean))
        rows.append((j, int(r["n"]) if r else 0, mean[0], mean[1], shift))
    return spark.createDataFrame(
        rows, "cluster int, members bigint, z_log_transactions double, z_mean_area double, shift double"
    )


def district_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_segmentation(spark, tables_dir).centroids()


def kmeans_inertia_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = district_segmentation(spark, tables_dir)
    return spark.createDataFrame(seg.result.trace[()], "pass int, inertia double, max_shift double, empty_clusters int")


def segment_labels_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_segmentation(spark, tables_dir).labels.select(
        F.col("cluster").cast("int"), "mean_transactions", F.col("tier").cast("int"), "segment"
    )


def district_centroids_real(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_segmentation(spark, tables_dir).centroids_real()


def _variant_settings(variants) -> F.Column:
    return F.array(*[
        F.struct(F.lit(i).alias("variant"), F.lit(float(v)).alias("min_volume"), F.lit(int(s)).alias("seed"))
        for i, (v, s) in enumerate(variants)
    ])


def segments_under_variants(
    measured: DataFrame, variants=SEGMENT_VARIANTS, k: int = DISTRICT_K, max_iter: int = MAX_UPDATES,
    eps: float = SHIFT_EPS, labels=DISTRICT_LABELS,
) -> DataFrame:
    """Liquidity segment of every district under each (least flats sold, seed) setting.

    Each setting is the district segmentation with another volume threshold
    (at least the standard one, so it keeps a subset of the districts) or
    another seed: its own scaling, hash-seeded starts and Lloyd passes. All
    settings are fitted side by side, one aggregate per pass for all of them.
    A setting other than the first that leaves fewer than k non-empty
    clusters segments nobody. Returns variant, min_volume, seed, code, name,
    transactions, tier, segment.
    """
    feats = measured.withColumn("log_transactions", F.log(F.lit(1.0) + F.col("transactions")))
    copies = feats.withColumn("_s", F.explode(_variant_settings(variants))).select("*", "_s.*").drop("_s")
    copies = copies.where(F.col("transactions") >= F.col("min_volume"))
    scaled, _ = standardize(copies, DISTRICT_FEATURES, DISTRICT_Z, groups=["variant"])
    points = materialize(scaled, rebalance=True)
    starts = {p: c for p, c in hash_seed_centroids_by(points, ["variant"], "code", DISTRICT_Z, k, "seed").items()
              if len(c) == k}
    if (0,) not in starts:
        raise ValueError(f"k-means needs at least {k} districts")
    res = lloyd(points, DISTRICT_Z, starts, problem=["variant"], max_iter=max_iter, eps=eps)
    empty_or_short_check(res.members[(0,)], k)
    kept = [p[0] for p, m in res.members.items() if sum(1 for x in m if x > 0) >= k]
    assigned = res.assignments().where(F.col("variant").isin(kept))
    ranks = label_by_rank(assigned, "transactions", labels, groups=["variant"])
    return assigned.join(ranks.select("variant", "cluster", "tier", "segment"), ["variant", "cluster"]).select(
        "variant", "min_volume", "seed", "code", "name", "transactions", F.col("tier").cast("int"), "segment"
    )


def segment_changes(segmented: DataFrame, variants=SEGMENT_VARIANTS) -> DataFrame:
    """Districts whose segment under another setting differs from the standard one (variant 0).

    A district the other setting leaves unsegmented shows a NULL segment.
    """
    base = segmented.where(F.col("variant") == 0).select(
        "code", "name", F.col("segment").alias("base_segment")
    )
    others = segmented.where(F.col("variant") != 0).select("variant", "code", F.col("segment").alias("variant_segment"))
    grid = base.withColumn("_s", F.explode(_variant_settings(variants))).select("*", "_s.*").drop("_s")
    grid = grid.where(F.col("variant") != 0)
    joined = grid.join(others, ["variant", "code"], "left")
    return joined.where(~F.col("variant_segment").eqNullSafe(F.col("base_segment"))).select(
        "code", "name", F.col("variant").cast("int"), "min_volume", F.col("seed").cast("int"), "base_segment",
        "variant_segment",
    )


def district_segment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stable the liquidity segments are: districts that change segment with the threshold or seed."""
    return segment_changes(segments_under_variants(district_measures(spark, tables_dir)))


def segment_districts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """District segments; writes to `out` the result table, real-unit centroids with the pass count, and the district values that are not numbers."""
    seg = district_segmentation(spark, tables_dir)
    out = out or work_dir(spark, "segment_districts")
    quarantine(parsed_values(drop_rollups(statistics_rows(spark, tables_dir)))).write.parquet(f"{out}/quarantine")
    seg.table().write.parquet(f"{out}/districts")
    seg.centroids_real().withColumn("passes", F.lit(seg.result.passes[()])).write.parquet(f"{out}/centroids")
    return spark.read.parquet(f"{out}/districts")


# ------------------------------------------------------------------ reference SQL (DuckDB)

NORMALIZED_TEXT_SQL = f"replace(regexp_replace(value_text, '{UNICODE_SPACE}+', '', 'g'), ',', '.')"
VALID_VALUE_SQL = f"regexp_matches({NORMALIZED_TEXT_SQL}, '{PLAIN_DECIMAL}')"
PARSE_VALUE_SQL = f"CASE WHEN {VALID_VALUE_SQL} THEN TRY_CAST({NORMALIZED_TEXT_SQL} AS DOUBLE) END"
UPPER_NAME_SQL = "(unit_name = upper(unit_name) AND unit_name <> lower(unit_name))"

STATS_CTE_SQL = """coded AS (
  SELECT 'flat_sale_stats' AS source, CAST(unit_code AS BIGINT) AS code, unit_code, unit_name, value_text
  FROM flat_sale_stats
  UNION ALL SELECT 'floor_area_stats', CAST(unit_code AS BIGINT), unit_code, unit_name, value_text FROM floor_area_stats
  UNION ALL SELECT 'wage_stats', CAST(unit_code AS BIGINT), unit_code, unit_name, value_text FROM wage_stats)"""

DISTRICT_ROWS_CTE_SQL = f"""districts_only AS (
  SELECT * FROM coded WHERE code <> 0 AND unit_name IS NOT NULL AND NOT {UPPER_NAME_SQL})"""

MEASURES_CTE_SQL = f"""parsed AS (
  SELECT source, code, unit_name, {PARSE_VALUE_SQL} AS value FROM districts_only),
m AS (
  SELECT f.code, f.unit_name AS name, f.value AS transactions, a.value AS total_area, w.value AS gross_wage,
         round_even(w.value * 0.72::DOUBLE * 100, 0) / 100 AS net_wage
  FROM parsed f
  JOIN parsed a ON a.code = f.code AND a.source = 'floor_area_stats'
  JOIN parsed w ON w.code = f.code AND w.source = 'wage_stats'
  WHERE f.source = 'flat_sale_stats' AND f.value >= 10),
m2 AS (SELECT *, total_area / transactions AS mean_area FROM m),
dm AS (
  SELECT code, name, transactions, total_area, gross_wage, net_wage, mean_area,
         round_even(CASE WHEN mean_area = 0 AND 12 * net_wage = 0 THEN NULL
                         ELSE 12 * net_wage / mean_area END * 100, 0) / 100 AS income_per_area
  FROM m2
  WHERE code IS NOT NULL AND name IS NOT NULL AND transactions IS NOT NULL AND total_area IS NOT NULL
    AND gross_wage IS NOT NULL AND net_wage IS NOT NULL AND mean_area IS NOT NULL
    AND NOT (mean_area = 0 AND 12 * net_wage = 0))"""

FEATURES_CTE_SQL = """f AS (SELECT code, ln(1 + transactions) AS log_transactions, mean_area FROM dm),
st AS (
  SELECT avg(log_transactions) AS m1,
         CASE WHEN coalesce(stddev_pop(log_transactions), 0) = 0 THEN 1 ELSE stddev_pop(log_transactions) END AS s1,
         avg(mean_area) AS m2,
         CASE WHEN coalesce(stddev_pop(mean_area), 0) = 0 THEN 1 ELSE stddev_pop(mean_area) END AS s2
  FROM f),
z AS (
  SELECT code, log_transactions, mean_area, (log_transactions - m1) / s1 AS z_log_transactions,
         (mean_area - m2) / s2 AS z_mean_area
  FROM f, st)"""

SEEDS_CTE_SQL = """seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(code AS VARCHAR)), code) - 1 AS INTEGER) AS cluster,
         code, z_log_transactions, z_mean_area
  FROM z ORDER BY md5('42:' || CAST(code AS VARCHAR)), code LIMIT 3),
sp AS (
  SELECT max(CASE WHEN cluster = 0 THEN z_log_transactions END) AS c0x, max(CASE WHEN cluster = 0 THEN z_mean_area END) AS c0y,
         max(CASE WHEN cluster = 1 THEN z_log_transactions END) AS c1x, max(CASE WHEN cluster = 1 THEN z_mean_area END) AS c1y,
         max(CASE WHEN cluster = 2 THEN z_log_transactions END) AS c2x, max(CASE WHEN cluster = 2 THEN z_mean_area END) AS c2y
  FROM seeds),
d AS (
  SELECT code, z_log_transactions, z_mean_area,
         (z_log_transactions - c0x) * (z_log_transactions - c0x) + (z_mean_area - c0y) * (z_mean_area - c0y) AS d0,
         (z_log_transactions - c1x) * (z_log_transactions - c1x) + (z_mean_area - c1y) * (z_mean_area - c1y) AS d1,
         (z_log_transactions - c2x) * (z_log_transactions - c2x) + (z_mean_area - c2y) * (z_mean_area - c2y) AS d2
  FROM z, sp),
a AS (
  SELECT code, z_log_transactions, z_mean_area,
         CAST(CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) AS cluster,
         least(d0, d1, d2) AS distance
  FROM d)"""

DROP_ROLLUP_UNITS_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}
SELECT source, code, unit_name, value_text FROM districts_only"""

PARSE_STATISTIC_VALUES_SQL = f"""
WITH {STATS_CTE_SQL}
SELECT source, code, value_text, {PARSE_VALUE_SQL} AS value,
       CASE WHEN value_text IS NULL THEN 'null' WHEN {VALID_VALUE_SQL} THEN 'ok' ELSE 'invalid' END AS status
FROM coded"""

LOAD_DISTRICT_STATISTICS_SQL = f"""
WITH {STATS_CTE_SQL},
p AS (SELECT source, code, unit_name, {PARSE_VALUE_SQL} AS value FROM coded),
u AS (
  SELECT code,
         coalesce(max(unit_name) FILTER (WHERE source = 'flat_sale_stats'),
                  max(unit_name) FILTER (WHERE source = 'floor_area_stats'),
                  max(unit_name) FILTER (WHERE source = 'wage_stats')) AS name,
         max(value) FILTER (WHERE source = 'flat_sale_stats') AS transactions,
         max(value) FILTER (WHERE source = 'floor_area_stats') AS total_area,
         max(value) FILTER (WHERE source = 'wage_stats') AS gross_wage
  FROM p GROUP BY code)
SELECT code, name, transactions, total_area, gross_wage,
       code = 0 OR coalesce(name = upper(name) AND name <> lower(name), false) AS is_rollup
FROM u"""

DISTRICT_MEASURES_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {MEASURES_CTE_SQL}
SELECT * FROM dm"""

TOP_VOLUME_DISTRICTS_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {MEASURES_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, code) AS INTEGER) AS rank, code, name,
       replace(replace(replace(name, 'Powiat m. st. ', ''), 'Powiat m. ', ''), 'Powiat ', '') AS label,
       transactions, mean_area
FROM dm ORDER BY transactions DESC, code LIMIT 6"""

STANDARDIZE_DISTRICT_FEATURES_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {MEASURES_CTE_SQL}, {FEATURES_CTE_SQL}
SELECT * FROM z"""

DISTRICT_SEED_CENTROIDS_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {MEASURES_CTE_SQL}, {FEATURES_CTE_SQL}, {SEEDS_CTE_SQL}
SELECT cluster, code, z_log_transactions, z_mean_area FROM seeds"""

ASSIGN_NEAREST_CENTROID_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {MEASURES_CTE_SQL}, {FEATURES_CTE_SQL}, {SEEDS_CTE_SQL}
SELECT code, cluster, distance FROM a"""

UPDATE_CENTROIDS_ONCE_SQL = f"""
WITH {STATS_CTE_SQL}, {DISTRICT_ROWS_CTE_SQL}, {MEASURES_CTE_SQL}, {FEATURES_CTE_SQL}, {SEEDS_CTE_SQL},
g AS (SELECT cluster, count(*) AS members, avg(z_log_transactions) AS mx, avg(z_mean_area) AS my FROM a GROUP BY cluster)
SELECT s.cluster, coalesce(g.members, 0) AS members, coalesce(g.mx, 0.0) AS z_log_transactions,
       coalesce(g.my, 0.0) AS z_mean_area,
       (s.z_log_transactions - coalesce(g.mx, 0.0)) * (s.z_log_transactions - coalesce(g.mx, 0.0))
       + (s.z_mean_area - coalesce(g.my, 0.0)) * (s.z_mean_area - coalesce(g.my, 0.0)) AS shift
FROM seeds s LEFT JOIN g ON g.cluster = s.cluster"""
