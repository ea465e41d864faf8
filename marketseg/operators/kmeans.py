"""Distributed k-means: standardisation, seeded and k-means++ starts, Lloyd passes.

Points never leave the executors. Each Lloyd pass is one aggregate that returns
per-cluster counts and coordinate sums, so only k x d numbers per problem reach
the driver, which decides convergence and broadcasts the next centroids.
Several independent problems (for example one per month, or one per restart)
run side by side in the same passes; a problem is identified by the values of
`problem` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketseg.session import loop_copy

# Most independent problems whose centroids are broadcast in one pass.
MAX_PROBLEMS = 100_000


# ---------------------------------------------------------------- scaling
def standardize(
    df: DataFrame, features: Sequence[str], out: Sequence[str], groups: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """z-score each feature with its population mean and deviation.

    A deviation of 0 (a constant column) counts as 1, so that column becomes
    zeros. With `groups`, statistics are taken within each group. Returns the
    frame with the `out` columns added and the statistics frame
    (groups..., <feature>_mean, <feature>_scale).
    """
    groups = list(groups)
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"_{f}_dev")]
    keyed = df if groups else df.withColumn("_all", F.lit(0))
    gcols = groups or ["_all"]
    stats = keyed.groupBy(*gcols).agg(*aggs)
    for f in features:
        dev = F.col(f"_{f}_dev")
        stats = stats.withColumn(f"{f}_scale", F.when(dev.isNull() | (dev == 0), F.lit(1.0)).otherwise(dev)).drop(
            f"_{f}_dev"
        )
    scaled = keyed.join(stats, gcols, "left")
    for f, o in zip(features, out):
        scaled = scaled.withColumn(o, (F.col(f) - F.col(f"{f}_mean")) / F.col(f"{f}_scale"))
    scaled = scaled.drop(*[c for c in stats.columns if c not in gcols])
    if not groups:
        scaled, stats = scaled.drop("_all"), stats.drop("_all")
    return scaled, stats


# ---------------------------------------------------------------- distances
def squared_distance(features: Sequence[str], centre: Sequence[Column]) -> Column:
    """Squared Euclidean distance, unrolled so that it stays in generated code."""
    total = None
    for f, c in zip(features, centre):
        d = F.col(f) - c
        total = d * d if total is None else total + d * d
    return total


def nearest(features: Sequence[str], centres: Sequence[Sequence[Column]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest centre; ties go to the lowest index."""
    dists = [squared_distance(features, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    idx = None
    for j in reversed(range(len(dists))):
        idx = F.lit(j) if idx is None else F.when(dists[j] == best, F.lit(j)).otherwise(idx)
    return idx, best


# ---------------------------------------------------------------- problem state
@dataclass
class KMeansResult:
    """Outcome of Lloyd's algorithm for every problem."""

    features: list[str]
    problem: list[str]
    centroids: dict = field(default_factory=dict)  # kept centroids per problem
    assigned_with: dict = field(default_factory=dict)  # centroids of the last assignment
    members: dict = field(default_factory=dict)  # per-cluster counts of the last assignment
    inertia: dict = field(default_factory=dict)  # per-cluster squared distance sums
    passes: dict = field(default_factory=dict)  # number of centroid updates
    trace: dict = field(default_factory=dict)  # (pass, inertia, max_shift, empty) rows
    points: DataFrame | None = None

    def total_inertia(self, key) -> float:
        return float(sum(self.inertia[key]))

    def assignments(self) -> DataFrame:
        """Points with `cluster` and `distance` from the last assignment pass."""
        return assign(self.points, self.problem, self.features, self.assigned_with)

    def centroid_rows(self) -> list[tuple]:
        rows = []
        for key, cents in self.centroids.items():
            for j, c in enumerate(cents):
                rows.append((*key, j, *c, int(self.members[key][j]), float(self.inertia[key][j]),
                             int(self.passes[key])))
        return rows


def _centre_frame(points: DataFrame, problem: list[str], features: list[str], centres: dict) -> DataFrame:
    spark = points.sparkSession
    k = max(len(c) for c in centres.values())
    fields = [points.schema[p] for p in problem]
    fields = [T.StructField(f.name, f.dataType, True) for f in fields]
    for j in range(k):
        fields += [T.StructField(f"_c{j}_{i}", T.DoubleType(), True) for i in range(len(features))]
    rows = []
    for key, cents in centres.items():
        flat = []
        for j in range(k):
            flat += list(cents[j]) if j < len(cents) else [None] * len(features)
        rows.append((*key, *flat))
    return spark.createDataFrame(rows, T.StructType(fields))


def _sql_double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _nearest_sql(features: list[str], centres: list[list[str]]) -> tuple[str, str]:
    """SQL text of (nearest index, its squared distance); ties go to the lowest index."""
    dists = [
        " + ".join(f"(`{f}` - {c}) * (`{f}` - {c})" for f, c in zip(features, centre)) for centre in centres
    ]
    dists = [f"({d})" for d in dists]
    best = f"least({', '.join(dists)})" if len(dists) > 1 else dists[0]
    cases = " ".join(f"WHEN {dists[j]} = {best} THEN {j}" for j in range(len(dists)))
    return f"CAST(CASE {cases} END AS INT)", best


def assign(points: DataFrame, problem: list[str], features: list[str], centres: dict) -> DataFrame:
    """Add `cluster` and `distance` (squared) to the nearest of each problem's centres.

    The pass is one projection written as SQL text, so building it costs a
    single analysis however many centres there are.
    """
    if len(centres) > MAX_PROBLEMS:
        raise ValueError(f"{len(centres)} k-means problems exceed the broadcast bound {MAX_PROBLEMS}")
    if not problem:
        (cents,) = centres.values()
        refs = [[_sql_double(x) for x in c] for c in cents]
        idx, dist = _nearest_sql(features, refs)
        return points.selectExpr("*", f"{idx} AS cluster", f"{dist} AS distance")
    k = max(len(c) for c in centres.values())
    frame = F.broadcast(_centre_frame(points, problem, features, centres))
    refs = [[f"`_c{j}_{i}`" for i in range(len(features))] for j in range(k)]
    idx, dist = _nearest_sql(features, refs)
    joined = points.join(frame, problem, "inner")
    keep = [f"`{c}`" for c in points.select(*problem, *[c for c in points.columns if c not in problem]).columns]
    return joined.selectExpr(*keep, f"{idx} AS cluster", f"{dist} AS distance")


def _key(row, problem: list[str]) -> tuple:
    return tuple(row[p] for p in problem)


def lloyd(
    points: DataFrame,
    features: Sequence[str],
    init: dict,
    problem: Sequence[str] = (),
    max_iter: int = 100,
    eps: float = 1e-4,
    loop: DataFrame | None = None,
) -> KMeansResult:
    """Lloyd's algorithm with the stopping rule of the district segmentation.

    Each pass assigns every point to its nearest centroid (squared Euclidean,
    ties to the lowest index) and takes member means, an empty cluster going to
    the origin. If the largest squared shift between the centroids and those
    means is below `eps`, the pass stops and keeps the current centroids;
    otherwise the means are adopted. With `eps=0` a problem stops only when the
    means equal the centroids, so centroids are exactly their members' means.
    After `max_iter` adoptions the kept centroids are the last means, one step
    ahead of the last assignment.

    `init` maps each problem key (a tuple of `problem` values, `()` when
    there is one problem) to its k starting centroids. `loop` may pass in the
    copy of the points that the passes scan.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    features, problem = list(features), list(problem)
    pts = points.select(*problem, *[c for c in points.columns if c not in problem])
    if loop is None:
        pts, loop = loop_copy(pts)
    res = KMeansResult(features=features, problem=problem, points=pts)
    current = {key: [list(map(float, c)) for c in cents] for key, cents in init.items()}
    for key in current:
        res.passes[key] = 0
        res.trace[key] = []
    active = dict(current)
    d = len(features)
    _lloyd_passes(res, loop, problem, features, active, d, max_iter, eps)
    loop.unpersist()
    return res


def _lloyd_passes(res: KMeansResult, pts: DataFrame, problem: list[str], features: list[str], active: dict, d: int,
                  max_iter: int, eps: float) -> None:
    while active:
        assigned = assign(pts, problem, features, active)
        stats = assigned.groupBy(*problem, "cluster").agg(
            F.expr("count(1) AS n"), F.expr("sum(distance) AS sse"),
            *[F.expr(f"sum(`{f}`) AS s{i}") for i, f in enumerate(features)],
        ).collect()
        by_key: dict = {}
        for r in stats:
            by_key.setdefault(_key(r, problem), {})[r["cluster"]] = r
        still = {}
        for key, cents in active.items():
            k = len(cents)
            got = by_key.get(key, {})
            counts = [int(got[j]["n"]) if j in got else 0 for j in range(k)]
            sse = [float(got[j]["sse"]) if j in got else 0.0 for j in range(k)]
            means = [
                [float(got[j][f"s{i}"]) / counts[j] for i in range(d)] if counts[j] else [0.0] * d
                for j in range(k)
            ]
            shift = max(sum((a - b) * (a - b) for a, b in zip(cents[j], means[j])) for j in range(k))
            res.trace[key].append((len(res.trace[key]) + 1, float(sum(sse)), shift, counts.count(0)))
            res.members[key], res.inertia[key], res.assigned_with[key] = counts, sse, cents
            stop = shift < eps if eps > 0 else shift == 0
            if stop:
                res.centroids[key] = cents
                continue
            res.passes[key] += 1
            if res.passes[key] >= max_iter:
                res.centroids[key] = means
                continue
            still[key] = means
        active = still


# ---------------------------------------------------------------- starts
def hash_seed_centroids(
    points: DataFrame, key: str, features: Sequence[str], k: int, seed: int = 42
) -> DataFrame:
    """The k points with the smallest md5('<seed>:<key>'), as clusters 0..k-1 in that order.

    The choice depends only on the keys, not on row order or partitioning.
    Returns key, cluster and the features.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    top = points.select(key, *features, h.alias("_h")).orderBy("_h", key).limit(k).collect()
    if len(top) < k:
        raise ValueError(f"k-means needs at least {k} points, found {len(top)}")
    spark = points.sparkSession
    schema = T.StructType([points.schema[key], T.StructField("cluster", T.IntegerType())]
                          + [points.schema[f] for f in features])
    return spark.createDataFrame([(r[key], j, *[r[f] for f in features]) for j, r in enumerate(top)], schema)


def hash_seed_centroids_by(
    points: DataFrame, problem: Sequence[str], key: str, features: Sequence[str], k: int, seed: str
) -> dict:
    """Per problem, the k points with the smallest md5('<seed>:<key>'), seed read from column `seed`.

    The same choice as `hash_seed_centroids` for each problem's seed. The
    row-number filter becomes a group limit applied before the shuffle, so
    each map task sends at most k rows per problem. Returns {problem key:
    [k centroids]}; a problem with fewer than k points gets fewer.
    """
    problem, features = list(problem), list(features)
    h = F.md5(F.concat(F.col(seed).cast("string"), F.lit(":"), F.col(key).cast("string")))
    w = Window.partitionBy(*problem).orderBy("_h", key)
    firsts = points.select(*problem, key, *features, h.alias("_h")).withColumn("_j", F.row_number().over(w))
    rows = firsts.where(F.col("_j") <= k).collect()
    starts: dict = {}
    for r in sorted(rows, key=lambda r: r["_j"]):
        starts.setdefault(_key(r, problem), []).append([float(r[f]) for f in features])
    return starts


def _uniform(seed: Column, step: int, key: Column) -> Column:
    """A reproducible uniform number in (0, 1) from a seed, a step and a point key."""
    bits = F.xxhash64(seed, F.lit(step), key).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def restart_points(points: DataFrame, seeds: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Every point once per restart seed (column `run`), stored: for general use and for loops."""
    return loop_copy(points.withColumn("run", F.explode(F.array(*[F.lit(int(s)) for s in seeds]))))


def kmeans_plus_plus_starts(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    seeds: Sequence[int],
    problem: Sequence[str] = (),
    runs: DataFrame | None = None,
) -> dict:
    """k-means++ starting centroids for every problem and seed, computed on the executors.

    The first centre is a uniformly drawn point; each further centre is drawn
    with probability proportional to its squared distance from the nearest
    chosen centre, using weighted sampling by the largest log(u) / D^2. Draws
    come from hashes of (seed, step, key), so they do not depend on
    partitioning. `runs` may pass in the loop copy of `restart_points` when the
    caller has it already. Returns {(problem..., seed): [k centroids]}.
    """
    features, problem = list(features), list(problem)
    runs = restart_points(points, seeds)[1] if runs is None else runs
    keys = problem + ["run"]
    return _plus_plus_steps(runs, keys, key, features, k)


def _plus_plus_steps(runs: DataFrame, keys: list[str], key: str, features: list[str], k: int) -> dict:
    first = runs.groupBy(*keys).agg(
        F.min_by(F.struct(*features), _uniform(F.col("run"), 0, F.col(key))).alias("c")
    ).collect()
    chosen = {tuple(r[p] for p in keys): [[float(r["c"][f]) for f in features]] for r in first}
    for step in range(1, k):
        scored = assign(runs, keys, features, chosen)
        pick = scored.where(F.col("distance") > 0).groupBy(*keys).agg(
            F.max_by(F.struct(*features), F.log(_uniform(F.col("run"), step, F.col(key))) / F.col("distance")).alias(
                "c"
            )
        ).collect()
        for r in pick:
            chosen[tuple(r[p] for p in keys)].append([float(r["c"][f]) for f in features])
    return chosen


def best_of_restarts(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int = 3,
    restarts: int = 10,
    seed: int = 42,
    problem: Sequence[str] = (),
    max_iter: int = 300,
) -> tuple[KMeansResult, dict]:
    """k-means++ with several restarts run side by side; the least inertia wins per problem.

    Each restart runs until its centroids equal their members' means; one that
    has not after `max_iter` passes, or a problem with fewer than k distinct
    points, is an error. Ties in
    inertia go to the earliest restart. Returns the result over all runs and
    {problem key: winning run seed}.
    """
    problem = list(problem)
    seeds = [seed + i for i in range(restarts)]
    runs, loop = restart_points(points, seeds)
    starts = kmeans_plus_plus_starts(points, key, features, k, seeds, problem, runs=loop)
    short = [kk for kk, c in starts.items() if len(c) < k]
    if short:
        raise ValueError(f"fewer than {k} distinct points for k-means in {short[:3]}")
    res = lloyd(runs, features, starts, problem=problem + ["run"], max_iter=max_iter, eps=0.0, loop=loop)
    unfinished = [kk for kk, passes in res.passes.items() if passes >= max_iter]
    if unfinished:
        raise RuntimeError(f"k-means did not converge within {max_iter} passes in {unfinished[:3]}")
    best: dict = {}
    for rkey in res.centroids:
        pkey, run = rkey[:-1], rkey[-1]
        score = (res.total_inertia(rkey), run)
        if pkey not in best or score < best[pkey][0]:
            best[pkey] = (score, run)
    return res, {p: v[1] for p, v in best.items()}


def empty_or_short_check(members: Sequence[int], k: int) -> None:
    """Fail when fewer than k clusters have members."""
    if sum(1 for m in members if m > 0) < k:
        raise ValueError(f"fewer than {k} non-empty clusters")

