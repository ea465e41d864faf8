"""Operators against brute-force versions on small rows built by the tests."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from marketseg.operators.dedup import latest_per_key
from marketseg.operators.kmeans import best_of_restarts, lloyd, standardize
from marketseg.operators.labels import label_by_rank, legend_position
from marketseg.operators.matching import containment_pairs, first_related_key
from marketseg.operators.ordinal import add_ordinal
from marketseg.operators.quantiles import exact_medians


def _rows(rng, n):
    groups = ["a", "b", None, "hot"]
    out = []
    for _ in range(n):
        g = rng.choices(groups, weights=[1, 1, 1, 6])[0]
        v = rng.choice([rng.uniform(0, 100), float(rng.randint(0, 5)), None])
        out.append((g, v))
    return out


def test_exact_medians_match_brute_force(spark):
    rng = random.Random(7)
    # The middle ranks of the last group lie far apart, with nothing between them.
    rows = _rows(rng, 4000) + [("ties", 5.0)] * 50 + [("single", 3.0)] + [("apart", float(i + 10**9 * (i >= 500))) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["n"], r["median"]) for r in exact_medians(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        if vals:
            want[g] = (len(vals), statistics.median(vals))
    assert set(got) == set(want)
    for g, (n, m) in want.items():
        assert got[g][0] == n
        assert got[g][1] == pytest.approx(m, rel=1e-12)


def test_exact_median_without_groups(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_medians(df, [], "v").collect()[0]["median"] == 2.5


def test_latest_per_key_keeps_newest_whole_row_and_is_idempotent(spark):
    rows = [("x", 1, "a", 10.0), ("x", 3, "b", 30.0), ("x", 2, "c", 20.0), (None, 1, "d", 1.0), (None, 5, "e", 5.0),
            ("y", 1, "f", None), ("y", 1, "f", None)]
    df = spark.createDataFrame(rows, "id string, t int, f string, p double")
    got = latest_per_key(df, ["id"], ["t", "f"])
    assert sorted(got.collect(), key=str) == sorted(
        [("x", 3, "b", 30.0), (None, 5, "e", 5.0), ("y", 1, "f", None)], key=str)
    again = latest_per_key(got, ["id"], ["t", "f"])
    assert sorted(again.collect(), key=str) == sorted(got.collect(), key=str)


def test_ordinal_is_global_position(spark):
    codes = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(c,) for c in codes], "code long")
    got = {r["code"]: r["ordinal"] for r in add_ordinal(df, "code", partitions=7).collect()}
    assert got == {c: i for i, c in enumerate(sorted(codes))}


WORDS = ["radom", "radomski", "wałbrzych", "wałbrzych od 2013", "", "a", "ab", "bab", "łódź", "brzeski", "brze",
         "ski", "x", "brzeskiski", "m", "ów", "głogów", "głogowski"]


def test_containment_pairs_match_brute_force(spark):
    df = spark.createDataFrame([(w,) for w in WORDS], "w string")
    got = {(r["inner"], r["outer"]) for r in containment_pairs(df, df, "w", "w").collect()}
    want = {(a, b) for a in WORDS for b in WORDS if a and a in b}
    assert got == want


def test_first_related_key_match_brute_force(spark):
    keys = [(w, 100 + i) for i, w in enumerate(["radom", "wałbrzych od 2013", "brzeski", "ski", "głogów", "łódź"])]
    names = ["radomski", "wałbrzych", "", "brzeskiski", "ab", "głogów", "nothing", "ó", "łó"]
    kdf = spark.createDataFrame(keys, "name_key string, code long")
    ndf = spark.createDataFrame([(n,) for n in names], "name_key string")
    got = {r["name_key"]: r["code"] for r in first_related_key(ndf, kdf).collect()}
    want = {}
    for n in names:
        hits = [c for k, c in keys if n in k or k in n]
        if hits:
            want[n] = min(hits)
    assert got == want
    assert got["radomski"] == 100 and got[""] == 100


def test_first_related_key_empty_key_matches_every_name(spark):
    kdf = spark.createDataFrame([("", 5), ("zzz", 1)], "name_key string, code long")
    ndf = spark.createDataFrame([("abc",), ("zzzz",)], "name_key string")
    got = {r["name_key"]: r["code"] for r in first_related_key(ndf, kdf).collect()}
    assert got == {"abc": 5, "zzzz": 1}


def _points(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "key long, x double, y double")


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "a double, b double")
    scaled, _ = standardize(df, ["a", "b"], ["za", "zb"])
    rows = scaled.orderBy("a").collect()
    assert [round(r["za"], 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r["zb"] for r in rows] == [0.0, 0.0, 0.0]


def test_lloyd_plain(spark):
    res = lloyd(_points(spark, [(0, 0), (0, 2), (10, 0), (10, 2)]), ["x", "y"], {(): [[0, 0], [10, 0]]})
    assert res.centroids[()] == [[0.0, 1.0], [10.0, 1.0]]
    got = {r["key"]: r["cluster"] for r in res.assignments().collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1}


def test_lloyd_early_stop_keeps_current_centroids(spark):
    res = lloyd(_points(spark, [(0, 0), (0, 2), (10, 0), (10, 2)]), ["x", "y"], {(): [[0, 1.005], [10, 1]]})
    assert res.centroids[()] == [[0.0, 1.005], [10.0, 1.0]]
    assert res.passes[()] == 0


def test_lloyd_empty_cluster_moves_to_origin(spark):
    res = lloyd(_points(spark, [(5, 5), (5, 5), (7, 7)]), ["x", "y"], {(): [[5, 5], [5, 5]]})
    c0, c1 = res.centroids[()]
    assert c0 == pytest.approx([17 / 3, 17 / 3]) and c1 == [0.0, 0.0]
    assert {r["cluster"] for r in res.assignments().collect()} == {0}


def test_lloyd_max_iter_one_step_ahead(spark):
    res = lloyd(_points(spark, [(0, 0), (2, 0), (10, 0)]), ["x", "y"], {(): [[0, 0], [2, 0]]}, max_iter=1)
    assert res.centroids[()] == [[0.0, 0.0], [6.0, 0.0]]
    got = {r["key"]: r["cluster"] for r in res.assignments().collect()}
    assert got == {0: 0, 1: 1, 2: 1}


def test_lloyd_tie_goes_to_lowest_index(spark):
    res = lloyd(_points(spark, [(1, 0)]), ["x", "y"], {(): [[0, 0], [2, 0]]}, max_iter=1)
    assert res.assignments().collect()[0]["cluster"] == 0


def test_lloyd_inertia_never_rises_and_ignores_partitioning(spark):
    rng = random.Random(11)
    pts = [(rng.gauss(c, 1), rng.gauss(c, 1)) for c in (0, 5, 9) for _ in range(60)]
    init = {(): [[0, 0], [1, 1], [2, 2]]}
    a = lloyd(_points(spark, pts).repartition(1), ["x", "y"], init)
    b = lloyd(_points(spark, pts).repartition(9), ["x", "y"], init)
    inertia = [t[1] for t in a.trace[()]]
    assert all(later <= earlier + 1e-9 for earlier, later in zip(inertia, inertia[1:]))
    assert a.passes == b.passes
    for ca, cb in zip(a.centroids[()], b.centroids[()]):
        assert ca == pytest.approx(cb, rel=1e-12)


def test_restarts_give_member_means_and_nearest_members(spark):
    rng = random.Random(5)
    pts = [(rng.gauss(c, 0.5), rng.gauss(-c, 0.5)) for c in (0, 4, 8) for _ in range(20)]
    df = _points(spark, pts)
    res, best = best_of_restarts(df, "key", ["x", "y"], k=3, restarts=4, seed=42)
    key = (best[()],)
    cents = res.centroids[key]
    assigned = res.assignments().where(F.col("run") == best[()]).collect()
    for j in range(3):
        mine = [(r["x"], r["y"]) for r in assigned if r["cluster"] == j]
        assert cents[j] == pytest.approx([sum(p[0] for p in mine) / len(mine), sum(p[1] for p in mine) / len(mine)])
    for r in assigned:
        d = [(r["x"] - c[0]) ** 2 + (r["y"] - c[1]) ** 2 for c in cents]
        assert d[r["cluster"]] == min(d)
    assert res.total_inertia(key) == pytest.approx(sum(min(
        (r["x"] - c[0]) ** 2 + (r["y"] - c[1]) ** 2 for c in cents) for r in assigned))


def test_label_by_rank_and_legend(spark):
    df = spark.createDataFrame([(0, 5.0), (1, 1.0), (2, 9.0), (2, 7.0)], "cluster int, m double")
    labels = {r["cluster"]: (r["tier"], r["segment"]) for r in label_by_rank(df, "m", ["lo", "mid", "hi"]).collect()}
    assert labels == {1: (0, "lo"), 0: (1, "mid"), 2: (2, "hi")}
    with pytest.raises(ValueError):
        label_by_rank(df.where("cluster < 2"), "m", ["lo", "mid", "hi"])
    seg = spark.createDataFrame([("lo",), ("hi",), ("other",), (None,)], "s string")
    got = [r[0] for r in seg.select(legend_position(F.col("s"), ["lo", "mid", "hi"])).collect()]
    assert got == [2, 0, None, None]
