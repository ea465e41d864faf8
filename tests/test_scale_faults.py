"""Results that must not depend on how rows are split over tasks and files, and failures that must not pass silently."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from marketseg.llm import decontamination, quality
from marketseg.llm.common import saved
from marketseg.llm.near_dedup import _links_through_neighbours, close_fingerprints, fingerprints
from marketseg.operators.components import connected_components
from marketseg.operators.containment import containing
from marketseg.operators.kmeans import best_of_restarts
from marketseg.operators.matching import containment_pairs, first_related_key
from marketseg.operators.ordinal import add_ordinal
from marketseg.plans import boundaries, flats, rolling_prices
from marketseg.streaming import offers as streams
from tests.conftest import data_root


def test_ordinals_of_many_rows(spark):
    rows = spark.range(200_000).select((F.col("id") * 7 % 200_003).alias("code"), F.concat(F.lit("name "), F.col("id")).alias("name"))
    numbered = add_ordinal(rows, "code").toPandas().sort_values("code")
    assert list(numbered["ordinal"]) == list(range(200_000))


def test_month_without_enough_distinct_cities_is_an_error(spark):
    points = spark.createDataFrame([("a", i, float(i)) for i in range(5)] + [("b", i, float(i % 2)) for i in range(5)], "month string, city int, x double")
    with pytest.raises(ValueError, match="fewer than 3 distinct points"):
        best_of_restarts(points, "city", ["x"], problem=["month"])


def test_unconverged_restart_is_an_error(spark):
    points = spark.createDataFrame([(i, float(i * i)) for i in range(30)], "city int, x double")
    with pytest.raises(RuntimeError, match="did not converge"):
        best_of_restarts(points, "city", ["x"], max_iter=1)


def test_streams_read_a_table_of_several_files(spark, tmp_path):
    whole = os.path.join(data_root(), "sf0.001")
    spark.read.parquet(f"{whole}/offer_snapshots.parquet").repartition(3).write.parquet(f"{tmp_path}/offer_snapshots.parquet")
    assert sorted(streams.stream_snapshot_arrivals(spark, str(tmp_path)).collect()) == sorted(streams.stream_snapshot_arrivals(spark, whole).collect())
    offers = streams.stream_current_offers(spark, str(tmp_path))
    assert offers.count() == streams.stream_current_offers(spark, whole).count() > 0


def plan_of(df, capsys) -> str:
    """The plan as Spark means to run it."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_visits_of_anchors_are_not_broadcast(spark, capsys):
    prints = saved(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")), "test-fingerprints")
    plan = plan_of(close_fingerprints(prints), capsys)
    assert "SortMergeJoin [anchor" in plan
    # Only the list of crowded anchors may go to all tasks.
    assert plan.count("BroadcastHashJoin") == plan.count("LeftAnti")


def test_values_near_many_fingerprints_are_not_broadcast(spark, capsys):
    prints = saved(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")), "test-fingerprints")
    plan = plan_of(_links_through_neighbours(prints), capsys)
    assert "SortMergeJoin [value" in plan and "BroadcastHashJoin" not in plan


def test_trigrams_of_names_are_not_broadcast(spark, capsys):
    names = saved(spark.range(1000).select(F.concat(F.lit("name "), F.col("id")).alias("k")), "test-names")
    assert re.search(r"SortMergeJoin \[gram.*Inner", plan_of(containment_pairs(names, names, "k", "k"), capsys))


def test_matching_names_to_keys_broadcasts_no_trigrams(spark, capsys):
    keys = saved(spark.range(1000).select(F.concat(F.lit("name "), F.col("id")).alias("name_key"), F.col("id").alias("code")), "test-keys")
    names = saved(spark.range(1000).select(F.concat(F.lit("ame "), F.col("id")).alias("name_key")), "test-names")
    assert len(re.findall(r"SortMergeJoin \[gram.*Inner", plan_of(first_related_key(names, keys), capsys))) == 2


def test_matching_the_map_broadcasts_no_names_or_districts(spark, sf0001, capsys):
    matching = boundaries.BoundaryMatching(spark, sf0001)
    for joined in (matching.exact(), matching.matches):
        plan = plan_of(joined, capsys)
        assert "SortMergeJoin [name_key" in plan and "BroadcastHashJoin" not in plan
    keys = matching.keys
    assert not re.search(r"BroadcastHashJoin \[(name_key|inner|outer)", plan_of(first_related_key(matching.features.select("name_key"), keys), capsys))


def test_grid_of_polygons_is_not_broadcast(spark, capsys):
    points = saved(spark.range(10).select("id", (F.col("id") / 10).alias("longitude"), (F.col("id") / 10).alias("latitude")), "test-points")
    square = "array(array(array(array(0D, 0D), array(0D, 1D), array(1D, 1D), array(1D, 0D), array(0D, 0D))))"
    polygons = saved(spark.range(1).selectExpr("id AS square", f"{square} AS polygons"), "test-squares")
    inside = containing(points, polygons, ["square"])
    assert inside.where("longitude > 0 AND longitude < 1").count() == 9
    plan = plan_of(inside, capsys)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_offers_unlike_all_others_make_no_links(spark, monkeypatch):
    found = []
    monkeypatch.setattr(flats, "connected_components", lambda links: found.append(links.where("a != b").count()) or connected_components(links))
    offers = spark.createDataFrame([(f"flat {i}", 50.0 + i, 20.0, 40.0, 2, 1, 1990) for i in range(5)] + [("again", 50.0, 20.0, 40.0, 2, 1, 1990)],
                                   "id string, latitude double, longitude double, area double, rooms long, floor long, build_year long")
    groups = flats.same_flats(offers).groupBy("flat").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()
    assert found == [1]
    assert sorted(r.ids for r in groups) == [["again", "flat 0"], *([f"flat {i}"] for i in range(1, 5))]


def test_stored_months_keep_only_what_medians_need(spark, tmp_path):
    offers = spark.read.parquet(f"{data_root()}/sf0.001/offer_snapshots.parquet")
    rolling_prices.load_rows(spark, str(tmp_path), offers)
    kept = spark.read.parquet(f"{tmp_path}/loads/*/rows")
    assert not {"latitude", "longitude"} & set(kept.columns)
    assert kept.count() == kept.select("id", "snapshot_date").distinct().count() > 0


def test_whole_texts_go_to_python_in_small_lots(spark, capsys):
    documents = spark.createDataFrame([(i, f"made up text number {i}", "web") for i in range(9)], "doc_id bigint, text string, source string")
    labels, items = documents.selectExpr("doc_id", "1 AS quality"), documents.selectExpr("doc_id AS item_id", "text").limit(1)
    for found in (quality.good_documents(documents, labels), quality.quality_scores(documents, labels), fingerprints(documents),
                  decontamination.clean_documents(documents, items)):
        plan = plan_of(found, capsys)
        # Arrow would hold ten thousand texts at once, on both sides.
        assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan
