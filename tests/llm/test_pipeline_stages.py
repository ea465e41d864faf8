"""Pipeline stages on rows that are equal, without ids or labels, or whose columns bear the operators' own names. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketseg.llm import common, decontamination, exact_dedup, mixing, near_dedup, quality, sharding
from tests.oracle import assert_same, duckdb_over


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(6)
    found = [(i if i % 4 else None, " ".join(f"w{draw.randrange(90)}" for _ in range(40)), f"s{i % 3}") for i in range(300)]
    own_names = ["_row", "row", "document", "_copies", "copies", "copy", "kept", "shard", "virtual_slot", "hit", "items", "n_words", "metadata", "score"]
    return spark.createDataFrame(found, "doc_id bigint, text string, source string").select("*", *(F.lit("x").alias(c) for c in own_names)).cache()


def test_column_names_do_not_clash(spark, rows):
    benchmark = spark.createDataFrame([(1, rows.filter("doc_id = 5").first().text)], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    expected = Counter(map(tuple, rows.collect()))
    assert Counter(map(tuple, quality.good_documents(rows, labels).collect())) == expected
    assert Counter(map(tuple, near_dedup.without_near_duplicates(rows).collect())) == expected
    clean = decontamination.clean_documents(rows, benchmark)
    assert clean.columns == rows.columns and clean.count() == 299 and clean.filter("doc_id = 5").isEmpty()
    mixed = mixing.mixed_documents(rows)
    assert mixed.columns == rows.columns and set(map(tuple, mixed.collect())) <= set(expected)
    assert sorted(sharding.with_shards(rows).columns) == sorted(rows.columns)


@pytest.mark.parametrize("most", [1, 3, 9])
def test_numbers_come_back_to_their_rows(spark, most):
    rows = common.numbered(spark.range(100_000).repartition(3), "numbers-test")
    given = rows.select("row", (F.xxhash64("document.id") % (most + 1)).alias("number")).withColumn("number", F.abs("number")).filter("row % 5 != 0").cache()
    found = common.with_numbers(rows, given, most, "numbers-test")
    wrong = found.join(given.withColumnRenamed("number", "own"), "row", "left").filter("number != coalesce(own, 0)")
    assert found.count() == 100_000 and wrong.isEmpty() and given.agg(F.max("number")).first()[0] == most


def test_no_labels_score_one_half(spark, rows):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [tuple(r) for r in quality.quality_scores(rows, labels).select("score", "predicted").distinct().collect()] == [(0.5, 1)]


def test_rows_without_ids_fill_all_shards_evenly(spark):
    rows = spark.range(3000).select(F.lit(None).cast("bigint").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    counts = [r["count"] for r in sharding.with_shards(rows, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.05 * min(counts)


def test_many_equal_rows_mix(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).alias("doc_id"), F.lit("five words and no more").alias("text"),
                                       F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    found = mixing.copies_per_document(rows).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert len(found) == 3 and all(abs(r.taken - r.target) <= 5 for r in found)


def test_stages_and_run(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*docs.columns, "shard"] and 0 < result.count() < 3 * docs.count()
    assert result.select(*docs.columns).exceptAll(docs.crossJoin(spark.range(3).select()).select(*docs.columns)).isEmpty()


def test_exact_duplicates_equal_sql(spark, sf0001):
    found = exact_dedup.dedup_documents(spark, sf0001)
    assert_same(found, duckdb_over(sf0001), exact_dedup.DEDUP_DOCUMENTS_SQL)
