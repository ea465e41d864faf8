"""From raw documents to the shards of a training set: filter, deduplicate, decontaminate, mix, shard."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketseg.llm.decontamination import clean_documents
from marketseg.llm.mixing import mixed_documents
from marketseg.llm.near_dedup import without_near_duplicates
from marketseg.llm.quality import good_documents
from marketseg.llm.sharding import with_shards
from marketseg.llm.warc import filesystem
from marketseg.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    return clean_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document one of sixteen shards of nearly equal bytes."""
    return with_shards(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table. Each stage's result is written before the next one reads it, and goes once that has read it."""
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        result = stage(spark, docs, tables_dir)
        path = work_dir(spark, f"pipeline-{name}")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if before:
            system, folder = filesystem(before)
            system.delete_dir(folder)
        before = path
    return docs
