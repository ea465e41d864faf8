"""Versioned outputs that readers only see once complete.

Every write goes to a new folder `<root>/<name>/v=<version>` and is then
recorded in a small commit log `<root>/_commits`. Readers take the newest
committed version of a name, so a half-written folder is never visible and
replacing a layer needs no delete. A version recorded twice (a replayed
batch) resolves to its first commit.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "name string, version bigint, path string, committed_at timestamp"


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException:
        return None


def committed_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """(version, path) of every committed version of `name`, first commit per version."""
    log = _commits(spark, root)
    if log is None:
        return spark.createDataFrame([], "version bigint, path string")
    mine = log.where(F.col("name") == name)
    return mine.groupBy("version").agg(F.min_by("path", "committed_at").alias("path"))


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    row = committed_versions(spark, root, name).orderBy(F.desc("version")).first()
    return row["path"] if row else None


def publish(
    spark: SparkSession, root: str, name: str, write: Callable[[str], None], version: int | None = None
) -> str:
    """Write a new version of `name` with `write(path)` and commit it; returns the folder."""
    if version is None:
        version = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
    path = f"{root}/{name}/v={version}-{uuid.uuid4().hex[:8]}"
    write(path)
    row = [(name, int(version), path, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    return path


def read_latest_parquet(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)
