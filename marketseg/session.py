"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in spark.checkpoint.dir, if any."""
    jdir = spark.sparkContext.getCheckpointDir()
    if jdir:
        return jdir
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A job's folder inside the shared checkpoint folder, the same for all its runs.

    Output that must survive executor loss goes to shared storage, never to a
    machine-local temporary folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return f"{base.rstrip('/')}/marketseg/{name}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the job's shared folder."""
    return f"{shared_dir(spark, name)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, rebalance: bool = False) -> DataFrame:
    """Cut the lineage of a frame that is reused many times (e.g. by an iterative loop).

    Uses a reliable checkpoint when the session has a checkpoint folder, so a
    lost executor re-reads the checkpoint instead of recomputing the pipeline.
    Without one it falls back to a memory-and-disk cache.

    With `rebalance`, rows are first spread over partitions that adaptive
    execution sizes by bytes: a few thousand aggregated points become one
    partition, a large frame becomes many advisory-size ones. A loop that scans
    the frame once per pass then schedules as many tasks as the data needs
    rather than one per shuffle partition.
    """
    if rebalance:
        # The checkpoint re-reads the rebalancing shuffle's output, so no cache is
        # needed first; a cache would also pin the shuffle's partition count.
        df = df.hint("rebalance")
        if checkpoint_dir(df.sparkSession):
            return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession):
        # Cache first so the checkpoint writes without computing the plan twice,
        # then keep the checkpointed copy cached for the reuses that follow.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=True)
        cached.unpersist()
        return saved.persist(StorageLevel.MEMORY_AND_DISK)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, so that the planner knows its size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_small(df: DataFrame) -> DataFrame:
    """Cache and compute a small result (one row per group, say) so that its inputs can be released.

    Unlike `materialize` it writes nothing; a lost cached block is recomputed
    from the plan.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def loop_copy(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store a frame and read it back twice: for general use, and for a run of many jobs with small results.

    Iterative model fitting runs one aggregate per pass whose output is k rows
    per problem. Adaptive re-planning and many reduce tasks only add latency
    there, so the second copy belongs to a session of its own without them. The
    caller's session keeps its settings, also for queries planned meanwhile.
    """
    path = work_dir(df.sparkSession, "loop")
    df.hint("rebalance").write.parquet(path)
    own = df.sparkSession.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")
    own.conf.set("spark.sql.shuffle.partitions", "1")
    return df.sparkSession.read.schema(df.schema).parquet(path), own.read.schema(df.schema).parquet(path).persist()
