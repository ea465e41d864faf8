"""Incremental upkeep: a current-offers table merged batch by batch, and a restartable file ingest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketseg.functions.dates import snapshot_date
from marketseg.plans import offers as offer_jobs
from marketseg.plans.offers import LOAD_OFFER_SNAPSHOTS_SQL
from marketseg.session import work_dir
from marketseg.sources.sinks import committed_versions, latest_path, publish

STATE_COLUMNS = ("id", "city", "snapshot_date", "price", "area", "latitude", "longitude", "loaded_at",
                 "file_name", "row_no")


# ------------------------------------------------------------------ current offers
# Seen line identities, one folder per merge and per file: root/lines/merge=<tag>/file_name=<name>/.
LINES_SCHEMA = "id string, row_no bigint, merge string, file_name string"

# Up to so many rows of a batch go to all tasks, to be looked up where the stored rows lie.
FEW_ROWS = 300_000


def _merge_tag(path: str) -> str:
    """The tag of a merge: the folder name of the current table it committed."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def _seen_lines(spark: SparkSession, root: str, batch_files: list[str]) -> DataFrame | None:
    """Line identities merged by committed merges, for the files of a batch only.

    Lines are appended once per merge and never rewritten; a merge that wrote
    its lines but never committed is not read. Both filters are on folder
    names, so only the folders of the batch's files are scanned (the folder
    names themselves are still listed).
    """
    tags = [_merge_tag(r["path"]) for r in committed_versions(spark, root, "current").collect()]
    if not tags or not batch_files:
        return None
    try:
        lines = spark.read.schema(LINES_SCHEMA).parquet(f"{root}/lines")
    except AnalysisException:
        return None
    return lines.where(F.col("merge").isin(tags) & F.col("file_name").isin(batch_files)).select("file_name", "row_no")


def _new_lines(batch_lines: DataFrame, seen: DataFrame) -> DataFrame:
    """The lines of a batch that no earlier merge has seen.

    A batch mostly brings new files and some late lines of old ones. The stored lines of an old file are
    many more than those, so they stay in place unless the batch repeats much of what was merged.
    """
    line = ["file_name", "row_no"]
    old_files = [r["file_name"] for r in seen.select("file_name").distinct().collect()]
    again = batch_lines.where(F.col("file_name").isin(old_files)).select(*line)
    if again.count() <= FEW_ROWS:
        seen = F.broadcast(seen.join(F.broadcast(again), line, "left_semi"))
    return batch_lines.distinct().join(seen, line, "left_anti")


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, version: int | None = None) -> str:
    """Merge one batch of landing rows into the current-offers table under `root`.

    The stored state is the current table plus the line identities merged so
    far. The newest version of an id wins (snapshot month, load time, line,
    file); an older or equal row changes nothing, and a line already merged
    adds no version, so a replayed batch leaves the table as it was.

    Per batch, only the batch's own new lines are appended, and only the lines
    of the batch's files are scanned; the current table (one row per id) is
    rewritten by one aggregate over it and the batch, or, for a small batch,
    over the batch's ids only, while all other rows are copied. Each merge commits a new
    version, and its lines count only once that commit exists. Versions count
    on from the newest committed one, so later runs go on with a kept table; a
    `version` that is not above it is an error.
    """
    newest = committed_versions(spark, root, "current").agg(F.max("version")).first()[0]
    if version is None:
        version = 0 if newest is None else newest + 1
    elif newest is not None and version <= newest:
        raise ValueError(f"version {version} of the current offers is taken; the newest is {newest}")
    rows = batch.select(*STATE_COLUMNS)
    prev = latest_path(spark, root, "current")
    batch_lines = rows.select("id", "file_name", "row_no")
    # File names of one batch: as many as the files it was loaded from.
    batch_files = [r["file_name"] for r in batch_lines.select("file_name").distinct().collect()]
    seen = _seen_lines(spark, root, batch_files) if prev else None
    new_lines = batch_lines.distinct() if seen is None else _new_lines(batch_lines, seen)

    def write(path: str) -> None:
        tag = _merge_tag(path)
        new_lines.withColumn("merge", F.lit(tag)).write.mode("append").partitionBy("merge", "file_name").parquet(
            f"{root}/lines"
        )
        added = spark.read.schema(LINES_SCHEMA).parquet(f"{root}/lines").where(F.col("merge") == tag)
        state = spark.read.parquet(prev) if prev else None
        if state is None or rows.count() > FEW_ROWS:
            _current_table(rows, added, state).write.parquet(path)
            return
        ids = F.broadcast(rows.select(F.col("id").alias("batch_id")).distinct())
        in_batch = F.col("id").eqNullSafe(F.col("batch_id"))
        merged = _current_table(rows, added, state.join(ids, in_batch, "left_semi"))
        merged.unionByName(state.join(ids, in_batch, "left_anti")).write.parquet(path)

    return publish(spark, root, "current", write, version)


def _current_table(rows: DataFrame, added: DataFrame, state: DataFrame | None) -> DataFrame:
    """One aggregate by id over batch rows, newly merged lines and the stored table.

    The newest row is the greatest struct led by the ordering columns, the
    first month the least snapshot month, and versions the stored count plus
    one per new line, all in a single shuffle with map-side combining.
    """
    order = list(offer_jobs.NEWEST_ORDER)
    rest = [c for c in STATE_COLUMNS if c != "id" and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    parts = [
        rows.select("id", packed.alias("_r"), F.col("snapshot_date").alias("first_seen"),
                    F.lit(0).cast("long").alias("versions")),
        added.select("id", F.lit(None).cast(_packed_type(rows, order, rest)).alias("_r"),
                     F.lit(None).cast("date").alias("first_seen"), F.lit(1).cast("long").alias("versions")),
    ]
    if state is not None:
        parts.append(state.select("id", packed.alias("_r"), "first_seen", "versions"))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    merged = stacked.groupBy("id").agg(
        F.max("_r").alias("_r"), F.min("first_seen").alias("first_seen"), F.sum("versions").alias("versions")
    )
    return merged.select(
        "id",
        *[F.col(f"_r._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_r.{c}").alias(c) for c in rest],
        "first_seen", "versions",
    ).select(*STATE_COLUMNS, "first_seen", "versions")


def _packed_type(rows: DataFrame, order: list[str], rest: list[str]) -> str:
    """DDL of the ordering struct, so that rows without one can carry a typed NULL."""
    types = dict(rows.dtypes)
    fields = [f"_o{i}: {types[c]}" for i, c in enumerate(order)] + [f"{c}: {types[c]}" for c in rest]
    return f"struct<{', '.join(fields)}>"


def refresh_current_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the snapshot rows as monthly load batches (by load time) into a current-offers table.

    Each batch is a range of load times, a filter the parquet scan receives, so
    no copy of the whole snapshot table is cached between merges; listing the
    months reads the load-time column only.
    """
    root = work_dir(spark, "current_offers")
    landing = offer_jobs.landing_rows(offer_jobs.offers(spark, tables_dir))
    month = F.date_trunc("month", F.col("loaded_at"))
    bounds = landing.select(month.alias("start"), (month + F.expr("INTERVAL 1 MONTH")).alias("end")).distinct()
    path = None
    for b in bounds.orderBy("start").collect():
        loaded = F.col("loaded_at")
        path = merge_batch(spark, root, landing.where((loaded >= F.lit(b["start"])) & (loaded < F.lit(b["end"]))))
    if path is None:
        raise ValueError("no sale snapshot rows to merge")
    return spark.read.parquet(path)


# ------------------------------------------------------------------ restartable ingest
class IngestInterrupted(RuntimeError):
    """Raised when an ingest run is told to stop early (used to exercise restarts)."""


def _progress(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_progress")
    except AnalysisException:
        return None


def ingest_files(
    spark: SparkSession, landing: DataFrame, root: str, files_per_commit: int | None = None, stop_after: int | None = None
) -> None:
    """Copy the landing rows of all files not loaded yet into `root`, recording each completed file.

    All of them are written in one pass over the landing rows, or, to lose less
    work when a run stops, `files_per_commit` at a time with a pass each. Rows of a group of files go to a fresh attempt folder; the files are then
    appended to the progress log. A run that stops before logging leaves an
    attempt nobody reads, and the next run redoes those files in a new attempt,
    so every file is visible exactly once. `stop_after` stops after that many
    committed groups by raising IngestInterrupted.
    """
    done_log = _progress(spark, root)
    done = set() if done_log is None else {r["file_name"] for r in done_log.select("file_name").distinct().collect()}
    files = sorted(r["file_name"] for r in landing.select("file_name").distinct().collect())
    pending = [f for f in files if f not in done]
    size = files_per_commit or max(1, len(pending))
    for n, start in enumerate(range(0, len(pending), size)):
        if stop_after is not None and n >= stop_after:
            raise IngestInterrupted(f"stopped after {n} commits")
        group = pending[start:start + size]
        attempt = uuid.uuid4().hex
        rows = landing.where(F.col("file_name").isin(group))
        rows.write.parquet(f"{root}/data/attempt={attempt}")
        log = spark.createDataFrame([(f, attempt) for f in group], "file_name string, attempt string")
        log.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            f"{root}/_progress"
        )


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The landing table: rows of each file's first committed attempt only."""
    log = _progress(spark, root)
    if log is None:
        raise FileNotFoundError(f"nothing ingested under {root}")
    first = log.groupBy("file_name").agg(F.min_by("attempt", "committed_at").alias("attempt"))
    data = spark.read.parquet(f"{root}/data")
    return data.join(first, ["file_name", "attempt"], "left_semi").drop("attempt")


def ingest_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_name").agg(
        F.count("*").alias("rows"), F.max("loaded_at").alias("max_loaded_at")
    ).withColumn("snapshot_date", snapshot_date(F.col("file_name"))).select(
        "file_name", "snapshot_date", "rows", "max_loaded_at"
    )


def resume_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest sale files, stop midway, restart, and summarise the landing table per file."""
    root = work_dir(spark, "snapshot_ingest")
    landing = offer_jobs.landing_rows(offer_jobs.offers(spark, tables_dir))
    try:
        ingest_files(spark, landing, root, files_per_commit=8, stop_after=1)
    except IngestInterrupted:
        pass
    ingest_files(spark, landing, root)
    return ingest_summary(read_ingested(spark, root))


# ------------------------------------------------------------------ reference SQL (DuckDB)
LANDING_CTE_SQL = f"""landing AS ({LOAD_OFFER_SNAPSHOTS_SQL})"""

REFRESH_CURRENT_OFFERS_SQL = f"""
WITH {LANDING_CTE_SQL},
newest AS (
  SELECT * FROM landing
  QUALIFY row_number() OVER (PARTITION BY id
                             ORDER BY snapshot_date DESC, loaded_at DESC, row_no DESC, file_name DESC) = 1),
per_id AS (
  SELECT id, min(snapshot_date) AS first_seen, count(DISTINCT (file_name, row_no)) AS versions
  FROM landing GROUP BY id)
SELECT n.id, n.city, n.snapshot_date, n.price, n.area, n.latitude, n.longitude, n.loaded_at, n.file_name, n.row_no,
       p.first_seen, p.versions
FROM newest n JOIN per_id p ON n.id IS NOT DISTINCT FROM p.id"""

RESUME_SNAPSHOT_INGEST_SQL = f"""
WITH {LANDING_CTE_SQL}
SELECT file_name, any_value(snapshot_date) AS snapshot_date, count(*) AS rows, max(loaded_at) AS max_loaded_at
FROM landing GROUP BY file_name"""
