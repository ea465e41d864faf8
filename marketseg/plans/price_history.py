"""The price history of every sale offer, kept in a stored table that each monthly load extends and corrects.

A load adds its own rows to the stored ones, and writes the versions anew of just the offers that it
brings: an offer's versions are those of the last load that had it. All other offers stay as they lie. The rows
behind the versions are kept: one that arrives late can still split, join or move versions, and a
month loaded again changes nothing. What a load wrote counts once it is on the committed list of
loads, so readers see either the old state or the new one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.functions.numbers import nan_to_null
from marketseg.operators.dedup import latest_per_key
from marketseg.plans.offers import MONTHLY_CTE_SQL, SALE_CTE_SQL, offers
from marketseg.session import work_dir
from marketseg.sources.sinks import latest_path, publish
from marketseg.sources.snapshots import sale_rows

PARTS = 16
# Tasks that share the offers of one part; each writes a file of its own.
SHARES = 16
# What decides between rows of the same offer and month, newest last.
ARRIVAL = ("loaded_at", "row_no", "file_name")
# A load of at most this many rows looks its offers up in the stored rows, so that only theirs are moved.
FEW = 250_000
# An offer with the part and share that its id falls into: rows of equal offers lie together after one move.
# The id stands first, as sorting is fastest where the first column differs.
OFFER = ("id", "part", "share")
SEEN_SCHEMA = "share int, id string, snapshot_date date, price double, loaded_at timestamp, row_no bigint, file_name string, load string, part int"
VERSION_COLUMNS = ("id", "valid_from", "valid_to", "price", "months", "change")
VERSION_SCHEMA = "id string, valid_from date, valid_to date, price double, months bigint, change double, load string"


def observed(offer_rows: DataFrame) -> DataFrame:
    """The newest sale row of each offer and snapshot month, with what decides between it and later arrivals."""
    rows = sale_rows(offer_rows).select("id", "snapshot_date", "price", *ARRIVAL)
    return latest_per_key(rows, ["id", "snapshot_date"], ARRIVAL).withColumn("price", nan_to_null(F.col("price")))


def versions(rows: DataFrame) -> DataFrame:
    """Neighbouring months of an offer with equal prices as one version each; null prices equal each other.

    `rows` has at most one row per offer and month, so an offer never holds more rows than there are months.
    """
    months = Window.partitionBy(*OFFER).orderBy("snapshot_date")
    before = F.lag("price").over(months)
    # The month before a version belongs to the previous one, so its price is that version's.
    numbered = rows.select(*OFFER, "snapshot_date", "price", F.row_number().over(months).alias("n"), F.count("*").over(Window.partitionBy(*OFFER)).alias("all"),
                           (F.lag("snapshot_date").over(months).isNull() | ~F.col("price").eqNullSafe(before)).alias("begins"),
                           (F.col("price") - before).alias("change"))
    return numbered.where("begins").select(
        "id", F.col("snapshot_date").alias("valid_from"), F.lead("snapshot_date").over(months).alias("valid_to"), "price",
        (F.coalesce(F.lead("n").over(months), F.col("all") + 1) - F.col("n")).cast("long").alias("months"), "change")


def changed_versions(known: DataFrame, load: str) -> DataFrame:
    """The versions of each offer for which `load` brought a row that counts, from all `known` rows; these are moved once."""
    newest = latest_per_key(known.repartition("part", "share"), [*OFFER, "snapshot_date"], ARRIVAL)
    last = F.max("load").over(Window.partitionBy(*OFFER))
    return versions(newest.withColumn("last", last).where(F.col("last") == load))


def _loads(spark: SparkSession, root: str) -> list[str]:
    """The names of the loads in the table as last committed, oldest first."""
    path = latest_path(spark, root, "loads")
    return [] if path is None else sorted(r.load for r in spark.read.parquet(path).collect())


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored table as last committed: the versions of each offer from the last load that had it."""
    if not (loads := _loads(spark, root)):
        return spark.createDataFrame([], VERSION_SCHEMA).select(*VERSION_COLUMNS)
    written = spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/versions").where(F.col("load").isin(loads))
    last = F.max("load").over(Window.partitionBy("id"))
    return written.withColumn("last", last).where("load = last").select(*VERSION_COLUMNS)


def load_prices(spark: SparkSession, root: str, batch: DataFrame, parts: int = PARTS) -> list[int]:
    """Merge the offer rows of one load into the table under `root`, and return the numbers of the parts it adds to.

    Offers are split into parts by a hash of their id, and a load reads only the parts that its rows fall into.
    `parts` must stay the same for a table; more of them make small loads cheaper, and the table's files smaller.
    """
    part, share = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), F.pmod(F.hash("id"), F.lit(SHARES))
    loads = _loads(spark, root)
    load = f"{len(loads):06}-{uuid.uuid4().hex}"
    fresh = observed(batch).withColumns({"part": part, "share": share})
    fresh.repartition("part", "share").write.partitionBy("part").parquet(f"{root}/seen/load={load}")
    brought = spark.read.schema("id string, part int").parquet(f"{root}/seen/load={load}")
    counts = {r["part"]: r["count"] for r in brought.groupBy("part").count().collect()}
    if not (touched := sorted(counts)):
        return []
    seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/seen")
    known = seen.where(F.col("load").isin([*loads, load]) & F.col("part").isin(touched))
    if sum(counts.values()) <= FEW:
        offer = F.broadcast(brought.select(F.col("id").alias("brought")))
        known = known.join(offer, F.col("id").eqNullSafe(F.col("brought")), "left_semi")
    changed_versions(known, load).write.parquet(f"{root}/versions/load={load}")
    publish(spark, root, "loads", lambda path: spark.createDataFrame([(x,) for x in [*loads, load]], "load string").coalesce(1).write.parquet(path))
    return touched


def load_months(offer_rows: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """Start and end of each calendar month (UTC) in which rows were loaded, oldest first."""
    utc = F.to_utc_timestamp("loaded_at", F.current_timezone())
    found = offer_rows.select(F.year(utc).alias("y"), F.month(utc).alias("m")).distinct().collect()
    return [(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc), dt.datetime(y + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc)) for y, m in sorted(found)]


def offer_price_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all snapshot rows month by month, as they arrived, into the table under `root`, and return it."""
    root, rows = root or work_dir(spark, "offer_price_history"), offers(spark, tables_dir)
    for start, end in load_months(rows):
        load_prices(spark, root, rows.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))))
    return read_history(spark, root)


OFFER_PRICE_HISTORY_SQL = f"""
WITH {SALE_CTE_SQL}, {MONTHLY_CTE_SQL},
p AS (SELECT id, snapshot_date, CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM mv),
s AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w THEN 1 ELSE 0 END AS begins
      FROM p WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY snapshot_date) AS version FROM s),
g AS (SELECT id, version, min(snapshot_date) AS valid_from, max(price) AS price, count(*) AS months FROM v GROUP BY id, version)
SELECT id, valid_from, lead(valid_from) OVER w AS valid_to, price, months, price - lag(price) OVER w AS change
FROM g WINDOW w AS (PARTITION BY id ORDER BY valid_from)"""
