"""Sharding by fixed virtual slots.

Records are hashed into thousands of slots that never change. A small, versioned map says which
shard holds each slot. Rebalancing edits the map: only the slots that must move change shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.llm.common import saved
from marketseg.session import work_dir

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, bytes bigint, records bigint, first_place bigint"


def virtual_slot(*keys: str, slots: int = SLOTS):
    """The slot of a record: a hash of its key columns, nulls included."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def edit_map(held: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Move about as few bytes as evens out the shards.

    Slots stay where `held` has them while their shard exists and is not above the mean; the rest
    go, largest first, to the shard with the fewest bytes.
    """
    mean = sum(sizes.values()) / shards
    load = [0] * shards
    placed, loose = {}, []
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        shard = held.get(slot, shards)
        if shard < shards and load[shard] + sizes[slot] <= mean:
            placed[slot] = shard
            load[shard] += sizes[slot]
        else:
            loose.append(slot)
    for slot in loose:
        shard = min(range(shards), key=lambda s: (load[s], s))
        placed[slot] = shard
        load[shard] += sizes[slot]
    return placed


def rebalance(records: DataFrame, store: str, shards: int, version: int) -> DataFrame:
    """Write the next version of the slot map for records with columns virtual_slot and size.

    Version 1 starts from an empty map, any later one from the version before it in `store`. The
    map has one row per used slot: its shard, bytes, records, and first_place, the place of its
    first record within the shard. Returns the map. A version that exists is never overwritten.
    """
    spark = records.sparkSession
    held = {}
    if version > 1:
        held = {r.virtual_slot: r.shard for r in
                spark.read.schema(MAP_SCHEMA).parquet(f"{store}/version={version - 1}").collect()}
    # One row per slot, a few thousand at any input size.
    used = {r.virtual_slot: r for r in records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("records")).collect()}
    placed = edit_map(held, {slot: r.bytes for slot, r in used.items()}, shards)
    rows, filled = [], [0] * shards
    for slot in sorted(placed):
        shard, r = placed[slot], used[slot]
        rows.append((slot, shard, r.bytes, r.records, filled[shard]))
        filled[shard] += r.records
    path = f"{store}/version={version}"
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(MAP_SCHEMA).parquet(path)


def shard_records(records: DataFrame, shards: int, order: Sequence[str], store: str | None = None,
                  version: int = 1) -> DataFrame:
    """Add shard and slot (the record's place in its shard, without gaps from 0).

    `records` has virtual_slot, size and the columns of `order`, which rank the records of one
    virtual slot. Places come from the map and a ranking within each slot, so no task ever sees a
    whole shard.
    """
    slot_map = rebalance(records, store or work_dir(records.sparkSession, "slot-map"), shards, version)
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_place")), "virtual_slot")
            .withColumn("slot", F.col("first_place") + F.col("place")).drop("first_place", "place"))


def document_size():
    """UTF-8 bytes of the text, plus one for the record's end; a null text has no bytes."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents to shards of nearly equal bytes, with each one's place in its shard."""
    records = saved(spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot("doc_id", "text").alias("virtual_slot")), "document-sizes")
    return shard_records(records, shards, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def with_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """The documents with a shard column, which replaces one they may already have."""
    sizes = documents.select(document_size().alias("size"), virtual_slot("doc_id", "text").alias("virtual_slot"))
    slot_map = rebalance(sizes, work_dir(documents.sparkSession, "slot-map"), shards, 1)
    placed = (documents.select(F.struct("*").alias("document"), virtual_slot("doc_id", "text").alias("virtual_slot"))
              .join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot"))
    return placed.select(*(F.col("document")[c].alias(c) for c in documents.columns if c != "shard"), "shard")
