"""Exact deduplication that keeps frequent texts out of the shuffle.

Texts are compared by the SHA-256 of their lower-cased bytes. A Misra-Gries pass finds the
digests that hold a large share of all rows; their groups are settled exactly and broadcast, so
their many copies are resolved where they are read. Only the other digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.llm.common import ascii_lower, saved

DEDUP_DOCUMENTS_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def frequent_values(df: DataFrame, column: str, share: int) -> DataFrame:
    """Values of a string column that may hold more than 1/share of the rows, at most `share` of them.

    Each task keeps a Misra-Gries summary of 2 * share counters, which undercounts a value by at
    most n / (2 * share) of its n rows, and the summaries are added up. So every value with at
    least 1.5 / share of all rows is returned, and none with less than 1 / share.
    """
    counters = 2 * share

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch[column].value_counts(), fill_value=0)
            if len(counts) > counters:
                counts = counts - counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > 0]
        yield pd.DataFrame({column: counts.index.astype(object), "seen": counts.to_numpy("int64")})

    least = df.count() / share
    return (df.select(column).mapInPandas(summarize, f"{column} string, seen bigint")
            .groupBy(column).agg(F.sum("seen").alias("seen"))
            .filter(F.col("seen") >= least).select(column))


def exact_duplicates(documents: DataFrame, share: int = 1000) -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z.

    Returns one row per input row: doc_id, keep_id (the group's largest doc_id), group_size, kept
    and text_sha256. A null text equals an empty one. Exactly one row of a group is kept, also
    where rows repeat a doc_id; a null doc_id is smaller than any other.
    """
    digests = saved(
        documents.select("doc_id", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    last = F.max(F.struct("doc_id", "row")).alias("last")

    # At most `share` digests pass, so both broadcasts are bounded whatever the corpus holds.
    frequent = saved(frequent_values(digests, "text_sha256", share), "frequent-digests")
    winners = saved(digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
                    .groupBy("text_sha256").agg(last, F.count("*").alias("group_size")), "frequent-winners")
    copies = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = (digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
              .select("*", F.max(F.struct("doc_id", "row")).over(group).alias("last"),
                      F.count("*").over(group).alias("group_size")))
    return copies.unionByName(others).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")


def dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
