"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

A fingerprint's bits 0-22 and 23-45 are each within three bits of exactly one word of the binary
Golay code [23, 12]; the two words are its home anchor, one of 2^24. Whatever differs from it in at
most two bits lies at most two bits further from that anchor. So every fingerprint also visits all
anchors within that range, about sixty, and is compared with those at home there: each close pair
meets, and hardly any other does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.llm.common import numbered, saved, utf8, with_numbers
from marketseg.llm.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 2
COVERING_RADIUS = 3
# Anchors with more fingerprints at home than this link them through shared neighbours instead of pairs.
DENSE_ANCHOR = 1000

# Generator polynomial of the perfect binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101


def golay_code() -> np.ndarray:
    """All 4096 words of the code: the multiples of its polynomial."""
    code = np.zeros(1, np.uint32)
    for bit in range(12):
        code = np.concatenate([code, code ^ np.uint32(GOLAY_POLYNOMIAL << bit)])
    return code


def fingerprint(text: bytes) -> int:
    """SimHash over the XXH64 values of the word shingles, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        octets = hashes[start:start + 65_536].astype("<u8").view(np.uint8)
        ones += np.unpackbits(octets, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row; a null text is empty.

    Texts go to Python a hundred at a time, so long ones need little memory.
    """
    hashed = F.udf(lambda text: fingerprint(bytes(text)), "bigint", useArrow=False).asNondeterministic()
    return documents.select("doc_id", hashed(utf8(F.col("text"))).alias("fingerprint"))


def _pairs_within_rows(rows_a: np.ndarray, rows_b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all combinations of entries of a and b that belong to the same row; both are sorted by row."""
    per_row = np.bincount(rows_b, minlength=n)
    starts = np.cumsum(per_row) - per_row
    repeats = per_row[rows_a]
    a = np.repeat(np.arange(len(rows_a)), repeats)
    within = np.arange(len(a)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    return a, starts[rows_a[a]] + within


def anchors_of(prints: np.ndarray, visiting: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows and anchors of the fingerprints: only the home anchor, or also all that they visit."""
    code, n = golay_code(), len(prints)
    bits = prints.view(np.uint64)
    halves = []
    for shift in (0, 23):
        part = ((bits >> np.uint64(shift)) & np.uint64((1 << 23) - 1)).astype(np.uint32)
        far = np.bitwise_count(part[:, None] ^ code[None, :])
        rows, words = np.nonzero(far <= COVERING_RADIUS + MOST_BITS)
        halves.append((rows, words, np.maximum(far[rows, words].astype(np.int64) - COVERING_RADIUS, 0)))
    (r1, w1, e1), (r2, w2, e2) = halves
    home1, home2 = w1[e1 == 0], w2[e2 == 0]
    found = [(np.arange(n), home1 * len(code) + home2)]
    if visiting:
        a, b = _pairs_within_rows(r1[e1 == 1], r2[e2 == 1], n)
        found += [(r1[e1 > 0], w1[e1 > 0] * len(code) + home2[r1[e1 > 0]]), (r2[e2 > 0], home1[r2[e2 > 0]] * len(code) + w2[e2 > 0]),
                  (r1[e1 == 1][a], w1[e1 == 1][a] * len(code) + w2[e2 == 1][b])]
    return tuple(np.concatenate(x) for x in zip(*found))


def anchored(prints: DataFrame, visiting: bool) -> DataFrame:
    """anchor and fingerprint, once for each anchor."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("fingerprint").to_numpy()
            for start in range(0, len(every), 500):
                part = every[start:start + 500]
                rows, anchors = anchors_of(part, visiting)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.astype(np.int32)), pa.array(part[rows])], ["anchor", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(place, "anchor int, fingerprint bigint")


def _links_through_neighbours(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints two or fewer bits apart, in a number that grows with the fingerprints alone.

    Two fingerprints are that close exactly if some value is at most one bit from both.
    """
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(64)))
    # Sixty-five rows for each fingerprint, which the planner would count as one: too many to broadcast.
    near = prints.select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("value"))
    first = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return near.hint("merge").join(first, "value").select(F.col("fingerprint").alias("a"), "b").filter("a != b")


def close_fingerprints(prints: DataFrame, dense: int = DENSE_ANCHOR) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most two bits apart."""
    home, visits = anchored(prints, False), anchored(prints, True)
    crowded = saved(home.groupBy("anchor").count().filter(F.col("count") > dense).select("anchor"), "dense-anchors")
    # The planner takes both sides for as small as the fingerprints, though each makes about sixty visits: too many to broadcast.
    pairs = (home.join(crowded, "anchor", "left_anti").withColumnRenamed("fingerprint", "a")
             .join(visits.withColumnRenamed("fingerprint", "b").hint("merge"), "anchor")
             .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)).select("a", "b"))
    if crowded.isEmpty():
        return pairs
    return pairs.union(_links_through_neighbours(visits.join(crowded, "anchor", "left_semi").select("fingerprint").distinct()))


def near_duplicate_groups(documents: DataFrame, dense: int = DENSE_ANCHOR) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most two differing bits.

    Returns one row per input row: doc_id, fingerprint (long) and component_id, the smallest doc_id
    of the group. Texts without words have fingerprint 0 and link like any other.
    """
    hashed = saved(fingerprints(documents), "fingerprints")
    prints = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(prints, dense))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: the first of those with the smallest doc_id. A null doc_id comes after all others."""
    rows = numbered(documents, "numbered-documents")
    place = F.struct(F.col("document.doc_id").isNull().alias("missing"), F.col("document.doc_id").alias("id"), "row")
    others = (near_duplicate_groups(rows.select(place.alias("doc_id"), "document.text")).filter("doc_id != component_id")
              .select("doc_id.row", F.lit(1).alias("number")))
    return with_numbers(rows, others, 1, "near-copies").filter("number = 0").select("document.*")
