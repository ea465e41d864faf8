"""Collocations: phrases whose words stand together far more often than their own counts suggest.

Nearly all word sequences of a corpus are rare, and counting them all would move the corpus many
times over. So the phrases are mined in two passes. The first splits the corpus into a few shards and
mines each completely, at a support lowered in proportion: a phrase that is frequent overall must be
so in at least one shard. Phrases travel as hashes there, packed by ranges of the hash. The union of
the shards' frequent hashes becomes a bit map of fixed size. The second pass counts exactly, as
text, every phrase that the bit map lets through; the few rare ones among them drop out by their counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.llm.common import saved, utf8

LEAST = 10
MOST_WORDS = 3
TOP = 2000
COVERED_PERCENT = 50
SHARDS = 4
# The bit map takes 32 MB at any corpus size. The fuller it gets, the more rare phrases the second pass counts in vain.
MAP_BITS = 28
RANGE_BYTES = 40_000_000
MOST_RANGE_BITS = 20
_CHUNK = 16 << 20

_BREAK = b"\xff"  # never part of a UTF-8 text
_FOLD = bytearray(range(256)).lower()
for _byte in b".,;:!?\n\v\f\r":
    _FOLD[_byte] = _BREAK[0]
_FOLD[ord("\t")] = ord(" ")
_FOLD = bytes(_FOLD)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Chunk:
    """The words of some texts in one language as numbers, with a break between pieces."""

    def __init__(self, lang: str, texts: list[bytes]):
        joined = _BREAK.join(texts).translate(_FOLD).replace(_BREAK, b" " + _BREAK + b" ")
        coded = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").flatten().dictionary_encode()
        self.lang, self.words = lang, coded.dictionary
        hashes = pd.util.hash_array(self.words.to_numpy(zero_copy_only=False), categorize=False)
        codes = coded.indices.to_numpy()
        self.codes = codes[codes != self.words.index(b"").as_py()]
        self.breaks = self.codes == self.words.index(_BREAK).as_py()
        self.n_words = int((~self.breaks).sum())
        self.hashes = hashes[self.codes]

    def phrases(self, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the places where a phrase of that many words begins, and the phrases' hashes."""
        keys, whole = np.full(len(self.codes), zlib.crc32(self.lang.encode()), np.uint64), np.ones(len(self.codes), bool)
        for length in range(1, min(most_words, len(self.codes)) + 1):
            n = len(self.codes) - length + 1
            keys, whole = keys[:n] * _STEP + self.hashes[length - 1:], whole[:n] & ~self.breaks[length - 1:]
            places = np.flatnonzero(whole)
            yield length, places, keys[places]

    def counted(self, places: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases of a length at the places, as text, and how often each occurs."""
        group = self.codes[places].astype(np.int64)
        for i in range(1, length):
            group = np.unique(group * len(self.words) + self.codes[places + i], return_inverse=True)[1]
        _, first, counts = np.unique(group, return_index=True, return_counts=True)
        columns = [self.words.take(pa.array(self.codes[places[first] + i])) for i in range(length)]
        return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary())), counts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts.setdefault(lang, []).append(text.as_py())
            size += len(texts[lang][-1])
            if size >= _CHUNK:
                yield from (Chunk(*item) for item in texts.items())
                texts, size = {}, 0
    yield from (Chunk(*item) for item in texts.items())


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _locally_frequent(texts: DataFrame, support: int, most_words: int, shards: int, map_bits: int) -> np.ndarray:
    """A bit map of the hashes of all phrases that some shard holds at least `support` times."""
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    range_bits = min(MOST_RANGE_BITS, map_bits - 3, (n_bytes // RANGE_BYTES).bit_length())
    edges = np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits) if range_bits else np.array([], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for chunk in _chunks(batches):
            keys = np.concatenate([np.array([], np.uint64), *(keys for _, _, keys in chunk.phrases(most_words))])
            keys, counts = np.unique(keys, return_counts=True)
            cuts = [0, *np.searchsorted(keys, edges), len(keys)]
            rows = [(shard, i, keys[a:b].tobytes(), np.minimum(counts[a:b], support).astype("u1").tobytes())
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pylist([dict(zip(packed.names, row)) for row in rows], packed)

    def mine(rows: pa.Table) -> pa.Table:
        keys, counts = _sums(np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64),
                             np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8).astype(np.uint32))
        number, bits = rows["range"][0].as_py(), np.zeros(1 << (map_bits - 3 - range_bits), np.uint8)
        places = (keys[counts >= support] >> np.uint64(64 - map_bits)).astype(np.int64) - (number << (map_bits - range_bits))
        np.bitwise_or.at(bits, places >> 3, (1 << (places & 7)).astype(np.uint8))
        return pa.table({"range": [number], "bits": [zlib.compress(bits.tobytes(), 1)]}, found)

    packed = pa.schema([("shard", pa.int32()), ("range", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
    found = pa.schema([("range", pa.int32()), ("bits", pa.binary())])
    frequent = saved(texts.mapInArrow(count, "shard int, range int, hashes binary, counts binary").groupBy("shard", "range")
                     .applyInArrow(mine, "range int, bits binary"), "frequent-phrases")
    union = np.zeros((1 << range_bits, 1 << (map_bits - 3 - range_bits)), np.uint8)
    for row in frequent.toLocalIterator():
        union[row.range] |= np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return union.reshape(-1)


def frequent_phrases(documents: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS, shards: int = SHARDS,
                     map_bits: int = MAP_BITS) -> DataFrame:
    """Exact counts of all phrases of one to `most_words` words that occur at least `least` times in a language.

    Returns lang, phrase (its words joined by blanks) and a, its occurrences. The empty phrase
    stands for all words of the language. Letters A to Z count as lower case, punctuation and line
    ends separate pieces that no phrase crosses, a null lang is und, and a null text has no words.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), utf8(F.col("text")).alias("text"))
    # If every shard held fewer than this, all of them together would hold fewer than `least`.
    support = min(255, (least - 1) // shards + 1)
    bits = documents.sparkSession.sparkContext.broadcast(_locally_frequent(texts, support, most_words, shards, map_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([chunk.lang]), pa.array([b""]), pa.array([chunk.n_words])], ["lang", "phrase", "n"])
            for length, places, keys in chunk.phrases(most_words):
                at = (keys >> np.uint64(64 - map_bits)).astype(np.int64)
                phrases, counts = chunk.counted(places[bits.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0], length)
                yield pa.RecordBatch.from_arrays([pa.array([chunk.lang] * len(counts), pa.string()), phrases.cast(pa.binary()), pa.array(counts)],
                                                 ["lang", "phrase", "n"])

    return (texts.mapInArrow(count, "lang string, phrase binary, n bigint")
            .groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("a"))
            .filter((F.col("a") >= least) | (F.col("phrase") == "")))


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a² / (left * right), rounded down, exact also where the products pass 64 bits."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * whole(a) * whole(a), whole(left) * whole(right))


def collocations(documents: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language whose weakest cut is strongest.

    Cutting a phrase in two scores a² / (l * r) millionths, for the counts of the phrase and its two
    parts; the lowest-scoring cut counts, the first of equal ones. A phrase that lies in a longer
    frequent one at least half as often is left out. Returns lang, rank (from 1), phrase, a, l, r,
    n (all words of the language) and score.
    """
    counts = saved(frequent_phrases(documents, least, most_words), "phrase-counts")
    words = F.split("phrase", " ")
    long = counts.select("lang", "phrase", "a", words.alias("words")).filter(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = long.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("head"), part(k + 1, F.size("words") - k).alias("tail")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("best")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: part(start, length))))
    covered = (long.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of many small groups, so that no task has to sort a whole language.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).filter(F.col("rank") <= top)
            .join(counts.filter("phrase = ''").select("lang", F.col("a").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
