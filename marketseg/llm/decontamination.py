"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A window can only occur where all of its
shingles occur, so it is enough to look for its rarest one: the windows are indexed by that shingle,
documents are probed for it, and each candidate place is checked against the window's words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.llm.common import saved, utf8

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# Benchmark windows that are broadcast at a time, about 100 MB; more of them are scanned for in further passes.
BLOCK_WINDOWS = 200_000
FOUND = "struct<hit:binary,items:array<string>,n_words:bigint,n_hit:bigint>"

# Digits, letters of ASCII in lower case, and all bytes of other characters form words.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def shingles(words: list[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(length)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct pairs of window (its words joined by blanks) and item_id as a string; a null item_id is empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                    found.add((b" ".join(words[i:i + WINDOW_WORDS]), item))
            windows, items = zip(*sorted(found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(items, pa.string())], ["window", "item_id"])

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), utf8(F.col("text")).alias("text"))
    return rows.mapInArrow(cut, "window binary, item_id string").distinct()


def _shingle_counts(texts: DataFrame, wanted: set[tuple[bytes, ...]]) -> dict[tuple[bytes, ...], int]:
    """Occurrences of the wanted shingles in all texts."""
    sent, lengths = texts.sparkSession.sparkContext.broadcast(wanted), {len(s) for s in wanted}

    @F.udf("array<binary>", useArrow=False)
    def occurring(text: bytes) -> list[bytes]:
        words = words_of(bytes(text))
        return [b" ".join(s) for length in lengths for s in filter(sent.value.__contains__, shingles(words, length))]

    counted = texts.select(F.explode(occurring.asNondeterministic()("text")).alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    return {tuple(bytes(r.shingle).split(b" ")): r.n for r in counted.collect()}


def _index_by_rarest(windows: dict[bytes, set[str]], texts: DataFrame) -> dict:
    """Shingle length -> rarest shingle -> its offset, the words and the items of each window indexed by it."""
    split = {w: w.split(b" ") for w in windows}
    wanted = {s for words in split.values() for s in shingles(words, min(SHINGLE_WORDS, len(words)))}
    counts, index = _shingle_counts(texts, wanted), {}
    for window, words in split.items():
        length = min(SHINGLE_WORDS, len(words))
        _, rarest, offset = min((counts.get(s, 0), s, i) for i, s in enumerate(shingles(words, length)))
        if counts.get(rarest):
            index.setdefault(length, {}).setdefault(rarest, []).append((offset, words, windows[window]))
    return index


def _scan(documents: DataFrame, index: dict) -> DataFrame:
    """Add the places and items of the index's windows to `found`: hit, one byte per word, and items.

    Only texts and what was found go to Python, a hundred rows at a time; all other columns stay with Spark.
    """
    sent = documents.sparkSession.sparkContext.broadcast(index)

    @F.udf(FOUND, useArrow=False)
    def scan(text: bytes, hit: bytes | None, items: list[str] | None) -> tuple[bytes, list[str], int, int]:
        words = words_of(bytes(text))
        hit, items = bytearray(hit or b""), set(items or ())
        for length, windows in sent.value.items():
            for at in [i for i, s in enumerate(shingles(words, length)) if s in windows]:
                for offset, window, found in windows[tuple(words[at:at + length])]:
                    start, end = at - offset, at - offset + len(window)
                    if start >= 0 and end <= len(words) and words[start:end] == window:
                        hit = hit or bytearray(len(words))
                        hit[start:end] = b"\1" * len(window)
                        items |= found
        return bytes(hit), sorted(items), len(words), hit.count(1)

    return documents.withColumn("found", scan.asNondeterministic()("text", "found.hit", "found.items"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, block: int = BLOCK_WINDOWS, keep: Sequence[Column] = ()) -> DataFrame:
    """Words of each document that lie in an occurrence of a benchmark window.

    A window is 13 consecutive words of an item, or all words of a shorter item; texts compare by
    words alone, in lower case. Returns one row per input row: doc_id, n_words, n_hit and items
    (sorted ids of the items with a window in the document), and the columns of `keep`. Null texts and items have no words.
    """
    windows = saved(benchmark_windows(benchmark), "benchmark-windows")
    blocks = -(-windows.count() // block) or 1
    found = documents.select("doc_id", utf8(F.col("text")).alias("text"), F.lit(None).cast(FOUND).alias("found"), *keep)
    texts = found
    for number in range(blocks):
        part: dict[bytes, set[str]] = {}
        for r in windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == number).collect():
            part.setdefault(bytes(r.window), set()).add(r.item_id)
        found = _scan(found, _index_by_rarest(part, texts))
    return found.select("*", "found.items", "found.n_words", "found.n_hit").drop("text", "found")


def contaminated(n_hit="n_hit", n_words="n_words"):
    """A document is contaminated if at least one word in twenty lies in a benchmark passage."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that contaminates it."""
    found = benchmark_overlap(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "items")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated. Each row is judged by its own text."""
    return benchmark_overlap(documents, benchmark, keep=[F.struct("*").alias("document")]).filter(~contaminated()).select("document.*")
