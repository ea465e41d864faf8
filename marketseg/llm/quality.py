"""Text quality by a factorisation machine.

A text's features are its hashed distinct words, statistics of its structure, and numeric metadata.
The machine adds a weight per feature and, for every pair of features, the product of two short
vectors. The pairs need no loop: half of the squared sum minus the sum of squares is the same.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.llm.common import hashed_sample, saved, utf8

WORD_BUCKETS = 1 << 16
BINS = 16
RANK = 8
# Labelled texts that the model is fitted on, at most. Those with the smallest hash of their doc_id are taken.
MOST_LABELLED = 12_000
METADATA = ("n_chars",)
_PUNCTUATION = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def _bin(share: float) -> int:
    """One of 16 bins for a value from 0 to 1, finer near 0."""
    return min(BINS - 1, int(math.sqrt(share) * BINS))


def features(text: bytes, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text."""
    octets = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    length, tokens, lines = max(1, len(text)), text.split(), text.split(b"\n")
    words = set(text.lower().split())
    n, marks = max(1, len(tokens)), octets[_PUNCTUATION]
    shares = [octets[65:91].sum() / length, octets[97:123].sum() / length, octets[48:58].sum() / length, octets[128:].sum() / length,
              marks.sum() / length, marks.max() / length, (octets[33] + octets[63]) / length, octets[124] / length, octets[10] / length,
              len(words) / n, len(set(lines)) / len(lines), min(1.0, length / n / 32), min(1.0, math.log2(n) / 24)]
    shares += [1.0 if m is None else min(0.99, math.log2(1 + max(0, m)) / 40) for m in metadata]
    structure = [WORD_BUCKETS + i * BINS + _bin(s) for i, s in enumerate(shares)]
    hashed = [zlib.crc32(w) % WORD_BUCKETS for w in words]
    values = np.concatenate([np.full(len(hashed), 1 / math.sqrt(max(1, len(hashed)))), np.full(len(structure), 0.5)])
    return np.array(hashed + structure, np.int64), values


class FactorisationMachine:
    """Weights and vectors for all features, fitted by AdaGrad on the logistic loss."""

    def __init__(self, n_features: int, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros(n_features)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (n_features, RANK))

    def raw(self, index: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scaled = self.vectors[index] * values[:, None]
        total = scaled.sum(axis=0)
        return self.bias + self.weights[index] @ values + 0.5 * float(total @ total - (scaled * scaled).sum()), scaled, total

    def score(self, index: np.ndarray, values: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.raw(index, values)[0]))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6, rate: float = 0.1, decay: float = 1e-5) -> None:
        if not rows:
            self.vectors[:] = 0
        order, seen_w, seen_v = np.random.default_rng(1), np.full_like(self.weights, 1e-3), np.full_like(self.vectors, 1e-3)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                index, values, label = rows[i]
                raw, scaled, total = self.raw(index, values)
                error = 1 / (1 + math.exp(-max(-30.0, min(30.0, raw)))) - label
                self.bias -= 0.01 * error
                step = error * values + decay * self.weights[index]
                np.add.at(seen_w, index, step * step)
                np.subtract.at(self.weights, index, rate * step / np.sqrt(seen_w[index]))
                step = error * values[:, None] * (total - scaled) + decay * self.vectors[index]
                np.add.at(seen_v, index, step * step)
                np.subtract.at(self.vectors, index, rate * 0.3 * step / np.sqrt(seen_v[index]))


def held_out() -> Column:
    """The third of the documents whose labels are never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def _inputs(documents: DataFrame, metadata: Sequence[str]) -> list[Column]:
    return [utf8(F.col("text")).alias("text"),
            F.array(*(F.col(m).cast("double") if m in documents.columns else F.lit(None).cast("double") for m in metadata)).alias("metadata")]


def fit_quality(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA, most: int = MOST_LABELLED) -> FactorisationMachine:
    """Fit on at most `most` labelled documents outside the held-out third. Without any, all texts score 0.5."""
    usable = labels.filter(F.col("quality").isNotNull() & ~held_out()).select(F.col("doc_id").alias("_id"), "quality")
    chosen = saved(hashed_sample(usable, "_id", most), "training-labels")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t, m) for t, m in zip(batch.column("text").to_pylist(), batch.column("metadata").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array([i.astype("<i4").tobytes() for i, _ in rows], pa.binary()),
                                              pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary())], ["doc_id", "quality", "index", "value"])

    rows = (documents.select("doc_id", *_inputs(documents, metadata)).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select(F.col("doc_id").cast("string"), F.col("quality").cast("int"), "text", "metadata")
            .mapInArrow(extract, "doc_id string, quality int, index binary, value binary"))
    found = sorted((r.doc_id, r.quality, bytes(r["index"]), bytes(r.value)) for r in rows.toLocalIterator())
    model = FactorisationMachine(WORD_BUCKETS + BINS * (13 + len(metadata)))
    model.fit([(np.frombuffer(i, "<i4").astype(np.int64), np.frombuffer(v, "<f4").astype(float), q) for _, q, i, v in found])
    return model


def _score(model: FactorisationMachine, documents: DataFrame, metadata: Sequence[str]) -> Column:
    """Score of each row's text. Texts go to Python a hundred at a time, so long ones need little memory; all other columns stay with Spark."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.udf("double", useArrow=False)
    def score(text: bytes, values: list[float | None]) -> float:
        return float(sent.value.score(*features(bytes(text), values)))

    # Spark computes a column like this once a row, however often it is used.
    return score.asNondeterministic()(*_inputs(documents, metadata))


def quality_scores(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA, key: str = "doc_id") -> DataFrame:
    """Score every document from 0 to 1; higher means that label 1 is likelier.

    Returns one row per input row: the column `key`, held_out, score and predicted (1 from 0.5 on). Null texts
    score like empty ones, and missing metadata has a value of its own.
    """
    score = _score(fit_quality(documents, labels, metadata), documents, metadata)
    return (documents.select(key, held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def good_documents(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA) -> DataFrame:
    """The documents that the classifier accepts. Each row is judged by its own text, and all stay if there are no labels."""
    return documents.filter(_score(fit_quality(documents, labels, metadata), documents, metadata) >= 0.5)
