"""Scoring texts with a hidden Markov language model.

A text is a sequence of word classes: each frequent word is a class of its own, other words share
one with those that end alike. Latent states emit the classes; within its class a word has its
smoothed share of the class's count. Baum-Welch counts are added up over all partitions, and the
scaled forward recursion gives a text's exact probability. Counts of rare words, whose number grows
with the corpus, are joined by word and never gathered in one place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketseg.llm.common import saved, utf8

STATES = 6
FREQUENT = 50_000
ENDINGS = 1024
END = b""  # closes every text; no word is empty
# The first rounds see one text in EARLY_SHARE. Passes over all texts follow until one gains less than SETTLED of the log likelihood.
EARLY_SHARE, EARLY_ROUNDS = 8, 10
SETTLED = 0.002
# Words of a long text that are counted together, and the words on either side that are read with them.
PIECE, CONTEXT = 1024, 64
_BATCH_WORDS = 500_000


class Model(NamedTuple):
    start: np.ndarray  # state
    move: np.ndarray  # state, next state
    emit: np.ndarray  # class, state


class Piece(NamedTuple):
    """Part of a text as class numbers, with words before and after it that belong to other pieces."""

    classes: bytes
    before: int = 0
    after: int = 0


def _words(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """word and n_train: its occurrences in the texts that are not held out."""

    def emitted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n_train"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(_words(text))
                if len(counts) > 500_000:
                    yield emitted(counts)
                    counts = Counter()
        yield emitted(counts)

    return (texts.filter(~F.col("held_out")).select("text").mapInArrow(count, "word binary, n_train bigint")
            .groupBy("word").agg(F.sum("n_train").alias("n_train")))


def frequent_words(counts: DataFrame, most: int) -> list[Row]:
    """The end and the most frequent words, `most` in all; ties go to the lower word.

    Only words at least as frequent as the cut's power of two are sorted and gathered.
    """
    power = F.length(F.bin("n_train")) - 1
    words, least = 0, 0
    for r in counts.groupBy(power.alias("power")).agg(F.count("*").alias("n")).orderBy(F.desc("power")).collect():
        words, least = words + r.n, 1 << r.power
        if words > most:
            break
    return (counts.filter((F.col("word") == END) | (F.col("n_train") >= least))
            .orderBy(F.col("word") != END, F.desc("n_train"), "word").limit(most).collect())


class _Classes(dict):
    """Class of each frequent word; any other word gets that of its last two bytes."""

    def __missing__(self, word: bytes) -> int:
        return FREQUENT + zlib.crc32(word[-2:]) % ENDINGS


def _encode(texts: DataFrame, frequent: list[bytes]) -> DataFrame:
    """The texts as class numbers, with the count of each word that has no class of its own."""
    sent = texts.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(frequent)})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _Classes(sent.value)
        # Few texts at a time, since their rare words take many times the texts' own memory.
        for batch in (whole.slice(start, 500) for whole in batches for start in range(0, whole.num_rows, 500)):
            coded, ends, rare, times = [], [0], [], []
            for text in batch.column("text").to_pylist():
                words = _words(text)
                numbers = np.fromiter(map(classes.__getitem__, words), "<u2", len(words))
                coded.append(numbers.tobytes())
                counts = Counter(words[i] for i in np.nonzero(numbers >= FREQUENT)[0])
                rare += counts.keys()
                times += counts.values()
                ends.append(len(rare))
            listed = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["word", "n"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(coded, pa.binary()),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed)], ["doc_id", "held_out", "classes", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, held_out boolean, classes binary, rare array<struct<word:binary,n:bigint>>")


def _by_length(coded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sequences end to end, longest first: classes, offsets, how many reach each position, and their order."""
    lengths = np.array([len(c) // 2 for c in coded])
    order = np.argsort(-lengths, kind="stable")
    classes = np.frombuffer(b"".join(coded[i] for i in order), "<u2")
    lengths = lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left") if len(lengths) else np.zeros(0, int)
    return classes, np.cumsum(lengths) - lengths, active, order


def log_likelihoods(model: Model, coded: list[bytes]) -> np.ndarray:
    """Log10 probability of each class sequence, by the scaled forward recursion."""
    classes, offsets, active, order = _by_length(coded)
    found, forward = np.zeros(len(coded)), np.tile(model.start, (len(coded), 1))
    for at, n in enumerate(active):
        forward = (forward[:n] @ model.move if at else forward[:n]) * model.emit[classes[offsets[:n] + at]]
        scale = forward.sum(axis=1)
        forward /= scale[:, None]
        found[:n] += np.log10(scale)
    return found[np.argsort(order)]


def expected_counts(model: Model, pieces: list[Piece]) -> tuple[Model, float]:
    """Baum-Welch: expected first states, transitions and emissions of the pieces' own words, and their log10 likelihood."""
    classes, offsets, active, order = _by_length([p.classes for p in pieces])
    lengths = np.diff(offsets, append=len(classes))
    place = np.arange(len(classes)) - np.repeat(offsets, lengths)
    before, after = (np.array(x)[order] for x in ([p.before for p in pieces], [p.after for p in pieces]))
    own = ((place >= np.repeat(before, lengths)) & (place < np.repeat(lengths - after, lengths))).astype(float)
    states = np.empty((len(classes), len(model.start)))
    scales, forward = np.empty(len(classes)), np.tile(model.start, (len(pieces), 1))
    for at, n in enumerate(active):
        here = offsets[:n] + at
        forward = (forward[:n] @ model.move if at else forward[:n]) * model.emit[classes[here]]
        scales[here] = forward.sum(axis=1)
        forward /= scales[here][:, None]
        states[here] = forward
    moved, backward = np.zeros_like(model.move), np.ones((len(pieces), len(model.start)))
    for at in range(len(active) - 1, 0, -1):
        n = active[at]
        here = offsets[:n] + at
        ahead = backward[:n] * model.emit[classes[here]] / scales[here][:, None]
        states[here] *= backward[:n]
        moved += (states[here - 1] * own[here][:, None]).T @ ahead
        backward[:n] = ahead @ model.move.T
    first = states[offsets] * backward
    states[offsets] = first
    states *= own[:, None]
    emitted = np.stack([np.bincount(classes, states[:, k], len(model.emit)) for k in range(len(model.start))], axis=1)
    return Model(first[before == 0].sum(axis=0), moved * model.move, emitted), float(np.log10(scales) @ own)


def _normalised(counts: Model, prior: np.ndarray) -> Model:
    """Probabilities from counts. Every state keeps a little of each class's share of all words.

    Each ending's class also counts one word that was never seen, which the states share by their
    size. So such words keep their probability where all trained words have classes of their own.
    """
    emit = counts.emit + 50.0 * prior[:, None]
    emit[FREQUENT:] += emit.sum(axis=0) / emit.sum()
    return Model((counts.start + 1) / (counts.start + 1).sum(), (counts.move + 1) / (counts.move + 1).sum(axis=1, keepdims=True),
                 emit / emit.sum(axis=0))


def text_pieces(text: bytes) -> Iterator[Piece]:
    """A text's class numbers in pieces of bounded length.

    What a word tells about the states fades within a few words, so the context stands in for the rest of the text.
    """
    words = len(text) // 2
    for start in range(0, words, PIECE):
        end = min(start + PIECE, words)
        first, last = max(0, start - CONTEXT), min(end + CONTEXT, words)
        yield Piece(text[2 * first:2 * last], start - first, last - end)


def _batches(texts: Iterator[bytes]) -> Iterator[list[Piece]]:
    """The texts' pieces in batches with a bounded number of words."""
    batch, total = [], 0
    for piece in (p for text in texts for p in text_pieces(text)):
        batch.append(piece)
        total += len(piece.classes) // 2
        if total >= _BATCH_WORDS:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def _train_pass(texts: DataFrame, model: Model) -> tuple[Model, float]:
    """Baum-Welch counts and log likelihood over all texts. Tasks send one row per class, which are added up before they are gathered."""
    sent, states = texts.sparkSession.sparkContext.broadcast(tuple(model)), len(model.start)
    columns = [f"s{k}" for k in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*sent.value)
        # The classes' lines come first, then those of the transitions, the first states and the likelihood.
        lines = np.zeros((len(model.emit) + states + 2, states))
        for batch in _batches(c for batch in batches for c in batch.column("classes").to_pylist()):
            counts, likelihood = expected_counts(model, batch)
            lines[:-states - 2] += counts.emit
            lines[-states - 2:-2] += counts.move
            lines[-2] += counts.start
            lines[-1, 0] += likelihood
        used = np.nonzero(lines.any(axis=1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(lines[used, k]) for k in range(states))], ["line", *columns])

    summed = (texts.select("classes").mapInArrow(count, "line bigint, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("line").agg(*(F.sum(c).alias(c) for c in columns)))
    lines = np.zeros((len(model.emit) + states + 2, states))
    for r in summed.collect():
        lines[r.line] = r[1:]
    sent.destroy()
    return Model(lines[-2], lines[-states - 2:-2], lines[:-states - 2]), float(lines[-1, 0])


def train(texts: DataFrame, prior: np.ndarray, states: int = STATES) -> Model:
    """Fit the model on encoded texts (row, classes): rounds on a fixed share of them, then passes over all until the likelihood settles."""
    draws = np.random.default_rng(5)
    model = _normalised(Model(np.ones(states), np.ones((states, states)) + 50 * states * np.eye(states),
                              1e4 * prior[:, None] * draws.gamma(1.0, size=(len(prior), states))), prior)
    early = saved(texts.filter(F.pmod(F.xxhash64("row"), F.lit(EARLY_SHARE)) == 0).select("classes"), "early-texts")
    for _ in range(EARLY_ROUNDS):
        model = _normalised(_train_pass(early, model)[0], prior)
    last = -np.inf
    while True:
        counts, likelihood = _train_pass(texts, model)
        model = _normalised(counts, prior)
        if likelihood - last <= SETTLED * abs(likelihood):
            return model
        last = likelihood


def text_scores(documents: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under single word counts.

    `documents` has doc_id, text and held_out; the model learns from the rows that are not held out.
    Returns one row per input row: doc_id, held_out, n_tokens (words and the end), n_known (of them
    seen in training), train_tokens, base_score and score. A null text is empty and has only its end.
    """
    texts = documents.select("doc_id", utf8(F.col("text")).alias("text"), "held_out")
    counts = saved(word_counts(texts), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts, FREQUENT)
    frequent = [bytes(r.word) for r in top]
    known = np.zeros(FREQUENT + ENDINGS, np.int64)
    known[:len(top)] = [r.n_train for r in top]
    least = (top[-1].n_train, frequent[-1]) if len(top) == FREQUENT else (0, b"")
    # The words after the last frequent one in the order above.
    rare = counts.filter((F.col("word") != END) & ((F.col("n_train") < least[0]) | ((F.col("n_train") == least[0]) & (F.col("word") > F.lit(least[1])))))
    ending = F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS
    sizes = np.zeros(FREQUENT + ENDINGS)
    totals = np.ones(FREQUENT + ENDINGS)
    for r in rare.groupBy(ending.alias("ending")).agg(F.sum("n_train").alias("n"), F.count("*").alias("v")).collect():
        sizes[FREQUENT + r.ending], totals[FREQUENT + r.ending] = r.n, r.n + r.v + 1

    coded = saved(_encode(texts, frequent).withColumn("row", F.monotonically_increasing_id()), "coded-texts")
    share = known + sizes + 1.0
    model = train(coded.filter(~F.col("held_out")), share / share.sum())
    sent = documents.sparkSession.sparkContext.broadcast((tuple(model), known, np.log10(known + 1.0), np.log10(totals)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known, log_known, log_totals = sent.value
        for batch in batches:
            coded = batch.column("classes").to_pylist()
            numbers = [np.frombuffer(c, "<u2") for c in coded]
            found = log_likelihoods(Model(*parts), coded) - [log_totals[c].sum() for c in numbers]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array([len(c) for c in numbers], pa.int64()),
                 pa.array([int((known[c] > 0).sum()) for c in numbers], pa.int64()), pa.array([float(log_known[c].sum()) for c in numbers]), pa.array(found)],
                ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "found"])

    kind = coded.schema["doc_id"].dataType.simpleString()
    scored = coded.select("row", "doc_id", "held_out", "classes").mapInArrow(
        score, f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, known bigint, logs double, found double")
    extra = (coded.select("row", F.inline("rare")).join(rare, "word").groupBy(F.col("row").alias("of"))
             .agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("n_train") + 1)).alias("rare_logs")))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(extra, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + more).alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("found") + logs).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under a model trained on six sevenths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return text_scores(documents.select("doc_id", "text", held_out.alias("held_out")))
