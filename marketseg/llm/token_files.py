"""Token ids in binary files that training jobs read in any order.

A file is a row of records. Each frames one document's serialized ids:

    length of the data (8 bytes), masked checksum of the length (4), data, masked checksum of the data (4)

All numbers are little-endian. The data are 16 bytes (whether there is an id: 2, bytes per token id: 2,
number of token ids: 4, doc_id: 8) and the token ids. An index beside the files tells where each
record lies, so a reader can fetch records in shuffled order, and damage never passes unseen.
"""

from __future__ import annotations

import functools
import io
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketseg.llm.common import saved, utf8
from marketseg.llm.warc import filesystem
from marketseg.session import work_dir

TASK_BYTES = 16 << 20
MOST_TASKS = 20_000
FILE_BYTES = 1 << 30
# Entries that a Python worker remembers, about 200 bytes each. A forgotten word is cheap as long as its pieces are known.
MOST_WORDS = 150_000
MOST_PIECES = 1_000_000
# Ends where an ASCII sign follows an ASCII letter.
_PIECE = re.compile(rb"(?:[^A-Za-z]|[A-Za-z]++(?=[\x80-\xff]))*+[A-Za-z]*+")
_FRAME, _CHECK, _HEAD = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<HHIq")
INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, path string, offset bigint, bytes bigint"


def masked_checksum(data: bytes) -> int:
    """CRC-32, turned by 15 bits and shifted by a constant, since a checksum of data that hold their own checksum is weak."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class _Memory(dict):
    """Answers of a function, remembered for the arguments met before; it starts anew when full."""

    def __init__(self, answer: Callable[[bytes], bytes], most: int):
        super().__init__()
        self.answer, self.most = answer, most

    def __missing__(self, key: bytes) -> bytes:
        found = self.answer(key)
        if len(self) >= self.most:
            self.clear()
        if len(key) <= 64:
            self[key] = found
        return found


class WordEncoder:
    """Token ids of texts as bytes, put together from those of their words.

    Only for tokenizers that drop white space and never join an ASCII letter with an ASCII sign
    after it. There a text's ids are those of its pieces in a row, and a corpus has far fewer
    different words than words, and still fewer different pieces.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        # Most tokenizers hand a word of ASCII letters to their model as it is; asking the model itself then takes a quarter of the time.
        self.model = self.tokenizer.model
        self.models_words = all(self._ids(w) == self._model_ids(w) for w in ("a", "word", "qzxjv"))
        self.pieces = _Memory(self._piece, MOST_PIECES)
        self.words = _Memory(self._word, MOST_WORDS)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word)]

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():
            return self.pieces[word]
        return b"".join(map(self.pieces.__getitem__, _PIECE.findall(word)))

    def _piece(self, piece: bytes) -> bytes:
        encode = self._model_ids if self.models_words and piece.isalpha() else self._ids
        ids = encode(piece.decode(errors="replace"))
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, (text.lower() if self.ignores_case else text).split()))


@functools.lru_cache(1)
def encoder_of(tokenizer_file: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its memory from task to task."""
    return WordEncoder(tokenizer_file)


def record(doc_id: int | None, ids: bytes, width: int) -> bytes:
    data = _HEAD.pack(doc_id is not None, width, len(ids) // width, doc_id or 0) + ids
    length = struct.pack("<Q", len(data))
    return length + _CHECK.pack(masked_checksum(length)) + data + _CHECK.pack(masked_checksum(data))


def parsed(framed: bytes) -> tuple[int | None, np.ndarray]:
    """doc_id and token ids of a record. Raises ValueError if it is damaged or cut off."""
    length, check = _FRAME.unpack_from(framed) if len(framed) >= _FRAME.size else (-1, 0)
    data = framed[_FRAME.size:-_CHECK.size]
    if len(data) != length or check != masked_checksum(framed[:8]) or _CHECK.unpack(framed[-4:])[0] != masked_checksum(data):
        raise ValueError("a record of token ids is damaged")
    known, width, count, doc_id = _HEAD.unpack_from(data)
    return doc_id if known else None, np.frombuffer(data, f"<u{width}", count, _HEAD.size)


def _tasks(n_bytes: int | None) -> int:
    return max(1, min(MOST_TASKS, -(-(n_bytes or 0) // TASK_BYTES)))


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids, each followed by `end_id`, in ascending order of doc_id.

    The tokenizer must be one that `WordEncoder` can serve. Null ids come first; a null text is empty and
    has the end id alone. Returns the index, which is also written to `folder`/index: doc_id, start
    (token ids before the document, over all files), n_tokens, path, offset and bytes. Attempts that
    failed may leave files behind; the index never names them.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8(F.col("text")).alias("text"))
    tie = F.xxhash64("text")
    tasks = _tasks(rows.agg(F.sum(F.length("text"))).first()[0])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        system, root = filesystem(folder)
        system.create_dir(root, recursive=True)
        out, name, start = None, "", 0
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.tokens"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                ids = encoder.encode(text.as_py()) + end
                framed, n = record(doc_id, ids, encoder.width), len(ids) // encoder.width
                found.append((part, doc_id, start, n, f"{folder}/{name}", out.tell(), len(framed)))
                out.write(framed)
                start += n
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), written)], names=columns) if found else \
                pa.RecordBatch.from_arrays([pa.array([], t) for t in written], names=columns)
        if out is not None:
            out.close()

    columns = ["part", "doc_id", "start", "n_tokens", "path", "offset", "bytes"]
    written = [pa.int64()] * 4 + [pa.string()] + [pa.int64()] * 2
    parts = saved(rows.repartitionByRange(tasks, "doc_id", tie).sortWithinPartitions("doc_id", tie)
                  .mapInArrow(write, f"part bigint, {INDEX_SCHEMA}"), "token-records")
    # One row per writing task, so at most MOST_TASKS.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    (parts.join(F.broadcast(firsts), "part").withColumn("start", F.col("start") + F.col("first"))
     .select("doc_id", "start", "n_tokens", "path", "offset", "bytes").write.parquet(f"{folder}/index"))
    return documents.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def in_file_order(index: DataFrame) -> DataFrame:
    """The index dealt to reading tasks by the bytes that its rows stand for, each with a run of neighbouring records."""
    tasks = _tasks(index.agg(F.sum("bytes")).first()[0])
    return index.repartitionByRange(tasks, "start").sortWithinPartitions("start")


def read_token_files(index: DataFrame, ids: bool = True) -> DataFrame:
    """Read the records that the rows of an index name, in the order of the rows, so a shuffled index gives shuffled records.

    Returns doc_id, start, n_tokens, ids_crc32 (of all ids as unsigned 32-bit numbers) and, unless
    switched off, ids.
    """
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema([*fields, ("ids", pa.list_(pa.int64()))] if ids else fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows, size = [], 0
            for entry in batch.to_pylist():
                if entry["path"] != path:
                    path = entry["path"]
                    system, place = filesystem(path)
                    file = io.BufferedReader(system.open_input_file(place), 1 << 18)
                file.seek(entry["offset"])
                doc_id, found = parsed(file.read(entry["bytes"]))
                rows.append((doc_id, entry["start"], len(found), zlib.crc32(found.astype("<u4").tobytes()), *([found.astype("<i8")] if ids else [])))
                size += len(found) if ids else 1
                if size >= 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return index.select("start", "path", "offset", "bytes").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (", ids array<bigint>" if ids else ""))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to files in the shared work folder, and list the sequences read back from them.

    The default tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    index = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "token-files"),
                              tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return read_token_files(in_file_order(index), ids=False)
