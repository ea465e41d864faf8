"""Writing pages as WARC archives and reading them back in splits.

Each record is a gzip member of its own. A reading task gets a byte range of a file: it looks for
gzip's first bytes, takes a place as a record's start only if a WARC header can be decoded there, and
reads all records that start inside its range, the last one to its end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.llm.common import saved, utf8
from marketseg.session import work_dir

LEAST_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
MOST_TASKS = 20_000
_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 16
_RECORD_ID = "urn:page:"


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, for plain paths, file: and other URIs."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", path))


def _record(page: dict) -> bytes:
    revisit, payload = page["refers_to"] is not None, page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_id = f"urn:uuid:{uuid.uuid4()}" if page["page_id"] is None else f"{_RECORD_ID}{page['page_id']}"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page["url"]:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]))
    if revisit:
        lines += [f"WARC-Refers-To: <{_RECORD_ID}{page['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of pages (page_id, url, html) and return the files: path and bytes.

    Of rows with equal html of at least 1000 bytes, the one with the largest page_id is written in
    full and the others refer to it; if all their page_ids are null, each is written in full. A null
    html is an empty page, a null url is left out, and a null page_id comes back as null.
    Every attempt of a task writes files of its own, and only those of finished tasks are returned.
    """
    payload = utf8(F.col("html"))
    first = saved(pages.select("page_id", F.sha1(payload).alias("same"), F.length(payload).alias("n")).filter(F.col("n") >= LEAST_REVISIT_BYTES)
                  .groupBy("same").agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1"), "repeated-pages")
    records = (pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
               .join(first, (F.col("digest") == F.col("same")) & ~F.col("page_id").eqNullSafe(F.col("first_id")), "left")
               .select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "payload", F.col("first_id").cast("bigint").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = filesystem(folder)
        system.create_dir(root, recursive=True)
        done, out, name = [], None, ""
        for page in (row for batch in batches for row in batch.to_pylist()):
            if out is None:
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            out.write(gzip.compress(_record(page), 6, mtime=0))
            if out.tell() >= file_bytes:
                done.append((name, out.tell()))
                out.close()
                out = None
        if out is not None:
            done.append((name, out.tell()))
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), pa.array([b for _, b in done], pa.int64())],
                                         ["path", "bytes"])

    return saved(records.mapInArrow(write, "path string, bytes bigint"), "archive-files")


def _is_record(file: pa.NativeFile, at: int) -> bool:
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(1024), 7) == b"WARC/1."
    except zlib.error:
        return False


def _first_record(file: pa.NativeFile, start: int, end: int) -> int:
    """Where the first record at or after start begins; end if none begins before it."""
    at = start
    while at < end:
        file.seek(at)
        found = (chunk := file.read(_CHUNK)).find(_MAGIC)
        if found < 0:
            if len(chunk) < len(_MAGIC):
                return end
            at += len(chunk) - len(_MAGIC) + 1
        elif at + found >= end or _is_record(file, at + found):
            return min(end, at + found)
        else:
            at += found + 1
    return end


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that begins at a place, and where it ends."""
    file.seek(at)
    decoder, parts = zlib.decompressobj(31), []
    while not decoder.eof:
        chunk = file.read(_CHUNK)
        if not chunk:
            raise EOFError(f"the record at byte {at} is cut off")
        parts.append(decoder.decompress(chunk))
        at += len(chunk)
    return b"".join(parts), at - len(decoder.unused_data)


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    number = lambda name: int(value.removeprefix(_RECORD_ID)) if (value := fields[name].strip("<>")).startswith(_RECORD_ID) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To") if revisit else None}


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """One row per record of the files (path, bytes), each file read by as many tasks as it has splits.

    Payload is null for revisits, and for all records without `payloads`; their length and digest
    are always given.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            system, path = filesystem(split["path"])
            end, rows, size = min(split["start"] + split_bytes, split["bytes"]), [], 0
            with system.open_input_file(path) as file:
                at = _first_record(file, split["start"], end)
                while at < end:
                    record, at = _member(file, at)
                    rows.append(_parsed(record) if payloads else _parsed(record) | {"payload": None})
                    size += len(record) if payloads else 300
                    if size >= _CHUNK * 100:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    splits = files.filter("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(split_bytes).cast("bigint"))).alias("start"))
    # The rows are tiny and what they stand for is not, so their number of partitions must not depend on their size.
    return splits.repartition(max(1, min(splits.count(), MOST_TASKS))).mapInArrow(
        read, "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder, and list the records read back from them."""
    files = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), work_dir(spark, "archives"))
    return read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
