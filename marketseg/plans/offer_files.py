"""Loading the raw monthly offer files, with unreadable records set aside."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.functions.dates import is_rental, snapshot_date
from marketseg.plans.tables import read_table
from marketseg.session import work_dir

TEXTS = ("id", "city", "address")
NUMBERS = {"price": "price", "squareMeters": "area", "latitude": "latitude", "longitude": "longitude"}
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
BATCH_RECORDS = 10_000


def csv_records(content: str) -> Iterator[tuple[int, list[str], list[str]]]:
    """Number (from 1), header and fields of each record after the header; blank lines are no records."""
    csv.field_size_limit(2**31 - 1)
    records = (r for r in csv.reader(io.StringIO(content.removeprefix("\uFEFF"), newline="")) if r)
    header = next(records, [])
    for number, fields in enumerate(records, 1):
        yield number, header, fields


def offer_records(files: DataFrame) -> DataFrame:
    """All records of files with file_id, path and content: typed columns, and a reason if one is unreadable."""
    wanted = (*TEXTS, *NUMBERS)
    names = ["file_id", "file_name", "record_no", "n_fields", "n_columns", *wanted]
    schema = pa.schema([("file_id", pa.int64()), ("file_name", pa.string()), ("record_no", pa.int64()), ("n_fields", pa.int32()),
                        ("n_columns", pa.int32()), *((w, pa.string()) for w in wanted)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for file_id, name, content in zip(*(column.to_pylist() for column in batch.columns)):
                for number, header, fields in csv_records(content or ""):
                    record = dict(zip(header, fields))
                    rows.append(dict(zip(names, (file_id, name, number, len(fields), len(header), *(record.get(w) or None for w in wanted)))))
                    if len(rows) == BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    texts = files.select(F.col("file_id").cast("bigint"), "file_name", "content").mapInArrow(
        read, "file_id bigint, file_name string, record_no bigint, n_fields int, n_columns int, " + ", ".join(f"`{w}` string" for w in wanted))
    reason = F.when(F.col("n_fields") != F.col("n_columns"), F.format_string("%d fields instead of %d", "n_fields", "n_columns"))
    for column in NUMBERS:
        reason = reason.when(~F.col(column).rlike(DECIMAL), F.lit(f"{column} is not a number"))
    return texts.withColumn("reason", reason).select(
        "file_id", "record_no", "id", "city", snapshot_date(F.col("file_name")).alias("snapshot_date"),
        *(F.expr(f"try_cast({c} AS DOUBLE)").alias(name) for c, name in NUMBERS.items()), "address", "reason")


def load_offer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the records of all sale files. One pass writes the readable and the quarantined ones to folders of their own."""
    files = read_table(spark, tables_dir, "offer_files").withColumn("file_name", F.regexp_extract("path", "[^/]*$", 0))
    sales = files.where(~is_rental(F.col("file_name")))
    if sales.select("file_id").isEmpty():
        raise ValueError("no sale files to load")
    records = offer_records(sales).withColumn("readable", F.col("reason").isNull())
    out = work_dir(spark, "offer_files")
    records.write.partitionBy("readable").parquet(out)
    return spark.read.schema(records.schema).parquet(out).where("readable").drop("reason", "readable")
