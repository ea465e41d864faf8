"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketseg.session import work_dir


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. All-ASCII text takes the faster general function, which agrees there."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("bigint")


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a null text is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared work folder and read it back.

    What follows no longer depends on executors that may be lost, and the
    planner knows the written size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(documents: DataFrame, name: str) -> DataFrame:
    """The documents, saved as `document` (all their columns) and `row`, a number of its own for each. Ids may be null or shared; these are not."""
    return saved(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), name)


def with_numbers(rows: DataFrame, numbers: DataFrame, most: int, name: str) -> DataFrame:
    """Add a column number to rows that `numbered` made: from 0 to `most`, 0 for those that `numbers` (row, number) leaves out.

    The numbers travel as bit maps of a few bits for each row, so that they can be broadcast, and
    the documents stay where they are, up to hundreds of millions of rows.
    """
    width = 1 << (most.bit_length() - 1).bit_length()
    place, bits = F.col("row") * width, 8 * 4096
    held = F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda bit: F.getbit("number", bit) == 1)
    maps = saved(numbers.select("row", F.col("number").cast("int").alias("number")).select(place.alias("place"), F.explode(held).alias("bit"))
                 .groupBy(F.floor(F.col("place") / bits).alias("block")).agg(F.bitmap_construct_agg(F.col("place") % bits + F.col("bit")).alias("map")), name)
    octet = F.conv(F.hex(F.substring("map", (place % bits / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    number = F.floor(octet / F.pow(F.lit(2), place % 8)) % (1 << width)
    return (rows.join(maps, F.floor(place / bits) == F.col("block"), "left")
            .withColumn("number", F.coalesce(number, F.lit(0)).cast("int")).drop("block", "map"))


def uniform(*columns: Column) -> Column:
    """A reproducible number in [0, 1) drawn from the hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def hashed_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """The `most` rows with the smallest hash of `key`, or all rows if there are fewer.

    Rows far above the expected cut are left out where they are read, so the
    sort sees few more rows than it keeps, however large the frame is.
    """
    draw = uniform(F.col(key))
    return df.filter(draw <= (1.25 * most + 100) / max(1, df.count())).orderBy(draw, key).limit(most)
