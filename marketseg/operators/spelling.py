"""The entries of a word list that are spelled most like given words, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closest_spellings(words: DataFrame, entries: DataFrame, word: str, entry: str, most: int) -> DataFrame:
    """For each word the entries at its least edit distance, if that is at most `most`: word, entry, distance.

    An edit inserts, deletes or replaces one character. An entry is cut into one piece more than there
    may be edits, so at least one piece stands unchanged in the word, moved by no more than `most`
    places. Words are looked up by such pieces, for every length an entry may have.
    """
    size = F.length(entry)
    start = lambda piece: F.floor(size * piece / (most + 1)).cast("int")
    pieces = entries.select(entry, size.alias("size"), F.explode(F.transform(F.sequence(F.lit(0), F.lit(most)), lambda i: F.struct(
        i.alias("piece"), F.substring(entry, start(i) + 1, start(i + 1) - start(i)).alias("part")))).alias("s")).select(entry, "size", "s.*")
    sought = (words.select(word, F.explode(F.sequence(F.greatest(F.length(word) - most, F.lit(0)), F.length(word) + most)).alias("size"))
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(most)))).withColumn("moved", F.explode(F.sequence(F.lit(-most), F.lit(most)))))
    begin, end = (F.floor(F.col("size") * p / (most + 1)).cast("int") for p in (F.col("piece"), F.col("piece") + 1))
    at = begin + F.col("moved")
    sought = sought.where((at >= 0) & (at + end - begin <= F.length(word))).select(word, "size", "piece", F.substring(word, at + 1, end - begin).alias("part")).distinct()
    found = (sought.join(pieces, ["size", "piece", "part"]).select(word, entry).distinct()
             .withColumn("distance", F.levenshtein(word, entry, most)).where("distance >= 0"))
    least = found.groupBy(word).agg(F.min("distance").alias("distance"))
    return found.join(least, [word, "distance"]).select(word, entry, "distance")
