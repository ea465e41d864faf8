"""Name matching: exact keys, then the first key related by substring containment.

A naive substring fallback compares every unmatched name with every key. Here
containment is found with an n-gram equi-join instead: if `inner` occurs in
`outer`, every trigram of `inner` is a trigram of `outer`, so `outer` must hold
`inner`'s rarest trigram. Joining on that one trigram yields a small candidate
set that is then verified with `contains`. Strings of one or two characters
join on `outer`'s grams of the same length, and the empty string, which every
string contains, is handled apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(col: Column, n: int) -> Column:
    """Distinct substrings of length n (empty when the text is shorter)."""
    starts = F.sequence(F.lit(1), F.length(col) - F.lit(n - 1))
    return F.when(F.length(col) >= n, F.array_distinct(F.transform(starts, lambda i: F.substr(col, i, F.lit(n))))).otherwise(
        F.array().cast("array<string>")
    )


def containment_pairs(inner: DataFrame, outer: DataFrame, inner_col: str = "inner", outer_col: str = "outer") -> DataFrame:
    """All (inner, outer) with `outer` containing non-empty `inner` (both distinct strings).

    Pairs with inner == outer are included.
    """
    ins = inner.select(F.col(inner_col).alias("inner")).where(F.length("inner") > 0).distinct()
    outs = outer.select(F.col(outer_col).alias("outer")).distinct()

    out_grams = outs.select("outer", F.explode(_grams(F.col("outer"), GRAM)).alias("gram"))
    freq = out_grams.groupBy("gram").agg(F.count("*").alias("freq"))

    long_inner = ins.where(F.length("inner") >= GRAM)
    in_grams = long_inner.select("inner", F.explode(_grams(F.col("inner"), GRAM)).alias("gram"))
    rated = in_grams.join(freq, "gram", "left").withColumn("freq", F.coalesce("freq", F.lit(0)))
    # A trigram missing from every outer string rules the inner string out.
    rarest = rated.groupBy("inner").agg(F.min_by("gram", F.struct("freq", "gram")).alias("gram"), F.min("freq").alias("freq"))
    rarest = rarest.where(F.col("freq") > 0).select("inner", "gram")
    # The planner takes the trigrams for as small as the strings they come from, so it would broadcast them at any size.
    long_pairs = rarest.join(out_grams.hint("merge"), "gram").where(F.col("outer").contains(F.col("inner"))).select("inner", "outer")

    short_inner = ins.where(F.length("inner") < GRAM)
    short_grams = outs.select(
        "outer", F.explode(F.array_union(_grams(F.col("outer"), 1), _grams(F.col("outer"), 2))).alias("inner")
    )
    short_pairs = short_grams.join(short_inner.hint("merge"), "inner", "left_semi").select("inner", "outer")
    return long_pairs.unionByName(short_pairs).distinct()


def first_related_key(names: DataFrame, keys: DataFrame) -> DataFrame:
    """For each distinct name: the lowest key code whose key contains the name or is contained in it.

    `names` has `name_key`; `keys` has `name_key` and `code` (one row per key).
    An empty name is contained in every key, so it takes the lowest code of
    all; an empty key is contained in every name. Returns name_key, code.
    """
    nm = names.select("name_key").distinct()
    # Keys are as many as districts: sorted for each join, they never pass the driver whole.
    ks = keys.select("name_key", "code").hint("merge")
    name_in_key = containment_pairs(nm, ks, "name_key", "name_key").join(
        ks.withColumnRenamed("name_key", "outer"), "outer"
    ).select(F.col("inner").alias("name_key"), "code")
    key_in_name = containment_pairs(ks, nm, "name_key", "name_key").join(
        ks.withColumnRenamed("name_key", "inner"), "inner"
    ).select(F.col("outer").alias("name_key"), "code")
    # Two scalar subqueries: the lowest code of all keys (every key contains the
    # empty name) and of empty keys (contained in every name).
    lowest = ks.select(F.min("code")).scalar()
    empty_key = ks.where(F.col("name_key") == "").select(F.min("code")).scalar()
    empty_name = nm.where(F.col("name_key") == "").select("name_key", lowest.alias("code"))
    every_name = nm.select("name_key", empty_key.alias("code"))
    found = name_in_key.unionByName(key_in_name).unionByName(empty_name).unionByName(every_name)
    return found.where(F.col("code").isNotNull()).groupBy("name_key").agg(F.min("code").alias("code"))
