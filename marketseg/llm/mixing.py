"""Mixing sources to target weights by pivotal rounding.

Every source has a target number of words, so each of its documents should be taken a fractional
number of times. The whole part is certain. The fractional parts are settled in pairs: one document
hands words to the other until one of the two is taken or left out whole, at random but without
changing the pair's total or either one's expected share. Groups of documents settle all but one
member, and the leftovers of the groups meet in the next level of the tree, so a source ends within
one document of its target however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketseg.llm.common import numbered, saved, uniform, with_numbers, word_count

GROUP = 64
MOST_COPIES = 3


def source_targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source, for one row per source with columns source and source_size.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share all words by weight. No
    target exceeds `most` times its source's words; what that leaves goes to the others by weight.
    """
    cap, ratio = F.col("source_size") * F.lit(float(most)), F.col("cap") / F.col("weight")
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    before = Window.orderBy("ratio", "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Sources reach their cap in the order of cap / weight. `level` is what one unit of weight gets
    # once all sources before this one are capped; the first source not capped by it sets the level.
    return (sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("cap", cap)
            .withColumn("ratio", ratio)
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            .withColumn("common", F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("ratio") <= F.col("level"), F.col("cap"))
                    .otherwise(F.col("common.level") * F.col("weight")).alias("target")))


def _item(item: Column, words: Column, more: Column | int = 0) -> Column:
    return F.struct(item["order"].alias("order"), item["toss"].alias("toss"), item["doc_id"].alias("doc_id"), item["size"].alias("size"), item["spread"].alias("spread"), item["kept"].alias("kept"),
                    (item["copies"] + more).alias("copies"), words.alias("words"))


def _settle(state: Column, item: Column) -> Column:
    """Settle one of the open document and the next: taken whole if the pair's words fill it, else left out."""
    held, words = state["open"], state["open"]["words"] + item["words"]
    to_held = F.least(held["size"], words) - held["words"]
    to_item = F.least(item["size"], words) - item["words"]
    held_gains = item["toss"] * (to_held + to_item) < to_item
    gains, gives = F.when(held_gains, held).otherwise(item), F.when(held_gains, item).otherwise(held)
    full = words >= gains["size"]
    none = F.lit(0.0)
    return F.struct(
        F.when(full, _item(gives, words - gains["size"])).otherwise(_item(gains, words)).alias("open"),
        F.array_append(state["settled"], F.when(full, _item(gains, none, 1)).otherwise(_item(gives, none))).alias("settled"))


def _settle_groups(items: DataFrame, open_items: DataFrame, level: int) -> DataFrame:
    """Settle all but one document of every group of about GROUP documents of a source.

    Large documents come first, so that the one left open is mostly a small one.
    """
    groups = open_items.select(F.col("source").alias("of"), F.ceil(F.col("n") / GROUP).alias("n_groups"))
    toss = uniform(F.lit(level), F.col("doc_id"), F.col("size"), F.col("spread")).alias("toss")
    grouped = (items.join(groups, F.col("source").eqNullSafe(F.col("of")))
               .groupBy("source", F.pmod(F.xxhash64(F.lit(level), "doc_id", "size", "spread"), "n_groups").alias("part"))
               .agg(F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), toss, "doc_id", "size", "spread", "kept", "copies", "words"))).alias("items")))
    first = F.col("items")[0]
    start = F.struct(_item(first, first["words"]).alias("open"), F.slice("items", 1, 0).alias("settled"))
    done = F.aggregate(F.slice("items", 2, F.size("items")), start, _settle)
    return (grouped.select("source", done.alias("done"))
            .select("source", F.explode(F.array_append(F.col("done.settled"), F.col("done.open"))).alias("item"))
            .select("source", "item.doc_id", "item.size", "item.spread", "item.kept", "item.copies", "item.words"))


def copies_per_document(documents: DataFrame, most: int = MOST_COPIES, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: doc_id, source, size (words between white space, 0 for a null
    text), source_size, target (both in words), copies, from 0 to `most`, and the columns of `keep`. The draw depends on
    doc_id, size and the source's figures only, so a rerun agrees. Documents without words are
    taken as often as the whole part says. Rows that repeat id and size more than GROUP times are
    told apart by their place in the input, so they spread over the groups like any others.
    """
    sizes = saved(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                   word_count(F.col("text")).alias("size"),
                                   F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *keep).alias("kept")),
                  "document-words")
    crowded = saved(sizes.groupBy("doc_id", "size").count().filter(F.col("count") > GROUP)
                    .select(F.col("doc_id").alias("same_id"), F.col("size").alias("same_size")), "repeated-rows")
    targets = saved(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), most), "source-targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    of = targets.select(F.col("source").alias("of"), rate.alias("rate"))
    level = saved(sizes.join(of, F.col("source").eqNullSafe(F.col("of")))
                  .join(crowded, F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("size") == F.col("same_size")), "left")
                  .select("source", "doc_id", "size", F.when(F.col("same_size").isNotNull(), F.col("row")).alias("spread"), "kept", F.floor("rate").alias("copies"),
                          (F.col("size") * (F.col("rate") - F.floor("rate"))).alias("words")), "open-copies")
    settled, depth = level.filter("words <= 0"), 0
    while True:
        open_items = saved(level.filter("words > 0").groupBy("source").agg(F.count("*").alias("n")), "open-counts")
        if open_items.filter("n > 1").isEmpty():
            break
        depth += 1
        level = saved(_settle_groups(level.filter("words > 0"), open_items, depth), "open-copies")
        settled = settled.unionByName(level.filter("words <= 0"))
    # One open document is left per source; rounding it to the nearer side keeps the total closest.
    last = level.filter("words > 0").withColumn("copies", F.expr("copies + int(2 * words >= size)"))
    return (settled.unionByName(last)
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", "copies", *(F.col("kept")[k].alias(k) for k in keep)))


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, against its source's target."""
    mixed = copies_per_document(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it."""
    rows = numbered(documents, "numbered-documents")
    copies = copies_per_document(rows.select("document.doc_id", "document.source", "document.text", "row"), keep=["row"])
    counted = with_numbers(rows, copies.select("row", F.col("copies").alias("number")), MOST_COPIES, "document-copies")
    return counted.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("number")))).select("document.*")
