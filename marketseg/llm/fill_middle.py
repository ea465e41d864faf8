"""Fill-in-the-middle training texts: the model sees a text's start and end and learns to write what lies between.

A text is cut at two random places between tokens. The number of tokens gives the places, and a
pattern made for each row takes exactly that many tokens into each part, so one match splits and
reorders the text. Its counted groups are possessive: they never go back, however long a text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word of ASCII letters, or any other single character.
TOKEN = "(?:[A-Za-z]++|[^A-Za-z])"
MARKER = "<[PSM]>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

FILL_IN_MIDDLE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
           list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT) AS h
    FROM documents
), cuts AS (
    SELECT *, len(units) AS n, least(h[1] % (len(units) + 1), h[2] % (len(units) + 1)) AS a,
           greatest(h[1] % (len(units) + 1), h[2] % (len(units) + 1)) AS b,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM tokens
), parts AS (
    SELECT *, array_to_string(units[1:a], '') AS prefix, array_to_string(units[a + 1:b], '') AS middle,
           array_to_string(units[b + 1:], '') AS suffix
    FROM cuts
)
SELECT doc_id, n, form, CASE WHEN form != 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""


def _draws(seed: int) -> list[Column]:
    """Four reproducible numbers below 2^32 for each doc_id; all null ids draw alike."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint") for start in (1, 9, 17, 25)]


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Cut and reorder every text.

    Returns one row per input row: doc_id, n (tokens of the text), form and output. Form psm is
    prefix, suffix, middle behind their markers; spm puts the suffix first; plain is the text
    itself: one in ten, and every text that is null or empty or holds a marker already.
    """
    first, second, plain, order = _draws(seed)
    places = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("n", F.regexp_count("text", F.lit(TOKEN)).cast("bigint"))
              .select("doc_id", "text", "n", (first % (F.col("n") + 1)).alias("one"), (second % (F.col("n") + 1)).alias("other"),
                      F.when((F.col("text") == "") | F.col("text").rlike(MARKER) | (plain % 100 >= 100 - PLAIN_PERCENT), "plain")
                      .when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm").alias("form")))
    start, end = F.least("one", "other"), F.greatest("one", "other")
    pattern = F.concat(F.lit(rf"(?s)\A({TOKEN}{{"), start, F.lit(rf"}}+)({TOKEN}{{"), end - start, F.lit(r"}+)(.*)\z"))
    ordered = F.when(F.col("form") == "psm", "<P>$1<S>$3<M>$2").otherwise("<S>$3<P>$1<M>$2")
    return places.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text"))
                         .otherwise(F.regexp_replace("text", pattern, ordered)).alias("output"))


def restored(formatted: DataFrame) -> DataFrame:
    """Add prefix, middle and suffix (null for plain rows) and the original text, all read from output and form."""
    parts, psm = F.split("output", MARKER), F.col("form") == "psm"
    cut = lambda place: F.when(F.col("form") != "plain", F.get("_parts", place))
    return (formatted.withColumn("_parts", parts)
            .withColumns({"prefix": cut(F.when(psm, 1).otherwise(2)), "middle": cut(F.lit(3)), "suffix": cut(F.when(psm, 2).otherwise(1))})
            .withColumn("text", F.coalesce(F.concat("prefix", "middle", "suffix"), "output")).drop("_parts"))


def fill_in_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format all documents, and show for each where it was cut and that its text can be had back."""
    rows = restored(fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return rows.select("doc_id", "n", "form", F.length("prefix").cast("bigint").alias("prefix_chars"),
                       F.length("middle").cast("bigint").alias("middle_chars"),
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
