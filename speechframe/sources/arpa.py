"""ARPA text format for n-gram models.

A model table (``n, ngram, log10_prob, log10_backoff``) is written as::

    \\data\\
    ngram 1=<count>
    ngram 2=<count>

    \\1-grams:
    <log10_prob>\\t<words>[\\t<log10_backoff>]
    ...
    \\end\\

The writer is a distributed sort: every line carries a sort key (section,
then n-gram), the lines are range-partitioned on it, and the part files,
taken in name order, are the ARPA text.  No partition holds the whole model.
The reader parses every line in parallel and checks the header counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ArpaHeaderMismatch(ValueError):
    """The header's n-gram counts differ from the sections' rows."""


def _num(c):
    return c.cast("string")


def write_arpa(lm: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``lm`` as ARPA text under the folder ``path`` (part files in order)."""
    spark = lm.sparkSession
    counts = lm.groupBy("n").agg(F.count(F.lit(1)).alias("c"))
    header = counts.select(
        F.lit(0).alias("_sec"), F.col("n").alias("_n"), F.lit("").alias("_key"),
        F.concat(F.lit("ngram "), F.col("n").cast("string"), F.lit("="), F.col("c").cast("string")).alias("value"))
    titles = counts.select(
        (F.col("n") * 2 - 1).alias("_sec"), F.col("n").alias("_n"), F.lit("").alias("_key"),
        F.concat(F.lit("\n\\"), F.col("n").cast("string"), F.lit("-grams:")).alias("value"))
    body = lm.select(
        (F.col("n") * 2).alias("_sec"), F.col("n").alias("_n"), F.col("ngram").alias("_key"),
        F.concat_ws("\t", _num(F.col("log10_prob")), F.col("ngram"), _num(F.col("log10_backoff"))).alias("value"))
    fixed = spark.createDataFrame(
        [(-1, 0, "", "\\data\\"), (1 << 30, 0, "", "\n\\end\\")], "_sec int, _n int, _key string, value string")
    lines = fixed.unionByName(header).unionByName(titles).unionByName(body)
    n_parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    (lines.repartitionByRange(n_parts, "_sec", "_key").sortWithinPartitions("_sec", "_n", "_key")
     .select("value").write.mode("errorifexists").text(path))


def read_arpa(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read ARPA text back into ``n, ngram, log10_prob, log10_backoff``.

    ``n`` is the number of words of each entry line.  With ``validate`` the
    header counts are compared with the rows per order and a mismatch raises
    :class:`ArpaHeaderMismatch`.
    """
    text = spark.read.text(path).select(F.col("value"))
    entries = text.where(F.col("value").contains("\t")).select(F.split("value", "\t").alias("f"))
    lm = entries.select(
        F.size(F.split(F.col("f").getItem(1), " ")).cast("int").alias("n"),
        F.col("f").getItem(1).alias("ngram"),
        F.col("f").getItem(0).cast("double").alias("log10_prob"),
        F.when(F.size("f") > 2, F.col("f").getItem(2).cast("double")).alias("log10_backoff"),
    )
    if validate:
        declared = text.where(F.col("value").rlike(r"^ngram [0-9]+=[0-9]+$")).select(
            F.regexp_extract("value", r"^ngram ([0-9]+)=", 1).cast("int").alias("n"),
            F.regexp_extract("value", r"=([0-9]+)$", 1).cast("long").alias("declared"))
        found = lm.groupBy("n").agg(F.count(F.lit(1)).alias("found"))
        bad = declared.join(found, "n", "full").where(
            ~F.coalesce(F.col("declared"), F.lit(-1)).eqNullSafe(F.coalesce(F.col("found"), F.lit(0)))).collect()
        if bad:
            raise ArpaHeaderMismatch(f"header counts differ from sections: {[r.asDict() for r in bad]}")
    return lm
