"""Headed TSV manifests (``path<TAB>sentence``), one file per split.

Fields may be double-quoted (quotes inside doubled), hold tabs and line
breaks, and lines may end in CRLF.  An empty field reads as null.  The split
is the file name without its extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.schemas import S
from pyspark.sql import types as T

TSV_SCHEMA = T.StructType([T.StructField("path", S, True), T.StructField("sentence", S, True)])


def scan_manifests(spark: SparkSession, paths: str | list[str] | dict[str, str]) -> DataFrame:
    """Read manifests into ``split, path, sentence``.

    ``paths``: a folder or file glob (split from each file name), a list of
    them, or ``{split: path}`` naming the splits explicitly.
    """
    if isinstance(paths, dict):
        parts = [_read(spark, p).withColumn("split", F.lit(name)) for name, p in paths.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("split", "path", "sentence")
    df = _read(spark, paths)
    split = F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "")
    return df.select(split.alias("split"), "path", "sentence")


def _read(spark: SparkSession, paths) -> DataFrame:
    return (spark.read.schema(TSV_SCHEMA).option("sep", "\t").option("header", True)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("mode", "FAILFAST").csv(paths))
