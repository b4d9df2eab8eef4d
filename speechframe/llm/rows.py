"""Shared helpers: reading tables, saving intermediate tables, keys for rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.session import scratch_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{table}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it
    back, so that later steps neither repeat its work nor depend on executors
    that may be lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key of a row: its id and a hash of its text.  Rows that repeat both are
    alike in every result, so they may share the key.  Nulls are allowed."""
    return F.struct(F.col(doc_id).alias("id"), F.hash(text).alias("print"))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
