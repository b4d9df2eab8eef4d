"""A versioned upsert store for micro-batch results.

Each micro-batch writes its rows to a new folder
``<path>/batch_id=<n>/attempt=<id>``; nothing is overwritten or deleted.  A
replayed batch (after a failure) writes another attempt with the same rows,
and readers use one complete attempt (one with ``_SUCCESS``) per batch, so a
half-written attempt is never read.  Readers see, per key, only the rows of
the latest batch that touched that key; a separate ``touched`` listing
records keys a batch emptied.  Together with the stream's checkpoint this
gives exactly-once upserts on plain Parquet files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one micro-batch's rows as a new attempt; returns its folder."""
    target = os.path.join(path, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(target)
    return target


def complete_attempts(spark: SparkSession, path: str, batch_id: int | None = None) -> list[str]:
    """One complete attempt folder per batch (up to ``batch_id``)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "batch_id=*", "attempt=*", "_SUCCESS"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    chosen: dict[int, str] = {}
    for status in found:
        folder = status.getPath().getParent()
        batch = int(folder.getParent().getName().split("=", 1)[1])
        if batch_id is not None and batch > batch_id:
            continue
        name = folder.toString()
        if batch not in chosen or name > chosen[batch]:
            chosen[batch] = name
    return [chosen[b] for b in sorted(chosen)]


def read_upto(spark: SparkSession, path: str, schema_ddl: str, batch_id: int | None = None) -> DataFrame:
    """All rows written by batches up to ``batch_id`` (all when None), with a
    ``batch_id`` column."""
    folders = complete_attempts(spark, path, batch_id)
    if not folders:
        return spark.createDataFrame([], schema_ddl + ", batch_id long")
    df = spark.read.schema(schema_ddl + ", batch_id long, attempt string").option("basePath", path).parquet(*folders)
    return df.drop("attempt")


def latest(rows: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch that touched each key."""
    last = touched.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*keys, "batch_id"]).drop("batch_id")


def latest_batch(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The rows of the last complete batch (for results rewritten whole each
    batch, such as complete-mode aggregates)."""
    folders = complete_attempts(spark, path)
    if not folders:
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(folders[-1])
