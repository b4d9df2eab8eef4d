"""Experiment result tables: stored under experiment-prefixed names as CSV,
Parquet or JSON, and reloaded with declared schemas.

CSV keeps booleans as ``True``/``False`` (the spelling of the published score
files) and timestamps with microseconds, so a stored table reads back equal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXT = {"csv": "csv", "parquet": "parquet", "json": "json"}
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def result_path(folder: str, experiment: str, name: str, fmt: str) -> str:
    """``<folder>/<experiment>_<name>.<ext>``."""
    return os.path.join(folder, f"{experiment}_{name}.{_EXT[fmt]}")


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.col(f.name), "True").when(~F.col(f.name), "False").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def store_results(df: DataFrame, folder: str, experiment: str, name: str, fmt: str = "csv") -> str:
    """Write ``df`` under its experiment-prefixed name; returns the path."""
    path = result_path(folder, experiment, name, fmt)
    if fmt == "csv":
        (_csv_ready(df).write.mode("errorifexists").option("header", True)
         .option("timestampNTZFormat", _TS_FORMAT).option("timestampFormat", _TS_FORMAT).csv(path))
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    elif fmt == "json":
        df.write.mode("errorifexists").option("timestampNTZFormat", _TS_FORMAT).json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def load_results(spark: SparkSession, folder: str, experiment: str, name: str, schema: T.StructType,
                 fmt: str = "csv") -> DataFrame:
    """Read a stored result table with a declared schema."""
    path = result_path(folder, experiment, name, fmt)
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
                .option("timestampNTZFormat", _TS_FORMAT).option("timestampFormat", _TS_FORMAT).csv(path))
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).option("mode", "FAILFAST").option("timestampNTZFormat", _TS_FORMAT).json(path)


def write_results(df: DataFrame, folder: str, experiment: str, name: str, fmt: str = "csv") -> DataFrame:
    """Store ``df`` and return it read back with its own schema."""
    store_results(df, folder, experiment, name, fmt)
    return load_results(df.sparkSession, folder, experiment, name, df.schema, fmt)
