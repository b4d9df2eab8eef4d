"""Readers for the corpus tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechframe.schemas import TABLES

#: Rows that a task decodes at a time once a session reads audio, embeddings or logits.  Spark's default of
#: 4,096 one-second chunks would take a gigabyte of heap per task.
ROWS_AT_ONCE = 128


def _decode_few_rows(spark: SparkSession) -> None:
    """Lower the session's Parquet batch size to ``ROWS_AT_ONCE``.  It stays so, as tables are read when a result is asked for."""
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(setting)) > ROWS_AT_ONCE:
        spark.conf.set(setting, ROWS_AT_ONCE)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check it against the declared schema.

    The check compares the file footer's schema with the declaration (names and
    types, ignoring nullability); columns are then selected in declared order so
    that later column pruning reaches the scan.  Tables with long arrays are decoded
    a few rows at a time.
    """
    declared = TABLES[name]
    if any(isinstance(f.dataType, T.ArrayType) and not isinstance(f.dataType.elementType, T.StringType) for f in declared.fields):
        _decode_few_rows(spark)
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        got = stored.get(field.name)
        if got is None:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if got.simpleString() != field.dataType.simpleString():
            raise SchemaMismatch(f"{name}.{field.name}: stored {got.simpleString()}, declared {field.dataType.simpleString()}")
    return df.select(*[F.col(f.name) for f in declared.fields])

