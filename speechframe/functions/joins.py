"""Joins against lookup tables.

A lookup side (per-language counts, per-context totals, ...) is computed once and
written to the shared checkpoint folder.  Spark then knows its size in bytes before
the join is planned: it broadcasts a side under ``spark.sql.autoBroadcastJoinThreshold``
and shuffles a larger one, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from speechframe.session import scratch_path


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with the lookup table ``small``."""
    path = scratch_path(small.sparkSession, "lookup")
    small.write.parquet(path)
    return big.join(small.sparkSession.read.schema(small.schema).parquet(path), on, how)
