"""Top-k rows per group without sorting a whole group in one task.

A window ``row_number() over (partition by group order by ...)`` sorts every
group in a single task, so one very large group stalls the stage.  Here each
group is first cut into ``buckets`` pieces by a hash of its rows; each piece
keeps its own top ``k`` (a window over a piece), and the final ranking runs on
at most ``k * buckets`` rows per group.  The result equals the plain window's
whenever the ordering is total (ties broken by the listed columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank",
          buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k per group by ``order``, with their rank in ``rank_col``."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    pre = df.withColumn("_piece", salt)
    piece_window = Window.partitionBy(*group_cols, "_piece").orderBy(*order)
    pre = pre.withColumn("_r", F.row_number().over(piece_window)).where(F.col("_r") <= k).drop("_r", "_piece")
    final_window = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final_window)).where(F.col(rank_col) <= k)
