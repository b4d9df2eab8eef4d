"""Running scans over ordered rows of one key, split into blocks.

A plain window partitioned by recording puts a whole recording in one task; a
continuous logger recording can hold a large share of all frames, so that task
would hold it all.  These helpers cut each key into blocks of consecutive
positions, scan each block with a window partitioned by ``(key, block)``, and
carry the scan state from block to block through a small per-block summary
(one row per block).  The frame rows themselves never leave their
``(key, block)`` partition; only the summaries are shuffled by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def with_block(df: DataFrame, order_col: str, block_size: int) -> DataFrame:
    """Add the block number ``order_col div block_size``."""
    return df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))


def _order(order_col: Column | str) -> Column:
    return F.col(order_col) if isinstance(order_col, str) else order_col


def _local_window(keys: Sequence[str], order_col: Column | str):
    return Window.partitionBy(*keys, BLOCK).orderBy(_order(order_col))


def running_last(df: DataFrame, keys: Sequence[str], order_col: Column | str, value: Column | str, out: str,
                 inclusive: bool = True, before: str | None = None) -> DataFrame:
    """``out`` = the last non-null ``value`` at or before each row (strictly
    before when ``inclusive`` is false), in ``order_col`` order within ``keys``.
    When ``before`` is given, that column also receives the strict version.

    ``df`` must carry the block column from :func:`with_block`.
    """
    value = F.col(value) if isinstance(value, str) else value
    tmp = f"_v_{out}"
    df = df.withColumn(tmp, value)
    frame_end = Window.currentRow if inclusive else -1
    local = F.last(tmp, ignorenulls=True).over(
        _local_window(keys, order_col).rowsBetween(Window.unboundedPreceding, frame_end))
    if before is not None:
        df = df.withColumn("_local_before", F.last(tmp, ignorenulls=True).over(
            _local_window(keys, order_col).rowsBetween(Window.unboundedPreceding, -1)))
    summary = (
        df.groupBy(*keys, BLOCK)
        .agg(F.max_by(F.col(tmp), F.when(F.col(tmp).isNotNull(), _order(order_col))).alias("_block_last"))
        .withColumn("_carry", F.last("_block_last", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)))
        .select(*keys, BLOCK, "_carry")
    )
    return (
        df.withColumn("_local", local)
        .join(summary, [*keys, BLOCK], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .transform(lambda d: d.withColumn(before, F.coalesce(F.col("_local_before"), F.col("_carry")))
                   .drop("_local_before") if before is not None else d)
        .drop("_local", "_carry", tmp)
    )


def running_sum(df: DataFrame, keys: Sequence[str], order_col: Column | str, value: Column | str, out: str,
                inclusive: bool = True) -> DataFrame:
    """``out`` = the sum of ``value`` (nulls as 0) over rows at or before each
    row (strictly before when ``inclusive`` is false) within ``keys``."""
    value = F.col(value) if isinstance(value, str) else value
    tmp = f"_v_{out}"
    df = df.withColumn(tmp, F.coalesce(value.cast("long"), F.lit(0)))
    frame_end = Window.currentRow if inclusive else -1
    local = F.coalesce(F.sum(tmp).over(
        _local_window(keys, order_col).rowsBetween(Window.unboundedPreceding, frame_end)), F.lit(0))
    summary = (
        df.groupBy(*keys, BLOCK)
        .agg(F.sum(tmp).alias("_block_sum"))
        .withColumn("_carry", F.coalesce(F.sum("_block_sum").over(
            Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(*keys, BLOCK, "_carry")
    )
    return (
        df.withColumn("_local", local)
        .join(summary, [*keys, BLOCK], "left")
        .withColumn(out, F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0)))
        .drop("_local", "_carry", tmp)
    )


def previous_value(df: DataFrame, keys: Sequence[str], order_col: Column | str, value: Column | str, out: str) -> DataFrame:
    """``out`` = ``value`` of the row just before each row in ``order_col``
    order within ``keys`` (null for the first row), across block boundaries."""
    value = F.col(value) if isinstance(value, str) else value
    tmp = f"_p_{out}"
    df = df.withColumn(tmp, value)
    local = F.lag(tmp).over(_local_window(keys, order_col))
    is_first = F.row_number().over(_local_window(keys, order_col)) == 1
    summary = (
        df.groupBy(*keys, BLOCK)
        .agg(F.max_by(F.col(tmp), _order(order_col)).alias("_block_tail"))
        .withColumn("_carry", F.lag("_block_tail").over(Window.partitionBy(*keys).orderBy(BLOCK)))
        .select(*keys, BLOCK, "_carry")
    )
    return (
        df.withColumn("_local", local).withColumn("_first", is_first)
        .join(summary, [*keys, BLOCK], "left")
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local")))
        .drop("_local", "_carry", "_first", tmp)
    )


def next_value(df: DataFrame, keys: Sequence[str], order_col: Column | str, value: Column | str, out: str) -> DataFrame:
    """``out`` = ``value`` of the row just after each row in ``order_col``
    order within ``keys`` (null for the last row), across block boundaries."""
    value = F.col(value) if isinstance(value, str) else value
    tmp = f"_n_{out}"
    df = df.withColumn(tmp, value)
    local = F.lead(tmp).over(_local_window(keys, order_col))
    is_last = F.row_number().over(Window.partitionBy(*keys, BLOCK).orderBy(_order(order_col).desc())) == 1
    summary = (
        df.groupBy(*keys, BLOCK)
        .agg(F.min_by(F.col(tmp), _order(order_col)).alias("_block_head"))
        .withColumn("_carry", F.lead("_block_head").over(Window.partitionBy(*keys).orderBy(BLOCK)))
        .select(*keys, BLOCK, "_carry")
    )
    return (
        df.withColumn("_local", local).withColumn("_last", is_last)
        .join(summary, [*keys, BLOCK], "left")
        .withColumn(out, F.when(F.col("_last"), F.col("_carry")).otherwise(F.col("_local")))
        .drop("_local", "_carry", "_last", tmp)
    )


def running_max(df: DataFrame, keys: Sequence[str], order_col: Column | str, value: Column | str, out: str,
                inclusive: bool = True) -> DataFrame:
    """``out`` = the largest ``value`` over rows at or before each row (strictly
    before when ``inclusive`` is false) within ``keys``; null when none."""
    value = F.col(value) if isinstance(value, str) else value
    tmp = f"_m_{out}"
    df = df.withColumn(tmp, value)
    frame_end = Window.currentRow if inclusive else -1
    local = F.max(tmp).over(_local_window(keys, order_col).rowsBetween(Window.unboundedPreceding, frame_end))
    summary = (
        df.groupBy(*keys, BLOCK)
        .agg(F.max(tmp).alias("_block_max"))
        .withColumn("_carry", F.max("_block_max").over(
            Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)))
        .select(*keys, BLOCK, "_carry")
    )
    return (
        df.withColumn("_local", local)
        .join(summary, [*keys, BLOCK], "left")
        .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry", tmp)
    )


def neighbours(df: DataFrame, keys: Sequence[str], order_col: Column | str, prev_value: Column, prev_out: str,
               next_value_col: Column, next_out: str) -> DataFrame:
    """Both :func:`previous_value` and :func:`next_value` from one block
    summary and one join (half the stages of calling both)."""
    df = df.withColumn("_pv", prev_value).withColumn("_nv", next_value_col)
    w = _local_window(keys, order_col)
    summary = (
        df.groupBy(*keys, BLOCK)
        .agg(F.max_by(F.col("_pv"), _order(order_col)).alias("_tail"),
             F.min_by(F.col("_nv"), _order(order_col)).alias("_head"))
        .withColumn("_carry_prev", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(BLOCK)))
        .withColumn("_carry_next", F.lead("_head").over(Window.partitionBy(*keys).orderBy(BLOCK)))
        .select(*keys, BLOCK, "_carry_prev", "_carry_next")
    )
    n_in_block = F.count(F.lit(1)).over(Window.partitionBy(*keys, BLOCK))
    position = F.row_number().over(w)
    return (
        df.withColumn("_lag", F.lag("_pv").over(w)).withColumn("_lead", F.lead("_nv").over(w))
        .withColumn("_pos", position).withColumn("_n", n_in_block)
        .join(summary, [*keys, BLOCK], "left")
        .withColumn(prev_out, F.when(F.col("_pos") == 1, F.col("_carry_prev")).otherwise(F.col("_lag")))
        .withColumn(next_out, F.when(F.col("_pos") == F.col("_n"), F.col("_carry_next")).otherwise(F.col("_lead")))
        .drop("_pv", "_nv", "_lag", "_lead", "_pos", "_n", "_carry_prev", "_carry_next")
    )


def running_sums(df: DataFrame, keys: Sequence[str], order_col: Column | str, values: dict[str, Column]) -> DataFrame:
    """Several inclusive running sums (nulls as 0) from one block summary and
    one join: ``values`` maps each output column to its value."""
    tmps = {out: f"_v_{out}" for out in values}
    for out, v in values.items():
        df = df.withColumn(tmps[out], F.coalesce(v.cast("long"), F.lit(0)))
    w = _local_window(keys, order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(*keys, BLOCK).agg(*[F.sum(t).alias(f"_s_{o}") for o, t in tmps.items()])
    for o in tmps:
        summary = summary.withColumn(f"_c_{o}", F.coalesce(F.sum(f"_s_{o}").over(blocks), F.lit(0)))
    summary = summary.select(*keys, BLOCK, *[f"_c_{o}" for o in tmps])
    for o, t in tmps.items():
        df = df.withColumn(f"_l_{o}", F.sum(t).over(w))
    df = df.join(summary, [*keys, BLOCK], "left")
    for o, t in tmps.items():
        df = df.withColumn(o, F.col(f"_l_{o}") + F.coalesce(F.col(f"_c_{o}"), F.lit(0))).drop(t, f"_l_{o}", f"_c_{o}")
    return df
