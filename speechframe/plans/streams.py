"""Streaming jobs over the corpus folder: each reads its table as a stream,
processes everything that has arrived, and returns the maintained result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from speechframe.streaming import jobs


def stream_vad_regions(spark: SparkSession, root: str) -> DataFrame:
    """Hysteresis regions maintained as frame scores arrive."""
    return jobs.stream_vad_regions(spark, os.path.join(root, "frame_scores.parquet"))


def stream_early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Early-stopping point and best checkpoint per run, from the evaluation log stream."""
    return jobs.stream_early_stopping(spark, os.path.join(root, "checkpoint_metrics.parquet"))


def stream_intake_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly recorded hours per site from the upload stream, late uploads set aside."""
    return jobs.stream_intake_by_week(spark, os.path.join(root, "recordings.parquet"))


def stream_kshot_progress(spark: SparkSession, root: str) -> DataFrame:
    """Running k-shot trial summary with retried trials counted once."""
    return jobs.stream_kshot_progress(spark, os.path.join(root, "kshot_runs.parquet"))


def stream_tier_merge(spark: SparkSession, root: str) -> DataFrame:
    """The annotation store after applying the stream of tier results."""
    return jobs.stream_tier_merge(spark, os.path.join(root, "annotations.parquet"))
