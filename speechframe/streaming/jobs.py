"""Structured Streaming jobs over arriving corpus tables.

Every job reads a Parquet folder as a stream (new files are new input),
keeps its progress in a checkpoint folder, and can be stopped and restarted:
a restart with the same ``state`` folder resumes after the last committed
micro-batch.  ``run_available`` processes what has arrived and stops
(``availableNow``); a long-running deployment would use a processing-time
trigger with the same query.  All files that have arrived form one micro-batch,
so that its fixed cost, and work on a key whose rows lie in many files, is paid
once; ``files_per_batch`` cuts them into smaller ones.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from speechframe.operators.segment import binarize_scores
from speechframe.schemas import ANNOTATIONS, CHECKPOINT_METRICS, FRAME_SCORES, KSHOT_RUNS, RECORDINGS
from speechframe.session import scratch_path
from speechframe.streaming import store

#: Uploads later than this after recording are left out of the weekly intake.
LATE_AFTER_S = 30 * 24 * 3600


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``source``; a path naming one file
    streams that file's name within its folder (new copies arriving there
    are new input)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(source):
        return reader.option("pathGlobFilter", os.path.basename(source)).load(os.path.dirname(source))
    return reader.load(source)


def run_available(writer, checkpoint: str):
    """Start ``writer`` (a DataStreamWriter), process all available input, stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _state(spark, state: str | None, name: str) -> str:
    return state if state is not None else scratch_path(spark, name)


# -- segmentation as frames arrive --------------------------------------------------------------

REGION_DDL = "recording_id string, start_frame long, end_frame long, start_s double, end_s double"


def stream_vad_regions(spark: SparkSession, source: str, state: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Hysteresis regions per recording, maintained as frame scores arrive in
    any order and batching.

    Each micro-batch stores its frames, then re-segments the recordings it
    touched from all their stored frames and upserts their regions.  The
    result after all input equals :func:`binarize_scores` of the whole table.
    """
    base = _state(spark, state, "vad_stream")
    frames_path, regions_path, touched_path = (os.path.join(base, p) for p in ("frames", "regions", "touched"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        store.write_batch(batch.select("recording_id", "frame_idx", "prob"), frames_path, batch_id)
        touched = store.write_batch(batch.select("recording_id").distinct(), touched_path, batch_id)
        frames = store.read_upto(s, frames_path, "recording_id string, frame_idx long, prob double", batch_id)
        mine = frames.drop("batch_id").join(s.read.parquet(touched), "recording_id", "left_semi")
        store.write_batch(binarize_scores(mine), regions_path, batch_id)

    stream = read_stream(spark, source, FRAME_SCORES, files_per_batch)
    run_available(stream.writeStream.foreachBatch(apply), os.path.join(base, "checkpoint"))
    return vad_regions_view(spark, base)


def vad_regions_view(spark: SparkSession, base: str) -> DataFrame:
    """The current regions of a :func:`stream_vad_regions` state folder."""
    rows = store.read_upto(spark, os.path.join(base, "regions"), REGION_DDL)
    touched = store.read_upto(spark, os.path.join(base, "touched"), "recording_id string")
    return store.latest(rows, touched, ["recording_id"])


# -- early stopping as evaluations are logged --------------------------------------------------------

EARLY_STOP_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("n_evals", T.LongType()),
    T.StructField("stop_step", T.LongType()), T.StructField("best_step", T.LongType()),
    T.StructField("best_wer", T.DoubleType()),
])
EVAL_STATE = T.StructType([
    T.StructField("steps", T.ArrayType(T.LongType())), T.StructField("logged", T.ArrayType(T.LongType())),
    T.StructField("wers", T.ArrayType(T.DoubleType())),
])


def early_stop_walk(evals: list[tuple[int, float]], patience: int = 3) -> tuple[int, int, int, float]:
    """``(n_evals, stop_step, best_step, best_wer)`` over ``(step, wer)`` in step order."""
    best, best_step, counter, n = None, None, 0, 0
    for step, w in evals:
        n += 1
        if best is None or w < best:
            best, best_step, counter = w, step, 0
        else:
            counter += 1
        if counter >= patience:
            return n, step, best_step, best
    return n, evals[-1][0], best_step, best


def _early_stop_update(patience: int):
    def update(key: tuple, batches, state) -> "pd.DataFrame":
        latest_by_step: dict[int, tuple[int, float]] = {}
        if state.exists:
            steps, logged, wers = state.get
            for s, t, w in zip(steps, logged, wers):
                latest_by_step[s] = (t, w)
        for pdf in batches:
            for s, t, w in zip(pdf["step"], pdf["logged_us"], pdf["eval_wer"]):
                if w is None or pd.isna(w):
                    continue
                s, t, w = int(s), int(t), float(w)
                old = latest_by_step.get(s)
                if old is None or t > old[0] or (t == old[0] and w < old[1]):
                    latest_by_step[s] = (t, w)
        if not latest_by_step:
            return
        steps = sorted(latest_by_step)
        state.update((steps, [latest_by_step[s][0] for s in steps], [latest_by_step[s][1] for s in steps]))
        n, stop, best_step, best = early_stop_walk([(s, latest_by_step[s][1]) for s in steps], patience)
        yield pd.DataFrame({"run_id": [key[0]], "n_evals": [n], "stop_step": [stop], "best_step": [best_step],
                            "best_wer": [best]})
    return update


def stream_early_stopping(spark: SparkSession, source: str, state: str | None = None, patience: int = 3,
                          files_per_batch: int | None = None) -> DataFrame:
    """Early-stopping point and best checkpoint per fine-tuning run, kept up
    to date as evaluation logs arrive.  Per-run state holds the latest
    evaluation of each step (a re-logged step keeps its latest log)."""
    base = _state(spark, state, "early_stop_stream")
    out_path = os.path.join(base, "runs")
    logs = read_stream(spark, source, CHECKPOINT_METRICS, files_per_batch).select(
        "run_id", "step", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', logged_at)")
        .alias("logged_us"), "eval_wer")
    results = logs.groupBy("run_id").applyInPandasWithState(
        _early_stop_update(patience), EARLY_STOP_SCHEMA, EVAL_STATE, "update", GroupStateTimeout.NoTimeout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, out_path, batch_id)

    run_available(results.writeStream.outputMode("update").foreachBatch(apply), os.path.join(base, "checkpoint"))
    rows = store.read_upto(spark, out_path, "run_id string, n_evals long, stop_step long, best_step long, best_wer double")
    return store.latest(rows, rows.select("run_id", "batch_id"), ["run_id"])


# -- weekly intake of uploads ----------------------------------------------------------------------

def stream_intake_by_week(spark: SparkSession, source: str, state: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Weekly hours of recorded audio per site, from uploads as they arrive.

    Uploads more than 30 days after recording go to a side table instead; the
    weekly totals are a streaming aggregation whose state holds one row per
    (site, week)."""
    base = _state(spark, state, "intake_stream")
    uploads = read_stream(spark, source, RECORDINGS, files_per_batch).where(F.col("recorded_at").isNotNull())
    # Differences of local (zone-less) timestamps, independent of the session zone.
    delay_us = F.expr("timestampdiff(MICROSECOND, recorded_at, uploaded_at)")
    late = delay_us > F.lit(LATE_AFTER_S * 1_000_000)
    run_available(uploads.where(late).writeStream.format("parquet").option("path", os.path.join(base, "late")),
                  os.path.join(base, "checkpoint_late"))
    hours = F.coalesce(F.col("n_samples") / F.col("sample_rate") / F.lit(3600.0), F.lit(0.0))
    weekly = (uploads.where(~late)
              .groupBy("site", F.date_trunc("week", F.col("recorded_at")).cast("timestamp_ntz").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("n_recordings"), F.sum(hours).alias("hours")))
    weekly_path = os.path.join(base, "weekly")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, weekly_path, batch_id)

    run_available(weekly.writeStream.outputMode("complete").foreachBatch(apply), os.path.join(base, "checkpoint_weekly"))
    return store.latest_batch(spark, weekly_path, "site string, week_start timestamp_ntz, n_recordings long, hours double")


def late_uploads(spark: SparkSession, state: str) -> DataFrame:
    """The side table of uploads left out for arriving late."""
    return spark.read.schema(RECORDINGS).parquet(os.path.join(state, "late"))


# -- k-shot progress --------------------------------------------------------------------------------

def stream_kshot_progress(spark: SparkSession, source: str, state: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Running summary of k-shot trials as workers log them.  A retried trial
    is dropped by streaming de-duplication on (experiment, i, k), whichever
    batch its copy arrives in."""
    base = _state(spark, state, "kshot_stream")
    trials = read_stream(spark, source, KSHOT_RUNS, files_per_batch).dropDuplicates(["experiment", "i", "k"])
    summary = trials.groupBy("experiment", "k").agg(
        F.count(F.lit(1)).alias("n_repeats"), F.avg("f1").alias("mean_f1"), F.min("f1").alias("min_f1"),
        F.max("f1").alias("max_f1"), F.max("logged_at").alias("last_logged_at"))
    path = os.path.join(base, "summary")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, path, batch_id)

    run_available(summary.writeStream.outputMode("complete").foreachBatch(apply), os.path.join(base, "checkpoint"))
    return store.latest_batch(spark, path, "experiment string, k int, n_repeats long, mean_f1 double, min_f1 double, "
                                           "max_f1 double, last_logged_at timestamp_ntz")


# -- merging tier results from workers ----------------------------------------------------------------

def stream_tier_merge(spark: SparkSession, source: str, state: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Apply tier results as they arrive: all that arrives in one call replaces
    the stored rows of the recordings and tiers it covers.

    A worker's result may be spread over several files and so over several
    micro-batches.  Every row therefore carries the number of the call that it
    arrived in, kept in the state folder, and only rows of an older call are
    replaced.  How a call's files are cut into batches does not matter."""
    base = _state(spark, state, "tier_merge_stream")
    rows_path = os.path.join(base, "rows")
    ddl = "recording_id string, tier string, annotation_id string, start_ms long, end_ms long, value string, delivery long"
    # A call that follows a failed one goes on with its number, so that no half of a result is lost.
    delivery = len(store.complete_attempts(spark, os.path.join(base, "deliveries")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch.distinct().withColumn("delivery", F.lit(delivery).cast("long")), rows_path, batch_id)

    run_available(read_stream(spark, source, ANNOTATIONS, files_per_batch).writeStream.foreachBatch(apply),
                  os.path.join(base, "checkpoint"))
    store.write_batch(spark.range(1), os.path.join(base, "deliveries"), delivery)
    rows = store.read_upto(spark, rows_path, ddl).drop("batch_id")
    last = rows.groupBy("recording_id", "tier").agg(F.max("delivery").alias("delivery"))
    return rows.join(last, ["recording_id", "tier", "delivery"]).drop("delivery").distinct()
