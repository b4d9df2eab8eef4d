"""Speech segmentation: from per-frame speech probabilities to regions.

Two region finders are provided, matching two common voice-activity tools:

* :func:`binarize_scores` — hysteresis thresholds (on above ``onset``, off
  below ``offset``), bounds at frame centres in seconds.
* :func:`segment_speech` — threshold runs with bridged short silences, dropped
  short speech and padding, bounds in 16 kHz samples.

Both are written as DataFrame plans with no Python in the row path.  Frames
are split into blocks of consecutive frame numbers, so a recording with a very
large share of all frames is spread over many tasks.  Each block is reduced
where it lies to the few rows that tell how it changes the state of the scan;
only these rows are brought together per recording, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframe.functions.scan import BLOCK, with_block

#: Frames per scan block; a block is one task-sized slice of a recording.
DEFAULT_BLOCK_FRAMES = 1 << 15
#: Samples per frame at 16 kHz (32 ms).
FRAME_SAMPLES = 512
KEY = "recording_id"


def dedupe_frames(frame_scores: DataFrame) -> DataFrame:
    """One row per ``(recording_id, frame_idx)``: the largest non-null prob
    (null if all are null), how many rows were seen, and whether the non-null
    probs disagree.  Re-scored chunk edges produce such repeated frames."""
    return (
        frame_scores.groupBy(KEY, "frame_idx")
        .agg(
            F.max("prob").alias("prob"),
            F.count(F.lit(1)).alias("n_rows"),
            (F.min("prob") < F.max("prob")).alias("_differ"),
        )
        .withColumn("conflict", F.coalesce(F.col("_differ"), F.lit(False)))
        .select(KEY, "frame_idx", "prob", "n_rows", "conflict")
    )


def resolve_frames(frame_scores: DataFrame, block_frames: int = DEFAULT_BLOCK_FRAMES) -> DataFrame:
    """One prob per frame for segmentation: the largest, a null counting as 0.

    Rows are first hash-partitioned by ``(recording_id, block)``; the
    de-duplication and every later scan window reuse that partitioning, so the
    frame rows are shuffled exactly once.  The partition count follows the
    input (at least one partition per scan split, about 128 MB each), so the
    shuffle grows with the table instead of using a fixed default.
    """
    spark = frame_scores.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), frame_scores.rdd.getNumPartitions())
    blocked = with_block(frame_scores.select(KEY, "frame_idx", "prob"), "frame_idx", block_frames)
    return (
        blocked.repartition(n_parts, KEY, BLOCK)
        .groupBy(KEY, BLOCK, "frame_idx")
        .agg(F.max(F.coalesce(F.col("prob"), F.lit(0.0))).alias("prob"))
    )


def _by_recording(order_col: str):
    return Window.partitionBy(KEY).orderBy(F.col(order_col).asc_nulls_last())


def _fill_short_gaps(regions: DataFrame, min_off: float) -> DataFrame:
    """Merge neighbouring regions whose gap (seconds) is shorter than ``min_off``."""
    w = _by_recording("start_frame")
    gap = F.col("start_s") - F.lag("end_s").over(w)
    return (
        regions.withColumn("_opens", F.coalesce(gap >= F.lit(min_off), F.lit(True)).cast("int"))
        .withColumn("_group", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(KEY, "_group")
        .agg(
            F.min("start_frame").alias("start_frame"), F.max("end_frame").alias("end_frame"),
            F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"),
        )
        .drop("_group")
    )


def binarize_scores(frame_scores: DataFrame, onset: float = 0.5, offset: float = 0.5,
                    min_on: float = 0.0, min_off: float = 0.0, hop_s: float = 0.032,
                    block_frames: int = DEFAULT_BLOCK_FRAMES) -> DataFrame:
    """Hysteresis regions per recording.

    Frames are taken in ``frame_idx`` order; time ``t_i = hop_s * i + hop_s / 2``.
    Starting off, a frame with ``prob > onset`` switches on and starts a region
    at ``t_i``; while on, a frame with ``prob < offset`` switches off and ends
    it at ``t_i``; other frames keep the state.  A region still open after the
    last frame ends at that frame's time.  Gaps shorter than ``min_off`` seconds
    are then filled and regions shorter than ``min_on`` seconds dropped.

    Repeated frames keep their largest prob and a null prob counts as 0.

    A frame above ``onset`` or below ``offset`` decides the state.  Of each
    block only the frames that decide otherwise than the one before them are
    kept, with the block's last frame; per recording, the same rule over these
    rows gives the true changes, and each start ends at the next change.

    Returns ``recording_id, start_frame, end_frame, start_s, end_s``.
    """
    return _binarize(frame_scores, onset, offset, min_on, min_off, hop_s, block_frames).where(
        F.col("start_frame").isNotNull())


def _binarize(frame_scores: DataFrame, onset: float, offset: float, min_on: float, min_off: float, hop_s: float,
              block_frames: int) -> DataFrame:
    """Hysteresis regions, and one row without bounds per recording that has frames."""
    decision = F.when(F.col("prob") > onset, F.lit(1)).when(F.col("prob") < offset, F.lit(0))
    before = (Window.unboundedPreceding, -1)

    def changes(df: DataFrame, w) -> DataFrame:
        """Rows that change the decision, and the last row."""
        return (
            df.withColumn("_before", F.last("on", ignorenulls=True).over(w.rowsBetween(*before)))
            .withColumn("_last", F.lead("frame_idx").over(w).isNull())
            .withColumn("_turns", F.col("on").isNotNull() & ~F.col("on").eqNullSafe(F.col("_before")))
            .where(F.col("_turns") | F.col("_last"))
        )

    frames = resolve_frames(frame_scores, block_frames).withColumn("on", decision)
    w = _by_recording("frame_idx")
    turns = (
        changes(changes(frames, Window.partitionBy(KEY, BLOCK).orderBy("frame_idx")).select(KEY, "frame_idx", "on"), w)
        # A region that starts at the last frame ends there too.
        .withColumn("end_frame", F.coalesce(F.lead("frame_idx").over(w), F.col("frame_idx")))
        .withColumn("_starts", F.col("_turns") & (F.col("on") == 1))
    )
    half = hop_s / 2.0
    regions = turns.select(KEY, "_last", F.explode(F.filter(
        F.array(F.when(F.col("_starts"), F.struct(F.col("frame_idx").alias("start_frame"), "end_frame")),
                F.when(F.col("_last"), F.struct(F.lit(None).cast("long").alias("start_frame"),
                                                F.lit(None).cast("long").alias("end_frame")))),
        lambda r: r.isNotNull())).alias("r")).select(
        KEY, "r.start_frame", "r.end_frame",
        (F.lit(hop_s) * F.col("r.start_frame") + F.lit(half)).alias("start_s"),
        (F.lit(hop_s) * F.col("r.end_frame") + F.lit(half)).alias("end_s"),
    )
    if min_off > 0:
        regions = _fill_short_gaps(regions, min_off)
    if min_on > 0:
        regions = regions.where(F.col("start_frame").isNull() | ((F.col("end_s") - F.col("start_s")) >= F.lit(min_on)))
    return regions.select(KEY, "start_frame", "end_frame", "start_s", "end_s")


def audio_length_16k(recordings: DataFrame) -> DataFrame:
    """``recording_id, length`` = the recording's length in 16 kHz samples,
    ``floor(n_samples * 16000 / sample_rate)``; unknown headers are left out."""
    return (
        recordings.where(F.col("n_samples").isNotNull() & F.col("sample_rate").isNotNull() & (F.col("sample_rate") > 0))
        .select(KEY, F.floor(F.col("n_samples") * F.lit(16000) / F.col("sample_rate")).cast("long").alias("length"))
    )


def _runs_that_matter(frames: DataFrame, min_silence: int, frame_samples: int) -> DataFrame:
    """The runs of equal ``high`` in each block that can open or close a region.

    All three windows share the frames' partitioning and order, so the block is sorted once.
    Returns ``recording_id, high, first, last`` (frame numbers).
    """
    w = Window.partitionBy(KEY, BLOCK).orderBy("frame_idx")
    ends = (
        frames.withColumn("_starts", ~F.col("high").eqNullSafe(F.lag("high").over(w)))
        .withColumn("_ends", ~F.col("high").eqNullSafe(F.lead("high").over(w)))
        .where(F.col("_starts") | F.col("_ends"))
        .withColumn("first", F.when(F.col("_starts"), F.col("frame_idx")).otherwise(F.lag("frame_idx").over(w)))
        .where("_ends")
    )
    # Runs alternate, so the run before a high one is low.
    runs = (
        ends.withColumn("_long", (F.col("frame_idx") - F.col("first")) * F.lit(frame_samples) >= F.lit(min_silence))
        .withColumn("_row", F.row_number().over(w))
        .withColumn("_before_long", F.lag("_long").over(w))
        .withColumn("_at_end", F.lead("frame_idx").over(w).isNull())
    )
    matters = F.when(F.col("high") == 0, F.col("_long")).otherwise((F.col("_row") == 2) | F.col("_before_long"))
    return runs.where((F.col("_row") == 1) | F.col("_at_end") | matters).select(
        KEY, "high", "first", F.col("frame_idx").alias("last"))


def segment_speech(frame_scores: DataFrame, lengths: DataFrame, threshold: float = 0.5,
                   neg_threshold: float | None = None, min_speech_ms: int = 250,
                   min_silence_ms: int = 100, pad_ms: int = 30, frame_samples: int = FRAME_SAMPLES,
                   block_frames: int = DEFAULT_BLOCK_FRAMES) -> DataFrame:
    """Threshold-run speech regions per recording, in 16 kHz samples.

    Scanning frames in order (``s = frame_samples * frame_idx``): a frame with
    ``prob >= threshold`` cancels any pending end and opens a region at ``s``
    if none is open.  While open, a frame with ``prob < neg_threshold``
    (default ``threshold - 0.15``) sets a pending end ``e = s`` if none is set,
    and once ``s - e >= min_silence`` the region closes at ``e``.  Regions
    longer than ``min_speech`` are kept; one still open at the end runs to the
    audio length.  Each region is then padded by ``pad`` on both sides, or by
    half the gap when neighbours are closer than twice the pad, and clamped to
    the audio.

    The sequential rule is restated over *runs*: frames at or above
    ``threshold`` (high) or below ``neg_threshold`` (low) with none of the other
    kind between them.  A low run closes the open region, at its first frame,
    exactly when its last frame lies ``min_silence`` or more after the first.
    Each block keeps its first and last run, which may go on in the next block,
    the low runs that close a region, and the high run after each low run kept.
    A recording thus sends on a few rows per region and block, not its frames.

    ``lengths`` is ``recording_id, length`` (see :func:`audio_length_16k`);
    recordings without a known length are skipped.
    Returns ``recording_id, start_sample, end_sample``.
    """
    neg = threshold - 0.15 if neg_threshold is None else neg_threshold
    min_speech = 16 * min_speech_ms
    min_silence = 16 * min_silence_ms
    pad = 16 * pad_ms

    kind = F.when(F.col("prob") >= threshold, F.lit(1)).when(F.col("prob") < neg, F.lit(0))
    frames = resolve_frames(frame_scores, block_frames).withColumn("high", kind).where(F.col("high").isNotNull())
    runs = _runs_that_matter(frames, min_silence, frame_samples)

    w = _by_recording("first")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    low_begins = (F.col("high") == 0) & ~F.col("_prev_high").eqNullSafe(F.lit(0))
    is_silence = (F.col("_low_end") - F.col("_low_start")) * F.lit(frame_samples) >= F.lit(min_silence)
    first_speech = F.coalesce(F.col("_heard"), F.lit(0)) == 0
    opens = (F.col("high") == 1) & (first_speech | ((F.col("_prev_high") == 0) & is_silence))
    marks = (
        runs.withColumn("_prev_high", F.lag("high").over(w)).withColumn("_heard", F.max("high").over(earlier))
        .withColumn("_low_start", F.last(F.when(low_begins, F.col("first")), ignorenulls=True).over(so_far))
        .withColumn("_low_end", F.last(F.when(F.col("high") == 0, F.col("last")), ignorenulls=True).over(so_far))
        .withColumn("_opens", F.coalesce(opens, F.lit(False)))
        .withColumn("_closed", F.when(F.col("_opens") | ((F.col("high") == 0) & is_silence), F.col("_low_start")))
        .withColumn("_final", F.lead("first").over(w).isNull())
        .where(F.col("_opens") | F.col("_final"))
    )
    regions = (
        marks.withColumn("_end", F.lead("_closed").over(w)).where("_opens")
        .join(lengths, KEY)
        .select(KEY, (F.col("first") * F.lit(frame_samples)).alias("start"),
                F.coalesce(F.col("_end") * F.lit(frame_samples), F.col("length")).alias("end"), "length")
        .where((F.col("end") - F.col("start")) > F.lit(min_speech))
    )
    w = _by_recording("start")
    regions = regions.withColumn("_prev_end", F.lag("end").over(w)).withColumn("_next_start", F.lead("start").over(w))
    gap_before = F.col("start") - F.col("_prev_end")
    gap_after = F.col("_next_start") - F.col("end")
    pad_before = F.when(F.col("_prev_end").isNull(), F.lit(pad)).when(
        gap_before < 2 * pad, F.floor(gap_before / 2)).otherwise(F.lit(pad))
    pad_after = F.when(F.col("_next_start").isNull(), F.lit(pad)).when(
        gap_after < 2 * pad, F.floor(gap_after / 2)).otherwise(F.lit(pad))
    return regions.select(
        KEY,
        F.greatest(F.lit(0), F.col("start") - pad_before).cast("long").alias("start_sample"),
        F.least(F.col("length"), F.col("end") + pad_after).cast("long").alias("end_sample"),
    )


def regions_to_tier(regions: DataFrame, unit: str = "samples", tier: str = "_vad") -> DataFrame:
    """Annotation rows with empty values from speech regions.

    ``unit='samples'``: bounds ``start_sample``/``end_sample`` at 16 kHz become
    ms by dividing by 16 and rounding half to even.  ``unit='seconds'``:
    ``start_s``/``end_s`` become ms by multiplying by 1000 and truncating.

    Returns ``recording_id, tier, start_ms, end_ms, value``.
    """
    if unit == "samples":
        start = F.bround(F.col("start_sample") / F.lit(16.0), 0).cast("long")
        end = F.bround(F.col("end_sample") / F.lit(16.0), 0).cast("long")
    elif unit == "seconds":
        start = (F.col("start_s") * F.lit(1000.0)).cast("long")
        end = (F.col("end_s") * F.lit(1000.0)).cast("long")
    else:
        raise ValueError(f"unit must be 'samples' or 'seconds', not {unit!r}")
    return regions.select(KEY, F.lit(tier).alias("tier"), start.alias("start_ms"), end.alias("end_ms"),
                          F.lit("").alias("value"))


def speech_summary(frame_scores: DataFrame, recordings: DataFrame, **binarize_args) -> DataFrame:
    """How much speech each recording holds: hysteresis regions in ms
    (truncated seconds), counted and summed per recording that has frames.

    Returns ``recording_id, n_regions, speech_ms, longest_ms, site``.
    """
    args = dict(onset=0.5, offset=0.5, min_on=0.0, min_off=0.0, hop_s=0.032, block_frames=DEFAULT_BLOCK_FRAMES)
    args.update(binarize_args)
    # Recordings without speech keep their row without bounds.
    regions = regions_to_tier(_binarize(frame_scores, **args), unit="seconds")
    per_rec = regions.groupBy(KEY).agg(
        F.count("start_ms").alias("n_regions"),
        F.sum(F.col("end_ms") - F.col("start_ms")).alias("speech_ms"),
        F.max(F.col("end_ms") - F.col("start_ms")).alias("longest_ms"),
    )
    return (
        per_rec.join(recordings.select(KEY, "site"), KEY, "left")
        .select(
            KEY,
            F.coalesce(F.col("n_regions"), F.lit(0)).cast("long").alias("n_regions"),
            F.coalesce(F.col("speech_ms"), F.lit(0)).cast("long").alias("speech_ms"),
            F.coalesce(F.col("longest_ms"), F.lit(0)).cast("long").alias("longest_ms"),
            "site",
        )
    )


def frame_coverage(frame_scores: DataFrame, recordings: DataFrame, frame_samples: int = FRAME_SAMPLES) -> DataFrame:
    """How completely each recording of known length is scored: frames
    expected from its 16 kHz length, distinct frames present, rows beyond one
    per frame (re-scored edges), and the share of expected frames present.
    Frames are counted per ``(recording_id, frame_idx)`` first, so a long
    recording is spread over many tasks.
    Returns ``recording_id, expected_frames, present_frames, duplicate_rows, coverage``."""
    per_frame = frame_scores.groupBy(KEY, "frame_idx").agg(F.count(F.lit(1)).alias("_rows"))
    lengths = audio_length_16k(recordings).withColumn(
        "expected_frames", F.ceil(F.col("length") / F.lit(frame_samples)).cast("long"))
    seen = (per_frame.join(lengths.select(KEY, "expected_frames"), KEY)
            .groupBy(KEY).agg(
                F.sum(F.when(F.col("frame_idx") < F.col("expected_frames"), 1).otherwise(0)).alias("_in_range"),
                F.sum(F.col("_rows") - 1).alias("_dups")))
    return (lengths.join(seen, KEY, "left")
            .select(KEY, "expected_frames",
                    F.coalesce(F.col("_in_range"), F.lit(0)).cast("long").alias("present_frames"),
                    F.coalesce(F.col("_dups"), F.lit(0)).cast("long").alias("duplicate_rows"))
            .withColumn("coverage", F.when(F.col("expected_frames") > 0,
                                           F.col("present_frames") / F.col("expected_frames"))))
