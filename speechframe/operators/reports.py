"""Corpus reports over recordings and annotation tiers.

All are aggregations with partial (map-side) combining, so a skewed site,
speaker or tier costs no more than its share of rows.  Interval arithmetic
(unions, overlaps) uses the block-split scans of
:mod:`speechframe.functions.scan` instead of one window per recording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechframe.functions.joins import join_small
from speechframe.functions.numeric import round_half_even, safe_divide
from speechframe.functions.scan import BLOCK, next_value, previous_value, running_max, running_sums, with_block
from speechframe.functions.text import prepared_words, strip_ws, words
from speechframe.operators.segment import binarize_scores, resolve_frames
from speechframe.operators.tiers import tier_listing

KEY = "recording_id"
#: Milliseconds per scan block for interval sweeps (about 17 minutes).
BLOCK_MS = 1 << 20


def tier_inventory(recordings: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per listed tier name: sidecars listing it, listed tiers holding no
    annotation, and distinct annotations in listed tiers.
    Returns ``tier, n_recordings, n_empty, n_annotations``."""
    listing = tier_listing(recordings)
    per_pair = annotations.distinct().groupBy(KEY, "tier").agg(F.count(F.lit(1)).alias("_n"))
    return (
        listing.join(per_pair, [KEY, "tier"], "left")
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("n_recordings"),
            F.sum(F.when(F.col("_n").isNull(), 1).otherwise(0)).cast("long").alias("n_empty"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_annotations"),
        )
    )


def hours(recordings: DataFrame):
    """Hours of audio of a recording; an unreadable header counts 0."""
    return F.coalesce(F.col("n_samples") / F.col("sample_rate") / F.lit(3600.0), F.lit(0.0))


def corpus_hours_report(recordings: DataFrame) -> DataFrame:
    """Per site and speaker: recordings, hours, and hours whose sidecar exists
    or lists each stage's tier (``_vad``, ``_sli``, ``_asr``)."""
    h = hours(recordings)

    def with_tier(t):
        return F.sum(F.when(F.coalesce(F.array_contains("tier_names", t), F.lit(False)), h).otherwise(0.0))

    return recordings.groupBy("site", "speaker").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.sum(h).alias("hours"),
        F.sum(F.when(F.col("eaf_exists"), h).otherwise(0.0)).alias("hours_with_sidecar"),
        with_tier("_vad").alias("hours_vad"),
        with_tier("_sli").alias("hours_sli"),
        with_tier("_asr").alias("hours_asr"),
    )


def region_duration_quantiles(annotations: DataFrame, qs=(0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per tier (Greenwald-Khanna sketch via
    ``percentile_approx``, rank error about ``1 / accuracy``) with exact counts.
    Returns ``tier, q, n, duration_ms``."""
    dur = (annotations.distinct().where(F.col("end_ms") > F.col("start_ms"))
           .select("tier", (F.col("end_ms") - F.col("start_ms")).alias("d")))
    agg = dur.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", list(qs), accuracy).alias("_v"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select("tier", "n", F.arrays_zip(qarr.alias("q"), F.col("_v").alias("v")).alias("_z")).select(
        "tier", F.explode("_z").alias("_e"), "n").select(
        "tier", F.col("_e.q").alias("q"), "n", F.col("_e.v").cast("long").alias("duration_ms"))


def validate_annotations(annotations: DataFrame, recordings: DataFrame,
                         free_overlap_tiers=("speech",)) -> tuple[DataFrame, DataFrame]:
    """Check annotation rows before export.

    Checks, first failure reported: ``duplicate`` (a copy of an earlier
    identical row; the first copy passes), ``bad_bounds`` (negative start or
    empty/inverted interval), ``past_end`` (ends after the audio, when its
    length is known), ``null_value``, ``overlap`` (outside
    ``free_overlap_tiers``, overlaps a row of the same recording and tier that
    passed the other checks and comes earlier by ``(start_ms, annotation_id)``).

    Returns ``(quarantine, clean)``: quarantine has ``recording_id, tier,
    annotation_id, start_ms, end_ms, reason``; clean has the passing rows.
    """
    cols = [KEY, "tier", "annotation_id", "start_ms", "end_ms", "value"]
    counted = annotations.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    dups = (counted.where(F.col("_copies") > 1)
            .select(*cols, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_k"))
            .withColumn("reason", F.lit("duplicate")).drop("_k"))
    lengths = recordings.select(KEY, (F.col("n_samples") * F.lit(1000.0) / F.col("sample_rate")).alias("_len_ms"))
    rows = counted.drop("_copies").join(lengths, KEY, "left")
    first = (F.when((F.col("start_ms") < 0) | (F.col("end_ms") <= F.col("start_ms")), "bad_bounds")
             .when(F.col("_len_ms").isNotNull() & (F.col("end_ms") > F.col("_len_ms")), "past_end")
             .when(F.col("value").isNull(), "null_value"))
    rows = rows.withColumn("reason", first).drop("_len_ms")
    candidates = rows.where(F.col("reason").isNull())
    checked = with_block(candidates, "start_ms", BLOCK_MS)
    order = F.struct("start_ms", "annotation_id")
    checked = running_max(checked, [KEY, "tier"], order, F.col("end_ms"), "_reach", inclusive=False)
    overlaps = (~F.col("tier").isin(*free_overlap_tiers)) & (F.coalesce(F.col("_reach"), F.lit(-1)) > F.col("start_ms"))
    checked = checked.withColumn("reason", F.when(overlaps, F.lit("overlap"))).drop("_reach", "_block")
    out_cols = [KEY, "tier", "annotation_id", "start_ms", "end_ms", "reason"]
    quarantine = (dups.select(*out_cols)
                  .unionByName(rows.where(F.col("reason").isNotNull()).select(*out_cols))
                  .unionByName(checked.where(F.col("reason").isNotNull()).select(*out_cols)))
    clean = checked.where(F.col("reason").isNull()).select(*cols)
    return quarantine, clean


def _interval_lengths(annotations: DataFrame, tier_a: str, tier_b: str) -> DataFrame:
    """Per recording: lengths of the union of ``tier_a`` intervals, of
    ``tier_b`` intervals, and of their intersection, by a sweep over interval
    edges (coverage counts from running sums)."""
    rows = (annotations.where(F.col("tier").isin(tier_a, tier_b) & (F.col("end_ms") > F.col("start_ms")))
            .select(KEY, "tier", "start_ms", "end_ms"))
    a = F.when(F.col("tier") == tier_a, 1).otherwise(0)
    b = F.when(F.col("tier") == tier_b, 1).otherwise(0)
    edges = rows.select(KEY, F.explode(F.array(
        F.struct(F.col("start_ms").alias("t"), a.alias("da"), b.alias("db")),
        F.struct(F.col("end_ms").alias("t"), (-a).alias("da"), (-b).alias("db")))).alias("_e"))
    edges = (edges.select(KEY, "_e.*").groupBy(KEY, "t")
             .agg(F.sum("da").alias("da"), F.sum("db").alias("db")))
    edges = with_block(edges, "t", BLOCK_MS)
    edges = running_sums(edges, [KEY], "t", {"ca": F.col("da"), "cb": F.col("db")})
    edges = next_value(edges, [KEY], "t", F.col("t"), "t_next")
    seg = F.coalesce(F.col("t_next") - F.col("t"), F.lit(0))
    return edges.groupBy(KEY).agg(
        F.sum(F.when(F.col("ca") > 0, seg).otherwise(0)).cast("long").alias("a_ms"),
        F.sum(F.when(F.col("cb") > 0, seg).otherwise(0)).cast("long").alias("b_ms"),
        F.sum(F.when((F.col("ca") > 0) & (F.col("cb") > 0), seg).otherwise(0)).cast("long").alias("ab_ms"),
    )


def vad_agreement(annotations: DataFrame, human_tier: str = "speech", vad_tier: str = "_vad") -> DataFrame:
    """Per recording with both tiers non-empty: human speech time, detected
    time, their overlap, recall (share of human time detected) and precision
    (share of detected time that is human speech); overlapping or repeated
    intervals count once.
    Returns ``recording_id, human_ms, vad_ms, both_ms, recall, precision``."""
    lengths = _interval_lengths(annotations, human_tier, vad_tier)
    return lengths.where((F.col("a_ms") > 0) & (F.col("b_ms") > 0)).select(
        KEY, F.col("a_ms").alias("human_ms"), F.col("b_ms").alias("vad_ms"), F.col("ab_ms").alias("both_ms"),
        (F.col("ab_ms") / F.col("a_ms")).alias("recall"), (F.col("ab_ms") / F.col("b_ms")).alias("precision"))


def normalized_label(value) -> "F.Column":
    """A language label compared loosely: trimmed and lower-cased."""
    return F.lower(strip_ws(value))


def language_time_share(annotations: DataFrame, recordings: DataFrame, tier: str = "_sli") -> DataFrame:
    """Per site and language label: regions, total time and share of the
    site's labelled time.  Returns ``site, label, n_regions, total_ms, share``."""
    rows = (annotations.where((F.col("tier") == tier) & F.col("value").isNotNull()
                              & (F.col("end_ms") > F.col("start_ms"))).distinct()
            .join(recordings.select(KEY, "site"), KEY, "left")
            .select("site", normalized_label(F.col("value")).alias("label"),
                    (F.col("end_ms") - F.col("start_ms")).alias("d")))
    per = rows.groupBy("site", "label").agg(F.count(F.lit(1)).alias("n_regions"), F.sum("d").alias("total_ms"))
    # ``per`` has one row per (site, label): a window by site is small.
    site_ms = F.sum("total_ms").over(Window.partitionBy("site"))
    return per.select("site", "label", "n_regions", "total_ms", (F.col("total_ms") / site_ms).alias("share"))


def code_switch_counts(annotations: DataFrame, tier: str = "_sli") -> DataFrame:
    """Per recording: labelled regions, changes of label between consecutive
    regions (by start, end, id) and distinct labels.
    Returns ``recording_id, n_regions, n_switches, n_languages``."""
    rows = (annotations.where((F.col("tier") == tier) & F.col("value").isNotNull()).distinct()
            .select(KEY, "start_ms", "end_ms", "annotation_id", normalized_label(F.col("value")).alias("label")))
    rows = with_block(rows, "start_ms", BLOCK_MS)
    order = F.struct("start_ms", "end_ms", "annotation_id")
    rows = previous_value(rows, [KEY], order, F.col("label"), "_prev")
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.sum(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("label")), 1).otherwise(0))
        .cast("long").alias("n_switches"),
        F.count_distinct("label").alias("n_languages"),
    )


def speech_rate(annotations: DataFrame, tiers=("_asr", "transcription")) -> DataFrame:
    """Words per minute of transcribed speech per recording and tier.
    Returns ``recording_id, tier, n_regions, n_words, speech_ms, words_per_minute``."""
    rows = (annotations.where(F.col("tier").isin(*tiers) & F.col("value").isNotNull()
                              & (strip_ws(F.col("value")) != "") & (F.col("end_ms") > F.col("start_ms")))
            .distinct())
    per = rows.groupBy(KEY, "tier").agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.sum(F.size(words(F.col("value")))).cast("long").alias("n_words"),
        F.sum(F.col("end_ms") - F.col("start_ms")).cast("long").alias("speech_ms"),
    )
    return per.withColumn("words_per_minute", F.col("n_words") * F.lit(60000.0) / F.col("speech_ms"))


def speech_rate_by_site(annotations: DataFrame, recordings: DataFrame, tiers=("_asr", "transcription")) -> DataFrame:
    """Words per minute of all transcribed speech of a site, per tier.  Returns
    ``site, tier, n_recordings, n_regions, n_words, speech_ms, words_per_minute``."""
    per = speech_rate(annotations, tiers).join(recordings.select(KEY, "site").distinct(), KEY)
    sums = per.groupBy("site", "tier").agg(
        F.count_distinct(KEY).alias("n_recordings"), *[F.sum(c).alias(c) for c in ("n_regions", "n_words", "speech_ms")])
    return sums.withColumn("words_per_minute", F.col("n_words") * F.lit(60000.0) / F.col("speech_ms"))


def transcript_search_index(annotations: DataFrame, tiers=("_asr", "transcription")) -> DataFrame:
    """Where each word is spoken: ``word, recording_id, tier, n_hits, start_ms``, the last
    being the start times of the annotations that hold it.  Case and punctuation don't matter."""
    rows = annotations.where(F.col("tier").isin(*tiers) & F.col("value").isNotNull()).distinct()
    hits = rows.select(KEY, "tier", "start_ms", F.explode(prepared_words("value")).alias("word"))
    return hits.groupBy("word", KEY, "tier").agg(
        F.count(F.lit(1)).alias("n_hits"), F.array_sort(F.collect_set("start_ms")).alias("start_ms"))


def _threshold_turns(frame_scores: DataFrame, thresholds) -> DataFrame:
    """For each threshold, the frames on another side of it than the frame before, and the first and last frame of
    each block.  Returns ``recording_id, frame_idx, threshold, side``: 1.0 above, 0.0 below, 0.5 at the threshold."""
    def side(prob, threshold):
        return F.when(prob > threshold, 1.0).when(prob < threshold, 0.0).otherwise(0.5)

    w = Window.partitionBy(KEY, BLOCK).orderBy("frame_idx")
    frames = resolve_frames(frame_scores).withColumns({"_before": F.lag("prob").over(w), "_last": F.lead("frame_idx").over(w).isNull()})
    turned = F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: F.col("_last") | F.col("_before").isNull()
                      | (side(F.col("prob"), t) != side(F.col("_before"), t)))
    return frames.select(KEY, "frame_idx", "prob", F.explode(turned).alias("threshold")).select(
        KEY, "frame_idx", "threshold", side(F.col("prob"), F.col("threshold")).alias("side"))


def vad_threshold_sweep(frame_scores: DataFrame, annotations: DataFrame, human_tier: str = "speech",
                        thresholds=tuple(i / 10 for i in range(1, 10)), hop_ms: int = 32) -> DataFrame:
    """Detected against marked speech at each threshold, over the recordings that have both
    frames and marked speech.

    All thresholds share one segmentation: each frame is turned into above, at or below
    the threshold, and a recording's frames at one threshold count as a recording.  Only
    frames at which a threshold's side can change are repeated for it.
    Returns ``threshold, n_recordings, marked_ms, missed_ms, false_alarm_ms, error_rate, is_best``.
    """
    marked = annotations.where((F.col("tier") == human_tier) & (F.col("end_ms") > F.col("start_ms"))).select(KEY, "start_ms", "end_ms")
    frames = join_small(frame_scores, marked.select(KEY).distinct(), KEY, "left_semi")
    marked = marked.join(frames.select(KEY).distinct(), KEY, "left_semi")
    key = F.struct("threshold", KEY).alias(KEY)
    regions = binarize_scores(_threshold_turns(frames, thresholds).select(key, "frame_idx", F.col("side").alias("prob")))
    at = lambda frame: (F.col(frame) * hop_ms + hop_ms // 2).cast("long")
    rows = regions.select(KEY, F.lit("detected").alias("tier"), at("start_frame").alias("start_ms"), at("end_frame").alias("end_ms"))
    threshold = F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("threshold")
    rows = rows.unionByName(marked.select("*", threshold).select(key, F.lit("marked").alias("tier"), "start_ms", "end_ms"))
    lengths = _interval_lengths(rows, "marked", "detected")
    per = lengths.groupBy(F.col(f"{KEY}.threshold").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n_recordings"), F.sum("a_ms").alias("marked_ms"),
        F.sum(F.col("a_ms") - F.col("ab_ms")).alias("missed_ms"), F.sum(F.col("b_ms") - F.col("ab_ms")).alias("false_alarm_ms"))
    per = per.withColumn("error_rate", (F.col("missed_ms") + F.col("false_alarm_ms")) / F.col("marked_ms"))
    # One row per threshold: this window is small.
    best = F.min(F.struct("error_rate", "threshold")).over(Window.partitionBy(F.lit(0)))
    return per.withColumn("is_best", F.col("threshold") == best["threshold"]).withColumn(
        "threshold", F.col("threshold").cast("decimal(2,1)"))


def label_pairs(annotations: DataFrame, truth_tier: str = "lang", predicted_tier: str = "_sli") -> DataFrame:
    """``truth, predicted`` per pair of a checked and a predicted region of the
    same recording with identical bounds (distinct rows, non-null values)."""
    def side(tier, name):
        return (annotations.where((F.col("tier") == tier) & F.col("value").isNotNull()).distinct()
                .select(KEY, "start_ms", "end_ms", F.col("value").alias(name)))
    return side(truth_tier, "truth").join(side(predicted_tier, "predicted"), [KEY, "start_ms", "end_ms"]).select(
        "truth", "predicted")


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """``truth, predicted, n`` for every label pair that occurs."""
    return pairs.groupBy("truth", "predicted").agg(F.count(F.lit(1)).alias("n"))


def classification_scores(pairs: DataFrame, label_col: str = "label") -> DataFrame:
    """Per-class precision, recall and F1 (0 on division by zero) from
    ``truth, predicted`` pairs, plus a ``__weighted__`` row: support-weighted
    means, F1 rounded half to even to 3 places.
    Returns ``label, precision, recall, f1, support``."""
    cm = confusion_matrix(pairs)
    tp = cm.where(F.col("truth") == F.col("predicted")).select(F.col("truth").alias(label_col), F.col("n").alias("tp"))
    true_n = cm.groupBy(F.col("truth").alias(label_col)).agg(F.sum("n").alias("support"))
    pred_n = cm.groupBy(F.col("predicted").alias(label_col)).agg(F.sum("n").alias("n_pred"))
    per = (true_n.join(pred_n, label_col, "full").join(tp, label_col, "left")
           .select(label_col,
                   F.coalesce("tp", F.lit(0)).alias("tp"),
                   F.coalesce("support", F.lit(0)).cast("long").alias("support"),
                   F.coalesce("n_pred", F.lit(0)).alias("n_pred")))
    per = (per.withColumn("precision", safe_divide(F.col("tp"), F.col("n_pred")))
           .withColumn("recall", safe_divide(F.col("tp"), F.col("support")))
           .withColumn("f1", safe_divide(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall"))))
    per = per.select(label_col, "precision", "recall", "f1", "support")
    weighted = per.agg(
        F.lit("__weighted__").alias(label_col),
        safe_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision"),
        safe_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall"),
        safe_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1"),
        F.coalesce(F.sum("support"), F.lit(0)).cast("long").alias("support"),
    ).withColumn("f1", round_half_even(F.col("f1"), 3))
    return per.unionByName(weighted)


def weighted_f1(pairs: DataFrame, by: list[str], places: int | None = 3) -> DataFrame:
    """Support-weighted F1 per group of ``truth, predicted`` pairs (per-class
    F1 is 0 on division by zero), rounded half to even.
    Returns the group columns with ``f1``."""
    cm = pairs.groupBy(*by, "truth", "predicted").agg(F.count(F.lit(1)).alias("n"))
    tp = cm.where(F.col("truth") == F.col("predicted")).select(*by, F.col("truth").alias("label"), F.col("n").alias("tp"))
    true_n = cm.groupBy(*by, F.col("truth").alias("label")).agg(F.sum("n").alias("support"))
    pred_n = cm.groupBy(*by, F.col("predicted").alias("label")).agg(F.sum("n").alias("n_pred"))
    per = (true_n.join(pred_n, [*by, "label"], "full").join(tp, [*by, "label"], "left")
           .select(*by, "label", F.coalesce("tp", F.lit(0)).alias("tp"),
                   F.coalesce("support", F.lit(0)).alias("support"), F.coalesce("n_pred", F.lit(0)).alias("n_pred")))
    p = safe_divide(F.col("tp"), F.col("n_pred"))
    r = safe_divide(F.col("tp"), F.col("support"))
    per = per.withColumn("_f1", safe_divide(2 * p * r, p + r))
    out = per.groupBy(*by).agg(safe_divide(F.sum(F.col("_f1") * F.col("support")), F.sum("support")).alias("f1"))
    return out.withColumn("f1", round_half_even(F.col("f1"), places)) if places is not None else out


def transcription_backlog(annotations: DataFrame, recordings: DataFrame, vad_tier: str = "_vad",
                          transcript_tiers=("_asr", "transcription")) -> DataFrame:
    """Per site: recordings whose speech is segmented (``vad_tier`` rows with
    positive length) but that have no non-blank transcript in any of
    ``transcript_tiers``, and their segmented speech time (distinct rows).
    Returns ``site, n_recordings, vad_ms``."""
    rows = annotations.distinct()
    speech = (rows.where((F.col("tier") == vad_tier) & (F.col("end_ms") > F.col("start_ms")))
              .groupBy(KEY).agg(F.sum(F.col("end_ms") - F.col("start_ms")).alias("vad_ms")))
    transcribed = rows.where(F.col("tier").isin(*transcript_tiers) & F.col("value").isNotNull()
                             & (strip_ws(F.col("value")) != "")).select(KEY).distinct()
    waiting = speech.join(transcribed, KEY, "left_anti").join(recordings.select(KEY, "site"), KEY, "left")
    return waiting.groupBy("site").agg(F.count(F.lit(1)).alias("n_recordings"),
                                       F.sum("vad_ms").cast("long").alias("vad_ms"))


def language_share_by_month(annotations: DataFrame, recordings: DataFrame, tier: str = "_sli") -> DataFrame:
    """Per site, month of recording and language label (trimmed, lower-cased):
    labelled regions, their time, and the share of that site-month's labelled
    time, to watch labelling drift as sessions arrive.  Recordings without a
    recording time form their own (null) month.
    Returns ``site, month, label, n_regions, total_ms, share``."""
    rows = (annotations.where((F.col("tier") == tier) & F.col("value").isNotNull()
                              & (F.col("end_ms") > F.col("start_ms"))).distinct()
            .join(recordings.select(KEY, "site", F.date_trunc("month", F.col("recorded_at")).alias("month")), KEY, "left")
            .select("site", F.col("month").cast("timestamp_ntz").alias("month"),
                    normalized_label(F.col("value")).alias("label"), (F.col("end_ms") - F.col("start_ms")).alias("d")))
    per = rows.groupBy("site", "month", "label").agg(F.count(F.lit(1)).alias("n_regions"),
                                                     F.sum("d").alias("total_ms"))
    # One row per (site, month, label): a window by site and month is small.
    month_ms = F.sum("total_ms").over(Window.partitionBy("site", "month"))
    return per.select("site", "month", "label", "n_regions", "total_ms", (F.col("total_ms") / month_ms).alias("share"))
