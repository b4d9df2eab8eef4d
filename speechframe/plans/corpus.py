"""Corpus jobs: segmentation, tier bookkeeping and annotation reports.

Each job reads the corpus tables under ``root`` (one Parquet folder per
table), runs one plan and returns its result.  Jobs that must leave a table
behind write it under ``out`` (a new folder in the session's checkpoint folder
when not given) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators import reports, segment, tiers
from speechframe.session import output_path
from speechframe.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def speech_rate_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Words per minute of transcribed speech per site and tier."""
    return reports.speech_rate_by_site(_t(spark, root, "annotations"), _t(spark, root, "recordings"))


def transcript_search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The recordings, and the places in them, where each word is spoken; written as a table."""
    index = reports.transcript_search_index(_t(spark, root, "annotations"))
    return write_parquet(index, output_path(spark, out, "transcript_index"))


def vad_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Missed and falsely detected speech at nine thresholds, against the speech that people marked."""
    return reports.vad_threshold_sweep(_t(spark, root, "frame_scores"), _t(spark, root, "annotations"))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- segmentation ------------------------------------------------------------

def speech_summary(spark: SparkSession, root: str) -> DataFrame:
    """How much speech each recording contains and in how many regions, from
    hysteresis segmentation of its frame scores."""
    return segment.speech_summary(_t(spark, root, "frame_scores"), _t(spark, root, "recordings"))


def binarize_scores(spark: SparkSession, root: str) -> DataFrame:
    """Hysteresis speech regions of every recording (onset and offset 0.5)."""
    return segment.binarize_scores(_t(spark, root, "frame_scores"))


def segment_speech(spark: SparkSession, root: str) -> DataFrame:
    """Threshold-run speech regions of every recording of known length."""
    lengths = segment.audio_length_16k(_t(spark, root, "recordings"))
    return segment.segment_speech(_t(spark, root, "frame_scores"), lengths)


def regions_to_tier(spark: SparkSession, root: str) -> DataFrame:
    """``_vad`` rows in ms from the threshold-run regions (samples / 16,
    rounded half to even)."""
    return segment.regions_to_tier(segment_speech(spark, root), unit="samples")


def dedupe_frame_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One score per frame, with the number of rows seen and whether re-scored
    copies disagree; written as the deduplicated frame table."""
    result = segment.dedupe_frames(_t(spark, root, "frame_scores"))
    return write_parquet(result, output_path(spark, out, "frame_scores_dedup"))


# -- tier bookkeeping ---------------------------------------------------------

def pair_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """Sidecar path and existence for every recording."""
    return tiers.pair_sidecars(_t(spark, root, "recordings"))


def check_inputs(spark: SparkSession, root: str, required_tier: str = "_vad") -> DataFrame:
    """Recordings that cannot enter a stage, with the reasons."""
    return tiers.check_inputs(_t(spark, root, "recordings"), _t(spark, root, "audio_chunks"), required_tier)


def pending_recordings(spark: SparkSession, root: str, tier: str = "_sli", overwrite: bool = False) -> DataFrame:
    """Recordings whose ``tier`` is still to be made."""
    return tiers.pending_recordings(_t(spark, root, "recordings"), tier, overwrite)


def corpus_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the recording listing; write the clean recordings and the
    quarantined rows (unreadable header or not a WAV) beside each other."""
    recordings = _t(spark, root, "recordings")
    checked = tiers.corpus_intake(recordings)
    base = output_path(spark, out, "intake")
    rejected = F.col("status").isin("no_header", "bad_extension")
    full = recordings.join(checked.select("recording_id", F.col("eaf_path").alias("derived_eaf_path"),
                                          "duration_ms", "status"), "recording_id")
    full.where(~rejected).write.mode("errorifexists").parquet(f"{base}/recordings_clean")
    full.where(rejected).write.mode("errorifexists").parquet(f"{base}/recordings_quarantine")
    return checked


def select_regions(spark: SparkSession, root: str, tier: str = "_sli", pattern: str = "eng") -> DataFrame:
    """Regions to transcribe: rows of ``tier`` whose value matches ``pattern``."""
    return tiers.select_regions(_t(spark, root, "annotations"), tier, pattern)


def attach_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """``_asr`` rows for the selected regions, using the corpus's own
    ``transcription`` tier as the transcripts."""
    annotations = _t(spark, root, "annotations")
    regions = tiers.select_regions(annotations)
    return tiers.attach_transcripts(regions, tiers.transcripts_by_bounds(annotations))


def drop_tier(spark: SparkSession, root: str, tier: str = "_vad", out: str | None = None) -> DataFrame:
    """Remove ``tier`` from recordings that already carry ``_sli`` (the
    segmentation tier is no longer needed once regions are labelled)."""
    annotations = _t(spark, root, "annotations")
    recordings = _t(spark, root, "recordings")
    processed = recordings.where(tiers.lists_tier("_sli")).select("recording_id")
    kept, listing = tiers.drop_tier(annotations, recordings, processed, tier)
    listing.select("recording_id", "tier_names").write.mode("errorifexists").parquet(
        output_path(spark, out, "tier_listing"))
    return kept


def upsert_tier(spark: SparkSession, root: str, tier: str = "_vad", out: str | None = None) -> DataFrame:
    """Replace ``tier`` with fresh threshold-run regions for every recording
    with frames and a known length, and clear it for every other recording
    with a sidecar; writes the merged annotation table."""
    annotations = _t(spark, root, "annotations").distinct()
    recordings = _t(spark, root, "recordings")
    regions = segment_speech(spark, root)
    new = tiers.new_annotation_ids(segment.regions_to_tier(regions, unit="samples", tier=tier), tier)
    lengths = segment.audio_length_16k(recordings)
    framed = _t(spark, root, "frame_scores").select("recording_id").distinct().join(lengths, "recording_id")
    processed = framed.select("recording_id").unionByName(
        recordings.where(F.col("eaf_exists")).select("recording_id")).distinct()
    merged, listing = tiers.upsert_tier(annotations, tiers.tier_listing(recordings), new, processed, tier)
    base = output_path(spark, out, "upsert")
    listing.write.mode("errorifexists").parquet(f"{base}/tiers")
    return write_parquet(merged, f"{base}/annotations")


# -- reports -----------------------------------------------------------------

def tier_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per tier name: sidecars listing it, empty listings, annotations."""
    return reports.tier_inventory(_t(spark, root, "recordings"), _t(spark, root, "annotations"))


def corpus_hours_report(spark: SparkSession, root: str) -> DataFrame:
    """Per site and speaker: recordings, hours, and hours per stage tier."""
    return reports.corpus_hours_report(_t(spark, root, "recordings"))


def approx_region_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate region-duration quantiles per tier, for segmentation limits."""
    return reports.region_duration_quantiles(_t(spark, root, "annotations"))


def validate_annotations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine bad annotation rows with a reason; write the quarantine and
    the clean annotations."""
    quarantine, clean = reports.validate_annotations(_t(spark, root, "annotations"), _t(spark, root, "recordings"))
    base = output_path(spark, out, "validated")
    clean.write.mode("errorifexists").parquet(f"{base}/annotations_clean")
    return write_parquet(quarantine, f"{base}/annotations_quarantine")


def vad_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of human-marked speech by the ``_vad`` tier, per recording."""
    return reports.vad_agreement(_t(spark, root, "annotations"))


def language_time_share(spark: SparkSession, root: str) -> DataFrame:
    """Per site and language: labelled speech time and its share."""
    return reports.language_time_share(_t(spark, root, "annotations"), _t(spark, root, "recordings"))


def code_switch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per recording: label changes between consecutive ``_sli`` regions."""
    return reports.code_switch_counts(_t(spark, root, "annotations"))


def speech_rate(spark: SparkSession, root: str) -> DataFrame:
    """Words per minute per recording in the ``_asr`` and ``transcription`` tiers."""
    return reports.speech_rate(_t(spark, root, "annotations"))


def sli_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Checked against predicted language labels over regions with equal bounds."""
    return reports.confusion_matrix(reports.label_pairs(_t(spark, root, "annotations")))


def classification_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per-language precision, recall and F1 of ``_sli`` against ``lang``."""
    return reports.classification_scores(reports.label_pairs(_t(spark, root, "annotations")))


def transcription_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per site: segmented recordings still without any transcript, and their speech time."""
    return reports.transcription_backlog(_t(spark, root, "annotations"), _t(spark, root, "recordings"))


def frame_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per recording of known length: expected and present frames, re-scored duplicates and coverage."""
    return segment.frame_coverage(_t(spark, root, "frame_scores"), _t(spark, root, "recordings"))


def language_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per site, month and language label: labelled speech time and its share of the site-month."""
    return reports.language_share_by_month(_t(spark, root, "annotations"), _t(spark, root, "recordings"))
