"""Tier management: which recordings a stage must process, and how a stage's
output tier replaces the old one.

A sidecar lists its tiers in ``recordings.tier_names`` (empty tiers included);
``annotations`` holds the rows.  Every function here is a relational plan:
filters, anti and semi joins, unions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.functions.text import extension, replace_extension

KEY = "recording_id"


def lists_tier(tier: str):
    """True when the sidecar exists and lists ``tier`` exactly (empty or not)."""
    return F.col("eaf_exists") & F.coalesce(F.array_contains(F.col("tier_names"), F.lit(tier)), F.lit(False))


def sidecar_path(wav_path) -> "F.Column":
    """The sidecar path of a WAV: the last extension replaced by ``eaf``."""
    return replace_extension(wav_path, "eaf")


def pair_sidecars(recordings: DataFrame) -> DataFrame:
    """Derive each recording's sidecar path from its WAV path and say whether a
    listed, existing sidecar has that path (exact comparison).

    Returns ``recording_id, wav_path, eaf_path, eaf_exists``.
    """
    derived = recordings.select(KEY, "wav_path", sidecar_path(F.col("wav_path")).alias("eaf_path"))
    existing = recordings.where(F.col("eaf_exists")).select(F.col("eaf_path").alias("_found")).distinct()
    return (
        derived.join(existing, derived["eaf_path"] == existing["_found"], "left")
        .select(KEY, "wav_path", "eaf_path", F.col("_found").isNotNull().alias("eaf_exists"))
    )


def check_inputs(recordings: DataFrame, audio: DataFrame, required_tier: str = "_vad") -> DataFrame:
    """Recordings that cannot enter a stage, one row per reason:
    ``no_audio`` (no audio rows), ``no_sidecar``, ``no_tier`` (a sidecar that
    does not list ``required_tier``).  Returns ``recording_id, reason``."""
    with_audio = audio.select(KEY).distinct()
    no_audio = recordings.join(with_audio, KEY, "left_anti").select(KEY, F.lit("no_audio").alias("reason"))
    no_sidecar = recordings.where(~F.col("eaf_exists")).select(KEY, F.lit("no_sidecar").alias("reason"))
    no_tier = recordings.where(F.col("eaf_exists") & ~lists_tier(required_tier)).select(
        KEY, F.lit("no_tier").alias("reason"))
    return no_audio.unionByName(no_sidecar).unionByName(no_tier)


def pending_recordings(recordings: DataFrame, tier: str, overwrite: bool = False) -> DataFrame:
    """Recordings whose ``tier`` must still be made.

    A recording whose sidecar already lists the tier is skipped, even when the
    tier is empty, unless ``overwrite``; then every recording is pending and
    ``clear_tier`` says the old tier must be emptied first.
    Returns ``recording_id, has_sidecar, clear_tier``.
    """
    listed = lists_tier(tier)
    rows = recordings if overwrite else recordings.where(~listed)
    return rows.select(KEY, F.col("eaf_exists").alias("has_sidecar"),
                       (F.lit(overwrite) & listed).alias("clear_tier"))


def tier_listing(recordings: DataFrame) -> DataFrame:
    """``recording_id, tier``: one row per tier listed by an existing sidecar."""
    return (
        recordings.where(F.col("eaf_exists"))
        .select(KEY, F.explode("tier_names").alias("tier"))
        .distinct()
    )


def upsert_tier(annotations: DataFrame, listing: DataFrame, new_rows: DataFrame, processed: DataFrame,
                tier: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``tier`` of every processed recording by ``new_rows``.

    Rows of the tier belonging to processed recordings are removed, every other
    row is kept, and the new rows are added.  The listing gains the tier for
    every processed recording, even one that receives no rows, so a rerun skips
    it.  Returns ``(annotations, listing)``.
    """
    done = processed.select(KEY).distinct().withColumn("_tier", F.lit(tier))
    kept = annotations.join(done, (annotations[KEY] == done[KEY]) & (annotations["tier"] == done["_tier"]),
                            "left_anti")
    merged = kept.unionByName(new_rows.select(*annotations.columns))
    new_listing = listing.unionByName(done.select(KEY, F.col("_tier").alias("tier"))).distinct()
    return merged, new_listing


def drop_tier(annotations: DataFrame, recordings: DataFrame, processed: DataFrame,
              tier: str) -> tuple[DataFrame, DataFrame]:
    """Remove ``tier`` and its rows from the processed recordings.

    Returns ``(annotations, recordings)`` with the tier also removed from the
    processed recordings' ``tier_names``.
    """
    done = processed.select(KEY).distinct().withColumn("_tier", F.lit(tier))
    kept = annotations.join(done, (annotations[KEY] == done[KEY]) & (annotations["tier"] == done["_tier"]),
                            "left_anti")
    flagged = processed.select(KEY).distinct().withColumn("_processed", F.lit(True))
    listing = (
        recordings.join(flagged, KEY, "left")
        .withColumn("tier_names", F.when(F.col("_processed"), F.array_remove("tier_names", tier))
                    .otherwise(F.col("tier_names")))
        .drop("_processed")
    )
    return kept, listing


def select_regions(annotations: DataFrame, tier: str = "_sli", pattern: str = "eng") -> DataFrame:
    """Distinct rows of ``tier`` whose value contains a match of the Java
    regular expression ``pattern`` (unanchored, case-sensitive).

    Returns ``recording_id, annotation_id, start_ms, end_ms, value``.
    """
    return (
        annotations.where((F.col("tier") == tier) & F.col("value").isNotNull() & F.col("value").rlike(pattern))
        .select(KEY, "annotation_id", "start_ms", "end_ms", "value")
        .distinct()
    )


def attach_transcripts(regions: DataFrame, texts: DataFrame, keep_label: str | None = "eng") -> DataFrame:
    """One output row per region: its transcript when its label equals
    ``keep_label`` exactly (``None`` keeps every label), else ``''``.

    ``texts`` holds ``recording_id, start_ms, end_ms, text``, at most one row
    per region bounds.  A kept region without a transcript gets null.
    Returns ``recording_id, start_ms, end_ms, value``.
    """
    joined = regions.join(texts, [KEY, "start_ms", "end_ms"], "left")
    keep = F.lit(True) if keep_label is None else (F.col("value") == F.lit(keep_label))
    return joined.select(KEY, "start_ms", "end_ms", F.when(keep, F.col("text")).otherwise(F.lit("")).alias("value"))


def transcripts_by_bounds(annotations: DataFrame, tier: str = "transcription") -> DataFrame:
    """The ``tier`` value per region bounds (lowest annotation id when several):
    a stand-in for a recogniser's output that is already in the corpus."""
    return (
        annotations.where(F.col("tier") == tier).distinct()
        .groupBy(KEY, "start_ms", "end_ms")
        .agg(F.min_by("value", "annotation_id").alias("text"))
    )


def new_annotation_ids(rows: DataFrame, tier: str) -> DataFrame:
    """Give new rows ids that cannot clash with existing ``a<n>`` ids: the tier
    name's hash and the bounds, which are distinct within one stage's output."""
    tag = F.substring(F.md5(F.lit(tier)), 1, 8)
    return rows.withColumn("annotation_id", F.concat(F.lit("t"), tag, F.lit("_"), F.col("start_ms").cast("string"),
                                                     F.lit("_"), F.col("end_ms").cast("string")))


def corpus_intake(recordings: DataFrame) -> DataFrame:
    """Validate the recording listing.

    One row per recording: ``recording_id, eaf_path`` (last extension, any
    case, replaced by ``.eaf``), ``has_sidecar``, ``duration_ms``
    (``n_samples * 1000 div sample_rate``) and ``status``: ``ok`` or the first
    failing check of ``no_header`` (rate, channels or length unknown),
    ``bad_extension`` (not ``wav`` in any case), ``no_sidecar``.
    """
    no_header = F.col("sample_rate").isNull() | F.col("channels").isNull() | F.col("n_samples").isNull()
    bad_ext = F.lower(extension("wav_path")) != F.lit("wav")
    status = (F.when(no_header, "no_header").when(bad_ext, "bad_extension")
              .when(~F.col("eaf_exists"), "no_sidecar").otherwise("ok"))
    duration = F.when(F.col("sample_rate") > 0, F.expr("n_samples * 1000 div sample_rate"))
    return recordings.select(
        KEY, sidecar_path(F.col("wav_path")).alias("eaf_path"), F.col("eaf_exists").alias("has_sidecar"),
        duration.cast("long").alias("duration_ms"), status.alias("status"),
    )
