"""Annotating a corpus: voice activity, language and transcript tiers.

Each stage works on the recordings still pending for its output tier (a
sidecar that already lists the tier, even empty, is skipped unless
overwriting), adds its rows, lists the tier for every processed recording,
writes the sidecars of those recordings, and saves the updated recording
listing and annotation table under ``state``.  Running a stage again on its
own state adds nothing; after a stop, a rerun processes only what is still
pending.  Tier names are parameters.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators import audio, decode, langid, models, segment, tiers
from speechframe.plans.langid import clip_audio_embeddings
from speechframe.session import cut_lineage, output_path, path_exists, rename_path, scratch_path
from speechframe.sources import eaf
from speechframe.sources.results import store_results
from speechframe.sources.tables import read_table

CORPUS_ROOT = "/corpus"
ANN_COLS = ["recording_id", "tier", "annotation_id", "start_ms", "end_ms", "value"]


class CorpusState:
    """The recording listing and annotation table a run starts from and
    leaves behind, falling back to the corpus tables when the state is new.

    Both tables of a save lie in one folder ``<state>/version-N``, which appears
    by a single rename, so a stopped run never leaves one without the other.
    """

    def __init__(self, spark: SparkSession, root: str, state: str):
        self.spark, self.root, self.state = spark, root, state

    def _version(self, n: int) -> str:
        return os.path.join(self.state, f"version-{n}")

    def _latest(self) -> int:
        """Number of the last version saved; 0 if there is none."""
        n = 0
        while path_exists(self.spark, self._version(n + 1)):
            n += 1
        return n

    def _table(self, name: str) -> DataFrame:
        n = self._latest()
        if n:
            return self.spark.read.parquet(os.path.join(self._version(n), name))
        return read_table(self.spark, self.root, name).distinct()

    def recordings(self) -> DataFrame:
        return self._table("recordings")

    def annotations(self) -> DataFrame:
        return self._table("annotations")

    def save(self, recordings: DataFrame, annotations: DataFrame) -> None:
        """Write both tables, then make them the next version."""
        unfinished = os.path.join(self.state, f"unfinished-{uuid.uuid4().hex}")
        recordings.write.parquet(os.path.join(unfinished, "recordings"))
        annotations.write.parquet(os.path.join(unfinished, "annotations"))
        rename_path(self.spark, unfinished, self._version(self._latest() + 1))


def _apply_stage(st: CorpusState, tier: str, new_rows: DataFrame, processed: DataFrame, sidecars_out: str,
                 dropped: tuple[str, ...] = ()) -> DataFrame:
    """Upsert ``new_rows`` as ``tier`` of the processed recordings, take their ``dropped``
    tiers away, write their sidecars, save the state; returns the rows added."""
    spark = st.spark
    recordings, annotations = st.recordings(), st.annotations()
    added = tiers.new_annotation_ids(new_rows, tier).select(*ANN_COLS)
    added_path = scratch_path(spark, f"added{tier}")
    added.write.mode("errorifexists").parquet(added_path)
    added = spark.read.parquet(added_path)
    listing = tiers.tier_listing(recordings)
    merged, new_listing = tiers.upsert_tier(annotations, listing, added, processed, tier)
    done = processed.select("recording_id").distinct().withColumn("_done", F.lit(True))
    listed = new_listing.groupBy("recording_id").agg(F.collect_set("tier").alias("_tiers"))
    updated = (recordings.join(done, "recording_id", "left").join(listed, "recording_id", "left")
               .withColumn("tier_names", F.when(F.col("_done"), F.when(
                   F.coalesce(F.array_contains("tier_names", tier), F.lit(False)), F.col("tier_names"))
                   .otherwise(F.concat(F.coalesce("tier_names", F.array().cast("array<string>")), F.array(F.lit(tier)))))
                   .otherwise(F.col("tier_names")))
               .drop("_tiers"))
    for old in dropped:
        merged, updated = tiers.drop_tier(merged, updated, processed, old)
    to_write = updated.join(done, "recording_id", "left_semi")
    eaf.write_eaf(merged.join(done, "recording_id", "left_semi"), to_write, CORPUS_ROOT, sidecars_out, dropped=dropped, changed=(tier,)).count()
    final_recordings = updated.withColumn("eaf_exists", F.when(F.col("_done"), F.lit(True)).otherwise(F.col("eaf_exists"))) \
        .drop("_done")
    st.save(final_recordings, merged)
    return added


def _mono16(spark: SparkSession, root: str, wanted: DataFrame) -> DataFrame:
    """16 kHz mono audio of the recordings in ``wanted`` alone."""
    chunks = read_table(spark, root, "audio_chunks").join(wanted.select("recording_id").distinct(), "recording_id", "left_semi")
    return audio.mono_audio(chunks)


def annotate_vad(spark: SparkSession, root: str, method: str = "threshold", tier: str = "_vad",
                 overwrite: bool = False, state: str | None = None, sidecars: str | None = None) -> DataFrame:
    """Give every pending recording a voice-activity tier from its frame
    scores (``threshold`` runs in samples, or ``hysteresis`` in seconds) and
    write the sidecars.  Recordings with no frames or unknown length are
    skipped.  Returns the rows added."""
    st = CorpusState(spark, root, output_path(spark, state, "annotate"))
    recordings = st.recordings()
    pending = tiers.pending_recordings(recordings, tier, overwrite).select("recording_id")
    frames = read_table(spark, root, "frame_scores").join(pending, "recording_id", "left_semi")
    if method == "threshold":
        lengths = segment.audio_length_16k(recordings).join(pending, "recording_id", "left_semi")
        regions = segment.segment_speech(frames, lengths)
        new_rows = segment.regions_to_tier(regions, unit="samples", tier=tier)
        processed = frames.select("recording_id").distinct().join(lengths, "recording_id", "left_semi")
    elif method == "hysteresis":
        new_rows = segment.regions_to_tier(segment.binarize_scores(frames), unit="seconds", tier=tier)
        processed = frames.select("recording_id").distinct()
    else:
        raise ValueError(f"unknown method {method!r}")
    return _apply_stage(st, tier, new_rows, processed, output_path(spark, sidecars, "sidecars"))


def annotate_vad_threshold(spark: SparkSession, root: str, tier: str = "_vad", overwrite: bool = False,
                           state: str | None = None, sidecars: str | None = None) -> DataFrame:
    """The ``tier`` rows added by threshold-run segmentation of pending recordings."""
    return annotate_vad(spark, root, "threshold", tier, overwrite, state, sidecars)


def annotate_vad_hysteresis(spark: SparkSession, root: str, tier: str = "_vad", overwrite: bool = False,
                            state: str | None = None, sidecars: str | None = None) -> DataFrame:
    """The ``tier`` rows added by hysteresis segmentation of pending recordings."""
    return annotate_vad(spark, root, "hysteresis", tier, overwrite, state, sidecars)


def update_shared_sidecars(spark: SparkSession, root: str, sidecars: str, snapshot: DataFrame | None = None, tier: str = "_vad") -> DataFrame:
    """Renew the speech regions in sidecars that people edit at the same time.

    ``snapshot`` holds the tiers as this run read them (``eaf.snapshot_tiers``; by default they are read now).  Where people have
    changed ``tier`` since, theirs stays; whatever else they changed stays in any case.  One row per file and tier
    afterwards: ``recording_id, tier, participant, n_annotations`` and the file's ``status``: ``written``, ``merged``,
    ``kept``, or ``skipped`` without frames or a known length.
    """
    snapshot = eaf.snapshot_tiers(spark, sidecars) if snapshot is None else snapshot
    files = snapshot.select("recording_id").distinct()
    frames = read_table(spark, root, "frame_scores").join(files, "recording_id", "left_semi")
    lengths = segment.audio_length_16k(read_table(spark, root, "recordings")).join(files, "recording_id", "left_semi")
    regions = segment.regions_to_tier(segment.segment_speech(frames, lengths), unit="samples", tier=tier)
    processed = frames.select("recording_id").distinct().join(lengths, "recording_id", "left_semi")
    done = eaf.update_tier(tiers.new_annotation_ids(regions, tier), processed, snapshot, sidecars, tier)
    after = eaf.snapshot_tiers(spark, sidecars).where(F.col("tier").isNotNull())
    return after.join(done, "recording_id", "left").select(
        "recording_id", "tier", "participant", "n_annotations", F.coalesce("status", F.lit("skipped")).alias("status"))


def language_model(spark: SparkSession, root: str, model_dir: str | None = None) -> PipelineModel:
    """The deployed language classifier: loaded from ``model_dir`` when it
    holds one, else fitted on the labelled clip embeddings (and saved there)."""
    if model_dir and path_exists(spark, os.path.join(model_dir, "metadata")):
        return PipelineModel.load(model_dir)
    clips = langid.usable_clips(read_table(spark, root, "clip_embeddings"))
    model = langid.fit_classifier(clips)
    if model_dir:
        model.write().overwrite().save(model_dir)
    return model


def classify_regions(spark: SparkSession, root: str, vad_tier: str = "_vad", tier: str = "_sli",
                     encoder_factory=models.spectral_encoder) -> DataFrame:
    """Predicted language of every ``vad_tier`` region with audio, as ``tier``
    rows with the unpadded bounds (the default encoder is a stand-in)."""
    regions = (read_table(spark, root, "annotations").where((F.col("tier") == vad_tier)
                                                             & (F.col("start_ms") < F.col("end_ms"))))
    rows = langid.classify_regions(regions, _mono16(spark, root, regions), language_model(spark, root), encoder_factory,
                                   tier=tier)
    return tiers.new_annotation_ids(rows, tier).select(*ANN_COLS)


def annotate_sli(spark: SparkSession, root: str, vad_tier: str = "_vad", tier: str = "_sli", overwrite: bool = False,
                 state: str | None = None, sidecars: str | None = None, remove_vad: bool = False,
                 encoder_factory=models.spectral_encoder) -> DataFrame:
    """Label the speech regions of pending recordings that have a sidecar
    and a ``vad_tier``, and write the ``tier`` tier.  ``remove_vad`` takes the
    ``vad_tier`` of these recordings away, as the new tier has the same regions.
    Returns the rows added."""
    st = CorpusState(spark, root, output_path(spark, state, "annotate"))
    recordings = st.recordings()
    pending = (tiers.pending_recordings(recordings, tier, overwrite)
               .join(recordings.where(tiers.lists_tier(vad_tier)), "recording_id", "left_semi").select("recording_id"))
    regions = (st.annotations().where((F.col("tier") == vad_tier) & (F.col("start_ms") < F.col("end_ms")))
               .join(pending, "recording_id", "left_semi"))
    new_rows = langid.classify_regions(regions, _mono16(spark, root, regions), language_model(spark, root), encoder_factory,
                                       tier=tier)
    return _apply_stage(st, tier, new_rows, pending, output_path(spark, sidecars, "sidecars"), (vad_tier,) if remove_vad else ())


def transcribe_regions(regions: DataFrame, mono: DataFrame, vocab: DataFrame, tier: str, keep_label: str | None, model_factory) -> DataFrame:
    """``tier`` rows with the decoded text of each region, or '' where the label is another than ``keep_label``."""
    cut = audio.slice_regions(regions, mono, 0)
    chunks = cut.select("recording_id", "annotation_id", F.lit(0).alias("channel"), F.lit(audio.TARGET_RATE).alias("sample_rate"),
                        F.lit(0).cast("long").alias("start_sample"), "samples")
    normed = audio.normalize_chunks(chunks.withColumn("_clip", F.concat_ws("|", "recording_id", "annotation_id")), ["_clip"])
    logits = models.infer_clip_logits(normed, model_factory)
    text = decode.ctc_greedy_decode(logits, vocab, keys=("recording_id", "annotation_id"))
    texts = text.join(regions.select("recording_id", "annotation_id", "start_ms", "end_ms"),
                      ["recording_id", "annotation_id"]).select(
        "recording_id", "start_ms", "end_ms", F.col("transcription").alias("text"))
    rows = tiers.attach_transcripts(regions, texts, keep_label)
    return rows.select("recording_id", F.lit(tier).alias("tier"), "start_ms", "end_ms",
                           F.coalesce(F.col("value"), F.lit("")).alias("value"))


def annotate_asr(spark: SparkSession, root: str, sli_tier: str = "_sli", tier: str = "_asr", pattern: str = "eng",
                 keep_label: str | None = "eng", overwrite: bool = False, state: str | None = None,
                 sidecars: str | None = None, model_factory=models.energy_ctc_model) -> DataFrame:
    """Transcribe the ``sli_tier`` regions whose label matches ``pattern``
    with an acoustic model (the default is a stand-in) and greedy decoding;
    regions labelled exactly ``keep_label`` get the text, others ``''``.
    Returns the rows added."""
    st = CorpusState(spark, root, output_path(spark, state, "annotate"))
    recordings = st.recordings()
    pending = (tiers.pending_recordings(recordings, tier, overwrite)
               .join(recordings.where(tiers.lists_tier(sli_tier)), "recording_id", "left_semi").select("recording_id"))
    regions = tiers.select_regions(st.annotations().join(pending, "recording_id", "left_semi"), sli_tier, pattern)
    new_rows = transcribe_regions(regions, _mono16(spark, root, regions), read_table(spark, root, "vocab"), tier, keep_label, model_factory)
    return _apply_stage(st, tier, new_rows, pending, output_path(spark, sidecars, "sidecars"))


def annotate_corpus(spark: SparkSession, root: str, vad_tier: str = "_vad", sli_tier: str = "_sli",
                    asr_tier: str = "_asr", stages=("vad", "sli", "asr"), state: str | None = None,
                    sidecars: str | None = None, remove_vad: bool = False) -> DataFrame:
    """Run the voice-activity, language and transcription stages over the
    whole corpus; each stage starts from the state the previous one left, so
    a stopped run resumes at the first unfinished stage's pending recordings.
    With ``remove_vad``, labelled recordings lose their ``vad_tier``; a later run
    of the ``vad`` stage segments them again.  Returns the rows added by every stage."""
    st_path = output_path(spark, state, "annotate")
    side = output_path(spark, sidecars, "sidecars")
    added = []
    if "vad" in stages:
        added.append(annotate_vad(spark, root, "threshold", vad_tier, state=st_path, sidecars=side))
    if "sli" in stages:
        added.append(annotate_sli(spark, root, vad_tier, sli_tier, state=st_path, sidecars=side, remove_vad=remove_vad))
    if "asr" in stages:
        added.append(annotate_asr(spark, root, sli_tier, asr_tier, state=st_path, sidecars=side))
    out = added[0]
    for a in added[1:]:
        out = out.unionByName(a)
    return out


def reannotate_corpus(spark: SparkSession, root: str, vad_tier: str = "_vad", sli_tier: str = "_sli", label_tier: str = "lang",
                      asr_tier: str = "draft", pattern: str = "eng|deu", keep_label: str = "eng", remove_vad: bool = True,
                      state: str | None = None, sidecars: str | None = None, results: str | None = None,
                      encoder_factory=models.spectral_encoder, model_factory=models.energy_ctc_model) -> DataFrame:
    """Label and transcribe again every recording that has a sidecar, a ``vad_tier`` and session audio.

    ``asr_tier`` is made from the ``label_tier`` regions whose label matches ``pattern``, then
    ``sli_tier`` from the ``vad_tier`` regions, by a classifier learnt from labelled clip audio.
    Both replace older results.  With ``remove_vad``, the last step takes the ``vad_tier``
    away, so that a rerun after a stop works on the recordings that still have it.
    Writes ``reannotate_skipped.csv``: the other recordings and what they lack.
    Returns all annotations that the processed recordings hold then, without ids.
    """
    st = CorpusState(spark, root, output_path(spark, state, "annotate"))
    side = output_path(spark, sidecars, "sidecars")
    recordings = st.recordings()
    mono = read_table(spark, root, "session_audio").withColumns({"channel": F.lit(0), "sample_rate": F.lit(audio.TARGET_RATE)})
    lengths = mono.groupBy("recording_id").agg(F.max(audio.chunk_end()).alias("_samples"))
    checked = recordings.join(lengths, "recording_id", "left").withColumn("lacks", F.concat_ws(
        " ", F.when(F.col("_samples").isNull(), "audio"), F.when(~F.coalesce("eaf_exists", F.lit(False)), "sidecar"),
        F.when(~F.coalesce(tiers.lists_tier(vad_tier), F.lit(False)), "regions")))
    store_results(checked.where(F.col("lacks") != "").select("recording_id", "lacks"), output_path(spark, results, "results"), "reannotate", "skipped")
    processed = cut_lineage(checked.where(F.col("lacks") == "").select("recording_id", "_samples").distinct())

    def regions(tier: str) -> DataFrame:
        heard = (F.col("start_ms") < F.col("end_ms")) & (F.col("end_ms") > 0) & (F.col("start_ms") * 16 < F.col("_samples"))
        return st.annotations().where(F.col("tier") == tier).join(processed, "recording_id").where(heard).drop("_samples")

    wanted = regions(label_tier).where(F.col("value").rlike(pattern))
    drafts = transcribe_regions(wanted, mono, read_table(spark, root, "vocab"), asr_tier, keep_label, model_factory)
    _apply_stage(st, asr_tier, drafts, processed, side)
    model = langid.fit_classifier(cut_lineage(clip_audio_embeddings(spark, root, encoder_factory)), balanced=True)
    labels = langid.classify_regions(regions(vad_tier), mono, model, encoder_factory, tier=sli_tier)
    _apply_stage(st, sli_tier, labels, processed, side, (vad_tier,) if remove_vad else ())
    return st.annotations().join(processed, "recording_id", "left_semi").select("recording_id", "tier", "start_ms", "end_ms", "value")
