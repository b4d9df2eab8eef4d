"""Audio jobs: resolving, normalising, slicing and resampling audio; running
frame, clip and acoustic models; preparing training sets for an outside
trainer."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.functions.scan import running_sum, with_block
from speechframe.functions.text import clean_transcript, strip_suffix, strip_ws
from speechframe.operators import audio, models, prep
from speechframe.session import cut_lineage, output_path
from speechframe.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def attach_audio(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest path with its channel-0 samples and native rate."""
    return audio.attach_audio(_t(spark, root, "manifests"), _t(spark, root, "audio_chunks"))


def normalize_audio(spark: SparkSession, root: str) -> DataFrame:
    """Each recording's channel 0 standardised to zero mean, unit variance."""
    return audio.normalize_audio(_t(spark, root, "audio_chunks"))


def slice_regions(spark: SparkSession, root: str, tier: str = "_vad", pre_pad_ms: int = 250) -> DataFrame:
    """The 16 kHz channel-0 samples of every ``tier`` region, padded before
    its start by ``pre_pad_ms`` (the language classifier's context)."""
    regions = (_t(spark, root, "annotations")
               .where((F.col("tier") == tier) & (F.col("start_ms") < F.col("end_ms"))))
    return audio.slice_regions(regions, _t(spark, root, "audio_chunks"), pre_pad_ms)


def resample_audio(spark: SparkSession, root: str) -> DataFrame:
    """All audio at 16 kHz (windowed-sinc conversion of other rates)."""
    return audio.resample_audio(_t(spark, root, "audio_chunks"))


def score_frames(spark: SparkSession, root: str, model_factory=models.energy_vad) -> DataFrame:
    """Speech probability of every 512-sample frame of the listed recordings'
    audio, from a voice-activity model (the default is a stand-in energy
    detector)."""
    listed = _t(spark, root, "recordings").select("recording_id")
    chunks = _t(spark, root, "audio_chunks").join(listed, "recording_id", "left_semi")
    return models.score_frames(chunks, model_factory)


def embed_clips(spark: SparkSession, root: str, encoder_factory=models.spectral_encoder) -> DataFrame:
    """One language embedding per audio clip (the default encoder is a
    stand-in of log band-energy statistics)."""
    return models.embed_clips(_t(spark, root, "audio_chunks"), encoder_factory)


def infer_logits(spark: SparkSession, root: str, model_factory=models.energy_ctc_model) -> DataFrame:
    """Per-frame token log-probabilities of every clip (the default acoustic
    model is a stand-in)."""
    return models.infer_logits(_t(spark, root, "audio_chunks"), model_factory)


def train_lengths(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """``path, sample_rate, n_samples`` of the split's paths with audio."""
    m = _t(spark, root, "manifests").where(F.col("split") == split)
    return audio.clip_lengths(m, _t(spark, root, "audio_chunks"))


def length_batches(spark: SparkSession, root: str, batch_size: int = 32, seed: int = 7135) -> DataFrame:
    """Batches of 32 training examples of similar audio length."""
    ex = train_lengths(spark, root).select("path", "n_samples")
    return prep.length_batches(ex, batch_size, seed).select("path", "n_samples", "batch_id")


def training_subsets(spark: SparkSession, root: str, percents=(100, 80, 60, 40, 20, 10, 5, 1), seed: int = 7135,
                     out: str | None = None, block_bits: int = 30) -> DataFrame:
    """Nested training subsets by audio duration.

    The training examples are put in one seeded hash order; subset ``p`` is
    the shortest prefix whose duration reaches ``p`` % of the total.  The
    prefix sums are a block-split running sum over the hash order (blocks are
    ranges of the hash), so no task holds the whole split.  One TSV manifest of
    path and sentence is written per subset (of a path listed with several
    sentences, the first in order).  Returns ``percent, path, duration_s``.
    """
    ex = train_lengths(spark, root).select("path", (F.col("n_samples") / F.col("sample_rate")).alias("duration_s"))
    ex = ex.withColumn("_h", F.pmod(F.xxhash64(F.lit(seed), F.col("path")), F.lit(1 << 40)))
    ex = with_block(ex, "_h", 1 << block_bits)
    ex = running_sum(ex.withColumn("_one", F.lit(0)), ["_one"], F.struct("_h", "path"),
                     (F.col("duration_s") * 1e9).cast("long"), "_before", inclusive=False)
    total = ex.agg(F.sum((F.col("duration_s") * 1e9).cast("long"))).first()[0] or 0
    pct = F.explode(F.array(*[F.lit(int(p)) for p in percents])).alias("percent")
    rows = ex.select("path", "duration_s", "_before", pct)
    keep = (F.col("percent") >= 100) | (F.col("_before") < F.col("percent").cast("double") * F.lit(float(total)) / 100.0)
    subsets = rows.where(keep).select(F.col("percent").cast("int").alias("percent"), "path", "duration_s")
    path = output_path(spark, out, "training_subsets")
    sentences = _t(spark, root, "manifests").where(F.col("split") == "train").groupBy("path").agg(F.min("sentence").alias("sentence"))
    (subsets.select("percent", "path").join(sentences, "path").select("percent", "path", "sentence").write.mode("errorifexists").partitionBy("percent")
     .option("sep", "\t").option("header", True).csv(path))
    return subsets


def asr_cross_validation_training_sets(spark: SparkSession, root: str, share: float = 0.01, seed: int = 7135,
                                       testsets=tuple(f"cv{i:02d}" for i in range(1, 11)), out: str | None = None,
                                       block_bits: int = 30) -> DataFrame:
    """A small training set for each cross-validation test set, from utterances outside it.

    Utterances with a sentence and audio are put in a seeded order per test set; the
    shortest prefix that reaches ``share`` of their total duration is chosen.  One
    manifest of path and sentence is written per test set.
    Returns ``testset, path, sentence, duration_s``.
    """
    m = _t(spark, root, "manifests")
    held = m.where(F.col("split").isin(*testsets)).select(F.col("split").alias("testset"), "path").distinct()
    present = [r.testset for r in held.select("testset").distinct().collect()]  # at most len(testsets)
    sentences = m.where(F.col("sentence").isNotNull() & (strip_ws("sentence") != "")).select("path", "sentence").distinct()
    lengths = audio.clip_lengths(sentences, _t(spark, root, "audio_chunks")).select(
        "path", (F.col("n_samples") / F.col("sample_rate")).alias("duration_s"))
    rows = lengths.select("*", F.explode(F.array(*map(F.lit, present)).cast("array<string>")).alias("testset")).join(held, ["testset", "path"], "left_anti")
    nanos = (F.col("duration_s") * 1e9).cast("long")
    rows = cut_lineage(rows.withColumn("_h", F.pmod(F.xxhash64(F.lit(seed), "testset", "path"), F.lit(1 << 40))))
    totals = rows.groupBy("testset").agg(F.sum(nanos).alias("_total"))
    order = running_sum(with_block(rows, "_h", 1 << block_bits), ["testset"], F.struct("_h", "path"), nanos, "_before", inclusive=False)
    chosen = order.join(totals, "testset").where(F.col("_before") < F.col("_total") * F.lit(share))
    result = cut_lineage(chosen.join(sentences, "path").select("testset", "path", "sentence", "duration_s"))
    (result.select("testset", "path", "sentence").write.partitionBy("testset").option("sep", "\t").option("header", True)
     .csv(output_path(spark, out, "cross_validation_training_sets")))
    return result


def asr_prepare_training_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Model-ready examples: cleaned text, label ids under a vocabulary built
    from all splits, and normalised 16 kHz audio.  Writes the vocabulary as
    token-to-id JSON, the examples as Parquet per split, and the rows left out
    for missing or non-16 kHz audio."""
    m = _t(spark, root, "manifests").where(F.col("sentence").isNotNull()).select("split", "path", "sentence").distinct()
    cleaned = m.withColumn("sentence_clean", clean_transcript(F.col("sentence")))
    vocab = prep.build_vocab(m)
    entries = prep.vocab_entries(vocab)
    base = output_path(spark, out, "asr_training_set")
    vocab_json = json.dumps({t: i for t, i in sorted(entries, key=lambda e: e[1])}, ensure_ascii=False)
    spark.createDataFrame([(vocab_json,)], "value string").coalesce(1).write.mode("errorifexists").text(
        os.path.join(base, "vocab.json"))
    labelled = cleaned.select("split", "path", "sentence_clean",
                              prep.encode_text(F.col("sentence_clean"), vocab).alias("labels")).distinct()
    with_id = labelled.withColumn("recording_id", strip_suffix(F.col("path"), ".wav"))
    chunks = audio.dedupe_chunks(_t(spark, root, "audio_chunks").where(F.col("channel") == 0)
                                 .join(with_id.select("recording_id"), "recording_id", "left_semi"))
    normed = audio.normalize_chunks(chunks, ["recording_id"])
    clips = audio.assemble(normed, ["recording_id"])
    joined = with_id.join(clips, "recording_id", "left")
    ok = F.col("samples").isNotNull() & (F.col("sample_rate") == audio.TARGET_RATE)
    dropped = joined.where(~ok).select("split", "path", F.when(F.col("samples").isNull(), "no_audio")
                                       .otherwise("not_16k").alias("reason"))
    dropped.write.mode("errorifexists").parquet(os.path.join(base, "dropped"))
    examples = joined.where(ok).select("split", "path", "sentence_clean", "labels", "n_samples",
                                       F.col("samples").alias("input_values"))
    examples.write.mode("errorifexists").partitionBy("split").parquet(os.path.join(base, "examples"))
    return spark.read.parquet(os.path.join(base, "examples")).select(
        "split", "path", "sentence_clean", "labels", "n_samples", "input_values")
