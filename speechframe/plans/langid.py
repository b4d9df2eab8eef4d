"""Language-identification jobs over labelled clip embeddings."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.functions.text import strip_ws
from speechframe.operators import audio, langid, models, reports
from speechframe.session import cut_lineage, output_path, scratch_path
from speechframe.sources.results import store_results, write_results
from speechframe.sources.tables import read_table
from speechframe.sources.wav import write_clips


def _clips(spark, root):
    return read_table(spark, root, "clip_embeddings")


def scan_labelled_clips(spark: SparkSession, root: str, clips_root: str = "/clips") -> DataFrame:
    """Labelled clips from the clip listing (the embedding table's paths)."""
    listing = _clips(spark, root).select(F.col("wav_path").alias("path"))
    return langid.scan_labelled_clips(listing, clips_root)


def language_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean embedding, clip count and spread per language label."""
    return langid.language_centroids(_clips(spark, root))


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class-balancing weight of every clip with an embedding."""
    clips = _clips(spark, root).where(F.col("embedding").isNotNull())
    return langid.balanced_weights(clips)


def repeated_splits(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """``n`` seeded 80/20 splits of the clips with embeddings."""
    return langid.repeated_splits(langid.usable_clips(_clips(spark, root)), n)


def kshot_sample(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """k-shot training samples of every repeat."""
    return langid.kshot_sample(langid.repeated_splits(langid.usable_clips(_clips(spark, root)), n))


def train_language_classifier(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit the deployable classifier on folder labels, save it, reload it, and
    predict every training clip with the reloaded model (checking that the
    saved and reloaded models agree)."""
    clips = cut_lineage(langid.usable_clips(_clips(spark, root)))
    model = langid.fit_classifier(clips, c=1.0, max_iter=1000, balanced=False)
    path = output_path(spark, model_dir, "language_classifier")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    before = langid.predict_languages(model, clips).select("clip_id", F.col("predicted").alias("_before"))
    after = langid.predict_languages(reloaded, clips).select("clip_id", "lang", "predicted")
    differ = after.join(before, "clip_id").where(F.col("predicted") != F.col("_before")).limit(1).count()
    if differ:
        raise RuntimeError("the reloaded classifier predicts differently from the fitted one")
    return after


def sli_kshot_experiment(spark: SparkSession, root: str, n: int = 50, ks=langid.DEFAULT_KS,
                         out: str | None = None, parallel: int = 8) -> DataFrame:
    """For each of ``n`` repeated splits and each k, fit a class-balanced
    classifier on k clips per language and report weighted F1 on the test rows.

    The embeddings are stored once, and the small samples once per repeat in a
    folder of its own.  ``parallel`` repeats are fitted at a time, each
    classifier as a distributed fit; only its scores are kept.
    """
    clips = langid.usable_clips(_clips(spark, root))
    splits = cut_lineage(langid.repeated_splits(clips, n))
    members = cut_lineage(langid.with_repeats(clips, splits))
    few = [k for k in ks if k >= 0]
    if few:
        path = scratch_path(spark, "samples")
        (langid.kshot_sample(splits, few).join(members.select("clip_id", "embedding"), "clip_id")
         .repartition("i").write.partitionBy("i").parquet(path))
        samples = spark.read.parquet(path)

    def scores_of(i: int) -> list[tuple[int, int, float]]:
        fitted = {}
        for k in ks:
            # Equal numbers of clips per language need no weights.
            learnt = (samples.where((F.col("i") == i) & (F.col("k") == k)) if k >= 0
                      else members.where(F.array_contains("train", i)))
            fitted[k] = langid.fit_classifier(learnt.select("clip_id", "lang", "embedding"), balanced=k < 0, tol=1e-6)
        told = langid.predict_by_each(fitted, members.where(F.array_contains("test", i)))
        return [(i, r["k"], r["f1"]) for r in reports.weighted_f1(told, ["k"]).collect()]

    with ThreadPool(parallel) as pool:
        rows = [r for found in pool.imap_unordered(inheritable_thread_target(spark)(scores_of), range(n)) for r in found]
    path = output_path(spark, out, "kshot_f1")
    spark.createDataFrame(rows, "i int, k int, f1 double").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def near_duplicate_clips(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of labelled clips whose embeddings are almost identical."""
    return langid.near_duplicate_clips(_clips(spark, root))


def clip_audio_embeddings(spark: SparkSession, root: str, encoder_factory=models.spectral_encoder) -> DataFrame:
    """``clip_id`` (the path), ``lang`` (its folder) and ``embedding`` of every labelled clip with samples."""
    clips = read_table(spark, root, "clip_audio").where(F.size("samples") > 0)
    return models.embed_whole_clips(clips.select(F.col("wav_path").alias("recording_id"), "sample_rate", "samples"), encoder_factory).select(
        F.col("recording_id").alias("clip_id"), langid.folder_label(F.col("recording_id")).alias("lang"), "embedding")


def sli_experiment_from_audio(spark: SparkSession, root: str, experiment: str = "sli", test_share: float = 0.2,
                              out: str | None = None, encoder_factory=models.spectral_encoder) -> DataFrame:
    """Language identification from labelled clip audio: embed every clip once, learn from
    80 % of the clips and predict all.

    Writes ``<experiment>_embeddings.parquet`` and, for clips without samples,
    ``<experiment>_no_samples.csv``.  Returns ``wav_path, lang, is_test, embedding, predicted``.
    """
    folder = output_path(spark, out, "results")
    empty = read_table(spark, root, "clip_audio").where(F.coalesce(F.size("samples"), F.lit(0)) <= 0).select("wav_path")
    store_results(empty, folder, experiment, "no_samples")
    clips = write_results(clip_audio_embeddings(spark, root, encoder_factory), folder, experiment, "embeddings", "parquet")
    splits = cut_lineage(langid.repeated_splits(clips, 1, test_share).select("clip_id", "is_test"))
    learnt = clips.join(splits.where(~F.col("is_test")), "clip_id", "left_semi")
    model = langid.fit_classifier(cut_lineage(learnt), balanced=True)
    return langid.predict_languages(model, clips).join(splits, "clip_id").select(
        F.col("clip_id").alias("wav_path"), "lang", "is_test", "embedding", "predicted")


def retrain_with_corrections(spark: SparkSession, root: str, tier: str = "lang", test_share: float = 0.2, out: str | None = None,
                             encoder_factory=models.spectral_encoder) -> DataFrame:
    """Train the language classifier again with the regions whose language people have checked, and compare it with
    the old one on recordings that neither has seen.

    Writes the checked regions of the other recordings as WAV files, one folder per language, to ``clips`` and the new
    classifier to ``classifier``, both under ``out``.
    Returns ``recording_id, annotation_id, lang, is_test, predicted_old, predicted_new`` for each checked region with audio.
    """
    folder = output_path(spark, out, "retrained")
    checked = (read_table(spark, root, "annotations")
               .where((F.col("tier") == tier) & (strip_ws(F.col("value")) != "") & (F.col("start_ms") < F.col("end_ms")))
               .select("recording_id", "annotation_id", "start_ms", "end_ms", F.col("value").alias("lang")).distinct())
    mono = read_table(spark, root, "session_audio").withColumns({"channel": F.lit(0), "sample_rate": F.lit(audio.TARGET_RATE)})
    regions = cut_lineage(
        audio.slice_regions(checked, mono).where(F.size("samples") > 0).select("recording_id", "annotation_id", "samples")
        .join(checked.select("recording_id", "annotation_id", "lang"), ["recording_id", "annotation_id"]))
    recordings = regions.select(F.col("recording_id").alias("clip_id"), F.lit("").alias("lang")).distinct()
    drawn = langid.repeated_splits(recordings, 1, test_share).select(F.col("clip_id").alias("recording_id"), "is_test")
    regions = regions.join(cut_lineage(drawn), "recording_id")

    name = F.concat_ws(" ", "recording_id", "annotation_id")
    write_clips(regions.where(~F.col("is_test")).select("lang", name.alias("name"), "samples"), f"{folder}/clips", audio.TARGET_RATE)
    rows = cut_lineage(regions.select("recording_id", "annotation_id", "lang", "is_test", name.alias("clip_id"),
                                      models.embed(F.col("samples"), encoder_factory).alias("embedding")))
    known = cut_lineage(clip_audio_embeddings(spark, root, encoder_factory))
    old = langid.fit_classifier(known)
    new = langid.fit_classifier(known.unionByName(rows.where(~F.col("is_test")).select(*known.columns)))
    new.write().save(f"{folder}/classifier")
    told = langid.predict_by_each({0: old, 1: new}, rows).groupBy("clip_id").agg(
        F.max(F.when(F.col("k") == 0, F.col("predicted"))).alias("predicted_old"),
        F.max(F.when(F.col("k") == 1, F.col("predicted"))).alias("predicted_new"))
    return rows.join(told, "clip_id").select("recording_id", "annotation_id", "lang", "is_test", "predicted_old", "predicted_new")
