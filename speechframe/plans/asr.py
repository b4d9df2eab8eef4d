"""Recogniser jobs: training-set text, greedy decoding, error rates and their
reports, manifest checks, and word statistics of the text corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.functions.text import clean_transcript, collapse_spaces, prepared_words, strip_suffix
from speechframe.functions.topk import top_k
from speechframe.operators import align, decode, evaluate, lm_decode, prep
from speechframe.plans.lm import build_lm
from speechframe.session import cut_lineage, output_path
from speechframe.sources.results import write_results
from speechframe.sources.tables import read_table

TESTSET_PATTERN = evaluate.TESTSET_PATTERN


def _t(spark, root, name):
    return read_table(spark, root, name)


# -- text preparation ---------------------------------------------------------

def clean_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Manifest sentences with the listed punctuation removed (rows kept)."""
    return prep.clean_transcripts(_t(spark, root, "manifests"))


def build_vocab(spark: SparkSession, root: str) -> DataFrame:
    """Character vocabulary of all cleaned manifest splits."""
    return prep.build_vocab(_t(spark, root, "manifests"))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each cleaned sentence under the acoustic models' vocabulary."""
    return prep.encode_labels(_t(spark, root, "manifests"), _t(spark, root, "vocab"))


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Text back from label arrays padded with -100 to the longest of each split."""
    vocab = _t(spark, root, "vocab")
    padded = prep.pad_to_split_max(prep.encode_labels(_t(spark, root, "manifests"), vocab))
    return padded.select("split", "path", prep.labels_to_text(vocab).alias("text"))


# -- decoding and scoring -------------------------------------------------------

def ctc_greedy_decode(spark: SparkSession, root: str) -> DataFrame:
    """Greedy transcripts of every logits row."""
    return decode.ctc_greedy_decode(_t(spark, root, "logits"), _t(spark, root, "vocab"))


def _scored(spark, root, lowercase=True):
    pairs = evaluate.scoring_pairs(_t(spark, root, "hypotheses"), _t(spark, root, "manifests"), lowercase)
    return evaluate.score_pairs(pairs)


def word_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """WER per model run and test set, case and punctuation counting."""
    return evaluate.word_error_rate(_scored(spark, root, lowercase=False))


def char_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """CER per model run and test set over code points, case counting."""
    return evaluate.char_error_rate(_scored(spark, root, lowercase=False))


def asr_evaluate_models(spark: SparkSession, root: str, experiment: str = "asr",
                        out: str | None = None) -> DataFrame:
    """WER and CER after lower-casing, to 3 places, per model and test set;
    written as ``<experiment>_asr_wer-cer.csv`` in the results folder."""
    results = evaluate.evaluate_models(_scored(spark, root))
    return write_results(results, output_path(spark, out, "results"), experiment, "asr_wer-cer", "csv")


def score_evaluation_plans(spark: SparkSession, root: str, experiment: str = "plans", out: str | None = None) -> DataFrame:
    """WER and CER of the pairs of model and test set that evaluation plans list, and
    which of them lack transcripts; written as ``<experiment>_asr_wer-cer.csv``."""
    scores = evaluate.score_plans(_t(spark, root, "eval_plans"), _t(spark, root, "hypotheses"), _t(spark, root, "manifests"))
    return write_results(scores, output_path(spark, out, "results"), experiment, "asr_wer-cer", "csv")


def asr_learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every model on the fixed ``test`` set."""
    return evaluate.learning_curve(evaluate.evaluate_models(_scored(spark, root)))


def asr_cross_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of WER x 100 on the cross-validation sets."""
    return evaluate.cross_validation_summary(evaluate.evaluate_models(_scored(spark, root)))


def worst_utterances(spark: SparkSession, root: str) -> DataFrame:
    """The 10 worst-recognised utterances per model run and test set."""
    return evaluate.worst_utterances(_scored(spark, root))


def wer_by_speaker(spark: SparkSession, root: str) -> DataFrame:
    """WER per model run, test set and speaker folder."""
    return evaluate.wer_by_speaker(_scored(spark, root))


def wer_by_length_bucket(spark: SparkSession, root: str) -> DataFrame:
    """WER per model run, test set and reference length bucket."""
    return evaluate.wer_by_length_bucket(_scored(spark, root))


def best_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Early-stopping point and best checkpoint of every fine-tuning run."""
    return evaluate.best_checkpoint(_t(spark, root, "checkpoint_metrics"))


def decode_and_score_greedy(spark: SparkSession, root: str, testset: str = "test") -> DataFrame:
    """Greedy-decode each model's logits and score them against the references
    of ``testset`` (lower-cased); one row of totals per model."""
    hyps = decode.ctc_greedy_decode(_t(spark, root, "logits"), _t(spark, root, "vocab"))
    m = _t(spark, root, "manifests")
    refs = (m.where((F.col("split") == testset) & F.col("sentence").isNotNull()
                    & (collapse_spaces(F.col("sentence")) != ""))
            .select("path", "sentence").distinct())
    pairs = hyps.join(refs, "path").select(
        "model", "path", evaluate.prepare(F.col("sentence"), True).alias("reference"),
        evaluate.prepare(F.col("transcription"), True).alias("hypothesis"))
    r = evaluate.error_rates(evaluate.score_pairs(pairs), ["model"])
    return r.select("model", "n_pairs", "ref_words", "word_edits", "ref_chars", "char_edits", "wer", "cer")


def align_transcripts(spark: SparkSession, root: str, split: str = "test", out: str | None = None) -> DataFrame:
    """When each word of the known ``split`` transcripts is spoken, by each acoustic model, and how badly transcript
    and audio fit. Transcripts that cannot be aligned are written as a report table."""
    sentences = _t(spark, root, "manifests").where(F.col("split") == split)
    found = cut_lineage(align.align_transcripts(_t(spark, root, "logits"), sentences, _t(spark, root, "vocab")))
    reason = F.when(F.size("words") == 0, "no words").otherwise("too few frames")
    (found.where(F.col("spans").isNull()).select("model", "path", "sentence", "n_frames", reason.alias("reason"))
     .write.mode("errorifexists").parquet(output_path(spark, out, "not_aligned")))
    return align.word_times(found)


def recording_transcript_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Word error rate of whole recordings, wherever people have transcribed what the recogniser did."""
    return evaluate.recording_transcript_accuracy(_t(spark, root, "annotations"))


# -- manifest checks -------------------------------------------------------------

def split_leakage(spark: SparkSession, root: str, train: str = "train") -> DataFrame:
    """Utterances and sentences shared between the training split and a test set."""
    m = _t(spark, root, "manifests")
    tests = m.where(F.col("split").rlike(TESTSET_PATTERN))
    prepared = collapse_spaces(clean_transcript(F.lower(F.col("sentence"))))

    def items(df, kind):
        if kind == "path":
            return df.where(F.col("path").isNotNull()).select("split", F.col("path").alias("item"))
        return df.select("split", prepared.alias("item")).where(F.col("item").isNotNull() & (F.col("item") != ""))

    out = None
    for kind in ("path", "sentence"):
        test_items = items(tests, kind).distinct()
        train_items = items(m.where(F.col("split") == train), kind).select("item").distinct()
        shared = test_items.join(train_items, "item", "left_semi").groupBy("split").agg(
            F.count(F.lit(1)).alias("n_shared"))
        sizes = test_items.groupBy("split").agg(F.count(F.lit(1)).alias("test_size"))
        part = shared.join(sizes, "split").select(
            F.col("split").alias("testset"), F.lit(kind).alias("kind"), "n_shared", "test_size")
        out = part if out is None else out.unionByName(part)
    return out


def manifest_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Manifest rows unfit for training, one row per (split, path, issue)
    with the number of rows concerned; written as a report table."""
    m = _t(spark, root, "manifests")
    vocab = _t(spark, root, "vocab")
    audio_ids = _t(spark, root, "audio_chunks").select("recording_id").distinct()
    known = [t for t, _ in prep.vocab_entries(vocab)]
    known_chars = F.array(*[F.lit(t) for t in known]) if known else F.array().cast("array<string>")
    text = F.lower(clean_transcript(F.col("sentence")))
    oov = F.exists(prep.characters(text), lambda c: (c != " ") & ~F.array_contains(known_chars, c))

    per_row = m.groupBy("split", "path", "sentence").agg(F.count(F.lit(1)).alias("_copies"))
    flags = per_row.groupBy("split", "path").agg(
        F.sum(F.when(F.col("sentence").isNull(), F.col("_copies")).otherwise(0)).alias("null_sentence"),
        F.sum(F.when(F.col("sentence").isNotNull() & (collapse_spaces(F.col("sentence")) == ""),
                     F.col("_copies")).otherwise(0)).alias("empty_sentence"),
        F.sum(F.when(F.col("_copies") > 1, F.col("_copies")).otherwise(0)).alias("repeated"),
        F.count_distinct(F.col("sentence")).alias("_n_sentences"),
        F.sum(F.when(F.col("sentence").isNotNull(), F.col("_copies")).otherwise(0)).alias("_non_null_rows"),
        F.sum(F.when(F.col("sentence").isNotNull() & oov, F.col("_copies")).otherwise(0)).alias("out_of_vocab"),
        F.sum("_copies").alias("_rows"),
    )
    flags = (flags.withColumn("recording_id", strip_suffix(F.col("path"), ".wav"))
             .join(audio_ids.withColumn("_has_audio", F.lit(True)), "recording_id", "left")
             .withColumn("no_audio", F.when(F.col("_has_audio").isNull(), F.col("_rows")).otherwise(0))
             .withColumn("conflict", F.when(F.col("_n_sentences") >= 2, F.col("_non_null_rows")).otherwise(0)))
    issues = ["null_sentence", "empty_sentence", "no_audio", "repeated", "conflict", "out_of_vocab"]
    stacked = flags.select("split", "path", F.explode(F.array(*[
        F.struct(F.lit(i).alias("issue"), F.col(i).cast("long").alias("n")) for i in issues])).alias("_i"))
    report = stacked.select("split", "path", "_i.issue", "_i.n").where(F.col("n") > 0)
    path = output_path(spark, out, "manifest_issues")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- word statistics --------------------------------------------------------------

def _word_sources(spark, root, manifests_distinct=False):
    lm = _t(spark, root, "lm_lines").where(F.col("text").isNotNull()).select(
        F.lit("lm").alias("source"), F.col("text"))
    m = _t(spark, root, "manifests").where(F.col("sentence").isNotNull())
    if manifests_distinct:
        m = m.select("split", "path", "sentence").distinct()
    man = m.select(F.col("split").alias("source"), F.col("sentence").alias("text"))
    return lm.unionByName(man).select("source", F.explode(prepared_words(F.col("text"))).alias("word"))


def oov_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of test-set word tokens missing from the LM text, per test set.
    Tokens are counted per (test set, word) before the vocabulary join, so a
    frequent word is one row, not a hot join key."""
    lm_vocab = (_t(spark, root, "lm_lines").where(F.col("text").isNotNull())
                .select(F.explode(prepared_words(F.col("text"))).alias("word")).distinct()
                .withColumn("_in_lm", F.lit(True)))
    tests = (_t(spark, root, "manifests").where(F.col("split").rlike(TESTSET_PATTERN) & F.col("sentence").isNotNull())
             .select("split", "path", "sentence").distinct())
    counts = (tests.select(F.col("split").alias("testset"), F.explode(prepared_words(F.col("sentence"))).alias("word"))
              .groupBy("testset", "word").agg(F.count(F.lit(1)).alias("n")))
    j = counts.join(lm_vocab, "word", "left")
    oov = F.col("_in_lm").isNull()
    return j.groupBy("testset").agg(
        F.sum("n").alias("n_tokens"),
        F.sum(F.when(oov, F.col("n")).otherwise(0)).cast("long").alias("n_oov"),
        F.sum(F.when(oov, 1).otherwise(0)).cast("long").alias("n_types_oov"),
    ).select("testset", "n_tokens", "n_oov", (F.col("n_oov") / F.col("n_tokens")).alias("oov_rate"), "n_types_oov")


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact token counts and HyperLogLog++ distinct-word estimates per source
    (the LM text and each manifest split)."""
    return _word_sources(spark, root).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("word", rsd).cast("long").alias("n_distinct_approx"))


def top_words_by_split(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per manifest split and in the LM text."""
    counts = _word_sources(spark, root).groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, ["source"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("source", F.col("rank").cast("int").alias("rank"), "word", "n")


def ctc_lm_decode(spark: SparkSession, root: str, alpha: float = 0.5, beta: float = 1.5, beam: int = 100) -> DataFrame:
    """Transcripts of every logits row decoded with the bigram model of the
    LM text (n-best rescoring of a CTC prefix beam search)."""
    return lm_decode.ctc_lm_decode(_t(spark, root, "logits"), _t(spark, root, "vocab"), build_lm(spark, root),
                                   alpha=alpha, beta=beta, beam=beam)


def decode_and_score_lm(spark: SparkSession, root: str, testset: str = "test", alpha: float = 0.5,
                        beta: float = 1.5, beam: int = 100) -> DataFrame:
    """LM-decode each model's test-set logits and score them like the greedy
    transcripts; one row of totals per model."""
    hyps = ctc_lm_decode(spark, root, alpha, beta, beam)
    m = _t(spark, root, "manifests")
    refs = (m.where((F.col("split") == testset) & F.col("sentence").isNotNull()
                    & (collapse_spaces(F.col("sentence")) != ""))
            .select("path", "sentence").distinct())
    pairs = hyps.join(refs, "path").select(
        "model", "path", evaluate.prepare(F.col("sentence"), True).alias("reference"),
        evaluate.prepare(F.col("transcription"), True).alias("hypothesis"))
    r = evaluate.error_rates(evaluate.score_pairs(pairs), ["model"])
    return r.select("model", "n_pairs", "ref_words", "word_edits", "ref_chars", "char_edits", "wer", "cer")
