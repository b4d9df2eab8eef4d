"""Evaluation of recognisers: word and character error rates and their reports.

Error rates are totals over pairs (edits summed over reference length summed),
never a mean of per-utterance rates.  Every report is one ``groupBy`` over a
table of scored pairs, so partial aggregation absorbs large test sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.functions.edit import char_edit_distance, long_word_edit_distance, word_edit_distance
from speechframe.functions.joins import join_small
from speechframe.functions.numeric import round_half_even
from speechframe.functions.scan import running_max, running_sum, with_block
from speechframe.functions.text import base_name, collapse_spaces, strip_ws, words
from speechframe.functions.topk import top_k

MODEL_KEY = ["model", "model_lm", "testset"]
#: Splits that are test sets: the fixed test set and the cross-validation sets.
TESTSET_PATTERN = r"^(test|cv[0-9]{2})$"
#: Base name of the published acoustic model that is not fine-tuned.
HUB_MODEL_BASE = "acoustic-base-robust"
#: Steps per scan block of an evaluation log.
BLOCK_STEPS = 1 << 20


def prepare(text, lowercase: bool):
    """Text as scored: optionally lower-cased, white space collapsed, trimmed."""
    t = F.lower(text) if lowercase else text
    return collapse_spaces(t)


def scoring_pairs(hypotheses: DataFrame, manifests: DataFrame, lowercase: bool = True) -> DataFrame:
    """Reference/hypothesis pairs of every model on every test set it was run on.

    Each distinct manifest row with a non-blank sentence of a test set pairs
    with the model's transcription of that path; a missing or null
    transcription counts as ``''``.  Identical repeated hypotheses count once.
    Returns ``model, model_lm, testset, path, reference, hypothesis``.
    """
    refs = (manifests.where(F.col("sentence").isNotNull() & (strip_ws(F.col("sentence")) != ""))
            .select(F.col("split").alias("testset"), "path", "sentence").distinct())
    hyps = hypotheses.select(*MODEL_KEY, "path", "transcription").distinct()
    runs = hyps.select(*MODEL_KEY).distinct()
    # Few test sets but many references each: joining on the test set would
    # put a whole test set in one task, so the small runs table is broadcast.
    return (
        join_small(refs, runs, "testset")
        .join(hyps, [*MODEL_KEY, "path"], "left")
        .select(*MODEL_KEY, "path",
                prepare(F.col("sentence"), lowercase).alias("reference"),
                prepare(F.coalesce(F.col("transcription"), F.lit("")), lowercase).alias("hypothesis"))
    )


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``ref_words, word_edits, ref_chars, char_edits`` to prepared pairs."""
    rw, hw = words(F.col("reference")), words(F.col("hypothesis"))
    return pairs.select(
        "*",
        F.size(rw).cast("long").alias("ref_words"),
        word_edit_distance(rw, hw).alias("word_edits"),
        F.length("reference").cast("long").alias("ref_chars"),
        char_edit_distance(F.col("reference"), F.col("hypothesis")).alias("char_edits"),
    )


def error_rates(scored: DataFrame, by: list[str]) -> DataFrame:
    """Totals per group: ``n_pairs, ref_words, word_edits, ref_chars,
    char_edits, wer, cer`` (null rate when the reference total is 0)."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("ref_words").alias("ref_words"), F.sum("word_edits").alias("word_edits"),
        F.sum("ref_chars").alias("ref_chars"), F.sum("char_edits").alias("char_edits"),
    ).withColumn("wer", F.try_divide(F.col("word_edits").cast("double"), F.col("ref_words"))) \
     .withColumn("cer", F.try_divide(F.col("char_edits").cast("double"), F.col("ref_chars")))


def word_error_rate(scored: DataFrame, by=MODEL_KEY) -> DataFrame:
    r = error_rates(scored, list(by))
    return r.select(*by, "n_pairs", "ref_words", "word_edits", "wer")


def char_error_rate(scored: DataFrame, by=MODEL_KEY) -> DataFrame:
    r = error_rates(scored, list(by))
    return r.select(*by, "ref_chars", "char_edits", "cer")


def evaluate_models(scored: DataFrame) -> DataFrame:
    """Per model run and test set: model base name, LM flag, WER and CER
    rounded half to even to 3 places (scores as published)."""
    r = error_rates(scored, MODEL_KEY)
    return r.select(base_name(F.col("model")).alias("model"), "model_lm", "testset",
                    round_half_even(F.col("wer"), 3).alias("wer"), round_half_even(F.col("cer"), 3).alias("cer"))


def score_plans(plans: DataFrame, hypotheses: DataFrame, manifests: DataFrame) -> DataFrame:
    """Scores of exactly the pairs of model and test set that evaluation plans list.

    ``status`` is ``scored``, ``no_transcripts`` (the pair was never transcribed) or
    ``no_references`` (the test set has no sentences).
    Returns ``plan, model, testset, model_lm, status, wer, cer``.
    """
    pair = ["model", "testset"]
    listed = plans.select("plan", *pair).distinct()
    wanted = join_small(hypotheses, listed.select(*pair).distinct(), pair, "left_semi")
    rates = error_rates(score_pairs(scoring_pairs(wanted, manifests)), MODEL_KEY)
    runs = wanted.select(*MODEL_KEY).distinct().join(rates, MODEL_KEY, "left").withColumn(
        "status", F.when(F.col("n_pairs").isNull(), "no_references").otherwise("scored"))
    return listed.join(runs, pair, "left").select(
        "plan", *pair, "model_lm", F.coalesce("status", F.lit("no_transcripts")).alias("status"),
        round_half_even(F.col("wer"), 3).alias("wer"), round_half_even(F.col("cer"), 3).alias("cer"))


def learning_curve(results: DataFrame, testset: str = "test") -> DataFrame:
    """Scores on the fixed test set, to compare training-set sizes."""
    return results.where(F.col("testset") == testset)


def cross_validation_summary(results: DataFrame, fixed_testset: str = "test",
                             hub_model: str = HUB_MODEL_BASE) -> DataFrame:
    """Box-plot statistics of WER x 100 on the cross-validation test sets,
    grouped by fine-tuning and language model.

    Quartiles interpolate linearly between order statistics; whiskers are the
    most extreme values within 1.5 interquartile ranges of the box.
    """
    rows = results.where(F.col("testset") != fixed_testset).select(
        F.when(F.col("model") == hub_model, "None").otherwise("<1 minute").alias("fine_tuning"),
        F.when(F.col("model_lm"), "2-gram").otherwise("None").alias("language_model"),
        (F.col("wer") * 100).alias("w"))
    g = ["fine_tuning", "language_model"]
    box = rows.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("w", 0.25).alias("lower"), F.percentile("w", 0.5).alias("middle"),
        F.percentile("w", 0.75).alias("upper"))
    fence_lo = F.col("lower") - 1.5 * (F.col("upper") - F.col("lower"))
    fence_hi = F.col("upper") + 1.5 * (F.col("upper") - F.col("lower"))
    whiskers = rows.join(box, g).groupBy(*g).agg(
        F.min(F.when(F.col("w") >= fence_lo, F.col("w"))).alias("ymin"),
        F.max(F.when(F.col("w") <= fence_hi, F.col("w"))).alias("ymax"))
    out = box.join(whiskers, g)
    outliers = rows.join(out.select(*g, "ymin", "ymax"), g).groupBy(*g).agg(
        F.sum(F.when((F.col("w") < F.col("ymin")) | (F.col("w") > F.col("ymax")), 1).otherwise(0))
        .cast("long").alias("n_outliers"))
    return (out.join(outliers, g)
            .orderBy(F.when(F.col("fine_tuning") == "None", 0).otherwise(1),
                     F.when(F.col("language_model") == "None", 0).otherwise(1))
            .select(*g, "n", "ymin", "lower", "middle", "upper", "ymax", "n_outliers"))


def worst_utterances(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the highest utterance WER per model run and test set
    (ties: more edits, then path, then reference)."""
    per = scored.withColumn("utt_wer", F.col("word_edits") / F.col("ref_words"))
    ranked = top_k(per, MODEL_KEY, [F.col("utt_wer").desc(), F.col("word_edits").desc(),
                                    F.col("path").asc(), F.col("reference").asc()], k)
    return ranked.select(*MODEL_KEY, "path", F.col("rank").cast("int").alias("rank"),
                         "word_edits", "ref_words", "utt_wer")


def speaker_of(path) -> "F.Column":
    """The speaker folder of an utterance path ``utts/<speaker>/<file>``."""
    return F.split(path, "/").getItem(1)


def wer_by_speaker(scored: DataFrame) -> DataFrame:
    per = scored.withColumn("speaker", speaker_of(F.col("path")))
    return word_error_rate(per, [*MODEL_KEY, "speaker"])


def length_bucket(ref_words) -> "F.Column":
    """Reference length bucket in words: 1-3, 4-7, 8-15, 16+."""
    return (F.when(ref_words <= 3, "1-3").when(ref_words <= 7, "4-7")
            .when(ref_words <= 15, "8-15").otherwise("16+"))


def wer_by_length_bucket(scored: DataFrame) -> DataFrame:
    per = scored.withColumn("bucket", length_bucket(F.col("ref_words")))
    return word_error_rate(per, [*MODEL_KEY, "bucket"])


def best_checkpoint(metrics: DataFrame, patience: int = 3) -> DataFrame:
    """Early stopping over each run's evaluation log.

    One evaluation per step (a re-logged step counts with its latest log,
    ties to the lower WER); null WERs are ignored.  Walking steps in order,
    ``best`` starts at the first WER; a strictly lower WER becomes best and
    resets a counter, anything else adds one; training stops where the
    counter reaches ``patience``, else at the last evaluation.

    The walk is restated with running scans: the counter at an evaluation is
    the number of evaluations since the last new best, so training stops at
    the first evaluation that lies ``patience`` evaluations past its running
    best.  The scans are split into blocks of steps, so one very long run
    does not sit in one task.
    Returns ``run_id, n_evals, stop_step, best_step, best_wer``.
    """
    key = ["run_id"]
    evals = (metrics.where(F.col("eval_wer").isNotNull())
             .groupBy("run_id", "step")
             .agg(F.max_by(F.col("eval_wer"), F.struct(F.col("logged_at"), -F.col("eval_wer"))).alias("wer")))
    evals = with_block(evals, "step", BLOCK_STEPS)
    evals = running_sum(evals, key, "step", F.lit(1), "n")
    evals = running_max(evals, key, "step", -F.col("wer"), "_neg_prev_best", inclusive=False)
    evals = evals.withColumn("is_best", F.col("_neg_prev_best").isNull() | (F.col("wer") < -F.col("_neg_prev_best")))
    evals = running_max(evals, key, "step", F.when(F.col("is_best"), F.col("n")), "best_n")
    evals = evals.withColumn("stops", (F.col("n") - F.col("best_n")) >= patience)
    stop = evals.groupBy("run_id").agg(
        F.coalesce(F.min(F.when(F.col("stops"), F.col("n"))), F.max("n")).alias("n_evals"))
    kept = evals.join(stop, "run_id").where(F.col("n") <= F.col("n_evals"))
    return kept.groupBy("run_id").agg(
        F.max("n_evals").cast("long").alias("n_evals"),
        F.max("step").alias("stop_step"),
        F.max_by("step", F.when(F.col("is_best"), F.col("n"))).alias("best_step"),
        F.max_by("wer", F.when(F.col("is_best"), F.col("n"))).alias("best_wer"),
    )


def recording_transcript_accuracy(annotations: DataFrame, reference: str = "transcription",
                                  hypothesis: str = "_asr") -> DataFrame:
    """Word errors of each recording's whole ``hypothesis`` tier against its whole ``reference`` tier.

    A tier's text is its distinct annotations in order of time, joined, so it does not matter how people and
    recogniser cut the recording; regions left empty count as missing words. Recordings without a word in the
    reference, or without the other tier, are left out.
    Returns ``recording_id, ref_words, hyp_words, word_edits, wer``.
    """
    rows = (annotations.where(F.col("tier").isin(reference, hypothesis))
            .select("recording_id", "tier", "start_ms", "end_ms", "annotation_id", F.coalesce("value", F.lit("")).alias("value"))
            .distinct())

    def text_of(tier: str):
        # Collected structs sort by their fields in order.
        parts = F.sort_array(F.collect_list(F.when(F.col("tier") == tier, F.struct("start_ms", "end_ms", "annotation_id", "value"))))
        return words(F.lower(F.array_join(F.transform(parts, lambda p: p["value"]), " ")))

    texts = (rows.groupBy("recording_id")
             .agg(text_of(reference).alias("ref"), text_of(hypothesis).alias("hyp"),
                  F.count(F.when(F.col("tier") == hypothesis, 1)).alias("_found"))
             .where((F.size("ref") > 0) & (F.col("_found") > 0)))
    return texts.select(
        "recording_id", F.size("ref").cast("long").alias("ref_words"), F.size("hyp").cast("long").alias("hyp_words"),
        long_word_edit_distance(F.col("ref"), F.col("hyp")).alias("word_edits")
    ).withColumn("wer", F.col("word_edits") / F.col("ref_words"))
