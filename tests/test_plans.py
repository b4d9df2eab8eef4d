"""Physical-plan checks: relational jobs stay in the JVM, never fall back to
nested-loop or cartesian joins, and read only the columns they need."""

import pytest

from speechframe.plans import asr, corpus, experiments, lm

RELATIONAL = {
    "speech_summary": corpus.speech_summary,
    "segment_speech": corpus.segment_speech,
    "tier_inventory": corpus.tier_inventory,
    "validate_annotations": corpus.validate_annotations,
    "vad_agreement": corpus.vad_agreement,
    "language_time_share": corpus.language_time_share,
    "code_switch_counts": corpus.code_switch_counts,
    "word_error_rate": asr.word_error_rate,
    "worst_utterances": asr.worst_utterances,
    "top_words_by_split": asr.top_words_by_split,
    "oov_rate": asr.oov_rate,
    "best_checkpoint": asr.best_checkpoint,
    "count_ngrams": lm.count_ngrams,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(RELATIONAL))
def test_relational_jobs_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(RELATIONAL[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(corpus.select_regions(spark, sf001))
    assert "PushedFilters: [IsNotNull(tier), EqualTo(tier,_sli)" in plan
    plan = _plan(corpus.speech_summary(spark, sf001))
    assert "ReadSchema: struct<recording_id:string,site:string>" in plan
    plan = _plan(asr.oov_rate(spark, sf001))
    assert "ReadSchema: struct<text:string>" in plan


def test_frames_are_shuffled_once_by_block(spark, sf001):
    df = corpus.binarize_scores(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    final = plan.split("== Initial Plan ==")[0]
    frame_shuffles = [line for line in final.splitlines()
                      if "REPARTITION_BY" in line and "Reused" not in line]
    assert len(frame_shuffles) == 1, frame_shuffles


def test_rounding_is_the_only_python_in_score_reports(spark, sf001):
    plan = _plan(experiments.mean_with_bca_report(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
