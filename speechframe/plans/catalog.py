"""Every job of the library by name, for the command line and the tests."""

from __future__ import annotations

from speechframe.plans import annotate, asr, audio, corpus, experiments, io, langid, lm, streams

JOBS = {
    name: getattr(corpus, name)
    for name in [
        "speech_summary", "binarize_scores", "segment_speech", "regions_to_tier", "dedupe_frame_scores",
        "pair_sidecars", "check_inputs", "pending_recordings", "corpus_intake", "select_regions",
        "attach_transcripts", "drop_tier", "upsert_tier", "tier_inventory", "corpus_hours_report",
        "approx_region_duration_quantiles", "validate_annotations", "vad_agreement", "language_time_share",
        "code_switch_counts", "speech_rate", "sli_confusion_matrix", "classification_scores",
    ]
}

JOBS.update({
    name: getattr(asr, name)
    for name in [
        "clean_transcripts", "build_vocab", "encode_labels", "decode_labels", "ctc_greedy_decode",
        "word_error_rate", "char_error_rate", "asr_evaluate_models", "asr_learning_curve",
        "asr_cross_validation_summary", "worst_utterances", "wer_by_speaker", "wer_by_length_bucket",
        "best_checkpoint", "decode_and_score_greedy", "split_leakage", "manifest_validation", "oov_rate",
        "approx_distinct_words", "top_words_by_split", "align_transcripts", "recording_transcript_accuracy",
    ]
})

JOBS.update({
    name: getattr(lm, name)
    for name in ["count_ngrams", "estimate_lm", "build_arpa_lm", "arpa_round_trip", "lm_perplexity", "compare_lm_orders"]
})

JOBS.update({
    "mean_with_bca": experiments.mean_with_bca_report,
    "sli_report": experiments.sli_report,
    "sli_paired_differences": experiments.sli_paired_differences,
})

JOBS.update({
    name: getattr(langid, name)
    for name in ["scan_labelled_clips", "language_centroids", "balanced_weights", "repeated_splits", "kshot_sample",
                 "train_language_classifier", "sli_kshot_experiment", "near_duplicate_clips",
                 "retrain_with_corrections"]
})

JOBS.update({
    name: getattr(audio, name)
    for name in ["attach_audio", "normalize_audio", "slice_regions", "resample_audio", "score_frames", "embed_clips",
                 "infer_logits", "length_batches", "training_subsets", "asr_prepare_training_set"]
})

JOBS.update({
    "write_annotations_eaf": io.write_annotations_eaf,
    "results_round_trip": io.results_round_trip,
})

JOBS.update({
    name: getattr(streams, name)
    for name in ["stream_vad_regions", "stream_early_stopping", "stream_intake_by_week", "stream_kshot_progress",
                 "stream_tier_merge"]
})

JOBS.update({
    name: getattr(annotate, name)
    for name in ["annotate_vad_threshold", "annotate_vad_hysteresis", "classify_regions", "annotate_sli",
                 "annotate_asr", "annotate_corpus"]
})

JOBS.update({"ctc_lm_decode": asr.ctc_lm_decode, "decode_and_score_lm": asr.decode_and_score_lm})

JOBS.update({"transcription_backlog": corpus.transcription_backlog})

JOBS.update({"frame_coverage": corpus.frame_coverage})

JOBS.update({"language_share_by_month": corpus.language_share_by_month})

JOBS.update({
    "speech_rate_by_site": corpus.speech_rate_by_site,
    "transcript_search_index": corpus.transcript_search_index,
    "vad_threshold_sweep": corpus.vad_threshold_sweep,
    "score_evaluation_plans": asr.score_evaluation_plans,
    "asr_cross_validation_training_sets": audio.asr_cross_validation_training_sets,
    "sli_experiment_from_audio": langid.sli_experiment_from_audio,
    "reannotate_corpus": annotate.reannotate_corpus,
})
