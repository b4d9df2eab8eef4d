"""Declared schemas of the corpus tables.

Every reader applies one of these instead of inferring, so a file with a
missing or retyped column fails on entry rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECORDINGS = _schema(
    ("recording_id", S), ("wav_path", S), ("eaf_path", S), ("eaf_exists", B),
    ("sample_rate", I), ("channels", I), ("n_samples", L), ("speaker", S), ("site", S),
    ("recorded_at", TS), ("uploaded_at", TS), ("tier_names", T.ArrayType(S)),
)
FRAME_SCORES = _schema(("recording_id", S), ("frame_idx", L), ("prob", D))
AUDIO_CHUNKS = _schema(
    ("recording_id", S), ("channel", I), ("sample_rate", I), ("start_sample", L),
    ("samples", T.ArrayType(T.FloatType())),
)
ANNOTATIONS = _schema(
    ("recording_id", S), ("tier", S), ("annotation_id", S), ("start_ms", L), ("end_ms", L), ("value", S),
)
TIERS = _schema(("recording_id", S), ("tier", S))
CLIP_EMBEDDINGS = _schema(
    ("clip_id", S), ("wav_path", S), ("lang", S), ("embedding", T.ArrayType(T.FloatType())),
)
MANIFESTS = _schema(("split", S), ("path", S), ("sentence", S))
HYPOTHESES = _schema(("model", S), ("model_lm", B), ("testset", S), ("path", S), ("transcription", S))
LOGITS = _schema(("model", S), ("path", S), ("logits", T.ArrayType(T.ArrayType(T.FloatType()))))
VOCAB = _schema(("token", S), ("id", I))
CHECKPOINT_METRICS = _schema(
    ("run_id", S), ("step", L), ("eval_loss", D), ("eval_wer", D), ("eval_cer", D), ("logged_at", TS),
)
KSHOT_RUNS = _schema(("experiment", S), ("i", I), ("k", I), ("f1", D), ("logged_at", TS))
LM_LINES = _schema(("line_id", L), ("text", S))
LM = _schema(("n", I), ("ngram", S), ("log10_prob", D), ("log10_backoff", D))

SESSION_AUDIO = _schema(("recording_id", S), ("start_sample", L), ("samples", T.ArrayType(T.FloatType())))
CLIP_AUDIO = _schema(("wav_path", S), ("sample_rate", I), ("samples", T.ArrayType(T.FloatType())))
EVAL_PLANS = _schema(("pair_id", L), ("plan", S), ("model", S), ("testset", S))

TABLES: dict[str, T.StructType] = {
    "recordings": RECORDINGS,
    "frame_scores": FRAME_SCORES,
    "audio_chunks": AUDIO_CHUNKS,
    "annotations": ANNOTATIONS,
    "clip_embeddings": CLIP_EMBEDDINGS,
    "manifests": MANIFESTS,
    "hypotheses": HYPOTHESES,
    "logits": LOGITS,
    "vocab": VOCAB,
    "checkpoint_metrics": CHECKPOINT_METRICS,
    "kshot_runs": KSHOT_RUNS,
    "lm_lines": LM_LINES,
    "session_audio": SESSION_AUDIO,
    "clip_audio": CLIP_AUDIO,
    "eval_plans": EVAL_PLANS,
}
