import os
import re

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from speechframe.operators import evaluate, segment
from speechframe.plans import asr, corpus


def test_regions_to_tier_worked_cases(spark):
    samples = spark.createDataFrame([("r", 8, 24), ("r", 40, 40)], "recording_id string, start_sample long, end_sample long")
    got = sorted((r.start_ms, r.end_ms) for r in segment.regions_to_tier(samples, "samples").collect())
    assert got == [(0, 2), (2, 2)]
    secs = spark.createDataFrame([("r", 1.001, 2.5)], "recording_id string, start_s double, end_s double")
    r = segment.regions_to_tier(secs, "seconds").first()
    assert (r.start_ms, r.end_ms, r.tier, r.value) == (1000, 2500, "_vad", "")


def test_binarize_worked_case(spark):
    probs = [.1, .6, .5, .4, .5, .9, .2]
    df = spark.createDataFrame([("r", i, p) for i, p in enumerate(probs)], "recording_id string, frame_idx long, prob double")
    got = sorted((r.start_frame, r.end_frame) for r in segment.binarize_scores(df).collect())
    assert got == [(1, 3), (5, 6)]


def test_region_quantiles_rank_error(spark, sf001):
    got = corpus.approx_region_duration_quantiles(spark, sf001).toPandas()
    a = pd.read_parquet(os.path.join(sf001, "annotations.parquet")).drop_duplicates()
    a = a[a.end_ms > a.start_ms]
    for tier, g in a.groupby("tier"):
        d = np.sort((g.end_ms - g.start_ms).to_numpy())
        rows = got[got.tier == tier]
        assert len(rows) == 7 and (rows.n == len(d)).all()
        for r in rows.itertuples():
            lo, hi = np.searchsorted(d, r.duration_ms, "left"), np.searchsorted(d, r.duration_ms, "right")
            target = r.q * len(d)
            assert lo - 0.01 * len(d) - 1 <= target <= hi + 0.01 * len(d) + 1


def test_distinct_words_within_five_percent(spark, sf001):
    got = {r.source: r for r in asr.approx_distinct_words(spark, sf001).collect()}
    lm = pd.read_parquet(os.path.join(sf001, "lm_lines.parquet")).text.dropna()
    words = [w for t in lm for w in bf.clean(t.lower()).split()]
    assert got["lm"].n_tokens == len(words)
    assert abs(got["lm"].n_distinct_approx - len(set(words))) <= 0.05 * len(set(words))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_validation_matches_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r.split, r.path, r.issue): r.n for r in asr.manifest_validation(spark, root).collect()}
    m = pd.read_parquet(os.path.join(root, "manifests.parquet"))
    audio = set(pd.read_parquet(os.path.join(root, "audio_chunks.parquet")).recording_id)
    vocab = set(pd.read_parquet(os.path.join(root, "vocab.parquet")).token)
    want = {}
    for (split, path), g in m.groupby(["split", "path"], dropna=False):
        s = g.sentence
        issues = {
            "null_sentence": int(s.isna().sum()),
            "empty_sentence": int((s.notna() & (s.fillna("x").str.strip() == "")).sum()),
            "no_audio": len(g) if re.sub(r"\.wav$", "", path) not in audio else 0,
            "repeated": int(sum(c for c in g.groupby(s.fillna("\0"), dropna=False).size() if c > 1)),
            "conflict": int(s.notna().sum()) if s.dropna().nunique() >= 2 else 0,
            "out_of_vocab": int(sum(1 for t in s.dropna()
                                    if any(c != " " and c not in vocab for c in bf.clean(t).lower()))),
        }
        for k, v in issues.items():
            if v:
                want[(split, path, k)] = v
    assert got == want


def test_decode_labels_law(spark, sf001):
    got = asr.decode_labels(spark, sf001).toPandas()
    m = pd.read_parquet(os.path.join(sf001, "manifests.parquet")).dropna(subset=["sentence"])
    vocab = set(pd.read_parquet(os.path.join(sf001, "vocab.parquet")).token)
    texts = set(got.text)
    for s in m.sentence:
        c = bf.clean(s)
        if all(ch == " " or ch in vocab for ch in c) and c == " ".join(c.split()):
            assert c in texts


def test_cross_validation_box_plot_published_case(spark):
    # Ten published word error rates of fine-tuned models on the bootstrap test sets.
    wers = [0.187, 0.167, 0.173, 0.173, 0.195, 0.173, 0.187, 0.194, 0.188, 0.186]
    rows = [(f"b-{i + 1}", False, f"cv{i + 1:02d}", w, 0.0) for i, w in enumerate(wers)]
    df = spark.createDataFrame(rows, "model string, model_lm boolean, testset string, wer double, cer double")
    r = evaluate.cross_validation_summary(df).first()
    assert (r.fine_tuning, r.language_model, r.n) == ("<1 minute", "None", 10)
    assert (r.lower, r.middle, r.upper) == pytest.approx((17.3, 18.65, 18.775))
    assert (r.ymin, r.ymax, r.n_outliers) == pytest.approx((16.7, 19.5, 0))


def test_binarize_fills_gaps_and_drops_short_regions(spark, sf001):
    fs = spark.read.parquet(os.path.join(sf001, "frame_scores.parquet"))
    base = segment.binarize_scores(fs).toPandas()
    got = segment.binarize_scores(fs, min_on=0.2, min_off=0.1, block_frames=50).toPandas()
    want = []
    for rid, g in base.sort_values("start_frame").groupby("recording_id"):
        merged = []
        for r in g.itertuples():
            if merged and r.start_s - merged[-1][3] < 0.1:
                merged[-1] = (merged[-1][0], r.end_frame, merged[-1][2], r.end_s)
            else:
                merged.append((r.start_frame, r.end_frame, r.start_s, r.end_s))
        want += [(rid, a, b) for a, b, s, e in merged if e - s >= 0.2]
    assert sorted(zip(got.recording_id, got.start_frame, got.end_frame)) == sorted(want)
