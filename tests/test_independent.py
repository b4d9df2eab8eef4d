"""Jobs against plain loops over the same tables."""

import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from speechframe.operators import audio, models, reports
from speechframe.plans import annotate, asr, corpus, langid
from speechframe.plans import audio as audio_jobs


def table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def frames_of(root):
    f = table(root, "frame_scores")
    f = f.assign(prob=f.prob.fillna(0.0)).groupby(["recording_id", "frame_idx"], as_index=False).prob.max()
    return {r: list(zip(g.frame_idx, g.prob)) for r, g in f.sort_values("frame_idx").groupby("recording_id")}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_segments_match_a_walk_over_the_frames(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    frames = frames_of(root)
    want = []
    for r in table(root, "recordings").dropna(subset=["n_samples", "sample_rate"]).drop_duplicates("recording_id").itertuples():
        length = int(r.n_samples) * 16000 // int(r.sample_rate)
        want += [(r.recording_id, *region) for region in bf.speech_regions(frames.get(r.recording_id, []), length)]
    got = [tuple(r) for r in corpus.segment_speech(spark, root).collect()]
    assert sorted(got) == sorted(want) and got


def test_threshold_sweep_matches_sets_of_milliseconds(spark):
    rng = np.random.default_rng(3)
    frames = [(r, i, round(float(rng.integers(0, 11)) / 10, 1)) for r in "abc" for i in range(60)]
    marks = [("a", "speech", 100, 900), ("a", "speech", 800, 1300), ("b", "speech", 0, 5000), ("d", "speech", 0, 9), ("c", "notes", 0, 9)]
    got = reports.vad_threshold_sweep(
        spark.createDataFrame(frames, "recording_id string, frame_idx long, prob double"),
        spark.createDataFrame(marks, "recording_id string, tier string, start_ms long, end_ms long")).collect()
    errors = {}
    for row in got:
        t, missed, false = float(row.threshold), 0, 0
        for r in "ab":
            human = {ms for m, tier, a, b in marks if m == r and tier == "speech" for ms in range(a, b)}
            on, heard = False, set()
            for i in range(60):
                p = frames["abc".index(r) * 60 + i][2]
                on = p > t if p != t else on
                if on and i < 59:
                    heard |= set(range(32 * i + 16, 32 * i + 48))
            missed, false = missed + len(human - heard), false + len(heard - human)
        assert (row.n_recordings, row.marked_ms, row.missed_ms, row.false_alarm_ms) == (2, 6200, missed, false)
        errors[t] = missed + false
    assert len(got) == 9 and [float(r.threshold) for r in got if r.is_best] == [min(errors, key=lambda t: (errors[t], t))]


def test_threshold_sweep_repeats_only_frames_that_change_sides(spark):
    # One region from frame 32,760 to 32,780, on both sides of the border between two blocks of frames.
    frames = spark.range(32700, 32800).selectExpr("'a' recording_id", "id frame_idx", "IF(id BETWEEN 32760 AND 32779, 0.55D, 0.05D) prob")
    marks = spark.createDataFrame([("a", "speech", 32 * 32760 + 16, 32 * 32780 + 16)], "recording_id string, tier string, start_ms long, end_ms long")
    # Each threshold has the ends of both blocks; those up to 0.5 also have the two turns.
    assert reports._threshold_turns(frames, [i / 10 for i in range(1, 10)]).count() == 9 * 4 + 5 * 2
    got = {float(r.threshold): (r.missed_ms, r.false_alarm_ms) for r in reports.vad_threshold_sweep(frames, marks).collect()}
    assert got == {i / 10: (0, 0) if i <= 5 else (640, 0) for i in range(1, 10)}


def test_score_reports_match_pandas(spark, sf001):
    scored = asr._scored(spark, sf001).toPandas()
    run = ["model", "model_lm", "testset"]
    scored["speaker"] = scored.path.str.split("/").str[1]
    scored["bucket"] = pd.cut(scored.ref_words, [0, 3, 7, 15, 10**9], labels=["1-3", "4-7", "8-15", "16+"]).astype(str)
    for job, extra in ((asr.wer_by_speaker, "speaker"), (asr.wer_by_length_bucket, "bucket")):
        sums = scored.groupby([*run, extra])[["ref_words", "word_edits"]].sum()
        want = {k: (r.ref_words, r.word_edits) for k, r in zip(sums.index, sums.itertuples())}
        assert {(*[r[c] for c in run], r[extra]): (r.ref_words, r.word_edits) for r in job(spark, sf001).collect()} == want
    scored["rate"] = scored.word_edits / scored.ref_words
    order = scored.sort_values(["rate", "word_edits", "path", "reference"], ascending=[False, False, True, True])
    want = {(*k, i + 1): p for k, g in order.groupby(run) for i, p in enumerate(g.path.head(10))}
    assert {(*[r[c] for c in run], r["rank"]): r.path for r in asr.worst_utterances(spark, sf001).collect()} == want
    curve = asr.asr_learning_curve(spark, sf001).collect()
    assert len(curve) == len(scored[scored.testset == "test"][run].drop_duplicates()) and {r.testset for r in curve} == {"test"}


def test_plans_get_the_scores_of_their_pairs(spark, sf001):
    got = asr.score_evaluation_plans(spark, sf001).toPandas()
    plans, hyps = table(sf001, "eval_plans"), table(sf001, "hypotheses")
    listed = plans[["plan", "model", "testset"]].drop_duplicates()
    runs = hyps[["model", "testset", "model_lm"]].drop_duplicates()
    assert len(got) == len(listed.merge(runs, how="left"))
    assert (got.status == "no_transcripts").equals(got.model_lm.isna())
    scores = {(r.model, r.model_lm, r.testset): (r.wer, r.cer) for r in asr.asr_evaluate_models(spark, sf001).collect()}
    known = got[got.status == "scored"]
    assert len(known) and all(scores[r.model.split("/")[-1], r.model_lm, r.testset] == (r.wer, r.cer) for r in known.itertuples())


def test_transcript_reports_match_loops(spark, sf001):
    a = table(sf001, "annotations").drop_duplicates()
    a = a[a.tier.isin(["_asr", "transcription"]) & a.value.notna()]
    site = dict(table(sf001, "recordings")[["recording_id", "site"]].itertuples(index=False))
    hits, starts, rates, seen = Counter(), defaultdict(set), defaultdict(lambda: [0, 0, 0]), defaultdict(set)
    for r in a.itertuples():
        for w in bf.clean(r.value).lower().split():
            hits[w, r.recording_id, r.tier] += 1
            starts[w, r.recording_id, r.tier].add(r.start_ms)
        if r.value.strip() and r.end_ms > r.start_ms:
            seen[site[r.recording_id], r.tier].add(r.recording_id)
            total = rates[site[r.recording_id], r.tier]
            total[:] = total[0] + 1, total[1] + len(r.value.split()), total[2] + r.end_ms - r.start_ms
    index = corpus.transcript_search_index(spark, sf001).collect()
    assert {tuple(r[:3]): (r.n_hits, r.start_ms) for r in index} == {k: (n, sorted(starts[k])) for k, n in hits.items()}
    got = {(r.site, r.tier): (r.n_recordings, r.n_regions, r.n_words, r.speech_ms) for r in corpus.speech_rate_by_site(spark, sf001).collect()}
    assert got == {k: (len(seen[k]), *v) for k, v in rates.items()}


def test_attached_audio_is_the_whole_first_channel(spark, sf001):
    a = table(sf001, "audio_chunks")
    a = a[a.channel == 0].drop_duplicates(["recording_id", "start_sample"]).sort_values("start_sample")
    full = {r + ".wav": np.concatenate(g.samples.tolist()) for r, g in a.groupby("recording_id")}
    m = table(sf001, "manifests")[["split", "path"]].drop_duplicates()
    got = {(r.split, r.path): r.samples for r in audio_jobs.attach_audio(spark, sf001).collect()}
    assert set(got) == {k for k in m.itertuples(index=False, name=None) if k[1] in full}
    assert all(np.array_equal(np.float32(x), full[k[1]]) for k, x in got.items())
    lengths = audio.clip_lengths(spark.createDataFrame(m[["path"]]), spark.read.parquet(os.path.join(sf001, "audio_chunks.parquet")))
    assert {r.path: r.n_samples for r in lengths.collect()} == {p: len(full[p]) for p in set(m.path) & set(full)}


def test_long_clips_get_the_mean_of_their_windows(spark):
    x = np.random.default_rng(1).normal(0, 0.1, 40000).astype(np.float32)
    rows = [("r", 0, 16000, s, x[s : s + 9000].tolist()) for s in range(0, len(x), 9000)]
    chunks = spark.createDataFrame(rows, "recording_id string, channel int, sample_rate int, start_sample long, samples array<float>")
    encode = models.spectral_encoder()
    want = sum(len(w) * encode(w) for w in (x[:16000], x[16000:32000], x[32000:])) / len(x)
    assert np.allclose(models.embed_clips(chunks, window_s=1.0).first().embedding, want, atol=1e-3)


def test_cross_validation_training_sets_are_shortest_prefixes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = audio_jobs.asr_cross_validation_training_sets(spark, root).toPandas()
    m = table(root, "manifests")
    usable = m[m.sentence.fillna("").str.strip() != ""]
    a = table(root, "audio_chunks")
    a = a[a.channel == 0].drop_duplicates(["recording_id", "start_sample"])
    length = (a.samples.str.len() / a.sample_rate).groupby(a.recording_id + ".wav").sum()
    assert got.testset.nunique() == 10
    for name, g in got.groupby("testset"):
        inside = set(m[m.split == name].path)
        total = length[length.index.isin(set(usable.path) - inside)].sum()
        chosen = g.drop_duplicates("path").duration_s
        assert not inside & set(g.path)
        assert chosen.sum() >= total / 100 - 1e-6 and chosen.sum() - chosen.max() < total / 100
        assert {(r.path, r.sentence) for r in g.itertuples()} == set(
            usable[usable.path.isin(g.path)][["path", "sentence"]].itertuples(index=False, name=None))


def test_languages_are_learnt_from_clip_audio(spark, sf001):
    got = langid.sli_experiment_from_audio(spark, sf001).toPandas()
    clips = table(sf001, "clip_audio")
    assert set(got.wav_path) == set(clips[clips.samples.str.len() > 0].wav_path) and got.wav_path.is_unique
    test = got[got.is_test]
    assert len(test) == -(-len(got) // 5) and (test.lang == test.predicted).mean() >= 0.8


def test_corpus_is_annotated_again_once(spark, sf001, tmp_path):
    options = dict(state=str(tmp_path / "state"), sidecars=str(tmp_path / "sidecars"))
    got = annotate.reannotate_corpus(spark, sf001, **options).toPandas()
    old = table(sf001, "annotations").drop_duplicates()
    old = old[old.recording_id.isin(got.recording_id)]
    assert set(got.tier) >= {"_sli", "draft"} and "_vad" not in set(got.tier)
    bounds = ["recording_id", "start_ms", "end_ms"]
    both = got[got.tier == "_sli"].merge(old[(old.tier == "lang") & old.value.notna()], on=bounds)
    assert len(both) >= 20 and (both.value_x == both.value_y).mean() >= 0.8
    kept = lambda d: sorted(map(repr, d[~d.tier.isin(["_vad", "_sli", "draft"])][[*bounds, "tier", "value"]].itertuples(index=False, name=None)))
    assert kept(got) == kept(old)
    assert (got[got.tier == "draft"].value == "").any()
    written = [f for _, _, files in os.walk(tmp_path / "sidecars") for f in files if f.endswith(".eaf")]
    assert len(written) == got.recording_id.nunique()
    assert annotate.reannotate_corpus(spark, sf001, **options).count() == 0


def test_an_unfinished_save_is_ignored(spark, sf0001, tmp_path):
    state = annotate.CorpusState(spark, sf0001, str(tmp_path))
    recordings, annotations = state.recordings(), state.annotations()
    state.save(recordings.limit(2), annotations.limit(3))
    recordings.write.parquet(str(tmp_path / "unfinished-made-up" / "recordings"))  # as a stopped run leaves it
    assert (state.recordings().count(), state.annotations().count()) == (2, 3)
    state.save(recordings.limit(1), annotations.where(F.lit(False)))
    assert (state.recordings().count(), state.annotations().count()) == (1, 0)
