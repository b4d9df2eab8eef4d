import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from speechframe.operators import audio, models, prep
from speechframe.plans import audio as jobs

SCHEMA = "recording_id string, channel int, sample_rate int, start_sample long, samples array<float>"


def _chunked(spark, rec, x, rate, size, channel=0):
    rows = [(rec, channel, rate, s, x[s:s + size].astype(np.float32).tolist()) for s in range(0, len(x), size)]
    return spark.createDataFrame(rows, SCHEMA)


def test_slice_worked_cases_and_chunk_size(spark):
    x = np.arange(30000, dtype=np.float32) / 30000
    regions = spark.createDataFrame([("r", "a1", 100, 900), ("r", "a2", 1000, 1500), ("r", "a3", 2000, 2100), ("r", "a4", 2500, 2600)],
                                    "recording_id string, annotation_id string, start_ms long, end_ms long")
    for size in (16000, 7000, 999):
        got = {r.annotation_id: r for r in audio.slice_regions(regions, _chunked(spark, "r", x, 16000, size), 250).collect()}
        assert (got["a1"].start_sample, got["a1"].end_sample) == (0, 14400)
        assert (got["a2"].start_sample, got["a2"].end_sample) == (12000, 24000)
        assert np.array_equal(np.asarray(got["a2"].samples, dtype=np.float32), x[12000:24000])
        assert (got["a3"].start_sample, got["a3"].end_sample) == (28000, 30000)
        assert np.array_equal(np.asarray(got["a3"].samples, dtype=np.float32), x[28000:30000])
        assert got["a4"].samples == [] and got["a4"].start_sample == 36000
    got0 = {r.annotation_id: r for r in audio.slice_regions(regions, _chunked(spark, "r", x, 16000, 5000), 0).collect()}
    assert (got0["a2"].start_sample, got0["a2"].end_sample) == (16000, 24000)


def test_regions_are_cut_from_audio_that_moves_once(spark):
    x = np.arange(30000, dtype=np.float32) / 30000
    chunks = _chunked(spark, "r", x, 16000, 7000)
    regions = spark.createDataFrame([("r", "a", 100, 1500)], "recording_id string, annotation_id string, start_ms long, end_ms long")
    cut = audio.slice_regions(regions, chunks.unionByName(chunks))
    assert np.array_equal(np.asarray(cut.first().samples, dtype=np.float32), x[1600:24000])
    plan = cut._jdf.queryExecution().analyzed().toString()
    assert not [line for line in plan.splitlines() if "Deduplicate" in line and "start_sample" in line]


def test_slice_matches_numpy_on_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = jobs.slice_regions(spark, root).toPandas()
    a = pd.read_parquet(os.path.join(root, "audio_chunks.parquet"))
    a = a[(a.channel == 0) & (a.sample_rate == 16000)].drop_duplicates(["recording_id", "channel", "start_sample"])
    full = {rid: np.concatenate(g.sort_values("start_sample").samples.tolist()) for rid, g in a.groupby("recording_id")}
    ann = pd.read_parquet(os.path.join(root, "annotations.parquet"))
    ann = ann[(ann.tier == "_vad") & (ann.start_ms < ann.end_ms) & ann.recording_id.isin(full)]
    ann = ann.drop_duplicates(["recording_id", "annotation_id", "start_ms", "end_ms"])
    assert len(got) == len(ann) and len(got) > 0
    for r in got.itertuples():
        x = full[r.recording_id]
        src = ann[(ann.recording_id == r.recording_id) & (ann.annotation_id == r.annotation_id)].iloc[0]
        s, e = max(0, src.start_ms - 250) * 16, min(src.end_ms * 16, len(x))
        assert (r.start_sample, r.end_sample) == (s, e)
        assert np.array_equal(np.asarray(r.samples, dtype=np.float32), x[s:e] if s < e else x[0:0])


def test_normalize_matches_numpy(spark, sf001):
    got = {r.recording_id: np.asarray(r.input_values) for r in jobs.normalize_audio(spark, sf001).collect()}
    a = pd.read_parquet(os.path.join(sf001, "audio_chunks.parquet"))
    a = a[a.channel == 0].drop_duplicates(["recording_id", "channel", "start_sample"])
    for rid, g in a.groupby("recording_id"):
        x = np.concatenate(g.sort_values("start_sample").samples.tolist()).astype(np.float64)
        want = (x - x.mean()) / np.sqrt(x.var() + 1e-7)
        assert np.allclose(got[rid], want, atol=1e-4)
    silent = _chunked(spark, "s", np.zeros(100), 16000, 30)
    assert np.allclose(audio.normalize_audio(silent).first().input_values, 0)


def test_resample_sine_and_chunk_invariance(spark):
    t = np.arange(48000 * 2) / 48000
    x = 0.5 * np.sin(2 * np.pi * 440 * t)
    outs = []
    for size in (48000, 10007):
        r = audio.resample_audio(_chunked(spark, "r", x, 48000, size)).toPandas().sort_values("start_sample")
        y = np.concatenate(r.samples.tolist())
        assert r.sample_rate.eq(16000).all() and len(y) == 32000
        outs.append(y)
    assert np.allclose(outs[0], outs[1], atol=1e-6)
    ref = 0.5 * np.sin(2 * np.pi * 440 * np.arange(32000) / 16000)
    assert np.max(np.abs(outs[0][200:-200] - ref[200:-200])) < 1e-2


def test_score_frames_covers_every_frame(spark):
    x = np.concatenate([np.zeros(16000), 0.3 * np.sin(np.arange(16000) * 0.3), np.zeros(5000)])
    got = models.score_frames(_chunked(spark, "r", x, 16000, 7000), frames_per_block=8).toPandas().sort_values("frame_idx")
    assert got.frame_idx.tolist() == list(range(-(-len(x) // 512)))
    assert got.prob.iloc[40] > 0.9 and got.prob.iloc[5] < 0.1


def test_length_batches_laws(spark):
    df = spark.createDataFrame([(f"p{i:03d}", int(n)) for i, n in enumerate(np.random.default_rng(1).integers(100, 10000, 200))],
                               "path string, n_samples long")
    b = prep.length_batches(df, 32, seed=7135, n_buckets=3).toPandas()
    again = prep.length_batches(df, 32, seed=7135, n_buckets=3).toPandas()
    assert b.sort_values("path").batch_id.tolist() == again.sort_values("path").batch_id.tolist()
    sizes = b.groupby("batch_id").size()
    assert len(b) == 200 and (sizes <= 32).all()
    buckets = b.batch_id // (1 << 32)
    for _, g in b.groupby(buckets):
        s = g.groupby("batch_id").size()
        assert (s < 32).sum() <= 1
        spans = g.groupby("batch_id").n_samples.agg(["min", "max"]).sort_values("min")
        assert (spans["max"].values[:-1] <= spans["min"].values[1:]).all()


def test_pad_batches_worked_case(spark):
    m = spark.createDataFrame([("train", "a", "hello"), ("train", "b", "goodbye")], "split string, path string, sentence string")
    vocab = prep.build_vocab(m)
    lab = prep.encode_labels(m, vocab).withColumn("batch_id", F.lit(0).cast("long")).withColumn(
        "samples", F.when(F.col("path") == "a", F.array(F.lit(0.5).cast("float"))).otherwise(
            F.array(F.lit(0.1).cast("float"), F.lit(0.2).cast("float"))))
    got = {r.path: r for r in prep.pad_batches(lab).collect()}
    assert got["a"].labels == [5, 3, 6, 6, 7, -100, -100]
    assert got["a"].attention_mask == [1, 0] and got["a"].input_values == [0.5, 0.0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_training_subsets_laws(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = jobs.training_subsets(spark, root).toPandas()
    total = got[got.percent == 100].duration_s.sum()
    order = None
    for p in (1, 5, 10, 20, 40, 60, 80, 100):
        sub = got[got.percent == p]
        assert sub.duration_s.sum() >= p / 100 * total - 1e-9
        if p < 100:
            assert sub.duration_s.sum() - sub.duration_s.max() < p / 100 * total + 1e-9
        if order is not None:
            assert order <= set(sub.path)
        order = set(sub.path)


def test_resampling_equals_the_filter_summed_term_by_term():
    x = np.random.default_rng(3).uniform(-1, 1, 900)
    for rate in (8000, 44100, 48000):
        cutoff = min(1.0, 16000 / rate)
        half = audio.SINC_ZEROS / cutoff
        got = audio.sinc_resample(x, 100, rate, 16000, 30, 330)
        for m in (30, 31, 47, 200, 329):
            d = m * rate / 16000 - np.arange(100, 1000)
            kernel = cutoff * np.sinc(cutoff * d) * np.where(np.abs(d) <= half, 0.5 * (1 + np.cos(np.pi * d / half)), 0)
            assert abs(got[m - 30] - (x * kernel).sum()) < 1e-5


def test_resampled_samples_stay_arrays_in_the_worker():
    """A batch of long chunks as lists of Python numbers would not fit a worker."""
    run = audio._resample_udf(16000, audio.SINC_ZEROS).func
    one = lambda v: pd.Series([v])
    out = run(one(8000), one(0), one(np.ones(80)), one(None), one(None))
    assert out.samples[0].dtype == np.float32 and len(out.samples[0]) == 160


def test_whole_clips_are_embedded_where_they_lie(spark):
    """As if put together from chunks, but without moving any samples."""
    rng = np.random.default_rng(5)
    rows = [(f"c{i}", rate, rng.uniform(-1, 1, n).astype(np.float32).tolist())
            for i, (rate, n) in enumerate([(16000, 3000), (8000, 2100), (44100, 9000), (16000, 8000), (16000, 20001), (16000, 5)])]
    clips = spark.createDataFrame([*rows, rows[0]], "recording_id string, sample_rate int, samples array<float>")
    got = models.embed_whole_clips(clips, window_s=0.5)
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "samples" not in plan[:plan.index("ArrowEvalPython")].replace("run(sample_rate", "")
    want = models.embed_clips(clips.withColumns({"channel": F.lit(0), "start_sample": F.lit(0).cast("long")}), window_s=0.5)
    got, want = ({r.recording_id: r.embedding for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys() and len(got) == 6
    assert all(np.allclose(got[k], want[k], atol=1e-5) for k in got)
