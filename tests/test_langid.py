import math
import os
import wave

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from speechframe.operators import langid
from speechframe.plans import langid as jobs


def _clips(spark, root):
    return langid.usable_clips(spark.read.parquet(os.path.join(root, "clip_embeddings.parquet")))


def test_balanced_weights_example(spark):
    df = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "a"), ("4", "b")], "clip_id string, lang string")
    got = {r.clip_id: r.weight for r in langid.balanced_weights(df).collect()}
    assert got["1"] == pytest.approx(2 / 3) and got["4"] == pytest.approx(2.0)
    assert sum(got.values()) == pytest.approx(4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_splits_exact_sizes(spark, data_dir, folder):
    clips = _clips(spark, os.path.join(data_dir, folder))
    n_rows = clips.count()
    s = langid.repeated_splits(clips, n=7).toPandas()
    sizes = s[s.is_test].groupby("i").size()
    assert len(s) == 7 * n_rows and (sizes == math.ceil(0.2 * n_rows)).all() and len(sizes) == 7
    again = langid.repeated_splits(clips, n=7).toPandas()
    key = lambda d: d.sort_values(["i", "clip_id"]).is_test.tolist()
    assert key(s) == key(again)
    tests = [frozenset(g[g.is_test].clip_id) for _, g in s.groupby("i")]
    assert len(set(tests)) > 1


def test_only_rows_that_can_be_drawn_are_ranked(spark):
    rows = spark.range(40_000).selectExpr("int(id % 2) AS i", "string(id) AS clip_id", "if(id % 4 < 2, 'eng', null) AS lang", "xxhash64(id) AS _h")
    kept, every = langid._lowest(rows, 5).toPandas(), rows.toPandas()
    assert len(kept) < 200
    for key, g in every.groupby(["i", "lang"], dropna=False):
        same = kept[(kept.i == key[0]) & (kept.lang.isna() if pd.isna(key[1]) else kept.lang == key[1])]
        assert sorted(same._h)[:5] == sorted(g._h)[:5]


def test_kshot_sample_laws(spark, sf001):
    splits = langid.repeated_splits(_clips(spark, sf001), n=4)
    sample = langid.kshot_sample(splits, ks=(1, 5, 10, -1)).toPandas()
    sp = splits.toPandas()
    train = sp[~sp.is_test]
    for (i, k, lang), g in sample[sample.k > 0].groupby(["i", "k", "lang"]):
        assert len(g) == k and g.clip_id.is_unique
        assert set(g.clip_id) <= set(train[(train.i == i) & (train.lang == lang)].clip_id)
    assert len(sample[sample.k == -1]) == len(train)
    with pytest.raises(langid.NotEnoughClips):
        langid.kshot_sample(splits, ks=(10_000,))


def test_near_duplicates_against_all_pairs(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "clip_embeddings.parquet"))
    pdf = pdf[pdf.embedding.notna()].reset_index(drop=True)
    rng = np.random.default_rng(3)
    # Made-up near copies for the test: small perturbations of real embeddings.
    extra = []
    for j in range(40):
        v = np.asarray(pdf.embedding[j], dtype=np.float64)
        w = v + rng.normal(0, 0.02 * np.linalg.norm(v) / math.sqrt(len(v)), len(v))
        extra.append((f"zz/near{j:03d}", f"/clips/zz/near{j:03d}.wav", "zz", w.astype(np.float32).tolist()))
    rows = [(r.clip_id, r.wav_path, r.lang, list(map(float, r.embedding))) for r in pdf.itertuples()] + extra
    df = spark.createDataFrame(rows, "clip_id string, wav_path string, lang string, embedding array<float>")
    got = {(r.clip_a, r.clip_b): r.cosine for r in langid.near_duplicate_clips(df).collect()}
    ids = [r[0] for r in rows]
    x = np.vstack([np.asarray(r[3], dtype=np.float64) for r in rows])
    xn = x / np.linalg.norm(x, axis=1, keepdims=True)
    cos = xn @ xn.T
    want = {}
    for a in range(len(ids)):
        for b in np.nonzero(cos[a] >= 0.999)[0]:
            if ids[a] < ids[b]:
                want[(ids[a], ids[b])] = cos[a, b]
            elif ids[b] < ids[a]:
                want[(ids[b], ids[a])] = cos[a, b]
    for pair, c in got.items():
        assert pair in want and abs(c - want[pair]) < 1e-6
    identical = [p for p, c in want.items() if np.array_equal(x[ids.index(p[0])], x[ids.index(p[1])])]
    assert all(p in got for p in identical)
    assert len(got) >= 0.95 * len(want) and len(want) > 40


def test_centroids_match_numpy(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "clip_embeddings.parquet"))
    pdf = pdf[pdf.embedding.notna()]
    got = {r.lang: r for r in jobs.language_centroids(spark, sf001).collect()}
    for lang, g in pdf.groupby("lang"):
        x = np.vstack(g.embedding.to_numpy()).astype(np.float64)
        c = x.mean(axis=0)
        assert got[lang].n_clips == len(g)
        assert np.allclose(got[lang].centroid, c, atol=1e-9)
        assert got[lang].spread == pytest.approx(np.linalg.norm(x - c, axis=1).mean(), rel=1e-9)


def test_classifier_reaches_the_optimum_accuracy(spark, sf001):
    got = jobs.train_language_classifier(spark, sf001).toPandas()
    acc = (got.lang == got.predicted).mean()
    pdf = pd.read_parquet(os.path.join(sf001, "clip_embeddings.parquet"))
    pdf = pdf[pdf.embedding.notna()].copy()
    pdf["label"] = pdf.wav_path.str.split("/").str[-2]
    langs = sorted(pdf.label.unique())
    y = pdf.label.map({l: j for j, l in enumerate(langs)}).to_numpy()
    x = np.vstack(pdf.embedding.to_numpy()).astype(np.float64)
    best = (bf.softmax_regression(x, y, np.ones(len(y)))(x) == y).mean()
    assert len(got) == len(pdf) and acc >= 0.95 * best


def test_kshot_experiment_small(spark, sf001):
    out = jobs.sli_kshot_experiment(spark, sf001, n=3, ks=(1, 5, -1)).toPandas()
    assert len(out) == 9 and out.f1.between(0, 1).all()
    assert sorted(out.k.unique().tolist()) == [-1, 1, 5]


def test_kshot_experiment_is_as_good_as_an_exact_fit(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = jobs.sli_kshot_experiment(spark, root, n=2, ks=(-1,)).toPandas()
    clips = langid.usable_clips(spark.read.parquet(f"{root}/clip_embeddings.parquet"))
    x = clips.toPandas().set_index("clip_id")
    splits = langid.repeated_splits(clips, 2).toPandas()
    want = []
    for _, part in splits.groupby("i"):
        train, test = (x.loc[part.clip_id[part.is_test == t]] for t in (False, True))
        langs, y = np.unique(train.lang, return_inverse=True)
        weights = len(y) / (len(langs) * np.bincount(y)[y])
        told = langs[bf.softmax_regression(np.vstack(train.embedding), y, weights)(np.vstack(test.embedding))]
        f1 = 0.0
        for lang in set(test.lang):
            hits = np.sum((told == lang) & (test.lang == lang))
            f1 += np.mean(test.lang == lang) * 2 * hits / (np.sum(told == lang) + np.sum(test.lang == lang))
        want.append(f1)
    assert abs(got.f1.mean() - np.mean(want)) < 0.02 and len(got) == 2


def test_languages_that_were_never_learnt_are_never_predicted(spark):
    clips = spark.createDataFrame([(str(i), "ab"[i % 2], [float(i % 2), 1.0]) for i in range(8)] + [("8", "c", [0.0, 5.0])],
                                  "clip_id string, lang string, embedding array<float>")
    model = langid.fit_classifier(clips.where("lang != 'c'"), balanced=True)
    got = {(r.k, r.clip_id): (r.truth, r.predicted) for r in langid.predict_by_each({1: model, -1: model}, clips).collect()}
    assert len(got) == 18 and {p for _, p in got.values()} <= {"a", "b"} and got[-1, "8"][0] == "c"
    assert all(t == p for t, p in got.values() if t != "c")


def test_retraining_with_checked_regions(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    got = jobs.retrain_with_corrections(spark, root, out=str(tmp_path)).toPandas()
    audio = pd.read_parquet(f"{root}/session_audio.parquet").drop_duplicates(["recording_id", "start_sample"])
    spans = {r: [(s, s + len(x)) for s, x in zip(g.start_sample, g.samples)] for r, g in audio.groupby("recording_id")}
    a = pd.read_parquet(f"{root}/annotations.parquet")
    a = a[(a.tier == "lang") & (a.value.fillna("").str.strip() != "") & (a.start_ms < a.end_ms)].drop_duplicates()
    want = {(r.recording_id, r.annotation_id): r.value for r in a.itertuples()
            if any(s < 16 * r.end_ms and 16 * r.start_ms < e for s, e in spans.get(r.recording_id, []))}
    assert {(r.recording_id, r.annotation_id): r.lang for r in got.itertuples()} == want and len(got) == len(want)
    drawn = got.groupby("recording_id").is_test.agg(["min", "max"])
    assert (drawn["min"] == drawn["max"]).all() and drawn["max"].sum() == math.ceil(0.2 * len(drawn))
    test = got[got.is_test]
    assert len(test) >= 20 and min((test.predicted_old == test.lang).mean(), (test.predicted_new == test.lang).mean()) >= 0.8
    files = list((tmp_path / "clips").glob("*/*"))
    assert len(files) == (~got.is_test).sum() and {f.parent.name for f in files} == set(got.lang[~got.is_test])
    with wave.open(str(files[0])) as clip:
        assert (clip.getframerate(), clip.getnchannels(), clip.getsampwidth()) == (16000, 1, 2) and clip.getnframes() > 0
    assert (tmp_path / "classifier" / "metadata").exists()
