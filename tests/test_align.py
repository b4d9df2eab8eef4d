"""Word times of known transcripts, and errors of whole recordings, against plain searches."""

import itertools
import os

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from speechframe.functions.edit import long_edit_distance
from speechframe.operators import align, evaluate
from speechframe.plans import asr


def merged(path, blank):
    return [x for x, _ in itertools.groupby(path) if x != blank]


def test_best_alignment_beats_every_other_path():
    rng = np.random.default_rng(5)
    for labels in ([0], [0, 0], [0, 1], [1, 1, 0], [0, 1, 0, 1]):
        for frames in range(1, 7):
            scores = rng.normal(size=(frames, 3))
            sums = [sum(scores[t, x] for t, x in enumerate(p)) for p in itertools.product(range(3), repeat=frames)
                    if merged(p, 2) == labels]
            found = align.best_alignment(scores, labels, 2)
            assert (found is None) == (not sums)
            if sums:
                at, total = found
                path = [labels[i] if i >= 0 else 2 for i in at]
                assert merged(path, 2) == labels and total == pytest.approx(max(sums))
                assert total == pytest.approx(sum(scores[t, x] for t, x in enumerate(path)))


def test_best_alignment_of_a_long_text():
    labels = [0, 1] * 100
    scores = np.full((len(labels), 3), -1.0)
    scores[np.arange(len(labels)), labels] = 0.0
    at, total = align.best_alignment(scores, labels, 2)
    assert at.tolist() == list(range(len(labels))) and total == 0.0


def test_word_times_worked_case(spark, tmp_path):
    vocab = pd.DataFrame([("|", 0), ("a", 1), ("b", 2), ("<unk>", 3), ("<pad>", 4)], columns=["token", "id"])
    heard = [4, 1, 1, 4, 1, 0, 0, 2, 4, 3]
    frames = [[0.0 if j == i else -1.0 for j in range(5)] for i in heard]
    logits = pd.DataFrame([("m", "p", frames), ("m", "q", []), ("m", "r", frames[:2])], columns=["model", "path", "logits"])
    # Made-up transcripts: punctuation, a literal bar, an unknown letter, a wrong, a blank and a null one.
    rows = [("test", "p", "AA|B, z"), ("test", "p", "a"), ("test", "p", " ? "), ("test", "p", None),
            ("test", "q", "a"), ("test", "r", "aa"), ("train", "p", "b"), ("test", "p", "a")]
    for name, df in {"vocab": vocab, "logits": logits, "manifests": pd.DataFrame(rows, columns=["split", "path", "sentence"])}.items():
        spark.createDataFrame(df, {"vocab": "token string, id int", "logits": "model string, path string, logits array<array<float>>",
                                   "manifests": "split string, path string, sentence string"}[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = asr.align_transcripts(spark, str(tmp_path), out=str(tmp_path / "report")).collect()
    times = {(r.sentence, r.word_no): (r.word, r.start_ms, r.end_ms, r.n_frames, r.misfit) for r in got}
    assert times == {("AA|B, z", 1): ("aa", 20, 100, 10, 1.0), ("AA|B, z", 2): ("b", 140, 160, 10, 1.0),
                     ("AA|B, z", 3): ("z", 180, 200, 10, 1.0), ("a", 1): ("a", 20, 60, 10, 5.0)} and len(got) == 4
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert sorted((r.path, r.sentence, r.reason) for r in report) == [
        ("p", " ? ", "no words"), ("q", "a", "too few frames"), ("r", "aa", "too few frames")]


def test_aligned_words_are_those_of_the_transcripts(spark, sf001):
    got = pd.DataFrame([r.asDict() for r in asr.align_transcripts(spark, sf001).collect()])
    assert len(got) and (got.misfit >= 0).all() and (got.start_ms < got.end_ms).all()
    for (_, _, sentence), g in got.groupby(["model", "path", "sentence"]):
        g = g.sort_values("word_no")
        assert g.word.tolist() == bf.clean(sentence).lower().replace("|", " ").split()
        assert (g.start_ms.values[1:] >= g.end_ms.values[:-1]).all() and g.end_ms.max() <= 20 * g.n_frames.iloc[0]


def test_long_distance_equals_the_plain_table():
    rng = np.random.default_rng(8)
    for _ in range(300):
        a, b = (list(rng.choice(list("abcd"), rng.integers(0, 80))) for _ in range(2))
        assert long_edit_distance(a, b) == bf.edit_distance(a, b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recording_accuracy_matches_whole_texts(spark, data_dir, folder):
    a = pd.read_parquet(os.path.join(data_dir, folder, "annotations.parquet"))
    texts = {}
    for r in a.drop_duplicates().sort_values(["start_ms", "end_ms", "annotation_id"]).itertuples():
        texts.setdefault((r.recording_id, r.tier), []).append(r.value or "")
    want = {}
    for (rec, tier), parts in texts.items():
        ref = " ".join(parts).lower().split()
        if tier == "transcription" and ref and (rec, "_asr") in texts:
            hyp = " ".join(texts[rec, "_asr"]).lower().split()
            want[rec] = (len(ref), len(hyp), bf.edit_distance(ref, hyp))
    got = {r[0]: r[1:4] for r in asr.recording_transcript_accuracy(spark, os.path.join(data_dir, folder)).collect()}
    assert got == want


def test_recording_accuracy_worked_case(spark):
    # Made-up annotations: cut differently, saved twice, left empty, and recordings with one tier only.
    rows = [("r", "transcription", "a2", 50, 90, "You say"), ("r", "transcription", "a1", 0, 50, "well"),
            ("r", "_asr", "a3", 0, 60, "well you"), ("r", "_asr", "a3", 0, 60, "well you"), ("r", "_asr", "a4", 60, 90, None),
            ("s", "transcription", "a1", 0, 50, "x"), ("t", "_asr", "a1", 0, 50, "x"), ("t", "transcription", "a2", 0, 50, " "),
            ("u", "transcription", "a1", 0, 50, "x y"), ("u", "_asr", "a2", 0, 50, None)]
    got = evaluate.recording_transcript_accuracy(spark.createDataFrame(
        rows, "recording_id string, tier string, annotation_id string, start_ms long, end_ms long, value string")).collect()
    assert sorted(map(tuple, got)) == [("r", 3, 2, 1, 1 / 3), ("u", 2, 0, 2, 1.0)]
