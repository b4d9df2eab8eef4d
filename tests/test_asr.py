import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from speechframe.operators import decode, evaluate, prep, reports
from speechframe.plans import asr


def _pairs_python(root, lowercase):
    m = pd.read_parquet(os.path.join(root, "manifests.parquet"))
    h = pd.read_parquet(os.path.join(root, "hypotheses.parquet")).drop_duplicates()
    m = m[m.sentence.notna()]
    m = m[m.sentence.str.strip() != ""].drop_duplicates(["split", "path", "sentence"])
    runs = h[["model", "model_lm", "testset"]].drop_duplicates()
    p = runs.merge(m, left_on="testset", right_on="split").merge(
        h, on=["model", "model_lm", "testset", "path"], how="left")
    out = {}
    for r in p.itertuples():
        ref = bf.prepare(r.sentence, lowercase)
        hyp = bf.prepare(r.transcription if isinstance(r.transcription, str) else "", lowercase)
        k = (r.model, r.model_lm, r.testset)
        acc = out.setdefault(k, [0, 0, 0, 0, 0])
        acc[0] += 1
        acc[1] += len(ref.split())
        acc[2] += bf.edit_distance(ref.split(), hyp.split())
        acc[3] += len(ref)
        acc[4] += bf.edit_distance(ref, hyp)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_rates_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = _pairs_python(root, lowercase=False)
    got = {(r.model, r.model_lm, r.testset): r for r in asr.word_error_rate(spark, root).collect()}
    assert set(got) == set(want)
    for k, (n, rw, we, rc, ce) in want.items():
        assert (got[k].n_pairs, got[k].ref_words, got[k].word_edits) == (n, rw, we)
    got_c = {(r.model, r.model_lm, r.testset): r for r in asr.char_error_rate(spark, root).collect()}
    for k, (n, rw, we, rc, ce) in want.items():
        assert (got_c[k].ref_chars, got_c[k].char_edits) == (rc, ce)


def test_evaluate_models_rounds_like_python(spark, sf001):
    want = _pairs_python(sf001, lowercase=True)
    got = {(r.model, r.model_lm, r.testset): r for r in
           evaluate.evaluate_models(evaluate.score_pairs(evaluate.scoring_pairs(
               spark.read.parquet(f"{sf001}/hypotheses.parquet"),
               spark.read.parquet(f"{sf001}/manifests.parquet")))).collect()}
    for (model, lm, ts), (n, rw, we, rc, ce) in want.items():
        r = got[(model.rsplit("/", 1)[-1], lm, ts)]
        assert r.wer == round(we / rw, 3) and r.cer == round(ce / rc, 3)


def test_word_edit_distance_cases(spark):
    df = spark.createDataFrame([("a b c d", "a c d"), ("x", "y"), ("é", "e"), ("", "a b"), ("", "")], "r string, h string")
    scored = evaluate.score_pairs(df.select(F.col("r").alias("reference"), F.col("h").alias("hypothesis")))
    rows = [(r.ref_words, r.word_edits, r.char_edits) for r in scored.collect()]
    assert rows == [(4, 1, 2), (1, 1, 1), (1, 1, 1), (0, 2, 3), (0, 0, 0)]
    first_two = scored.where(F.col("reference").isin("a b c d", "x"))
    total = first_two.agg(F.sum("word_edits") / F.sum("ref_words")).first()[0]
    assert total == pytest.approx(0.4)


def test_word_edit_distance_many_distinct_words(spark):
    ref = " ".join(f"w{i}" for i in range(600))
    hyp = " ".join(f"w{i}" for i in range(300, 900))
    df = spark.createDataFrame([(ref, hyp)], "reference string, hypothesis string")
    got = evaluate.score_pairs(df).first().word_edits
    assert got == bf.edit_distance(ref.split(), hyp.split())


def test_clean_and_vocab_worked_cases(spark):
    m = spark.createDataFrame([("train", "a", "Well-known, isn't it?")], "split string, path string, sentence string")
    assert prep.clean_transcripts(m).first().sentence == "Wellknown isn't it"
    m2 = spark.createDataFrame([("train", "a", "hello"), ("train", "b", "goodbye")], "split string, path string, sentence string")
    vocab = prep.build_vocab(m2)
    got = {r.token: r.id for r in vocab.collect()}
    assert got == {"|": 0, "b": 1, "d": 2, "e": 3, "g": 4, "h": 5, "l": 6, "o": 7, "y": 8,
                   "<s>": 9, "</s>": 10, "<unk>": 11, "<pad>": 12}
    labels = {r.path: r.labels for r in prep.encode_labels(m2, vocab).collect()}
    assert labels["a"] == [5, 3, 6, 6, 7]
    padded = prep.pad_to_split_max(prep.encode_labels(m2, vocab))
    assert {r.path: r.labels for r in padded.collect()}["a"] == [5, 3, 6, 6, 7, -100, -100]
    texts = padded.select("path", prep.labels_to_text(vocab).alias("t")).collect()
    assert {r.path: r.t for r in texts} == {"a": "hello", "b": "goodbye"}


def test_vocab_always_has_space_and_pipe_is_space(spark):
    m = spark.createDataFrame([("train", "a", "ab|c")], "split string, path string, sentence string")
    got = {r.token: r.id for r in prep.build_vocab(m).collect()}
    assert got["|"] == 0 and list(got).count("|") == 1 and got["<pad>"] == 7


def test_greedy_decode_worked_case(spark):
    m2 = spark.createDataFrame([("train", "a", "hello"), ("train", "b", "goodbye")], "split string, path string, sentence string")
    vocab = prep.build_vocab(m2)
    ids = [5, 5, 12, 3, 6, 6, 12, 6, 7, 7]
    frames = [[1.0 if j == i else 0.0 for j in range(13)] for i in ids]
    tie = [[0.5] * 13]
    df = spark.createDataFrame([("m", "p", frames), ("m", "q", []), ("m", "r", tie)], "model string, path string, logits array<array<float>>")
    got = {r.path: r.transcription for r in decode.ctc_greedy_decode(df, vocab).collect()}
    assert got == {"p": "hello", "q": "", "r": ""}
    merged = [[1.0 if j == i else 0.0 for j in range(13)] for i in [5, 3, 6, 6, 7]]
    df2 = spark.createDataFrame([("m", "p", merged)], "model string, path string, logits array<array<float>>")
    assert decode.ctc_greedy_decode(df2, vocab).first().transcription == "helo"


def test_best_checkpoint_worked_case_and_python(spark, sf001):
    df = spark.createDataFrame(
        [("r", (i + 1) * 100, w) for i, w in enumerate([.5, .4, .4, .45, .41, .1])],
        "run_id string, step long, eval_wer double").withColumn("logged_at", F.current_timestamp().cast("timestamp_ntz"))
    r = evaluate.best_checkpoint(df).first()
    assert (r.n_evals, r.stop_step, r.best_step, r.best_wer) == (5, 500, 200, 0.4)
    cm = pd.read_parquet(f"{sf001}/checkpoint_metrics.parquet")
    cm = cm[cm.eval_wer.notna()].sort_values(["run_id", "step", "logged_at", "eval_wer"], ascending=[True, True, False, True])
    cm = cm.drop_duplicates(["run_id", "step"])
    want = {run: bf.best_checkpoint(list(zip(g.step, g.eval_wer))) for run, g in cm.sort_values("step").groupby("run_id")}
    got = {r.run_id: (r.n_evals, r.stop_step, r.best_step, r.best_wer) for r in asr.best_checkpoint(spark, sf001).collect()}
    assert got == want


def test_classification_scores_worked_case(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "a"), ("a", "b"), ("b", "b")], "truth string, predicted string")
    got = {r.label: r for r in reports.classification_scores(pairs).collect()}
    assert got["a"].f1 == pytest.approx(0.8) and got["b"].f1 == pytest.approx(2 / 3)
    assert got["__weighted__"].f1 == 0.767 and got["__weighted__"].support == 4


def test_top_words_match_pandas(spark, sf001):
    got = asr.top_words_by_split(spark, sf001).toPandas()
    lm = pd.read_parquet(f"{sf001}/lm_lines.parquet")
    words = [w for t in lm.text.dropna() for w in bf.clean(t.lower()).split()]
    counts = pd.Series(words).value_counts().reset_index()
    counts.columns = ["word", "n"]
    counts = counts.sort_values(["n", "word"], ascending=[False, True]).head(20)
    mine = got[got.source == "lm"].sort_values("rank")
    assert list(mine.word) == list(counts.word) and list(mine.n) == list(counts.n)
