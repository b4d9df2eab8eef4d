import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from speechframe.operators import ngram
from speechframe.sources.arpa import ArpaHeaderMismatch, read_arpa, write_arpa
from speechframe.plans import lm as lm_jobs

TOY = ["hello", "goodbye", "you say goodbye", "i say hello"]


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, text string")


def test_count_ngrams_toy(spark):
    c = ngram.count_ngrams(_lines(spark, TOY + [None, "   "]), 2)
    bi = {r.ngram: r["count"] for r in c.where("n = 2").collect()}
    assert sum(bi.values()) == 12 and len(bi) == 10
    assert bi["hello </s>"] == 2 and bi["goodbye </s>"] == 2


def test_count_ngrams_two_lines(spark):
    c = {(r.n, r.ngram): r["count"] for r in ngram.count_ngrams(_lines(spark, ["a b", "a c"]), 2).collect()}
    assert c == {(1, "<s>"): 2, (1, "a"): 2, (1, "b"): 1, (1, "c"): 1, (1, "</s>"): 2,
                 (2, "<s> a"): 2, (2, "a b"): 1, (2, "a c"): 1, (2, "b </s>"): 1, (2, "c </s>"): 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimate_matches_python_and_normalises(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    texts = pd.read_parquet(os.path.join(root, "lm_lines.parquet")).text.tolist()
    want = bf.kneser_ney(bf.count_ngrams(texts))
    model = ngram.estimate_lm(ngram.count_ngrams(spark.read.parquet(os.path.join(root, "lm_lines.parquet")), 2))
    got = {(r.n, r.ngram): (r.log10_prob, r.log10_backoff) for r in model.collect()}
    assert set(got) == set(want)
    for k, (p, b) in want.items():
        assert got[k][0] == pytest.approx(p, abs=1e-9)
        assert (got[k][1] is None and b is None) or got[k][1] == pytest.approx(b, abs=1e-9)
    uni = {g: 10 ** p for (n, g), (p, b) in got.items() if n == 1 and g != "<s>"}
    assert sum(uni.values()) == pytest.approx(1.0, abs=1e-6)
    bo = {g: 10 ** b for (n, g), (p, b) in got.items() if n == 1}
    seen = {}
    for (n, g), (p, b) in got.items():
        if n == 2:
            h, w = g.split(" ")
            seen.setdefault(h, {})[w] = 10 ** p
    for h, ws in seen.items():
        total = sum(ws.values()) + bo[h] * sum(pw for w, pw in uni.items() if w not in ws)
        assert total == pytest.approx(1.0, abs=1e-6)


def test_toy_counts_use_fallback_discounts(spark):
    counts = ngram.count_ngrams(_lines(spark, TOY), 2)
    assert ngram.discounts(counts.where("n = 2"))[2] == ngram.FALLBACK_DISCOUNTS


def test_add_eos_is_idempotent(spark):
    model = ngram.estimate_lm(ngram.count_ngrams(_lines(spark, TOY), 2))
    without = model.where(~((F.col("n") == 1) & (F.col("ngram") == "</s>")))
    once = ngram.add_eos(without)
    twice = ngram.add_eos(once)
    rows = lambda d: sorted(map(tuple, d.collect()), key=repr)
    assert rows(once) == rows(twice)
    eos = once.where("n = 1 and ngram = '</s>'").first()
    bos = once.where("n = 1 and ngram = '<s>'").first()
    assert (eos.log10_prob, eos.log10_backoff) == (bos.log10_prob, bos.log10_backoff)
    assert once.where("n = 1").count() == without.where("n = 1").count() + 1


def test_arpa_round_trip_and_header_check(spark):
    model = ngram.estimate_lm(ngram.count_ngrams(_lines(spark, TOY), 2))
    out = tempfile.mkdtemp(prefix="arpa-")
    write_arpa(model, os.path.join(out, "m.arpa"), partitions=3)
    back = read_arpa(spark, os.path.join(out, "m.arpa"))
    rows = lambda d: sorted(map(tuple, d.collect()), key=repr)
    assert rows(back) == rows(model)
    text = "".join(open(os.path.join(out, "m.arpa", f)).read()
                   for f in sorted(os.listdir(os.path.join(out, "m.arpa"))) if f.startswith("part-"))
    assert text.startswith("\\data\\\nngram 1=") and text.rstrip().endswith("\\end\\")
    bad = os.path.join(out, "bad.arpa")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0"), "w") as fh:
        fh.write("\\data\\\nngram 1=3\n\n\\1-grams:\n-1.0\ta\t0.0\n\\end\\\n")
    with pytest.raises(ArpaHeaderMismatch):
        read_arpa(spark, bad)


def test_perplexity_matches_python(spark, sf001):
    got = {r.testset: r for r in lm_jobs.lm_perplexity(spark, sf001).collect()}
    texts = pd.read_parquet(f"{sf001}/lm_lines.parquet").text.tolist()
    model = bf.kneser_ney(bf.count_ngrams(texts))
    model[(1, "</s>")] = model.get((1, "</s>"), model[(1, "<s>")])
    m = pd.read_parquet(f"{sf001}/manifests.parquet")
    m = m[m.split.str.match(r"^(test|cv\d\d)$") & m.sentence.notna()]
    for ts, g in m.groupby("split"):
        sents = {" ".join(bf.clean(s.lower()).split()) for s in g.sentence}
        sents.discard("")
        total, scored, oov = 0.0, 0, 0
        for s in sents:
            t = ["<s>"] + s.split() + ["</s>"]
            for h, w in zip(t, t[1:]):
                if (1, w) not in model:
                    oov += 1
                    continue
                if (1, h) not in model:
                    total += model[(1, w)][0]
                elif (2, f"{h} {w}") in model:
                    total += model[(2, f"{h} {w}")][0]
                else:
                    total += model[(1, h)][1] + model[(1, w)][0]
                scored += 1
        r = got[ts]
        assert (r.n_sentences, r.n_scored, r.n_oov) == (len(sents), scored, oov)
        assert r.log10_prob_total == pytest.approx(total, abs=1e-6)
        assert r.perplexity == pytest.approx(10 ** (-total / scored), rel=1e-9)


@pytest.mark.parametrize("order", [3, 4])
def test_longer_models_match_a_recursive_one_and_sum_to_one(spark, order):
    rng = np.random.default_rng(order)
    texts = [" ".join(rng.choice(list("abcdefg"), rng.integers(1, 9), p=[.3, .2, .2, .1, .1, .05, .05])) for _ in range(150)]
    want = bf.NgramModel(texts, order)
    model = ngram.estimate_lm(ngram.count_ngrams(_lines(spark, texts), order), order)
    got = {tuple(r.ngram.split(" ")): (r.log10_prob, r.log10_backoff) for r in model.collect()}
    assert set(got) == set(want.counts) | {("<unk>",)}
    for g, (p, _) in got.items():
        if g != ("<s>",):
            assert 10 ** p == pytest.approx(want.prob(g[:-1], g[-1]), rel=1e-9)

    def looked_up(h, w):
        if h + (w,) in got:
            return 10 ** got[h + (w,)][0]
        return 10 ** got.get(h, (0, 0.0))[1] * looked_up(h[1:], w)

    vocab = [g[0] for g in got if len(g) == 1 and g != ("<s>",)]
    for h in {g[:-1] for g in got} | {("g", "f", "g")[-order + 1:]}:
        assert sum(looked_up(h, w) for w in vocab) == pytest.approx(1.0, abs=1e-9)


def test_order_comparison_matches_python_and_writes_the_best_model(spark, sf001, tmp_path):
    out = str(tmp_path / "best.arpa")
    got = lm_jobs.compare_lm_orders(spark, sf001, out=out).collect()
    texts = pd.read_parquet(f"{sf001}/lm_lines.parquet").text.tolist()
    m = pd.read_parquet(f"{sf001}/manifests.parquet")
    sents = {" ".join(bf.clean(s).lower().split()) for s in m[(m.split == "valid") & m.sentence.notna()].sentence} - {""}
    perplexities = []
    for r in got:
        model, total, scored, oov = bf.NgramModel(texts, r.lm_order), 0.0, 0, 0
        for s in sents:
            context = ("<s>",)
            for w in s.split() + ["</s>"]:
                if (w,) not in model.counts:
                    oov, context = oov + 1, ()
                    continue
                total += math.log10(model.prob(context[-r.lm_order + 1:], w))
                scored, context = scored + 1, context + (w,)
        assert (r.n_scored, r.n_oov) == (scored, oov)
        assert r.n_ngrams == sum(len(g) == r.lm_order for g in model.counts)
        assert r.perplexity == pytest.approx(10 ** (-total / scored), rel=1e-9)
        perplexities.append(r.perplexity)
    assert [r.lm_order for r in got if r.is_best] == [2 + perplexities.index(min(perplexities))]
    best = 2 + perplexities.index(min(perplexities))
    written = sorted(map(tuple, read_arpa(spark, out).collect()), key=repr)
    model = ngram.estimate_lm(ngram.count_ngrams(spark.read.parquet(f"{sf001}/lm_lines.parquet"), best), best)
    assert [r[:2] for r in written] == [r[:2] for r in sorted(map(tuple, model.collect()), key=repr)]


def test_without_sentences_no_order_is_best(spark, sf001, tmp_path):
    got = lm_jobs.compare_lm_orders(spark, sf001, (2,), split="none", out=str(tmp_path / "lm")).collect()
    assert [(r.lm_order, r.n_scored, r.perplexity, r.is_best) for r in got] == [(2, 0, None, False)]
    assert not (tmp_path / "lm").exists()
