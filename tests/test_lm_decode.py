import itertools
import math

import numpy as np
import pytest

from speechframe.operators import lm_decode, ngram, prep


def _collapse(path, blank):
    out, prev = [], None
    for c in path:
        if c != prev and c != blank:
            out.append(c)
        prev = c
    return tuple(out)


def test_prefix_beam_search_sums_alignments():
    rng = np.random.default_rng(0)
    logp = np.log(rng.dirichlet(np.ones(3), size=4))
    want = {}
    for path in itertools.product(range(3), repeat=4):
        lab = _collapse(path, 2)
        want[lab] = want.get(lab, 0.0) + math.exp(sum(logp[t, c] for t, c in enumerate(path)))
    got = lm_decode.prefix_beam_search(logp, blank=2, beam=1000)
    assert len(got) == len(want)
    for lab, lp in got:
        assert math.exp(lp) == pytest.approx(want[lab], rel=1e-9)


def test_language_model_breaks_a_near_tie(spark):
    m = spark.createDataFrame([("train", "a", "ab ba")], "split string, path string, sentence string")
    vocab = prep.build_vocab(m)
    ids = {r.token: r.id for r in vocab.collect()}
    v = len(ids)

    def frame(probs):
        row = np.full(v, 1e-6)
        for tok, p in probs.items():
            row[ids[tok]] = p
        return np.log(row / row.sum()).tolist()

    # Acoustically "ab" is slightly ahead of "ba"; the made-up LM text only knows "ba".
    frames = [frame({"a": 0.51, "b": 0.49}), frame({"b": 0.51, "a": 0.49})]
    logits = spark.createDataFrame([("m", "p", frames)], "model string, path string, logits array<array<float>>")
    lines = spark.createDataFrame([(i, "ba") for i in range(20)], "line_id long, text string")
    model = ngram.add_eos(ngram.estimate_lm(ngram.count_ngrams(lines, 2)))
    no_lm = lm_decode.ctc_lm_decode(logits, vocab, model, alpha=0.0, beta=0.0).first().transcription
    with_lm = lm_decode.ctc_lm_decode(logits, vocab, model, alpha=0.5, beta=0.0).first().transcription
    assert no_lm == "ab" and with_lm == "ba"
