"""Decoding with an n-gram language model by n-best rescoring.

1. A CTC prefix beam search over each utterance's log-probabilities keeps the
   ``beam`` best prefixes by acoustic score alone and returns them as an
   n-best list (a small per-utterance helper in an Arrow-batched UDF).
2. Each candidate's words are scored under the bigram model with joins:
   distinct ``(history, word)`` pairs are scored once against the model table
   and joined back, so frequent words never become hot join keys.
3. ``score = ln P_ctc + alpha * ln P_lm + beta * words``; ``max_by`` keeps the
   best candidate per utterance.

Rescoring an n-best list can pick a different transcript than applying the LM
inside the beam (first-pass fusion): a prefix the acoustic beam dropped can
never be chosen.  ``beam`` trades the two off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from speechframe.functions.joins import join_small
from speechframe.operators.ngram import UNK, sentence_tokens
from speechframe.operators.prep import DELIMITER, PAD, vocab_entries
from speechframe.session import cut_lineage

LN10 = math.log(10.0)
DEFAULT_ALPHA, DEFAULT_BETA, DEFAULT_BEAM = 0.5, 1.5, 100

NBEST_TYPE = T.ArrayType(T.StructType([T.StructField("text", T.StringType()),
                                       T.StructField("ac", T.DoubleType())]))


def _logsumexp(a: float, b: float) -> float:
    if a == -math.inf:
        return b
    if b == -math.inf:
        return a
    m = max(a, b)
    return m + math.log(math.exp(a - m) + math.exp(b - m))


def prefix_beam_search(logp: np.ndarray, blank: int, beam: int) -> list[tuple[tuple, float]]:
    """The ``beam`` best CTC label prefixes of one utterance with their
    acoustic log-probability (sum over alignments), best first.

    Each frame extends all prefixes by all tokens at once; only the beam width
    drops any.  Prefixes are nodes of a tree, so that one reached by extension
    is recognised when it is in the beam already.
    """
    parents, tokens = [-1], [-1]
    children: dict[tuple[int, int], int] = {}
    nodes = np.zeros(1, int)
    ends_blank, ends_token = np.zeros(1), np.full(1, -np.inf)
    for frame in logp.astype(np.float64):
        total = np.logaddexp(ends_blank, ends_token)
        last = np.array([tokens[n] for n in nodes])
        rows = np.flatnonzero(last >= 0)
        grown = total[:, None] + frame
        grown[rows, last[rows]] = ends_blank[rows] + frame[last[rows]]  # a repeat needs a blank in between
        grown[:, blank] = -np.inf
        same_blank = total + frame[blank]
        same_token = np.full(len(nodes), -np.inf)
        same_token[rows] = ends_token[rows] + frame[last[rows]]
        place = {n: i for i, n in enumerate(nodes.tolist())}
        for i in rows.tolist():
            j = place.get(parents[nodes[i]])
            if j is not None:
                same_token[i] = np.logaddexp(same_token[i], grown[j, last[i]])
                grown[j, last[i]] = -np.inf
        scores = np.concatenate([np.logaddexp(same_blank, same_token), grown.ravel()])
        best = np.argsort(-scores, kind="stable")[:beam]
        best = best[scores[best] > -np.inf]
        stay, new = best[best < len(nodes)], best[best >= len(nodes)] - len(nodes)
        fresh = []
        for i, c in zip((new // len(frame)).tolist(), (new % len(frame)).tolist()):
            key = (int(nodes[i]), c)
            if key not in children:
                children[key] = len(parents)
                parents.append(key[0])
                tokens.append(c)
            fresh.append(children[key])
        ends_blank = np.concatenate([same_blank[stay], np.full(len(new), -np.inf)])
        ends_token = np.concatenate([same_token[stay], grown.ravel()[new]])
        nodes = np.concatenate([nodes[stay], np.array(fresh, int)])

    def prefix(node: int) -> tuple:
        out = []
        while node:
            out.append(tokens[node])
            node = parents[node]
        return tuple(reversed(out))

    total = np.logaddexp(ends_blank, ends_token)
    return [(prefix(int(nodes[i])), float(total[i])) for i in np.argsort(-total, kind="stable")]


def nbest_udf(tokens: dict[int, str], blank: int, beam: int):
    """An Arrow-batched UDF: logits (per frame, per token) -> n-best list."""
    def text_of(prefix):
        return "".join(" " if tokens.get(i) == DELIMITER else tokens.get(i, "") for i in prefix)

    @pandas_udf(NBEST_TYPE)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for logits in batches:
            out = []
            for rows in logits:
                if rows is None or len(rows) == 0:
                    out.append([{"text": "", "ac": 0.0}])
                    continue
                x = np.vstack(rows).astype(np.float64)
                m = x.max(axis=1, keepdims=True)
                x = x - m - np.log(np.exp(x - m).sum(axis=1, keepdims=True))
                seen = {}
                for prefix, ac in prefix_beam_search(x, blank, beam):
                    t = " ".join(text_of(prefix).split())
                    seen[t] = _logsumexp(seen.get(t, -math.inf), ac)
                out.append([{"text": t, "ac": a} for t, a in seen.items()])
            yield pd.Series(out)
    return run


def lm_scores(candidates: DataFrame, model: DataFrame, text_col: str = "text") -> DataFrame:
    """``lm_log10`` and ``n_words`` for each candidate row (keyed by ``_cand``)
    under a bigram model: ``log10 p(w|h)`` when the bigram exists, else
    ``backoff(h) + log10 p(w)``; unseen words score as ``<unk>``."""
    uni = model.where(F.col("n") == 1).select(F.col("ngram").alias("w"), F.col("log10_prob").alias("p_w"),
                                              F.col("log10_backoff").alias("bo_w"))
    bi = model.where(F.col("n") == 2).select(F.col("ngram").alias("hw"), F.col("log10_prob").alias("p_hw"))
    toks = candidates.select("_cand", sentence_tokens(F.col(text_col)).alias("t"))
    pairs = toks.select("_cand", F.size("t").alias("_n"), F.explode(F.transform(
        F.sequence(F.lit(2), F.size("t")),
        lambda i: F.struct(F.element_at("t", i - 1).alias("h"), F.element_at("t", i).alias("w")))).alias("p")).select(
        "_cand", "_n", "p.h", "p.w")
    distinct = pairs.select("h", "w").distinct()
    unk_row = uni.where(F.col("w") == UNK).select("p_w").first()
    p_unk = unk_row[0] if unk_row else -99.0
    uw = uni.select(F.col("w"), "p_w")
    uh = uni.select(F.col("w").alias("h"), F.col("bo_w").alias("bo_h"))
    scored = (join_small(join_small(distinct, uw, "w", "left"), uh, "h", "left")
              .join(bi, F.concat_ws(" ", F.col("h"), F.col("w")) == bi["hw"], "left"))
    s = (F.when(F.col("p_hw").isNotNull(), F.col("p_hw"))
         .otherwise(F.coalesce(F.col("bo_h"), F.lit(0.0)) + F.coalesce(F.col("p_w"), F.lit(p_unk))))
    pair_scores = scored.select("h", "w", s.alias("_s"))
    return (join_small(pairs, pair_scores, ["h", "w"]).groupBy("_cand")
            .agg(F.sum("_s").alias("lm_log10"), (F.first("_n") - 2).alias("n_words")))


def ctc_lm_decode(logits: DataFrame, vocab: DataFrame, model: DataFrame, keys=("model", "path"),
                  alpha: float = DEFAULT_ALPHA, beta: float = DEFAULT_BETA, beam: int = DEFAULT_BEAM) -> DataFrame:
    """Transcripts chosen by ``ln P_ctc + alpha ln P_lm + beta words`` among
    each utterance's n-best list.  Returns the keys and ``transcription``."""
    keys = list(keys)
    entries = dict(vocab_entries(vocab))
    tokens = {i: t for t, i in entries.items()}
    blank = entries[PAD]
    rows = logits.dropDuplicates(keys)
    nbest = rows.select(*keys, F.explode(nbest_udf(tokens, blank, beam)(F.col("logits"))).alias("c")).select(
        *keys, F.col("c.text").alias("text"), F.col("c.ac").alias("ac"))
    nbest = cut_lineage(nbest.withColumn("_cand", F.col("text")))
    lm = lm_scores(nbest.select("_cand", "text").distinct(), model)
    total = F.col("ac") + F.lit(alpha) * F.col("lm_log10") * F.lit(LN10) + F.lit(beta) * F.col("n_words")
    scored = nbest.join(lm, "_cand").withColumn("_score", total)
    return scored.groupBy(*keys).agg(F.max_by("text", F.struct("_score", "text")).alias("transcription"))
