"""Word n-gram language models as aggregations over a text table.

Counting is an explode and a ``groupBy`` (partial aggregation absorbs the
sentence markers, which occur on every line).  Interpolated modified
Kneser-Ney estimation is continuation counts and context totals of all orders
at once, then one join per order.  Models of any order are tables
``n, ngram, log10_prob, log10_backoff`` (``ngram`` space-joined).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.functions.joins import join_small
from speechframe.functions.text import words
from speechframe.session import cut_lineage

BOS, EOS, UNK = "<s>", "</s>", "<unk>"
#: log10 probability written for a token that is never predicted.
NO_PROB = -99.0
#: Discounts used when the count statistics give an undefined or out-of-range value.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def sentence_tokens(text) -> "F.Column":
    """``<s> w1 ... wm </s>`` of a line split on white-space runs."""
    return F.concat(F.array(F.lit(BOS)), words(text), F.array(F.lit(EOS)))


def ngrams_of(tokens, n: int) -> "F.Column":
    """All space-joined n-grams of a token array."""
    starts = F.sequence(F.lit(1), F.size(tokens) - n + 1)
    return F.when(F.size(tokens) >= n, F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))) \
        .otherwise(F.array().cast("array<string>"))


def count_ngrams(lines: DataFrame, order: int = 2, text_col: str = "text") -> DataFrame:
    """Counts of word n-grams of length 1..``order``; each non-empty line is
    wrapped in sentence markers, repeated lines count each time.
    Returns ``n, ngram, count``."""
    toks = (lines.where(F.col(text_col).isNotNull())
            .select(words(F.col(text_col)).alias("_w"))
            .where(F.size("_w") > 0)
            .select(sentence_tokens(F.array_join("_w", " ")).alias("_t")))
    grams = toks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), ngrams_of(F.col("_t"), n).alias("g")) for n in range(1, order + 1)
    ])).alias("_o")).select("_o.n", F.explode("_o.g").alias("ngram"))
    return grams.groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("n").cast("int").alias("n"), "ngram", "count")


def discounts(counts: DataFrame) -> dict[int, tuple[float, float, float]]:
    """Per order: modified Kneser-Ney discounts ``(D1, D2, D3+)`` from the
    numbers ``t_k`` of n-grams seen exactly ``k`` times.  One small aggregate
    (a row per order) is brought to the driver; the values become literals."""
    stats = counts.groupBy("n").agg(*[
        F.sum(F.when(F.col("count") == k, 1).otherwise(0)).alias(f"t{k}") for k in range(1, 5)]).collect()
    out = {}
    for row in stats:
        t = [None] + [float(row[f"t{k}"]) for k in range(1, 5)]
        try:
            y = t[1] / (t[1] + 2 * t[2])
            ds = tuple(k - (k + 1) * y * t[k + 1] / t[k] for k in (1, 2, 3))
        except ZeroDivisionError:
            ds = None
        if ds is None or any(not (0 < d <= k) or math.isnan(d) for k, d in zip((1, 2, 3), ds)):
            ds = FALLBACK_DISCOUNTS
        out[int(row["n"])] = ds
    return out


def _discount_of(c, ds):
    d1, d2, d3 = ds
    return F.when(c <= 0, F.lit(0.0)).when(c == 1, F.lit(d1)).when(c == 2, F.lit(d2)).otherwise(F.lit(d3))


def _history() -> "F.Column":
    """``ngram`` without its last word."""
    return F.expr("substring_index(ngram, ' ', n - 1)")


def _shorter() -> "F.Column":
    """``ngram`` without its first word."""
    return F.expr("substring(ngram, instr(ngram, ' ') + 1)")


def adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """The counts that a model of ``order`` rests on: those of the longest
    n-grams as they are; for shorter ones the number of distinct words to their
    left, unless they start a sentence and have none.  Returns ``n, ngram, count``."""
    starts = F.substring_index("ngram", " ", 1) == BOS
    kept = counts.where((F.col("n") == order) | ((F.col("n") < order) & starts)).select("n", "ngram", "count")
    continued = (counts.where((F.col("n") > 1) & (F.col("n") <= order))
                 .select((F.col("n") - 1).alias("n"), _shorter().alias("ngram")).where(~starts)
                 .groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("count")))
    return kept.unionByName(continued)


def estimate_lm(counts: DataFrame, order: int = 2) -> DataFrame:
    """Interpolated modified Kneser-Ney probabilities and back-offs.

    ``counts`` holds n-grams of 1 to ``order`` words (longer ones are ignored).
    With the counts of :func:`adjusted_counts` and per-order discounts ``D(c)``:
    ``p(w|h) = (c(hw) - D) / S_h + b(h) p(w|h')``, ``h'`` being ``h`` without
    its first word and ``b(h) = ΣD / S_h``; ``p(w) = (c(w) - D) / S + b0 / |V|``
    over the vocabulary without ``<s>`` plus ``<unk>``.  ``<s>`` gets no probability.
    Returns ``n, ngram, log10_prob, log10_backoff``.
    """
    spark = counts.sparkSession
    # The adjusted counts feed small actions and every order: materialise once.
    grams = cut_lineage(adjusted_counts(counts, order))
    ds = discounts(grams)
    discount = F.lit(0.0)
    for n in range(1, order + 1):
        discount = F.when(F.col("n") == n, _discount_of(F.col("count"), ds.get(n, FALLBACK_DISCOUNTS))).otherwise(discount)
    grams = grams.withColumn("d", discount)

    # Unigram level: totals over the vocabulary without <s>, plus <unk> (count 0).
    vocab = grams.where((F.col("n") == 1) & (F.col("ngram") != BOS)).select("ngram", "count", "d")
    unk = spark.createDataFrame([(UNK, 0, 0.0)], "ngram string, count long, d double")
    vocab = vocab.unionByName(unk.join(vocab.select("ngram"), "ngram", "left_anti"))
    tot = vocab.agg(F.sum("count").cast("double").alias("S"), F.sum("d").alias("D"), F.count(F.lit(1)).alias("V")).first()
    S, D, V = tot["S"] or 0.0, tot["D"] or 0.0, tot["V"]
    if S <= 0:
        raise ValueError("no words to estimate a language model from")
    level = vocab.select("ngram", ((F.col("count") - F.col("d")) / F.lit(S) + F.lit(D / S / V)).alias("p"))
    probs = level.unionByName(spark.createDataFrame([(BOS, None)], "ngram string, p double")).withColumn("n", F.lit(1))

    longer = grams.where(F.col("n") > 1).withColumn("h", _history())
    contexts = cut_lineage(longer.groupBy("n", "h").agg(F.sum("count").cast("double").alias("S_h"), F.sum("d").alias("D_h")))
    # "<s>" heads an n-gram on every line; where the totals are small enough to
    # be broadcast, that hot history never lands in one task.
    longer = join_small(longer, contexts, ["n", "h"]).select(
        "n", "ngram", _shorter().alias("lower"), ((F.col("count") - F.col("d")) / F.col("S_h")).alias("own"),
        (F.col("D_h") / F.col("S_h")).alias("b"))
    for n in range(2, order + 1):
        below = level.select(F.col("ngram").alias("lower"), F.col("p").alias("p_lower"))
        level = join_small(longer.where(F.col("n") == n), below, "lower", "left").select(
            "ngram", (F.col("own") + F.col("b") * F.coalesce("p_lower", F.lit(0.0))).alias("p"))
        if n < order:
            level = cut_lineage(level)
        probs = probs.unionByName(level.withColumn("n", F.lit(n)))

    backoff = contexts.select((F.col("n") - 1).alias("n"), F.col("h").alias("ngram"), F.log10(F.col("D_h") / F.col("S_h")).alias("bo"))
    top = F.col("n") == order
    return (probs.where(~top).join(backoff, ["n", "ngram"], "left")
            .unionByName(probs.where(top).withColumn("bo", F.lit(None).cast("double")))
            .select(F.col("n").cast("int").alias("n"), "ngram",
                    F.when(F.col("ngram") == BOS, F.lit(NO_PROB)).otherwise(F.log10("p")).alias("log10_prob"),
                    F.when(~top, F.coalesce(F.col("bo"), F.lit(0.0))).alias("log10_backoff")))


def score_sentences(model: DataFrame, sentences: DataFrame, order: int = 2) -> DataFrame:
    """Score ``group, text`` sentences (already prepared) under a model of ``order``.

    Each token after ``<s>`` scores the probability of the longest n-gram of the
    model that ends with it, plus the back-offs of the longer contexts passed
    over.  A word outside the model is counted as out of vocabulary and not
    scored; as no n-gram of the model holds it, it gives no context either.
    Equal n-grams of a group are counted first, and all that a token needs from
    the model is looked up in one join.
    Returns ``group, n_sentences, n_scored, n_oov, log10_prob_total``.
    """
    tokens = sentences.select("group", sentence_tokens(F.col("text")).alias("t"))
    counted = tokens.select("group", F.explode(F.transform(
        F.sequence(F.lit(2), F.size("t")),
        lambda i: F.slice("t", F.greatest(i - order + 1, F.lit(1)), F.least(i, F.lit(order))))).alias("g"))
    counted = counted.groupBy("group", "g").agg(F.count(F.lit(1)).alias("k"))

    def endings(tokens, context: bool):
        return F.transform(F.sequence(F.lit(1), F.size(tokens)), lambda i: F.struct(
            F.lit(context).alias("context"), i.alias("len"), F.array_join(F.slice(tokens, -i, i), " ").alias("ngram")))

    history = F.slice("g", 1, F.size("g") - 1)
    lookups = counted.select("group", "g", "k", F.explode(F.concat(endings(F.col("g"), False), endings(history, True))).alias("x"))
    found = lookups.select("group", "g", "k", "x.*").join(
        model.select("ngram", "log10_prob", "log10_backoff"), "ngram", "left")
    known = ~F.col("context") & F.col("log10_prob").isNotNull()
    per_gram = found.groupBy("group", "g", "k").agg(
        F.max(F.when(known, F.struct("len", "log10_prob"))).alias("best"),
        F.collect_list(F.when(F.col("context") & F.col("log10_backoff").isNotNull(), F.struct("len", "log10_backoff"))).alias("passed"))
    backoffs = F.aggregate(F.filter("passed", lambda c: c["len"] >= F.col("best.len")), F.lit(0.0),
                           lambda total, c: total + c["log10_backoff"])
    oov = F.col("best").isNull()
    totals = per_gram.groupBy("group").agg(
        F.sum(F.when(~oov, F.col("k")).otherwise(0)).cast("long").alias("n_scored"),
        F.sum(F.when(oov, F.col("k")).otherwise(0)).cast("long").alias("n_oov"),
        F.sum(F.when(~oov, (F.col("best.log10_prob") + backoffs) * F.col("k")).otherwise(0.0)).alias("log10_prob_total"))
    return sentences.groupBy("group").agg(F.count(F.lit(1)).alias("n_sentences")).join(totals, "group")


def add_eos(lm: DataFrame) -> DataFrame:
    """Give the model an end-of-sentence unigram copied from ``<s>`` when it
    has none (some toolkits omit it).  Applying it twice changes nothing."""
    existing = lm.where((F.col("n") == 1) & (F.col("ngram") == EOS)).select("n", "ngram")
    copied = lm.where((F.col("n") == 1) & (F.col("ngram") == BOS)).select(
        F.lit(1).cast("int").alias("n"), F.lit(EOS).alias("ngram"), "log10_prob", "log10_backoff")
    return lm.unionByName(copied.join(existing, ["n", "ngram"], "left_anti"))
