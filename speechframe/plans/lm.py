"""Language-model jobs: counting, estimation, ARPA exchange and perplexity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.functions.text import prepared_words
from speechframe.operators import ngram
from speechframe.operators.evaluate import TESTSET_PATTERN
from speechframe.session import cut_lineage, output_path
from speechframe.sources.arpa import read_arpa, write_arpa
from speechframe.sources.tables import read_table


def _lines(spark, root):
    return read_table(spark, root, "lm_lines")


def count_ngrams(spark: SparkSession, root: str, order: int = 2) -> DataFrame:
    """Word n-gram counts of the LM text, lines wrapped in sentence markers."""
    return ngram.count_ngrams(_lines(spark, root), order)


def estimate_lm(spark: SparkSession, root: str) -> DataFrame:
    """Modified Kneser-Ney bigram model of the LM text."""
    return ngram.estimate_lm(ngram.count_ngrams(_lines(spark, root), 2))


def build_lm(spark: SparkSession, root: str) -> DataFrame:
    """The bigram model with its end-of-sentence unigram, materialised once."""
    model = ngram.add_eos(ngram.estimate_lm(ngram.count_ngrams(_lines(spark, root), 2)))
    return cut_lineage(model)


def build_arpa_lm(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Estimate the bigram model, add the end-of-sentence unigram, write it as
    ARPA text and return the model read back from that file."""
    path = output_path(spark, out, "lm.arpa")
    write_arpa(build_lm(spark, root), path)
    return read_arpa(spark, path)


def arpa_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the estimated model as ARPA text and read it back, checking the
    header counts."""
    path = output_path(spark, out, "estimate.arpa")
    write_arpa(cut_lineage(ngram.estimate_lm(ngram.count_ngrams(_lines(spark, root), 2))), path)
    return read_arpa(spark, path)


def _sentences(spark: SparkSession, root: str, wanted) -> DataFrame:
    """``group, text``: the distinct prepared sentences of each wanted split."""
    prepared = F.array_join(prepared_words(F.col("sentence")), " ")
    return (read_table(spark, root, "manifests").where(wanted & F.col("sentence").isNotNull())
            .select(F.col("split").alias("group"), prepared.alias("text"))
            .where(F.col("text") != "").distinct())


def _perplexity():
    return F.when(F.col("n_scored") > 0, F.pow(F.lit(10.0), -F.col("log10_prob_total") / F.col("n_scored")))


def lm_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of each test set's distinct references (lower-cased and
    cleaned) under the bigram model of the LM text."""
    model = build_lm(spark, root)
    sentences = _sentences(spark, root, F.col("split").rlike(TESTSET_PATTERN))
    s = ngram.score_sentences(model, sentences)
    return s.select(F.col("group").alias("testset"), "n_sentences", "n_scored", "n_oov", "log10_prob_total",
                    _perplexity().alias("perplexity"))


def compare_lm_orders(spark: SparkSession, root: str, orders: tuple[int, ...] = (2, 3, 4), split: str = "valid",
                      out: str | None = None) -> DataFrame:
    """Perplexity of the ``split`` sentences under models of several orders, to choose one; the best is written as
    ARPA text.

    Without a sentence to score no order is best and nothing is written.
    """
    counts = cut_lineage(ngram.count_ngrams(_lines(spark, root), max(orders)))
    sizes = {r["n"]: r["count"] for r in counts.groupBy("n").count().collect()}
    sentences = cut_lineage(_sentences(spark, root, F.col("split") == split))
    models, rows = {}, []
    for order in sorted(orders):
        models[order] = cut_lineage(ngram.estimate_lm(counts, order))
        s = ngram.score_sentences(models[order], sentences, order).withColumn("perplexity", _perplexity()).first()
        scored, oov, perplexity = (s["n_scored"], s["n_oov"], s["perplexity"]) if s else (0, 0, None)
        rows.append((order, sizes.get(order, 0), scored, oov, perplexity))
    best = min((r for r in rows if r[4] is not None), key=lambda r: (r[4], r[0]), default=(None,))[0]
    if best is not None:
        write_arpa(models[best], output_path(spark, out, "best.arpa"))
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "lm_order int, n_ngrams long, n_scored long, n_oov long, perplexity double, is_best boolean")
