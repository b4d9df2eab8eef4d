"""Prepare a table of documents for training: filter, remove repeats, mix and pack.

Each stage takes all that the one before kept.  ``run`` writes every stage's result as
Parquet in the shared checkpoint folder and reads it back for the next.

In every stage, null texts are empty texts, null ids and repeated ids are documents of their own, and an
empty table gives an empty one.  Further columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.llm import line_dedup, mixing, near_duplicates, packing, preference
from speechframe.llm.features import letter_matrix
from speechframe.llm.rows import read, saved

#: Wanted share of words per language: half in English, the rest even.
LANGUAGE_SHARES = {"en": 3, "de": 1, "es": 1, "fr": 1}
LANGUAGES = list(LANGUAGE_SHARES)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Equal texts share their score, so all or none of them go."""
    model = preference.train_preferences(docs, read(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return preference.score_quality(rows, model, ["row"]).filter(F.col("score") >= preference.THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that repeat an earlier one; ``n_chars`` follows the text.  A document that loses all its lines stays, with an empty text."""
    out = line_dedup.without_repeated_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and every document without words.

    A document without an id is kept only where its group has no other; of rows that repeat id and text, one stays.
    """
    # An id may be null or stand for several texts, so documents go by id and text here.
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"))
    groups = near_duplicates.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), key.alias("_key"))
    return rows.join(kept, F.col("_key").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["_key"]).select("_row.*")


def language_rates(docs: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """How often to use each document, by the languages that its letters suggest, and the wanted share of each language present.

    The classifier learns from the documents that name their language.  Every document is used at least once.
    """
    place = F.array_position(F.array(*map(F.lit, LANGUAGES)), F.col("lang")).cast("int") - 1
    labels = docs.select("doc_id", place.alias("domain")).filter("domain >= 0")
    present = {r["domain"] for r in labels.select("domain").distinct().collect()}  # a few languages
    shares = {i: LANGUAGE_SHARES[lang] for i, lang in enumerate(LANGUAGES) if i in present} or {0: 1}
    return mixing.mixing_rates(docs, labels, shares, least=1.0, features=letter_matrix), shares


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the languages have their target shares of words.  None is lost.

    The shares that were reached are stored as the table ``pipeline-language-shares`` in the checkpoint folder.
    """
    rates, shares = language_rates(docs)
    rates = saved(rates, "pipeline-rates")
    saved(mixing.reached_shares(rates, shares), "pipeline-language-shares")
    return mixing.apply_rates(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens; one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("mixing to target weights", mix_domains),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a folder; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
