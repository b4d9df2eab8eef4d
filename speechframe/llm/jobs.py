"""One job per operator over a folder of tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.llm import (cross_entropy, filter_audit, licenses, line_dedup, mixing, near_duplicates, neighbours, packing, preference,
                             quality_rules, repeated_passages)
from speechframe.llm.rows import read


def filter_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules and the robust outlier test for every document."""
    return quality_rules.quality_rules(read(spark, root, "documents"))


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, root, "documents"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"))


def rank_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents.  A quarter of the labels, by id, is held out for testing."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = preference.train_preferences(docs, labels.filter(~held_out))
    return preference.score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= preference.THRESHOLD).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least three quarters of their five-word runs."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove all text that repeats 200 bytes or more found elsewhere in the documents."""
    return repeated_passages.remove_repeats(read(spark, root, "documents")).drop("kept_bytes")


def search_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    return neighbours.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of each document that repeat an earlier line, but for one word."""
    return line_dedup.count_repeated_lines(read(spark, root, "documents"))


def score_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """How much closer each document is to well-written, harmless text than to the whole table."""
    good = read(spark, root, "labels").filter("quality = 1 AND toxic = 0")
    return cross_entropy.score_documents(read(spark, root, "documents"), good)


#: Wanted share of words in documents of label quality 0 and 1.
QUALITY_SHARES = {0: 0.1, 1: 0.9}


def mix_domains(spark: SparkSession, root: str) -> DataFrame:
    """Rates at which documents give nine words of good quality for each poor one."""
    labels = read(spark, root, "labels").withColumnRenamed("quality", "domain")
    return mixing.mixing_rates(read(spark, root, "documents"), labels, QUALITY_SHARES).drop("doc")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What each of five document filters removes, per source, in every order of the filters."""
    return filter_audit.audit_filters(read(spark, root, "documents"), read(spark, root, "labels"))
