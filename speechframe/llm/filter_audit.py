"""How five document filters interact, in every order in which they could run.

Each filter sets one bit of a document.  The documents that fail nothing but their
filter, that an earlier filter already took, or that one order loses and another
keeps all follow from the counts of bit combinations, so the texts are read once
for the first four filters and no order is ever run.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.llm.rows import saved, text_or_empty

MIN_WORDS = 200
#: Least share of distinct words, most share of capitals, in per cent.
MIN_DISTINCT = 50
MAX_CAPITALS = 2
SYMBOLS = r"[#$%&*|]"
#: A: short, B: repetitive, C: many capitals, D: symbols, E: repeats a document with a smaller id.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
#: Tasks over which copies of one text are dealt, and rows of one text that a task compares.
SHARES, ROWS = 16, 1000


def _failures(text: Column) -> Column:
    """The bits of the first four filters."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    n = F.size(words)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    failed = [n < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * n, 100 * capitals > MAX_CAPITALS * F.length(text), text.rlike(SYMBOLS)]
    return sum(F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed))


def _repeats(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows ``(id, part, print)`` whose text a smaller id has too.

    Only texts whose hash occurs under several ids are compared.  The copies of one text are
    dealt to several tasks, each of which gets the text once with its smallest id.
    """
    often = rows.groupBy("print").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b")
    dealt = often.select("print", F.ceil(F.col("n") / ROWS).alias("shares"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    copies = docs.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int")).join(dealt, ["print", "share"])
    copies = saved(copies.withColumn("share", F.pmod(F.xxhash64("id", F.lit(1)), F.col("shares"))), "audit-copies")
    first = copies.groupBy("print", "text").agg(F.min("id").alias("first"), F.max("shares").alias("shares"))
    first = first.select("print", "text", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    a, b = copies.alias("a"), first.alias("b")
    same = (F.col("a.print") == F.col("b.print")) & (F.col("a.share") == F.col("b.share")) & (F.col("a.text") == F.col("b.text"))
    return a.join(b, same & (F.col("b.first") < F.col("a.id")), "left_semi").select("id", "part", "print")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and combination of failures (``bits``): ``n``, and how many are ``good`` and ``toxic``."""
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"), text_or_empty().alias("text"))
    texts = texts.withColumn("print", F.xxhash64("text"))
    rows = saved(texts.select("id", "part", "print", _failures(F.col("text")).alias("bits")), "audit-rows")
    failed = rows.withColumn("n", F.lit(1)).unionByName(_repeats(texts, rows).select("*", F.lit(REPEATED).alias("bits"), F.lit(0).alias("n")))
    each = failed.groupBy("id", "part", "print").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    count = lambda mark: F.sum(F.when(F.col(mark), F.col("n")).otherwise(0)).alias(mark)
    return each.join(marks, "id", "left").groupBy("part", "bits").agg(F.sum("n").alias("n"), count("good"), count("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (source), ``filter_order`` and ``step``, zeros included.

    ``kept`` and ``removed`` count documents after and at the step; ``redundant`` fail its filter but were removed before;
    ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are the removed ones with these labels; ``shapley`` sums what
    the filter removes over all orders.

    Null texts are empty, null sources the part ``''``.  Repeated rows count each; a document repeats another only if that one has
    a smaller id, so null ids and equal ids never do.  Of several labels of one id, any that says good (or toxic) counts.
    """
    counts = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("bits", "n", "good", "toxic")).alias("counts"))
    orders = ["".join(order) for order in permutations(FILTERS)]
    # A literal list folds into one constant, so each part is repeated by a projection and not by a join.
    steps = counts.select("part", "counts", F.explode(F.split(F.lit(",".join(orders)), ",")).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    one = F.lit(1)
    bit_of = lambda letter: F.call_function("shiftleft", one, F.ascii(letter) - ord(FILTERS[0]))
    past = F.filter(F.split(F.expr("left(filter_order, step - 1)"), ""), lambda x: x != "")
    each = steps.select("*", bit_of(F.expr("substring(filter_order, step, 1)")).alias("bit"),
                        F.aggregate(past, F.lit(0), lambda acc, x: acc + bit_of(x)).alias("before"))

    def total(condition, field="n", share=lambda c: F.lit(1)) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"), lambda acc, c: acc + F.when(condition(c["bits"]), c[field] * share(c)).otherwise(0))

    bit, before = F.col("bit"), F.col("before")
    fails = lambda bits: bits.bitwiseAND(bit) != 0
    earlier = lambda bits: bits.bitwiseAND(before) != 0
    removed = lambda bits: fails(bits) & ~earlier(bits)
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    first_in = lambda c: (F.lit(factorial(len(FILTERS))) / F.bit_count(c["bits"])).cast("long")
    return each.select(
        "part", "filter_order", "step",
        total(lambda b: b.bitwiseAND(bit.bitwiseOR(before)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda b: fails(b) & earlier(b)).alias("redundant"),
        total(lambda b: b == bit).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        total(fails, share=first_in).alias("shapley"))
