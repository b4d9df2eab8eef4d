"""Drop lines that repeat an earlier line, exactly or but for an edit of one word.

Two lines are within one edit exactly if they agree once at most one word is
deleted from each, at the same place or from one only.  So lines are joined on the
hashes of their deletion variants, and the earliest line that an edit reaches is kept.

Variants are many, so lines first show that they can have a partner: words are dealt to three
classes by their length, and an edit of one word changes two classes at most.  Lines that share
no class with another line have no partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.rows import row_key, saved, text_or_empty

#: Shorter lines, in words, go only if they repeat exactly: one edit changes too much of them.
MIN_WORDS = 8
CLASSES = 3


def _signed(x: int) -> int:
    return x - 2**63


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every line that has words, and class hashes of those that are long enough for edits."""
    for batch in batches:
        doc, number, print_, classes = [], [], [], []
        for i, text in enumerate(batch.column(2).to_pylist()):
            for n, line in enumerate((text or "").split("\n")):
                words = line.split()
                if not words:
                    continue
                doc.append(i)
                number.append(n)
                print_.append(_signed(xxhash.xxh3_64_intdigest(" ".join(words))))
                if len(words) < MIN_WORDS:
                    classes.append(None)
                    continue
                dealt: list[list[str]] = [[] for _ in range(CLASSES)]
                for w in words:
                    dealt[len(w) % CLASSES].append(w)
                classes.append([_signed(xxhash.xxh3_64_intdigest(" ".join(c), seed=k)) for k, c in enumerate(dealt)])
        at = pa.array(doc, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(number, pa.int32()), pa.array(print_, pa.int64()), pa.array(classes, pa.list_(pa.int64()))],
            ["id", "print", "number", "line", "classes"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys under which lines one edit apart meet.

    ``place`` is that of the deleted word, for lines that differ in one word; or -1, for a
    line (``whole``) and those with one word more.
    """
    for batch in batches:
        for i, text in enumerate(batch.column("words").to_pylist()):
            words = text.split(" ")
            without = [_signed(xxhash.xxh3_64_intdigest(" ".join(words[:p] + words[p + 1 :]))) for p in range(len(words))]
            line = batch.column("line")[i].as_py()
            shorter = list(dict.fromkeys(without))
            keys = [line, *without, *shorter]
            places = [-1, *range(len(words)), *[-1] * len(shorter)]
            rows = pa.array([i] * len(keys), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(places, pa.int32()), pa.array(np.arange(len(keys)) == 0), batch.column("line").take(rows), batch.column("first").take(rows)],
                ["key", "place", "whole", "line", "first"])


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word added, removed or replaced turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc`` (the row's key) and ``number`` (from 0) of every line to drop.

    A line goes if an earlier one, by document id and place, has the same words or differs in
    one word, whether that one is kept or not.  Lines under eight words go only if an earlier
    one has the same words; lines without words stay, as they part paragraphs.  Null texts
    have no lines; null ids come first; rows that repeat an id and text are one document.
    """
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    lines = saved(docs.select(row_key().alias("doc"), "text").select("doc.*", "text").mapInArrow(
        _lines, f"id {id_kind}, print int, number int, line long, classes array<long>"), "lines")
    place = F.struct("id", "print", "number")
    distinct = saved(lines.groupBy("line").agg(F.min(place).alias("first"), F.first("classes").alias("classes")), "lines-distinct")
    classes = distinct.select("line", F.posexplode("classes").alias("k", "class"))
    shared = classes.groupBy("k", "class").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a <> b").select("k", "class")
    hopeful = classes.join(shared, ["k", "class"]).select("line").distinct().join(distinct.select("line", "first"), "line")
    # The words of these lines, read from the document that has each first.
    wanted = hopeful.groupBy(F.struct("first.id", "first.print").alias("doc")).agg(F.collect_list(F.struct("line", "first")).alias("wanted"))
    texts = docs.select(row_key().alias("doc"), "text").join(wanted, "doc").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    spaces = r"(?U)[\s\x1C-\x1F]+"
    words = texts.select("w.line", "w.first", F.array_join(F.array_remove(F.split(F.get("lines", F.col("w.first.number")), spaces), ""), " ").alias("words"))
    words = saved(words.dropDuplicates(["line"]), "lines-hopeful")
    order_kind = words.schema["first"].dataType.simpleString()
    variants = saved(words.mapInArrow(_variants, f"key long, place int, whole boolean, line long, first {order_kind}"), "lines-variants")
    earliest = lambda condition: F.min(F.when(condition, F.struct("first", "line")))
    met = variants.groupBy("key", "place").agg(
        F.min("line").alias("_a"), F.max("line").alias("_b"), earliest(~F.col("whole")).alias("other"), earliest(F.col("whole")).alias("whole_line")).filter("_a <> _b")
    # At place -1 only the whole line is one edit from the others; elsewhere all are one edit apart.
    partner = F.when((F.col("place") == -1) & ~F.col("whole"), F.col("whole_line")).otherwise(F.col("other"))
    pairs = (variants.join(met.select("key", "place", "other", "whole_line"), ["key", "place"])
             .select("line", "first", partner.alias("partner")).filter("partner.first < first")
             .groupBy("line").agg(F.min("partner").alias("partner")).select("line", F.col("partner.line").alias("partner")))
    text_of = words.select(F.col("line").alias("partner"), F.col("words").alias("partner_words"))
    checked = pairs.join(words.select("line", "words"), "line").join(text_of, "partner").mapInArrow(_verified, "line long")
    near = checked.withColumn("near", F.lit(True))
    out = lines.join(distinct.select("line", "first"), "line").join(near, "line", "left")
    return out.filter(F.col("near").isNotNull() | (place > F.col("first"))).select(F.struct("id", "print").alias("doc"), "number")


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = [within_one_edit(a.split(" "), b.split(" ")) for a, b in zip(batch.column("words").to_pylist(), batch.column("partner_words").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("line").filter(pa.array(good, pa.bool_()))], ["line"])


def count_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and the numbers of the ``removed_lines`` for every document."""
    gone = repeated_lines(docs).groupBy("doc").agg(F.array_sort(F.collect_set("number")).alias("removed_lines"))
    every = docs.select(row_key().alias("doc"), F.size(F.split(text_or_empty(), "\n")).cast("long").alias("n_lines"))
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return every.join(gone, "doc", "left").select(
        F.col("doc.id").alias("doc_id"), "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with those lines taken out of ``text``; all other columns and all rows stay."""
    gone = repeated_lines(docs).groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("number").alias("_gone"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("_key"))
    return rows.join(gone, F.col("_key") == F.col("_doc"), "left").select(
        F.when(F.col("_gone").isNull(), F.col("row")).otherwise(F.col("row").withField("text", kept)).alias("row")).select("row.*")
