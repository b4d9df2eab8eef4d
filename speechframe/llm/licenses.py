"""Find license notices in documents by voting on alignments with templates.

Every run of two consecutive words of a document is joined with the places where
the templates hold it.  A hit votes for the diagonal (place in the document minus
place in the template).  Neighbouring diagonals are merged, which bridges inserted
or missing words, and a span counts if enough of the template's words stand there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechframe.llm.rows import row_key, text_or_empty

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license: label and words.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Longer notices and passages of license texts: label and words.
NOTICES = [
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("all-rights-reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: Templates must be found whole and in one piece, but one word in ten of a long one may be missing or
#: inserted in a row, and one in five in all.
WORDS_PER_SHIFT = 10
MIN_COVERAGE = 0.8


def templates(spark: SparkSession) -> DataFrame:
    """One row per pair of consecutive template words."""
    rows = [(t, label, phrase, len(words), len(words) // WORDS_PER_SHIFT, i, f"{words[i]} {words[i + 1]}")
            for t, (label, phrase, words) in enumerate([(a, True, b.split()) for a, b in PHRASES] + [(a, False, b.split()) for a, b in NOTICES])
            for i in range(len(words) - 1)]
    df = spark.createDataFrame(rows, "template int, label string, phrase boolean, length int, shift int, at int, gram string")
    return df.select("*", F.xxhash64(F.split("gram", " ")[0], F.split("gram", " ")[1]).alias("pair")).drop("gram")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (first and last such place, else null),
    ``base_labels``, ``labels`` (phrases and notices; sorted, comma-joined, empty if
    none) and ``score`` (largest share of a template found, 0 if none).  Null texts
    count as empty; rows that repeat an id and text are reported alike.
    """
    words = F.col("words")
    split = docs.select(row_key().alias("key"), F.array_remove(F.split(F.lower(text_or_empty()), GAP), "").alias("words"))
    pairs = F.when(F.size(words) > 1, F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(words[i], words[i + 1])))
    # The outer form keeps Spark from testing the pairs, and so splitting the text again, before it makes them.
    grams = split.select("key", pairs.alias("pairs")).select("key", F.posexplode_outer("pairs").alias("place", "pair"))
    known = templates(docs.sparkSession)
    hits = grams.join(F.broadcast(known), "pair")  # a few hundred rows, fixed above
    diagonals = hits.groupBy("key", "template", "label", "phrase", "length", "shift", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("found"))  # at most a template's length
    near = Window.partitionBy("key", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > F.col("shift"), F.lit(True))
    spans = (diagonals.filter((F.col("shift") > 0) | (F.size("found") == F.col("length") - 1))
             .withColumn("span", F.sum(far.cast("long")).over(near))
             .groupBy("key", "template", "label", "phrase", "length", "shift", "span")
             .agg(F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")))
    held = F.size(F.array_union("found", F.transform("found", lambda i: i + 1)))
    spans = spans.withColumn("coverage", held / F.col("length")).filter(F.col("coverage") >= F.when(F.col("shift") == 0, 1.0).otherwise(MIN_COVERAGE))
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    base = F.col("phrase")
    per_doc = spans.groupBy("key").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(base, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.max("coverage").alias("score"))
    every = docs.select("doc_id", row_key().alias("key"), F.size(F.array_remove(F.split(F.lower(text_or_empty()), GAP), "")).cast("long").alias("n_words"))
    return every.join(per_doc, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
