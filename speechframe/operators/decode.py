"""Decoding acoustic-model outputs into text.

Greedy CTC decoding is pure array arithmetic on the logits column (argmax per
frame, merge repeats, drop blanks) and stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.functions.text import collapse_spaces
from speechframe.operators.prep import DELIMITER, PAD, id_to_token, vocab_entries


def frame_argmax(logits: Column) -> Column:
    """Per frame, the id of the largest value (lowest id on ties)."""
    return F.transform(logits, lambda frame: F.array_position(frame, F.array_max(frame)) - 1)


def merge_repeats(ids: Column) -> Column:
    """Collapse runs of the same id to one id."""
    return F.filter(ids, lambda x, i: (i == 0) | (x != F.element_at(ids, i)))


def ids_to_text(ids: Column, vocab: DataFrame) -> Column:
    """Text of merged CTC ids: blanks (``<pad>``) dropped, ``|`` to a space,
    spaces collapsed and trimmed; other special tokens keep their text."""
    entries = dict(vocab_entries(vocab))
    blank = entries.get(PAD)
    to_token = id_to_token(vocab)
    if blank is not None:
        ids = F.filter(ids, lambda x: x != F.lit(blank))
    tokens = F.transform(ids, lambda x: F.element_at(to_token, x.cast("int")))
    text = F.array_join(F.transform(tokens, lambda t: F.when(t == DELIMITER, " ").otherwise(t)), "")
    return F.coalesce(collapse_spaces(text), F.lit(""))


def ctc_greedy_decode(logits: DataFrame, vocab: DataFrame, keys=("model", "path")) -> DataFrame:
    """Greedy CTC transcript per logits row (copies once): best id per frame,
    repeats merged, then blanks dropped.  The argmax array is materialised
    as a column first so the merge reads it once per element.
    Returns the key columns and ``transcription``."""
    keys = list(keys)
    rows = logits.dropDuplicates(keys)
    best = rows.select(*keys, frame_argmax(F.col("logits")).alias("_ids"))
    merged = best.select(*keys, merge_repeats(F.col("_ids")).alias("_ids"))
    return merged.select(*keys, ids_to_text(F.col("_ids"), vocab).alias("transcription"))
