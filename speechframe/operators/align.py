"""When each word of a known transcript is spoken.

Acoustic scores and the transcript's label ids go through the best CTC
alignment, one utterance at a time inside a UDF; text preparation and the word
rows are column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.functions.text import clean_transcript, words
from speechframe.operators.prep import DELIMITER, PAD, encode_text, vocab_entries

#: Length of a frame of acoustic scores.
FRAME_MS = 20


def best_alignment(scores: np.ndarray, labels: list[int], blank: int) -> tuple[np.ndarray, float] | None:
    """Position in ``labels`` of each frame (-1 for a blank) and the sum of its scores, where that sum is
    largest; None when the frames are too few for the labels.

    States alternate between blanks and labels. A frame stays in its state, takes the next one, or skips a
    blank between two different labels. The moves are kept as one byte per frame and state.
    """
    states = np.full(2 * len(labels) + 1, blank)
    states[1::2] = labels
    may_skip = np.zeros(len(states), bool)
    may_skip[3::2] = states[3::2] != states[1:-2:2]
    emitted = scores[:, states]
    total = np.full(len(states), -np.inf)
    total[:2] = emitted[0, :2]
    moves = np.zeros(emitted.shape, np.uint8)
    for t in range(1, len(scores)):
        ways = np.full((3, len(states)), -np.inf)
        ways[0] = total
        ways[1, 1:] = total[:-1]
        ways[2, 2:] = np.where(may_skip[2:], total[:-2], -np.inf)
        moves[t] = ways.argmax(0)
        total = ways.max(0) + emitted[t]
    state = len(states) - 1 - int(total[-2] > total[-1])
    if not np.isfinite(total[state]):
        return None
    best, path = float(total[state]), np.empty(len(scores), int)
    for t in range(len(scores) - 1, -1, -1):
        path[t] = state
        state -= int(moves[t, state])  # a byte cannot hold the states of a long text
    return np.where(path % 2 == 1, path // 2, -1), best


def _aligner(blank: int, delimiter: int):
    def spans(logits, labels):
        if not logits or not labels:
            return None
        scores = np.asarray(logits, np.float64)
        found = best_alignment(scores, labels, blank)
        if found is None:
            return None
        at, total = found
        # Words are numbered by the delimiters before them.
        is_delimiter = np.asarray(labels) == delimiter
        word = np.cumsum(is_delimiter)
        frames = np.flatnonzero((at >= 0) & ~is_delimiter[at])
        of_frame = word[at[frames]]
        firsts = np.searchsorted(of_frame, np.arange(word[-1] + 1))
        lasts = np.searchsorted(of_frame, np.arange(word[-1] + 1), side="right") - 1
        return frames[firsts].tolist(), frames[lasts].tolist(), float(scores.max(1).sum() - total)

    # Plain rows: an Arrow batch of 10,000 utterances of scores would not fit a worker.
    return F.udf(spans, "first array<int>, last array<int>, misfit double", useArrow=False)


def align_transcripts(logits: DataFrame, sentences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Align each row of ``logits`` (``model, path, logits``; copies once) with each distinct sentence of its path
    in ``sentences`` (``path, sentence``).

    The text is cleaned and lower-cased; characters outside the vocabulary are ``<unk>``.
    Returns ``model, path, sentence, words, n_frames, spans``; ``spans`` (first and last frame of each word, and
    how much the best path without a transcript scores above the alignment) is null where the text is blank or the frames are too few.
    """
    ids = dict(vocab_entries(vocab))
    text = F.translate(F.lower(clean_transcript(F.col("sentence"))), DELIMITER, " ")
    prepared = (sentences.where(F.col("sentence").isNotNull()).select("path", "sentence").distinct()
                .withColumn("words", words(text))
                .withColumn("labels", encode_text(F.array_join("words", " "), vocab)))
    return (logits.dropDuplicates(["model", "path"]).join(prepared, "path")
            .select("model", "path", "sentence", "words", F.coalesce(F.size("logits"), F.lit(0)).cast("long").alias("n_frames"),
                    _aligner(ids[PAD], ids[DELIMITER])("logits", "labels").alias("spans")))


def word_times(alignments: DataFrame) -> DataFrame:
    """One row per aligned word: ``model, path, sentence, word_no, word, start_ms, end_ms, n_frames, misfit``."""
    return (
        alignments.where(F.col("spans").isNotNull())
        .select("*", F.posexplode(F.arrays_zip("words", F.col("spans.first"), F.col("spans.last"))).alias("at", "w"))
        .select("model", "path", "sentence", (F.col("at") + 1).alias("word_no"), F.col("w.words").alias("word"),
                (F.col("w.first") * F.lit(FRAME_MS)).cast("long").alias("start_ms"),
                ((F.col("w.last") + 1) * F.lit(FRAME_MS)).cast("long").alias("end_ms"),
                "n_frames", F.round("spans.misfit", 3).alias("misfit")))
