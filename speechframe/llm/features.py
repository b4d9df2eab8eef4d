"""Numeric features of texts, for the document classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes with a share of their own: ASCII marks; digits, capitals, small letters, white space and the rest are pooled.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.full(256, 4)
_CLASS[list(range(48, 58))] = 0
_CLASS[list(range(65, 91))] = 1
_CLASS[list(range(97, 123))] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[_MARKS] = 5 + np.arange(len(_MARKS))
SIZE = 5 + len(_MARKS) + 6


def text_features(text: str | None) -> np.ndarray:
    """Square roots of byte-class shares, then length, word length and repetition measures.

    Empty and null texts have all features zero.
    """
    out = np.zeros(SIZE)
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return out
    shares = np.bincount(_CLASS, weights=np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=SIZE - 6)
    lines = raw.split(b"\n")
    out[:-6] = np.sqrt(shares / len(raw))
    out[-6:] = [
        np.log1p(len(words)) / 10,
        np.log1p(len(raw) / len(words)) / 4,
        len(set(words)) / len(words),
        np.log1p(len(set(words))) / 10,
        len(set(lines)) / len(lines),
        np.log1p(len(raw) / len(lines)) / 10,
    ]
    return out


def feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack([text_features(t) for t in texts.to_pylist()]) if len(texts) else np.zeros((0, SIZE))


def with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, ``text``, by its ``features``."""
    for batch in batches:
        x = pa.array(list(feature_matrix(batch.column(batch.num_columns - 1))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], x], [*batch.schema.names[:-1], "features"])


#: Bytes by letter: small and capital ones alike, those beyond ASCII by their last six bits, all others pooled.
_LETTER = np.full(256, 26)
_LETTER[[*range(97, 123), *range(65, 91)]] = [*range(26), *range(26)]
_LETTER[128:] = 27 + np.arange(128) % 64
LETTERS = 27 + 64


def letter_matrix(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of letters, which tell languages apart; zeros for empty and null texts."""
    out = np.zeros((len(texts), LETTERS))
    for row, text in zip(out, texts.to_pylist()):
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        row[:] = np.sqrt(np.bincount(_LETTER, weights=np.bincount(raw, minlength=256), minlength=LETTERS) / max(len(raw), 1))
    return out
