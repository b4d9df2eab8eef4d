"""Edit distances as column expressions.

Character distance is Spark's ``levenshtein``, which counts Unicode code
points (``é`` against ``e`` is one edit).  Word distance reuses it: the words
of one pair are numbered through a per-row map, each number becomes one code
point of the supplementary planes (U+10000 upward, decoded from UTF-32), and
the two resulting strings are compared.  No Python runs per row, and the
lookup is a hash map, so long transcripts cost O(n·m) only in the distance
itself.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: First code point used to stand for a word (start of the supplementary planes).
WORD_CODE_BASE = 0x10000


def words_as_codepoints(words: Column, index: Column) -> Column:
    """One code point per word: ``WORD_CODE_BASE + index[word]``."""
    hexes = F.transform(words, lambda w: F.lpad(F.hex(F.lit(WORD_CODE_BASE) + F.element_at(index, w)), 8, "0"))
    return F.decode(F.unhex(F.array_join(hexes, "")), "UTF-32")


def word_edit_distance(ref_words: Column, hyp_words: Column) -> Column:
    """Minimum word insertions, deletions and substitutions turning
    ``ref_words`` into ``hyp_words`` (arrays of strings)."""
    vocab = F.array_distinct(F.concat(ref_words, hyp_words))
    n = F.size(vocab)
    index = F.map_from_arrays(vocab, F.sequence(F.lit(1), F.greatest(n, F.lit(1))).cast("array<long>"))
    safe_index = F.when(n > 0, index)
    dist = F.levenshtein(words_as_codepoints(ref_words, safe_index), words_as_codepoints(hyp_words, safe_index))
    return F.when(n == 0, F.lit(0)).otherwise(dist).cast("long")


def char_edit_distance(ref: Column, hyp: Column) -> Column:
    """Code-point edit distance of two strings."""
    return F.levenshtein(ref, hyp).cast("long")


def long_edit_distance(a: list[str], b: list[str]) -> int:
    """Fewest insertions, deletions and substitutions of words that turn ``a`` into ``b``, for lists of any length.

    A column of the distance table differs from row to row by -1, 0 or 1. The rises and the falls of a column are the
    bits of two integers, and a few operations on these give the next column, 64 rows in a machine word.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, list[int]] = {}
    for i, word in enumerate(a):
        places.setdefault(word, []).append(i)

    # Words that come often are kept; the masks of all words would grow with the square of the text.
    @lru_cache(maxsize=1000)
    def rows_with(word: str) -> int:
        mask = bytearray(len(a) // 8 + 1)
        for i in places.get(word, ()):
            mask[i >> 3] |= 1 << (i & 7)
        return int.from_bytes(mask, "little")

    every = (1 << len(a)) - 1
    rises, falls, distance = every, 0, len(a)
    for word in b:
        equal = rows_with(word) | falls
        diagonal = (((equal & rises) + rises) ^ rises) | equal
        right_up = (falls | ~(rises | diagonal)) & every
        right_down = diagonal & rises
        distance += (right_up.bit_length() == len(a)) - (right_down.bit_length() == len(a))
        right_up = right_up << 1 | 1
        falls = right_up & diagonal & every
        rises = (right_down << 1 | ~(right_up | diagonal)) & every
    return distance


def long_word_edit_distance(ref_words: Column, hyp_words: Column) -> Column:
    """:func:`word_edit_distance` for texts of whole recordings, where the plain table of distances takes too long."""
    return F.udf(long_edit_distance, "long", useArrow=False)(ref_words, hyp_words)
