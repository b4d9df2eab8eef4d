"""Subword ids of texts, encoding each distinct word only once per worker.

This is valid for tokenizers that treat white space as a boundary and drop it, and
that keep letters apart from punctuation: a text's ids are then its words' ids.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

from tokenizers import Tokenizer

MAX_WORDS = 1_000_000
#: Plain words that go through the tokenizer as one text.
WORDS_AT_ONCE = 1000

#: Latin letters of one code point each, whose small forms need no context, and ASCII marks after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

#: Separators that ``str.split`` takes for white space, but tokenizers for text.
_TEXT_MARKS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(r"(?:\S|[\x1c-\x1f])+")


def split_words(text: str) -> list[str]:
    """The parts of ``text`` between white space as Unicode defines it."""
    return _WORD.findall(text) if any(map(text.__contains__, _TEXT_MARKS)) else text.split()


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        suffix = json.loads(self._tokenizer.to_str())["model"].get("end_of_word_suffix")
        self._ends = {i for t, i in self._tokenizer.get_vocab().items() if t.endswith(suffix)} if suffix else set()
        self._known: dict[str, bytes] = {}
        self._max = max_words

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of words of letters alone: encoded as one text and parted at the ids that end a word."""
        found, word = [], []
        for i in self._ids([" ".join(words)])[0] if self._ends else ():
            word.append(i)
            if i in self._ends:
                found.append(word)
                word = []
        return found if len(found) == len(words) and not word else self._ids(words)

    def _learn(self, words: set[str]) -> None:
        if not words:
            return
        parts = {w: m.groups() for w in words if (m := _PLAIN.fullmatch(w))}
        plain = list({core.lower() for core, _ in parts.values()} - self._known.keys())
        others = list(({mark for _, mark in parts.values() if mark} | (words - parts.keys())) - self._known.keys())
        groups = [(others, self._ids(others))]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            groups.append((part := plain[at : at + WORDS_AT_ONCE], self._plain_ids(part)))
        for texts, ids in groups:
            for text, of_text in zip(texts, ids):
                self._known[text] = struct.pack(f"<{len(of_text)}I", *of_text)
        for w, (core, mark) in parts.items():
            self._known[w] = self._known[core.lower()] + (self._known[mark] if mark else b"")

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [split_words(t) for t in texts]
        if len(self._known) > self._max:
            self._known.clear()
        self._learn(set().union(*split).difference(self._known))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker and file, so that tasks share the words already seen."""
    return WordEncoder(path)
