"""Text preparation as column expressions (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed from transcripts before training: , ? . ! - ; : " %
#: and the curly double quotes U+201C and U+201D, the left single quote
#: U+2018 and the replacement character U+FFFD.  The apostrophe and U+2019
#: are kept.
PUNCTUATION_TO_REMOVE = [",", "?", ".", "!", "-", ";", ":", '"', "%", "“", "”", "‘", "�"]


def _char_class(chars: list[str]) -> str:
    escaped = "".join("\\" + c if c in "\\^-[]" else c for c in chars)
    return f"[{escaped}]"


PUNCTUATION_PATTERN = _char_class(PUNCTUATION_TO_REMOVE)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_transcript(text: Column | str) -> Column:
    """Delete the listed punctuation; case and every space are kept."""
    return F.regexp_replace(col_of(text), PUNCTUATION_PATTERN, "")


def collapse_spaces(text: Column | str) -> Column:
    """Collapse white-space runs (Unicode white space included) to one space
    and trim the ends."""
    return F.trim(F.regexp_replace(col_of(text), r"(?U)\s+", " "))


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(text), r"(?U)^\s+|\s+$", "")


def words(text: Column | str) -> Column:
    """Array of white-space separated words; empty text gives an empty array."""
    t = collapse_spaces(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " "))


def prepared_words(text: Column | str) -> Column:
    """Words of lower-cased, cleaned text: the tokens used for vocabulary sizes,
    out-of-vocabulary rates and language-model scoring."""
    return words(F.lower(clean_transcript(text)))


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def replace_extension(path: Column | str, ext: str) -> Column:
    """Replace the text after the last '.' of the file name by ``ext``; a file
    name without '.' gets ``.ext`` appended."""
    p = col_of(path)
    has_ext = p.rlike(r"\.[^./]*$")
    return F.when(has_ext, F.regexp_replace(p, r"\.[^./]*$", "." + ext)).otherwise(F.concat(p, F.lit("." + ext)))


def extension(path: Column | str) -> Column:
    """The text after the last '.' of the file name ('' when there is none)."""
    return F.regexp_extract(col_of(path), r"\.([^./]*)$", 1)


def strip_suffix(path: Column | str, suffix: str) -> Column:
    """Remove one trailing ``suffix`` when present."""
    return F.regexp_replace(col_of(path), "\\Q" + suffix + "\\E$", "")
