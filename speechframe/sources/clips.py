"""Labelled clip folders: ``<root>/<language>/<name>.wav``.

The folder tree is listed with the ``binaryFile`` source selecting only the
path, so no file content is read; the language is the folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators.langid import scan_labelled_clips


def list_labelled_clips(spark: SparkSession, root: str) -> DataFrame:
    """``clip_id, wav_path, lang`` for every ``<root>/<folder>/<name>.wav``
    exactly one folder deep (lower-case extension)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select(F.regexp_replace("path", "^file:(//)?", "").alias("path")))
    return scan_labelled_clips(listing, root)
