"""16-bit PCM WAV files as chunked sample rows.

Files are listed without reading their content (``binaryFile`` with only
path and length selected).  A task reads each header; chunk byte ranges are
then planned as rows and spread over tasks, and each task reads only its
ranges.  A file of any size is therefore read in parallel and never passes
through one row.  Tasks open files by their URI, on any file system that Arrow
reads, and only those of the wanted recordings.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechframe.schemas import AUDIO_CHUNKS

HEADER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("recording_id", T.StringType()), T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()), T.StructField("sample_width", T.IntegerType()),
    T.StructField("data_offset", T.LongType()), T.StructField("n_frames", T.LongType()),
])


def local_path(uri: str) -> str:
    """A file URI as a local path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def _store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path on it."""
    path = local_path(uri)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    host, _, inner = rest.partition("/")
    store, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store, f"{root.rstrip('/')}/{inner}"


def open_uri(uri: str) -> pa.NativeFile:
    """Open a file for random reads: a local path or file URI, or one of another store such as ``s3://``."""
    store, path = _store_of(uri)
    return store.open_input_file(path)


def _write_wav(path: str, samples: list[float], rate: int) -> int:
    data = np.clip(np.rint(np.asarray(samples, np.float64) * 32768.0), -32768, 32767).astype("<i2").tobytes()
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(data), b"WAVE", b"fmt ", 16, 1, 1, rate, 2 * rate, 2, 16, b"data", len(data))
    store, target = _store_of(path)
    store.create_dir(target.rsplit("/", 1)[0], recursive=True)
    # Two attempts of one task may run at the same time; each writes a file of its own and then renames it.
    part = f"{target}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(header + data)
    store.move(part, target)
    return 1


def write_clips(clips: DataFrame, folder: str, rate: int) -> int:
    """Write each row of ``lang, name, samples`` as ``<folder>/<lang>/<name>.wav`` (mono, 16 bit) and return their number.

    Characters that cannot stand in a file name are percent-encoded.
    """
    write = F.udf(lambda lang, name, samples: _write_wav(f"{folder}/{quote(lang, ' ')}/{quote(name, ' ')}.wav", samples, rate),
                  "long", useArrow=False)
    return clips.select(write("lang", "name", "samples").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def read_wav_header(path: str) -> tuple[int, int, int, int, int]:
    """``(sample_rate, channels, sample_width, data_offset, n_frames)`` of a
    RIFF/WAVE file, walking its chunks."""
    with open_uri(path) as fh:
        riff = fh.read(12)
        if len(riff) < 12 or riff[:4] != b"RIFF" or riff[8:12] != b"WAVE":
            raise ValueError(f"{path}: not a RIFF/WAVE file")
        fmt = None
        while True:
            head = fh.read(8)
            if len(head) < 8:
                raise ValueError(f"{path}: no data chunk")
            cid, size = head[:4], struct.unpack("<I", head[4:])[0]
            if cid == b"fmt ":
                body = fh.read(size + (size & 1))
                tag, channels, rate, _, _, bits = struct.unpack("<HHIIHH", body[:16])
                fmt = (rate, channels, bits // 8, tag)
            elif cid == b"data":
                if fmt is None:
                    raise ValueError(f"{path}: data before fmt")
                rate, channels, width, tag = fmt
                return rate, channels, width, fh.tell(), size // (channels * width)
            else:
                fh.seek(size + (size & 1), 1)


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for p, rid in zip(pdf["path"], pdf["recording_id"]):
            rate, ch, width, off, n = read_wav_header(p)
            rows.append((p, rid, rate, ch, width, off, n))
        yield pd.DataFrame(rows, columns=[f.name for f in HEADER_SCHEMA.fields])


#: Chunks that a task holds at a time.
CHUNKS_AT_ONCE = 64


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in (b.iloc[at : at + CHUNKS_AT_ONCE] for b in batches for at in range(0, len(b), CHUNKS_AT_ONCE)):
        out = []
        for r in pdf.itertuples(index=False):
            if r.sample_width != 2:
                raise ValueError(f"{r.path}: only 16-bit PCM is read, not {8 * r.sample_width}-bit")
            with open_uri(r.path) as fh:
                fh.seek(r.data_offset + r.first_frame * r.channels * 2)
                raw = fh.read(r.n_chunk_frames * r.channels * 2)
            x = np.frombuffer(raw, dtype="<i2").reshape(-1, r.channels).astype(np.float32) / 32768.0
            for c in range(r.channels):
                out.append((r.recording_id, c, r.sample_rate, r.first_frame, x[:, c].copy()))
        yield pd.DataFrame(out, columns=[f.name for f in AUDIO_CHUNKS.fields])


def list_wavs(spark: SparkSession, root: str, glob: str = "*.[wW][aA][vV]") -> DataFrame:
    """``path`` and ``recording_id`` (the path without extension, relative to ``root``) of every WAV under ``root``, unopened."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(root).select("path"))
    base = "^\\Q" + local_path(root).rstrip("/") + "/\\E"
    rel = F.regexp_replace(F.regexp_replace("path", "^file:(//)?", ""), base, "")
    return files.select("path", F.regexp_replace(rel, r"\.[^./]*$", "").alias("recording_id"))


def read_headers(files: DataFrame) -> DataFrame:
    """Rate, channels and length of the listed files, read by as many tasks as the session runs at once."""
    return files.select("path", "recording_id").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism)).mapInPandas(_headers, HEADER_SCHEMA)


def scan_audio(spark: SparkSession, root: str, chunk_s: float = 1.0, glob: str = "*.[wW][aA][vV]", wanted: DataFrame | None = None) -> DataFrame:
    """Read every WAV under ``root`` (recursively) into ``recording_id,
    channel, sample_rate, start_sample, samples``, one row per channel and
    chunk of ``chunk_s`` seconds (the last chunk may be shorter).
    With ``wanted``, a table of ``recording_id``, no other file is opened."""
    files = list_wavs(spark, root, glob)
    if wanted is not None:
        files = files.join(wanted.select("recording_id").distinct(), "recording_id", "left_semi")
    frames_per_chunk = F.greatest(F.lit(1), (F.col("sample_rate") * F.lit(chunk_s)).cast("long"))
    n_chunks = F.ceil(F.col("n_frames") / frames_per_chunk)
    plan = read_headers(files).where(F.col("n_frames") > 0).select(
        "path", "recording_id", "sample_rate", "channels", "sample_width", "data_offset", "n_frames", frames_per_chunk.alias("_fpc"),
        F.explode(F.sequence(F.lit(0).cast("long"), (n_chunks - 1).cast("long"))).alias("_chunk"))
    plan = plan.select(
        "path", "recording_id", "sample_rate", "channels", "sample_width", "data_offset",
        (F.col("_chunk") * F.col("_fpc")).alias("first_frame"),
        F.least(F.col("_fpc"), F.col("n_frames") - F.col("_chunk") * F.col("_fpc")).alias("n_chunk_frames"))
    return plan.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInPandas(_chunks, AUDIO_CHUNKS)
