"""Audio tables: chunked PCM samples as ``recording_id, channel, sample_rate,
start_sample, samples``.

Samples stay chunked wherever possible.  Whole-clip arrays are assembled
only for utterance-sized clips that a model consumes as one input.  Long
recordings are cut by a binned range join (regions and chunks meet on
fixed-size bins), and resampling reads halo samples from neighbouring chunks,
so no operator ever holds a whole recording.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from speechframe.functions.scan import neighbours, with_block
from speechframe.functions.text import strip_suffix

TARGET_RATE = 16000
KEY = ["recording_id", "channel"]
#: Samples per bin of the binned range join (one second at 16 kHz).
BIN_SAMPLES = 16000
#: Zero crossings of the windowed-sinc kernel on each side.
SINC_ZEROS = 16


def dedupe_chunks(audio: DataFrame) -> DataFrame:
    """One row per ``(recording_id, channel, start_sample)``: chunks ingested
    twice are identical copies.

    The chunks are dealt out first, as copies are few: else every task sorts its audio both
    before and after it moves.  Channels that share a start stay together."""
    return audio.repartition("recording_id", "start_sample").dropDuplicates(["recording_id", "channel", "start_sample"])


def chunk_end(start: Column | str = "start_sample", samples: Column | str = "samples") -> Column:
    s = F.col(start) if isinstance(start, str) else start
    x = F.col(samples) if isinstance(samples, str) else samples
    return s + F.size(x)


def assemble(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Concatenate each key's chunks in ``start_sample`` order into one array.
    Meant for utterance-sized clips.  Returns the keys with ``sample_rate,
    n_samples, samples``."""
    grouped = chunks.groupBy(*keys).agg(
        F.first("sample_rate").alias("sample_rate"),
        F.array_sort(F.collect_list(F.struct("start_sample", "samples"))).alias("_parts"))
    return grouped.select(*keys, "sample_rate", F.flatten(F.transform("_parts", lambda p: p["samples"])).alias("samples")) \
        .withColumn("n_samples", F.size("samples").cast("long"))


def attach_audio(manifest: DataFrame, audio: DataFrame, suffix: str = ".wav") -> DataFrame:
    """Each distinct manifest ``(split, path)`` with its channel-0 samples and
    rate (recording id = path without its final ``.wav``).  Paths without
    audio give no row.  Returns ``split, path, sample_rate, n_samples, samples``."""
    wanted = manifest.select("split", "path").distinct().withColumn("recording_id", strip_suffix(F.col("path"), suffix))
    # Long sessions that no manifest row names are never put together.
    chunks = audio.where(F.col("channel") == 0).join(wanted.select("recording_id"), "recording_id", "left_semi")
    clips = assemble(dedupe_chunks(chunks), ["recording_id"])
    return wanted.join(clips, "recording_id").select("split", "path", "sample_rate", "n_samples", "samples")


def clip_lengths(paths: DataFrame, audio: DataFrame, suffix: str = ".wav") -> DataFrame:
    """``path, sample_rate, n_samples`` of each distinct path with audio, from the sizes of
    its channel-0 chunks; no samples are moved."""
    wanted = paths.select("path").distinct().withColumn("recording_id", strip_suffix(F.col("path"), suffix))
    sizes = dedupe_chunks(audio.where(F.col("channel") == 0).select(
        "recording_id", "channel", "start_sample", "sample_rate", F.size("samples").alias("_n")))
    lengths = sizes.groupBy("recording_id").agg(F.first("sample_rate").alias("sample_rate"), F.sum("_n").cast("long").alias("n_samples"))
    return wanted.join(lengths, "recording_id").select("path", "sample_rate", "n_samples")


def clip_moments(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and population variance of each key's samples, from per-chunk
    partial sums (two passes: the mean, then squared deviations)."""
    def total(arr, f):
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + f(x.cast("double")))

    means = chunks.groupBy(*keys).agg(
        (F.sum(total(F.col("samples"), lambda x: x)) / F.sum(F.size("samples"))).alias("mean"),
        F.sum(F.size("samples")).alias("n"))
    sq = chunks.join(means, keys).select(
        *keys, "mean", "n",
        F.aggregate("samples", F.lit(0.0), lambda acc, x: acc + (x.cast("double") - F.col("mean"))
                    * (x.cast("double") - F.col("mean"))).alias("_sq"))
    dev = sq.groupBy(*keys, "mean", "n").agg(F.sum("_sq").alias("_ss"))
    return dev.select(*keys, "mean", "n", F.coalesce(F.col("_ss") / F.col("n"), F.lit(0.0)).alias("var"))


def normalize_chunks(chunks: DataFrame, keys: list[str], eps: float = 1e-7) -> DataFrame:
    """Chunks standardised with their clip's mean and population variance:
    ``(x - m) / sqrt(v + eps)``; a silent clip gives values near 0."""
    m = clip_moments(chunks, keys)
    j = chunks.join(m.select(*keys, "mean", "var"), keys)
    scale = F.sqrt(F.col("var") + F.lit(eps))
    return j.withColumn("samples", F.transform("samples", lambda x: ((x - F.col("mean")) / scale).cast("float"))) \
        .drop("mean", "var")


def normalize_audio(audio: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Per recording, channel 0 standardised to zero mean and unit variance,
    as one array (the acoustic model's input).  Returns ``recording_id, input_values``."""
    chunks = dedupe_chunks(audio.where(F.col("channel") == 0))
    normed = normalize_chunks(chunks, ["recording_id"], eps)
    return assemble(normed, ["recording_id"]).select("recording_id", F.col("samples").alias("input_values"))


def _bins(start: Column, end: Column, size: int) -> Column:
    """Bin numbers touched by the half-open range ``[start, end)``."""
    first = F.floor(start / F.lit(size)).cast("long")
    last = F.floor((F.greatest(end, start + 1) - 1) / F.lit(size)).cast("long")
    return F.sequence(first, last)


def slice_regions(regions: DataFrame, audio: DataFrame, pre_pad_ms: int = 0, bin_samples: int = BIN_SAMPLES,
                  rate: int = TARGET_RATE) -> DataFrame:
    """Cut each region's samples out of chunked audio at ``rate``.

    ``regions``: ``recording_id, annotation_id, start_ms, end_ms``.  Bounds:
    ``[max(0, start_ms - pre_pad_ms) * rate/1000, min(end_ms * rate/1000,
    length))``; a region starting past the end gets no samples.  Regions and
    chunks are exploded into the fixed-size bins they touch and meet on
    ``(recording_id, bin)``; each (region, chunk) pair is kept at its first
    common bin only, sliced, and the slices are concatenated per region.
    Recordings without audio give no rows.
    Returns ``recording_id, annotation_id, start_sample, end_sample, samples``.
    """
    per_ms = rate // 1000
    # Recordings without a region drop out before any audio is shuffled.
    wanted = regions.select("recording_id").distinct()
    heard = audio.where((F.col("channel") == 0) & (F.col("sample_rate") == rate))
    chunks = heard.join(wanted, "recording_id", "left_semi").select(
        "recording_id", F.col("start_sample").alias("cs"), chunk_end("start_sample").alias("ce"), "samples")
    length = heard.groupBy("recording_id").agg(F.max(chunk_end()).alias("length"))
    reg = (regions.select("recording_id", "annotation_id", "start_ms", "end_ms").distinct()
           .join(length, "recording_id")
           .select("recording_id", "annotation_id",
                   (F.greatest(F.lit(0), F.col("start_ms") - F.lit(pre_pad_ms)) * per_ms).cast("long").alias("s"),
                   F.least(F.col("end_ms") * per_ms, F.col("length")).cast("long").alias("e")))
    rb = reg.where(F.col("s") < F.col("e")).select("recording_id", "annotation_id", "s", "e",
                                                   F.explode(_bins(F.col("s"), F.col("e"), bin_samples)).alias("bin"))
    cb = chunks.select("recording_id", "cs", "ce", "samples",
                       F.explode(_bins(F.col("cs"), F.col("ce"), bin_samples)).alias("bin"))
    first_common = F.greatest(F.floor(F.col("s") / bin_samples), F.floor(F.col("cs") / bin_samples))
    pairs = (rb.join(cb, ["recording_id", "bin"])
             .where((F.col("cs") < F.col("e")) & (F.col("ce") > F.col("s")) & (F.col("bin") == first_common)))
    lo = F.greatest(F.col("s"), F.col("cs"))
    hi = F.least(F.col("e"), F.col("ce"))
    pieces = pairs.select("recording_id", "annotation_id", lo.alias("at"), "cs",
                          F.slice("samples", (lo - F.col("cs") + 1).cast("int"), (hi - lo).cast("int")).alias("piece"))
    cut = pieces.groupBy("recording_id", "annotation_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "cs", "piece"))).alias("_p"))
    # Copies of a chunk lie side by side now; dropping them earlier would move all audio once more.
    cut = cut.withColumn("_p", F.filter("_p", lambda p, i: (i == 0) | (p["cs"] != F.element_at("_p", i)["cs"])))
    cut = cut.select("recording_id", "annotation_id", F.flatten(F.transform("_p", lambda p: p["piece"])).alias("samples"))
    return (reg.join(cut, ["recording_id", "annotation_id"], "left")
            .select("recording_id", "annotation_id", F.col("s").alias("start_sample"), F.col("e").alias("end_sample"),
                    F.coalesce(F.col("samples"), F.array().cast("array<float>")).alias("samples")))


# -- resampling -------------------------------------------------------------------------------

def sinc_resample(x: np.ndarray, x_start: int, in_rate: int, out_rate: int, m0: int, m1: int,
                  zeros: int = SINC_ZEROS) -> np.ndarray:
    """Output samples ``m0 .. m1-1`` at ``out_rate`` from input samples ``x``
    whose first index is ``x_start`` at ``in_rate``: a Hann-windowed sinc
    low-pass at ``min(in, out) / 2``; input outside ``x`` counts as 0.

    Output samples that lie equally far from an input sample share one kernel."""
    if m1 <= m0:
        return np.zeros(0, dtype=np.float32)
    common = math.gcd(in_rate, out_rate)
    step, phases = in_rate // common, out_rate // common
    cutoff = min(1.0, out_rate / in_rate)
    half = zeros / cutoff
    reach = math.ceil(half)
    first, end = m0 * in_rate // out_rate - reach, (m1 - 1) * in_rate // out_rate + reach + 1
    heard = np.zeros(end - first)
    lo, hi = max(first, x_start), min(end, x_start + len(x))
    if lo < hi:
        heard[lo - first:hi - first] = x[lo - x_start:hi - x_start]
    windows = np.lib.stride_tricks.sliding_window_view(heard, 2 * reach + 1)
    out = np.empty(m1 - m0, dtype=np.float32)
    for m in range(m0, min(m0 + phases, m1)):
        at, rest = divmod(m * in_rate, out_rate)
        d = rest / out_rate - np.arange(-reach, reach + 1)
        h = cutoff * np.sinc(cutoff * d) * np.where(np.abs(d) <= half, 0.5 * (1 + np.cos(np.pi * d / half)), 0.0)
        same = out[m - m0::phases]
        same[:] = windows[at - reach - first::step][:len(same)] @ h
    return out


def _resample_udf(out_rate: int, zeros: int):
    @pandas_udf(T.StructType([T.StructField("start_sample", T.LongType()),
                              T.StructField("samples", T.ArrayType(T.FloatType()))]))
    def resample(rate: pd.Series, start: pd.Series, samples: pd.Series, before: pd.Series,
                 after: pd.Series) -> pd.DataFrame:
        starts, outs = [], []
        for r, s0, cur, pre, post in zip(rate, start, samples, before, after):
            pre = np.asarray(pre if pre is not None else [], dtype=np.float64)
            post = np.asarray(post if post is not None else [], dtype=np.float64)
            cur = np.asarray(cur, dtype=np.float64)
            x = np.concatenate([pre, cur, post])
            e0 = int(s0) + len(cur)
            m0 = -(-int(s0) * out_rate // int(r))
            m1 = -(-e0 * out_rate // int(r))
            starts.append(m0)
            # Arrays, as lists of Python numbers take eight times their memory.
            outs.append(sinc_resample(x, int(s0) - len(pre), int(r), out_rate, m0, m1, zeros))
        return pd.DataFrame({"start_sample": starts, "samples": outs})

    return resample


def resample_audio(audio: DataFrame, rate: int = TARGET_RATE, zeros: int = SINC_ZEROS,
                   block_samples: int = 1 << 24) -> DataFrame:
    """Convert chunks at other rates to ``rate`` with a windowed-sinc filter;
    chunks already at ``rate`` pass unchanged.

    Each chunk borrows a halo (the kernel's reach) from the chunks before and
    after it, found with block-split neighbour scans, so chunk edges are
    filtered as if the recording were one array.  Output chunks cover the
    output samples whose time falls in the input chunk.
    """
    return _resample(audio, dedupe_chunks, rate, zeros, block_samples)


def mono_audio(audio: DataFrame) -> DataFrame:
    """Mono chunks at 16 kHz: the models' input."""
    # Mixing leaves each chunk once.
    return _resample(audio, mix_channels)


def _resample(audio: DataFrame, distinct: Callable[[DataFrame], DataFrame], rate: int = TARGET_RATE, zeros: int = SINC_ZEROS,
              block_samples: int = 1 << 24) -> DataFrame:
    """``distinct`` leaves each chunk once.  It gets the chunks to keep and those to convert separately, so that each moves once."""
    keep = distinct(audio.where(F.col("sample_rate") == rate))
    other = distinct(audio.where(F.col("sample_rate") != rate))
    halo = F.ceil(F.lit(zeros) * F.greatest(F.lit(1.0), F.col("sample_rate") / F.lit(float(rate)))).cast("int") + 2
    other = other.withColumn("_halo", halo)
    other = with_block(other, "start_sample", block_samples)
    # Only the halo travels with the neighbouring chunk.
    tail = F.slice("samples", F.greatest(F.size("samples") - F.col("_halo") + 1, F.lit(1)), F.col("_halo"))
    other = neighbours(other, KEY, "start_sample", F.struct(chunk_end().alias("end"), tail.alias("samples")), "_prev",
                       F.struct(F.col("start_sample").alias("start"), F.slice("samples", F.lit(1), F.col("_halo")).alias("samples")), "_next")
    pre = F.when(F.col("_prev.end") == F.col("start_sample"), F.col("_prev.samples"))
    post = F.when(F.col("_next.start") == chunk_end(), F.col("_next.samples"))
    res = other.select("recording_id", "channel", "sample_rate", "start_sample",
                       _resample_udf(rate, zeros)(F.col("sample_rate"), F.col("start_sample"), F.col("samples"),
                                                  pre, post).alias("_r"))
    converted = res.select("recording_id", "channel", F.lit(rate).alias("sample_rate"),
                           F.col("_r.start_sample").alias("start_sample"), F.col("_r.samples").alias("samples"))
    return keep.unionByName(converted)


def mix_channels(audio: DataFrame) -> DataFrame:
    """Average the channels of chunks that share a start (mono input for models).
    Where a channel's chunk ends early, it counts as silence."""
    longest = F.array_max(F.transform("_ch", lambda ch: F.size(ch)))
    return (dedupe_chunks(audio).groupBy("recording_id", "sample_rate", "start_sample")
            .agg(F.collect_list("samples").alias("_ch"))
            .select("recording_id", F.lit(0).alias("channel"), "sample_rate", "start_sample",
                    F.when((F.size("_ch") == 1) | (longest == 0), F.col("_ch")[0]).otherwise(
                        F.transform(F.sequence(F.lit(0), longest - 1), lambda i: F.aggregate(
                            F.col("_ch"), F.lit(0.0), lambda acc, ch: acc + F.coalesce(F.get(ch, i), F.lit(0.0)).cast("double"))
                            / F.size("_ch")).cast("array<float>")).alias("samples")))


def frame_blocks(audio16: DataFrame, frame: int, frames_per_block: int) -> DataFrame:
    """Regroup 16 kHz mono chunks into frame-aligned blocks of
    ``frames_per_block`` frames (bounded arrays, never a whole recording).
    Returns ``recording_id, block, samples`` (block ``b`` starts at sample
    ``b * frame * frames_per_block``)."""
    size = frame * frames_per_block
    c = audio16.select("recording_id", F.col("start_sample").alias("cs"), chunk_end().alias("ce"), "samples")
    parts = c.select("*", F.explode(_bins(F.col("cs"), F.col("ce"), size)).alias("block"))
    lo = F.greatest(F.col("cs"), F.col("block") * size)
    hi = F.least(F.col("ce"), (F.col("block") + 1) * size)
    pieces = parts.select("recording_id", "block", lo.alias("at"),
                          F.slice("samples", (lo - F.col("cs") + 1).cast("int"), (hi - lo).cast("int")).alias("piece"))
    grouped = pieces.groupBy("recording_id", "block").agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("_p"))
    return grouped.select("recording_id", "block", F.flatten(F.transform("_p", lambda p: p["piece"])).alias("samples"))
