"""Running user-supplied models over audio tables.

A model is given as a picklable *factory*: a function of no arguments that
returns a NumPy callable.  The factory runs once per task (inside an iterator
pandas UDF), so a large model (an ONNX session, say) is loaded once and then
fed Arrow batches.  Three shapes are used:

* voice activity: ``frames [n, frame] -> probabilities [n]``
* clip encoder:   ``samples [m] -> embedding [dim]``
* acoustic model: ``samples [m] -> log-probabilities [frames, vocab]``

The defaults below are deterministic stand-ins, not trained models: they let
the pipelines run end to end and are documented as such.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from speechframe.operators.audio import TARGET_RATE, frame_blocks, mono_audio, sinc_resample

FRAME_SAMPLES = 512
LOGIT_HOP = 320
VOCAB_SIZE = 32


# -- stand-in models ----------------------------------------------------------------------------

def energy_vad() -> Callable[[np.ndarray], np.ndarray]:
    """Stand-in voice-activity model: a logistic curve on frame energy in dB
    (about 0.5 at -35 dBFS)."""
    def score(frames: np.ndarray) -> np.ndarray:
        energy = np.mean(frames.astype(np.float64) ** 2, axis=1)
        db = 10.0 * np.log10(energy + 1e-12)
        return 1.0 / (1.0 + np.exp(-(db + 35.0) / 3.0))
    return score


def spectral_encoder(dim: int = 256, frame: int = 400, hop: int = 160) -> Callable[[np.ndarray], np.ndarray]:
    """Stand-in clip encoder: mean and standard deviation of log band energies
    over short frames (``dim / 2`` bands each)."""
    bands = dim // 2
    window = np.hanning(frame)
    edges = np.linspace(0, frame // 2 + 1, bands + 1).astype(int)
    widths = np.maximum(np.diff(edges), 1)

    def encode(x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=np.float64)
        if len(x) < frame:
            x = np.pad(x, (0, frame - len(x)))
        n = 1 + (len(x) - frame) // hop
        frames = np.lib.stride_tricks.sliding_window_view(x, frame)[::hop][:n]
        spec = np.abs(np.fft.rfft(frames * window, axis=1)) ** 2
        # An empty band takes the bin that it would start with.
        loge = np.log(np.add.reduceat(spec, edges[:-1], axis=1) / widths + 1e-10)
        return np.concatenate([loge.mean(axis=0), loge.std(axis=0)]).astype(np.float32)
    return encode


def energy_ctc_model(vocab_size: int = VOCAB_SIZE, hop: int = LOGIT_HOP, blank: int = VOCAB_SIZE - 1,
                     delimiter: int = 0) -> Callable[[np.ndarray], np.ndarray]:
    """Stand-in acoustic model: per 20 ms frame, quiet frames favour the blank,
    louder ones a letter chosen by the zero-crossing rate; output is
    log-softmax over the vocabulary."""
    def infer(x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=np.float64)
        n = max(1, -(-len(x) // hop))
        x = np.pad(x, (0, n * hop - len(x))).reshape(n, hop)
        db = 10 * np.log10(np.mean(x ** 2, axis=1) + 1e-12)
        zcr = np.mean(np.abs(np.diff(np.sign(x), axis=1)) > 0, axis=1)
        logits = np.full((n, vocab_size), -4.0)
        letter = 2 + np.minimum((zcr * 26).astype(int), 25)
        voiced = db > -40
        logits[np.arange(n), np.where(voiced, letter, blank)] = 2.0
        logits[:, delimiter] = np.where(voiced, -4.0, 0.0)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return logits.astype(np.float32)
    return infer


# -- running models -----------------------------------------------------------------------------

def _frames_udf(factory, frame: int):
    @pandas_udf(T.ArrayType(T.DoubleType()))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for samples in batches:
            out = []
            for x in samples:
                x = np.asarray(x, dtype=np.float32)
                n = -(-len(x) // frame)
                padded = np.pad(x, (0, n * frame - len(x))).reshape(n, frame) if n else np.zeros((0, frame))
                out.append(np.asarray(model(padded), dtype=np.float64).tolist() if n else [])
            yield pd.Series(out)
    return run


def score_frames(audio: DataFrame, model_factory=energy_vad, frame: int = FRAME_SAMPLES,
                 frames_per_block: int = 1024) -> DataFrame:
    """Speech probability of every ``frame``-sample frame of each recording at
    16 kHz (channels averaged, other rates resampled).  Audio is regrouped into
    frame-aligned blocks, so a model call sees at most ``frames_per_block``
    frames and recordings of any length spread over many tasks; a final
    partial frame is zero-padded.  Returns ``recording_id, frame_idx, prob``."""
    mono = mono_audio(audio)
    blocks = frame_blocks(mono, frame, frames_per_block)
    scored = blocks.select("recording_id", "block", _frames_udf(model_factory, frame)(F.col("samples")).alias("_p"))
    return scored.select("recording_id", "block", F.posexplode("_p").alias("_j", "prob")).select(
        "recording_id", (F.col("block") * frames_per_block + F.col("_j")).cast("long").alias("frame_idx"), "prob")


def _vector_udf(factory, element: T.DataType):
    @pandas_udf(T.ArrayType(element))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for samples in batches:
            yield pd.Series([np.asarray(model(np.asarray(x, dtype=np.float32))).tolist() for x in samples])
    return run


def embed(samples: Column, encoder_factory=spectral_encoder) -> Column:
    """The encoder's embedding of each row's samples."""
    return _vector_udf(encoder_factory, T.FloatType())(samples)


def embed_clips(audio: DataFrame, encoder_factory=spectral_encoder, window_s: float = 30.0) -> DataFrame:
    """One embedding per recording (channels averaged, at 16 kHz).

    The encoder sees windows of at most ``window_s`` seconds; a longer
    recording's embedding is the length-weighted mean of its windows'
    (exactly the encoder's output for clips up to one window).
    Returns ``recording_id, embedding``."""
    mono = mono_audio(audio)
    window = int(window_s * TARGET_RATE)
    blocks = frame_blocks(mono, window, 1)
    per = blocks.select("recording_id", "block", F.size("samples").alias("_n"),
                        embed(F.col("samples"), encoder_factory).alias("_e"))
    mean = Summarizer.mean(array_to_vector("_e"), F.col("_n"))
    return per.groupBy("recording_id").agg(mean.alias("_m")).select(
        "recording_id", vector_to_array("_m", "float32").alias("embedding"))


def embed_whole_clips(clips: DataFrame, encoder_factory=spectral_encoder, window_s: float = 30.0) -> DataFrame:
    """The embeddings of :func:`embed_clips` for mono clips that lie in one row each (``recording_id, sample_rate, samples``).

    Nothing has to be put together, so the samples never leave the task that reads them.
    Of rows that share a ``recording_id``, one is kept.  Returns ``recording_id, embedding``."""
    window = int(window_s * TARGET_RATE)

    @pandas_udf(T.ArrayType(T.FloatType()))
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        encode = encoder_factory()

        def one(rate: int, x: np.ndarray) -> np.ndarray:
            x = np.asarray(x, dtype=np.float32)
            if rate != TARGET_RATE:
                x = sinc_resample(x, 0, rate, TARGET_RATE, 0, -(-len(x) * TARGET_RATE // rate))
            parts = [x[at:at + window] for at in range(0, len(x), window)]
            told = [np.asarray(encode(p), dtype=np.float32) for p in parts]
            return told[0] if len(told) == 1 else np.average(told, axis=0, weights=[len(p) for p in parts]).astype(np.float32)

        for rates, samples in batches:
            yield pd.Series([one(int(r), x) for r, x in zip(rates, samples)])

    return clips.select("recording_id", run("sample_rate", "samples").alias("embedding")).dropDuplicates(["recording_id"])


def infer_logits(audio: DataFrame, model_factory=energy_ctc_model, hop: int = LOGIT_HOP,
                 frames_per_block: int = 1500) -> DataFrame:
    """Per-frame token log-probabilities of every recording (mono, 16 kHz).
    The model runs on hop-aligned windows of ``frames_per_block`` frames and
    the frames are concatenated in order.  Returns ``recording_id, logits``."""
    mono = mono_audio(audio)
    blocks = frame_blocks(mono, hop, frames_per_block)
    out_t = T.ArrayType(T.FloatType())

    @pandas_udf(T.ArrayType(out_t))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for samples in batches:
            yield pd.Series([np.asarray(model(np.asarray(x, dtype=np.float32))).tolist() for x in samples])

    per = blocks.select("recording_id", "block", run(F.col("samples")).alias("_l"))
    return per.groupBy("recording_id").agg(F.array_sort(F.collect_list(F.struct("block", "_l"))).alias("_b")).select(
        "recording_id", F.flatten(F.transform("_b", lambda b: b["_l"])).alias("logits"))


def infer_clip_logits(clips: DataFrame, model_factory=energy_ctc_model, samples_col: str = "samples") -> DataFrame:
    """Log-probabilities of each clip row (utterance-sized) in one model call."""
    out_t = T.ArrayType(T.FloatType())

    @pandas_udf(T.ArrayType(out_t))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for samples in batches:
            yield pd.Series([np.asarray(model(np.asarray(x, dtype=np.float32))).tolist() for x in samples])

    return clips.withColumn("logits", run(F.col(samples_col)))
