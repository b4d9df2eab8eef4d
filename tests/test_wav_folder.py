"""Annotating a folder of WAV files; the sounds are made up, with a language being a pitch."""

import os
import tempfile
import wave
import xml.etree.ElementTree as ET

import numpy as np
import pytest

from speechframe.operators.models import spectral_encoder
from speechframe.sources import wav

PITCH = {"eng": 300, "deu": 1500}
TOKENS = ["|", "'", *"abcdefghijklmnopqrstuvwxyz", "<s>", "</s>", "<unk>", "<pad>"]


def tone(lang, seconds, rate=16000):
    noise = np.random.default_rng(len(lang)).normal(0, 0.02, int(seconds * rate))
    return 0.4 * np.sin(2 * np.pi * PITCH[lang] * np.arange(int(seconds * rate)) / rate) + noise


def write(path, samples, rate=16000, channels=1):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with wave.open(path, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(np.repeat((samples * 32767).astype("<i2"), channels).tobytes())


@pytest.fixture(scope="module")
def models(spark):
    encode = spectral_encoder()
    clips = [(f"{lang}{i}", lang, encode(tone(lang, 0.5 + i / 20)).tolist()) for lang in PITCH for i in range(6)]
    return spark.createDataFrame(clips, "clip_id string, lang string, embedding array<float>"), spark.createDataFrame(list(zip(TOKENS, range(32))), "token string, id int")


def test_unwanted_files_are_not_opened(spark):
    folder = tempfile.mkdtemp(prefix="wavs-")
    write(os.path.join(folder, "x.wav"), np.ones(100) / 2)
    with open(os.path.join(folder, "y.wav"), "wb") as fh:
        fh.write(b"not audio")
    wanted = spark.createDataFrame([("x",), ("missing",)], "recording_id string")
    assert [r.recording_id for r in wav.scan_audio(spark, f"file://{folder}", wanted=wanted).collect()] == ["x"]
