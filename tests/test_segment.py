"""Speech regions from blocks of frames against walks over whole recordings."""

import numpy as np
import pytest

import bruteforce as bf
from speechframe.operators import segment


def random_frames(seed):
    """Made-up scores: long and short runs, missing frames, repeats and nulls."""
    rng = np.random.default_rng(seed)
    out = {}
    for r in range(12):
        levels = rng.choice([0.1, 0.4, 0.6], size=30, p=[0.5, 0.2, 0.3])
        probs = np.repeat(levels, rng.integers(1, 9, size=30))
        out[f"r{r}"] = [(i, float(p)) for i, p in enumerate(probs) if rng.random() > 0.05]
    out["silent"] = [(i, 0.1) for i in range(20)]
    out["undecided"] = [(i, 0.4) for i in range(20)]
    out["loud"] = [(i, 0.9) for i in range(20)]
    out["one"] = [(7, 0.9)]
    return out


def table(spark, frames):
    rows = [(r, i, p) for r, fs in frames.items() for i, p in fs]
    rows += [(r, i, None) for r, i, _ in rows[::7]] + rows[::5]
    return spark.createDataFrame(rows, "recording_id string, frame_idx long, prob double")


@pytest.mark.parametrize("block_frames", [1, 5, 1000])
def test_speech_regions_do_not_depend_on_blocks(spark, block_frames):
    frames = random_frames(block_frames)
    lengths = {r: 512 * (fs[-1][0] + 1) for r, fs in frames.items()}
    want = [(r, *region) for r, fs in frames.items() for region in bf.speech_regions(fs, lengths[r])]
    got = segment.segment_speech(table(spark, frames), spark.createDataFrame(
        list(lengths.items()), "recording_id string, length long"), block_frames=block_frames).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 20


@pytest.mark.parametrize("block_frames", [1, 5, 1000])
def test_hysteresis_regions_do_not_depend_on_blocks(spark, block_frames):
    frames = random_frames(10 + block_frames)
    want = []
    for r, fs in frames.items():
        start = None
        for i, p in fs:
            if start is None and p > 0.5:
                start = i
            elif start is not None and p < 0.3:
                want.append((r, start, i))
                start = None
        if start is not None:
            want.append((r, start, fs[-1][0]))
    got = segment.binarize_scores(table(spark, frames), 0.5, 0.3, block_frames=block_frames)
    assert sorted((x.recording_id, x.start_frame, x.end_frame) for x in got.collect()) == sorted(want)


def test_recordings_without_speech_stay_in_the_summary(spark):
    recordings = spark.createDataFrame([("silent", "north")], "recording_id string, site string")
    got = {r.recording_id: r for r in segment.speech_summary(table(spark, random_frames(1)), recordings).collect()}
    assert len(got) == 16 and got["silent"][1:] == (0, 0, 0, "north")
    assert (got["loud"].n_regions, got["one"].n_regions, got["one"].speech_ms) == (1, 1, 0)
