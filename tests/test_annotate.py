import os
import tempfile

from pyspark.sql import functions as F

from speechframe.operators import segment, tiers
from speechframe.plans import annotate
from speechframe.sources import eaf


def test_vad_stage_adds_pending_regions_once(spark, sf001):
    state, side = tempfile.mkdtemp(prefix="st-"), tempfile.mkdtemp(prefix="side-")
    added = annotate.annotate_vad(spark, sf001, "threshold", state=state, sidecars=side).toPandas()
    rec = spark.read.parquet(os.path.join(sf001, "recordings.parquet"))
    pending = tiers.pending_recordings(rec, "_vad").select("recording_id")
    frames = spark.read.parquet(os.path.join(sf001, "frame_scores.parquet")).join(pending, "recording_id", "left_semi")
    want = segment.regions_to_tier(segment.segment_speech(frames, segment.audio_length_16k(rec)), "samples").toPandas()
    key = lambda d: sorted(zip(d.recording_id, d.start_ms, d.end_ms))
    assert key(added) == key(want) and len(added) > 0
    assert added.groupby("recording_id").annotation_id.apply(lambda s: s.is_unique).all()
    again = annotate.annotate_vad(spark, sf001, "threshold", state=state, sidecars=side)
    assert again.count() == 0
    back, listed = eaf.read_eaf(spark, side, side)
    ids = spark.createDataFrame(added[["recording_id"]].drop_duplicates())
    got = back.where(F.col("tier") == "_vad").join(ids,
                                                   "recording_id", "left_semi")
    assert got.count() == len(added)
    before = spark.read.parquet(os.path.join(sf001, "annotations.parquet")).distinct()
    after = annotate.CorpusState(spark, sf001, state).annotations()
    other = lambda d: d.where(F.col("tier") != "_vad").select("recording_id", "tier", "annotation_id").distinct().count()
    assert other(before) == other(after)


def test_full_corpus_run_resumes(spark, sf001):
    state, side = tempfile.mkdtemp(prefix="st-"), tempfile.mkdtemp(prefix="side-")
    first = annotate.annotate_corpus(spark, sf001, stages=("vad",), state=state, sidecars=side).count()
    rest = annotate.annotate_corpus(spark, sf001, state=state, sidecars=side).toPandas()
    assert first > 0 and (rest.tier != "_vad").all()
    assert annotate.annotate_corpus(spark, sf001, state=state, sidecars=side).count() == 0
