from pyspark.sql import functions as F

from speechframe.operators import tiers

ANN = "recording_id string, tier string, annotation_id string, start_ms long, end_ms long, value string"
REC = "recording_id string, wav_path string, eaf_path string, eaf_exists boolean, tier_names array<string>"


def test_sidecar_paths(spark):
    rec = spark.createDataFrame([
        ("a", "/c/a.WAV", "/c/a.eaf", True, []), ("b", "/c/b", "/c/b.eaf", True, []),
        ("c", "/c.d/c.wav", "/c.d/c.eaf", False, None), ("d", "/c/d.wav", "/c/d.eaf", True, []),
    ], REC)
    got = {r.recording_id: (r.eaf_path, r.eaf_exists) for r in tiers.pair_sidecars(rec).collect()}
    assert got == {"a": ("/c/a.eaf", True), "b": ("/c/b.eaf", True), "c": ("/c.d/c.eaf", False),
                   "d": ("/c/d.eaf", True)}


def test_pending_skips_listed_empty_tier_unless_overwriting(spark):
    rec = spark.createDataFrame([("a", "/a.wav", "/a.eaf", True, ["_asr"]), ("b", "/b.wav", "/b.eaf", False, None),
                                 ("c", "/c.wav", "/c.eaf", True, ["_asr "])], REC)
    assert sorted(r.recording_id for r in tiers.pending_recordings(rec, "_asr").collect()) == ["b", "c"]
    over = {r.recording_id: r.clear_tier for r in tiers.pending_recordings(rec, "_asr", overwrite=True).collect()}
    assert over == {"a": True, "b": False, "c": False}


def test_upsert_replaces_tier_and_is_idempotent(spark):
    ann = spark.createDataFrame([
        ("a", "_vad", "a1", 0, 10, ""), ("a", "_sli", "a2", 0, 10, "eng"), ("b", "_vad", "a1", 5, 9, ""),
        ("c", "_vad", "a1", 1, 2, ""),
    ], ANN)
    listing = spark.createDataFrame([("a", "_vad"), ("a", "_sli"), ("b", "_vad"), ("c", "_vad")], "recording_id string, tier string")
    new = spark.createDataFrame([("a", "_vad", "n1", 3, 4, "")], ANN)
    processed = spark.createDataFrame([("a",), ("b",), ("d",)], "recording_id string")
    merged, new_listing = tiers.upsert_tier(ann, listing, new, processed, "_vad")
    rows = sorted(map(tuple, merged.collect()))
    assert rows == sorted([("a", "_sli", "a2", 0, 10, "eng"), ("a", "_vad", "n1", 3, 4, ""), ("c", "_vad", "a1", 1, 2, "")])
    again, _ = tiers.upsert_tier(merged, new_listing, new, processed, "_vad")
    assert sorted(map(tuple, again.collect())) == rows
    listed = sorted(map(tuple, new_listing.where(F.col("tier") == "_vad").collect()))
    assert listed == [("a", "_vad"), ("b", "_vad"), ("c", "_vad"), ("d", "_vad")]


def test_drop_tier_and_listing(spark):
    ann = spark.createDataFrame([("a", "_vad", "a1", 0, 10, ""), ("a", "_vad", "a1", 0, 10, ""),
                                 ("b", "_vad", "a1", 0, 10, "")], ANN)
    rec = spark.createDataFrame([("a", "/a.wav", "/a.eaf", True, ["_vad", "_sli"]),
                                 ("b", "/b.wav", "/b.eaf", True, ["_vad"])], REC)
    kept, listing = tiers.drop_tier(ann, rec, rec.where(tiers.lists_tier("_sli")).select("recording_id"), "_vad")
    assert [r.recording_id for r in kept.collect()] == ["b"]
    names = {r.recording_id: r.tier_names for r in listing.collect()}
    assert names == {"a": ["_sli"], "b": ["_vad"]}


def test_attach_transcripts_labels(spark):
    ann = spark.createDataFrame([
        ("r", "_sli", "a1", 0, 10, "eng"), ("r", "_sli", "a2", 10, 20, "eng-x"), ("r", "_sli", "a3", 20, 30, "fra"),
        ("r", "_sli", "a4", 30, 40, "ENG"), ("r", "_sli", "a5", 40, 50, "eng"),
        ("r", "transcription", "a6", 0, 10, "hello"),
    ], ANN)
    regions = tiers.select_regions(ann)
    assert sorted(r.annotation_id for r in regions.collect()) == ["a1", "a2", "a5"]
    got = {r.start_ms: r.value for r in tiers.attach_transcripts(regions, tiers.transcripts_by_bounds(ann)).collect()}
    assert got == {0: "hello", 10: "", 40: None}
