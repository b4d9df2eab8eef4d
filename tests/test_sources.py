import os
import tempfile
import wave
import xml.etree.ElementTree as ET

import numpy as np

from speechframe.sources import eaf, manifests, results, tables, wav
from speechframe.schemas import KSHOT_RUNS


def test_wav_reader_chunks_and_channels(spark):
    folder = tempfile.mkdtemp(prefix="wav-")
    os.makedirs(os.path.join(folder, "a"))
    x = (np.arange(-5000, 5000, dtype=np.int16) * 3).reshape(-1, 2)
    with wave.open(os.path.join(folder, "a", "rec.wav"), "wb") as w:
        w.setnchannels(2)
        w.setsampwidth(2)
        w.setframerate(8000)
        w.writeframes(x.astype("<i2").tobytes())
    for chunk_s in (1.0, 0.3):
        rows = wav.scan_audio(spark, folder, chunk_s).toPandas()
        assert set(rows.recording_id) == {"a/rec"} and set(rows.sample_rate) == {8000}
        for c in (0, 1):
            got = np.concatenate(rows[rows.channel == c].sort_values("start_sample").samples.tolist())
            assert np.array_equal(got, x[:, c] / 32768.0)
        assert rows.start_sample.max() == (len(x) - 1) // int(8000 * chunk_s) * int(8000 * chunk_s)


def test_long_arrays_are_decoded_a_few_rows_at_a_time(spark, tmp_path):
    spark.createDataFrame([("r", 0, [0.5] * 3)], "recording_id string, start_sample long, samples array<float>").write.parquet(str(tmp_path / "session_audio.parquet"))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", 4096)
    audio = tables.read_table(spark, str(tmp_path), "session_audio")
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) == tables.ROWS_AT_ONCE and audio.count() == 1


def test_manifest_reader_quotes_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    with open(os.path.join(folder, "cv01.tsv"), "w", newline="") as fh:
        fh.write('path\tsentence\r\na.wav\tHello "x" \r\nb.wav\t"tab\there ""q""\nnext"\r\nc.wav\t\r\n')
    got = {r.path: (r.split, r.sentence) for r in manifests.scan_manifests(spark, folder).collect()}
    assert got == {"a.wav": ("cv01", 'Hello "x" '), "b.wav": ("cv01", 'tab\there "q"\nnext'), "c.wav": ("cv01", None)}


def test_eaf_round_trip_and_patch(spark):
    out = tempfile.mkdtemp(prefix="eaf-")
    ann = spark.createDataFrame([
        ("s/r1", "_vad", "a1", 100, 900, ""),
        ("s/r1", "_sli", "a2", 100, 900, "eng <&> ü"),
        ("s/r1", "_sli", "a2", 100, 900, "eng <&> ü"),
        ("s/r2", "notes", "a1", 0, 10, None),
    ], "recording_id string, tier string, annotation_id string, start_ms long, end_ms long, value string")
    rec = spark.createDataFrame([
        ("s/r1", "/c/s/r1.wav", "/c/s/r1.eaf", False, ["_vad", "_sli", "_asr"]),
        ("s/r2", "/c/s/r2.wav", "/c/s/r2.eaf", True, ["notes"]),
    ], "recording_id string, wav_path string, eaf_path string, eaf_exists boolean, tier_names array<string>")
    # An existing sidecar with a header and a tier the job does not rewrite.
    os.makedirs(os.path.join(out, "s"))
    with open(os.path.join(out, "s", "r2.eaf"), "w") as fh:
        fh.write('<?xml version="1.0"?><ANNOTATION_DOCUMENT AUTHOR="someone"><HEADER MEDIA_FILE="keep"/>'
                 '<TIME_ORDER><TIME_SLOT TIME_SLOT_ID="ts1" TIME_VALUE="5"/><TIME_SLOT TIME_SLOT_ID="ts2" TIME_VALUE="7"/></TIME_ORDER>'
                 '<TIER TIER_ID="human"><ANNOTATION><ALIGNABLE_ANNOTATION ANNOTATION_ID="a9" TIME_SLOT_REF1="ts1" TIME_SLOT_REF2="ts2">'
                 '<ANNOTATION_VALUE>kept</ANNOTATION_VALUE></ALIGNABLE_ANNOTATION></ANNOTATION></TIER></ANNOTATION_DOCUMENT>')
    written = {(r.recording_id, r.tier): r for r in eaf.write_eaf(ann, rec, "/c", out).collect()}
    assert written[("s/r1", "_sli")].n_annotations == 1 and written[("s/r1", "_asr")].n_annotations == 0
    assert written[("s/r1", "_vad")].linked_wav == "/c/s/r1.wav" and written[("s/r2", "notes")].linked_wav is None
    back, tiers = eaf.read_eaf(spark, out, out)
    rows = sorted(tuple(r) for r in back.collect())
    assert ("s/r1", "_sli", "a2", 100, 900, "eng <&> ü") in rows and ("s/r2", "notes", "a1", 0, 10, "") in rows
    assert ("s/r2", "human", "a9", 5, 7, "kept") in rows
    assert sorted(r.tier for r in tiers.where("recording_id = 's/r1'").collect()) == ["_asr", "_sli", "_vad"]
    doc = ET.parse(os.path.join(out, "s", "r2.eaf")).getroot()
    assert doc.get("AUTHOR") == "someone" and doc.find("HEADER").get("MEDIA_FILE") == "keep"
    new = ET.parse(os.path.join(out, "s", "r1.eaf")).getroot()
    assert "default" not in [t.get("TIER_ID") for t in new.findall("TIER")]
    assert not [f for f in os.listdir(os.path.join(out, "s")) if f.endswith(".tmp")]


def test_results_csv_round_trip(spark, sf001):
    kr = spark.read.parquet(os.path.join(sf001, "kshot_runs.parquet"))
    folder = tempfile.mkdtemp(prefix="res-")
    results.store_results(kr, folder, "e1", "kshot-f1s", "csv")
    assert os.path.isdir(os.path.join(folder, "e1_kshot-f1s.csv"))
    back = results.load_results(spark, folder, "e1", "kshot-f1s", KSHOT_RUNS, "csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, kr.collect()))
    flags = spark.createDataFrame([(True,), (False,)], "model_lm boolean")
    results.store_results(flags, folder, "e1", "flags", "csv")
    text = "".join(open(os.path.join(folder, "e1_flags.csv", f)).read()
                   for f in os.listdir(os.path.join(folder, "e1_flags.csv")) if f.endswith(".csv"))
    assert "True" in text and "False" in text


def test_labelled_clip_folders(spark):
    from speechframe.sources.clips import list_labelled_clips
    root = tempfile.mkdtemp(prefix="clips-")
    for rel in ("eng/a.wav", "Fra x/b.wav", "eng/c.WAV", "eng/deep/d.wav", "top.wav"):
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(b"RIFF")
    got = sorted(tuple(r) for r in list_labelled_clips(spark, root).collect())
    assert got == [("Fra x/b", os.path.join(root, "Fra x/b.wav"), "Fra x"), ("eng/a", os.path.join(root, "eng/a.wav"), "eng")]
