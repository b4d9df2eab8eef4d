"""ELAN files as linguists keep them: dependent tiers, slots without times, participants.  The texts are made up."""

import os
import tempfile
import xml.etree.ElementTree as ET

import pytest

from speechframe.sources import eaf

FILE = """<?xml version="1.0" encoding="UTF-8"?>
<ANNOTATION_DOCUMENT AUTHOR="someone" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" xsi:noNamespaceSchemaLocation="http://www.mpi.nl/tools/elan/EAFv3.0.xsd">
<!-- checked twice --><HEADER MEDIA_FILE="" TIME_UNITS="milliseconds"><PROPERTY NAME="lastUsedAnnotationId">9</PROPERTY></HEADER>
<TIME_ORDER><TIME_SLOT TIME_SLOT_ID="ts1" TIME_VALUE="100"/><TIME_SLOT TIME_SLOT_ID="ts5" TIME_VALUE="150"/><TIME_SLOT TIME_SLOT_ID="ts2"/>
<TIME_SLOT TIME_SLOT_ID="ts3"/><TIME_SLOT TIME_SLOT_ID="ts4" TIME_VALUE="200"/><TIME_SLOT TIME_SLOT_ID="ts6" TIME_VALUE="260"/></TIME_ORDER>
<TIER TIER_ID="note" PARENT_REF="gloss" LINGUISTIC_TYPE_REF="ref"><ANNOTATION><REF_ANNOTATION ANNOTATION_ID="a8" ANNOTATION_REF="a6"><ANNOTATION_VALUE>sure?</ANNOTATION_VALUE></REF_ANNOTATION></ANNOTATION></TIER>
<TIER TIER_ID="text" PARTICIPANT="Ann" LINGUISTIC_TYPE_REF="free"><ANNOTATION><ALIGNABLE_ANNOTATION ANNOTATION_ID="a1" TIME_SLOT_REF1="ts1" TIME_SLOT_REF2="ts4"><ANNOTATION_VALUE>x y z</ANNOTATION_VALUE></ALIGNABLE_ANNOTATION></ANNOTATION></TIER>
<TIER TIER_ID="words" PARENT_REF="text" LINGUISTIC_TYPE_REF="sub"><ANNOTATION><ALIGNABLE_ANNOTATION ANNOTATION_ID="a2" TIME_SLOT_REF1="ts1" TIME_SLOT_REF2="ts2"><ANNOTATION_VALUE>x</ANNOTATION_VALUE></ALIGNABLE_ANNOTATION></ANNOTATION>
<ANNOTATION><ALIGNABLE_ANNOTATION ANNOTATION_ID="a3" TIME_SLOT_REF1="ts2" TIME_SLOT_REF2="ts3"><ANNOTATION_VALUE>y</ANNOTATION_VALUE></ALIGNABLE_ANNOTATION></ANNOTATION>
<ANNOTATION><ALIGNABLE_ANNOTATION ANNOTATION_ID="a4" TIME_SLOT_REF1="ts3" TIME_SLOT_REF2="ts4"><ANNOTATION_VALUE/></ALIGNABLE_ANNOTATION></ANNOTATION></TIER>
<TIER TIER_ID="gloss" PARENT_REF="words" LINGUISTIC_TYPE_REF="ref"><ANNOTATION><REF_ANNOTATION ANNOTATION_ID="a6" ANNOTATION_REF="a3"><ANNOTATION_VALUE>why</ANNOTATION_VALUE></REF_ANNOTATION></ANNOTATION></TIER>
<TIER TIER_ID="_vad" PARTICIPANT="Ann" LINGUISTIC_TYPE_REF="free"><ANNOTATION><ALIGNABLE_ANNOTATION ANNOTATION_ID="a7" TIME_SLOT_REF1="ts5" TIME_SLOT_REF2="ts6"><ANNOTATION_VALUE></ANNOTATION_VALUE></ALIGNABLE_ANNOTATION></ANNOTATION></TIER>
<TIER TIER_ID="circle" LINGUISTIC_TYPE_REF="ref"><ANNOTATION><REF_ANNOTATION ANNOTATION_ID="c1" ANNOTATION_REF="c2"><ANNOTATION_VALUE/></REF_ANNOTATION></ANNOTATION>
<ANNOTATION><REF_ANNOTATION ANNOTATION_ID="c2" ANNOTATION_REF="c1"><ANNOTATION_VALUE/></REF_ANNOTATION></ANNOTATION></TIER>
<LINGUISTIC_TYPE LINGUISTIC_TYPE_ID="ref" TIME_ALIGNABLE="false" CONSTRAINTS="Symbolic_Association"/><LINGUISTIC_TYPE LINGUISTIC_TYPE_ID="free" TIME_ALIGNABLE="true"/>
<LINGUISTIC_TYPE LINGUISTIC_TYPE_ID="sub" TIME_ALIGNABLE="true" CONSTRAINTS="Time_Subdivision"/></ANNOTATION_DOCUMENT>"""


@pytest.fixture
def folder():
    path = tempfile.mkdtemp(prefix="sidecars-")
    with open(os.path.join(path, "r.eaf"), "w") as fh:
        fh.write(FILE)
    return path


def test_dependent_annotations_and_words_without_times(spark, folder):
    annotations, tiers = eaf.read_eaf(spark, folder, folder)
    got = {r.annotation_id: (r.tier, r.start_ms, r.end_ms, r.value) for r in annotations.collect()}
    assert got == {
        "a1": ("text", 100, 200, "x y z"), "a2": ("words", 100, 133, "x"), "a3": ("words", 133, 166, "y"), "a4": ("words", 166, 200, ""),
        "a6": ("gloss", 133, 166, "why"), "a8": ("note", 133, 166, "sure?"), "a7": ("_vad", 150, 260, ""), "c1": ("circle", None, None, ""), "c2": ("circle", None, None, "")}
    assert tiers.count() == 6


def test_only_changed_tiers_are_written(spark, folder):
    """Even with the whole table at hand, everything but the changed tier comes back as it was."""
    annotations, tiers = eaf.read_eaf(spark, folder, folder)
    new = spark.createDataFrame([("r", "_vad", "a1", 150, 260, ""), ("r", "_vad", "a2", 300, 400, "")], annotations.schema)
    rows = annotations.where("tier <> '_vad' AND start_ms IS NOT NULL").unionByName(new)
    recordings = spark.createDataFrame([("r", "/c/r.eaf", "/c/r.wav", True, [t.tier for t in tiers.collect()])],
                                       "recording_id string, eaf_path string, wav_path string, eaf_exists boolean, tier_names array<string>")
    for changed in (("_vad",), None):
        eaf.write_eaf(rows, recordings, "/c", folder, changed=changed).collect()
        old, doc = ET.fromstring(FILE), ET.parse(os.path.join(folder, "r.eaf")).getroot()
        assert doc.attrib == old.attrib and "checked twice" in open(os.path.join(folder, "r.eaf")).read()
        plain = lambda e: ET.tostring(e).strip()
        assert [plain(e) for e in doc if e.tag != "TIME_ORDER" and e.get("TIER_ID") != "_vad"] == [plain(e) for e in old if e.tag != "TIME_ORDER" and e.get("TIER_ID") != "_vad"]
        vad = next(t for t in doc.findall("TIER") if t.get("TIER_ID") == "_vad")
        assert vad.get("PARTICIPANT") == "Ann"
        assert [a.get("ANNOTATION_ID") for a in vad.iter("ALIGNABLE_ANNOTATION")] == ["a7", "a9"]  # the old region keeps its id, the new one gets a free one
        assert [s.get("TIME_VALUE") for s in doc.iter("TIME_SLOT")] == ["100", "150", None, None, "200", "260", "300", "400"]


def test_a_dropped_tier_takes_its_dependents_along():
    doc = ET.fromstring(FILE)
    eaf.drop_tier(doc, "words")
    assert [t.get("TIER_ID") for t in doc.findall("TIER")] == ["text", "_vad", "circle"]
    assert [s.get("TIME_SLOT_ID") for s in doc.iter("TIME_SLOT")] == ["ts1", "ts5", "ts4", "ts6"]


def test_folders_may_be_file_uris(spark, folder):
    """Sidecars reach the folder that a URI names, and none the working directory."""
    rows = spark.createDataFrame([("r", "new", "x1", 5, 9, "")], "recording_id string, tier string, annotation_id string, start_ms long, end_ms long, value string")
    recordings = spark.createDataFrame([("r", "/c/r.eaf", "/c/r.wav", True, ["new"])],
                                       "recording_id string, eaf_path string, wav_path string, eaf_exists boolean, tier_names array<string>")
    uri = "file://" + folder
    assert eaf.write_eaf(rows, recordings, "/c", uri, changed=("new",)).collect()[0].n_annotations == 1
    names = {t.get("TIER_ID") for t in ET.parse(os.path.join(folder, "r.eaf")).getroot().findall("TIER")}
    assert names == {"note", "text", "words", "gloss", "_vad", "circle", "new"}
    snapshot = eaf.snapshot_tiers(spark, uri)
    assert {r.recording_id for r in snapshot.collect()} == {"r"}
    assert eaf.update_tier(rows.withColumn("end_ms", rows.end_ms + 1), rows, snapshot, uri, "new").collect()[0].status == "written"
    assert {r.end_ms for r in eaf.read_eaf(spark, uri, uri)[0].where("tier = 'new'").collect()} == {10}
