"""ELAN annotation files (``.eaf``) as tables.

Reading uses Spark's XML source with ``rowTag=ANNOTATION_DOCUMENT`` and a
declared schema: one row per file, exploded into tiers (empty ones kept) and
annotations.  Times come from slots; annotations between slots without times share the span evenly, and those that
refer to other annotations have the times of these.

Writing takes the tiers that changed into the file as it is at that moment: all other
elements stay as they are.  Each file is written by one task to a temporary name in the same
folder and moved into place, so a retried task never leaves a half-written file.  A snapshot of
the tiers taken at reading tells which of them people have changed since.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechframe.session import scratch_path
from speechframe.sources.wav import local_path

_S = T.StringType()
EAF_SCHEMA = T.StructType([
    T.StructField("TIME_ORDER", T.StructType([T.StructField("TIME_SLOT", T.ArrayType(T.StructType([
        T.StructField("_TIME_SLOT_ID", _S), T.StructField("_TIME_VALUE", T.LongType())])))])),
    T.StructField("TIER", T.ArrayType(T.StructType([
        T.StructField("_TIER_ID", _S),
        T.StructField("ANNOTATION", T.ArrayType(T.StructType([T.StructField("ALIGNABLE_ANNOTATION", T.StructType([
            T.StructField("_ANNOTATION_ID", _S), T.StructField("_TIME_SLOT_REF1", _S),
            T.StructField("_TIME_SLOT_REF2", _S), T.StructField("ANNOTATION_VALUE", _S)])),
            T.StructField("REF_ANNOTATION", T.StructType([
                T.StructField("_ANNOTATION_ID", _S), T.StructField("_ANNOTATION_REF", _S), T.StructField("ANNOTATION_VALUE", _S)]))]))),
    ]))),
])


def _recording_id(corpus_root: str) -> Column:
    """The path of the file being read, relative to the root and without its extension."""
    base = local_path(corpus_root).rstrip("/") + "/"
    # The metadata column holds an encoded URI, in which a plus sign is itself.
    uri = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    file_path = F.regexp_replace(uri, "^file:(//)?", "")
    return F.regexp_replace(F.regexp_replace(file_path, "^\\Q" + base + "\\E", ""), r"\.eaf$", "").alias("recording_id")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_eaf(spark: SparkSession, path: str, corpus_root: str) -> tuple[DataFrame, DataFrame]:
    """Read ELAN files under ``path`` (a folder, glob or file).

    ``recording_id`` is the file path without ``.eaf``, relative to
    ``corpus_root``.  Returns ``(annotations, tiers)``: ``recording_id, tier,
    annotation_id, start_ms, end_ms, value`` (an empty value as ``''``) and
    ``recording_id, tier`` with one row per TIER element, empty tiers included.
    Annotations whose times cannot be found have null times.
    """
    docs = (spark.read.format("xml").option("rowTag", "ANNOTATION_DOCUMENT").option("ignoreSurroundingSpaces", False)
            .option("mode", "FAILFAST").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.eaf")
            .schema(EAF_SCHEMA).load(path))
    docs = _stored(docs.select(_recording_id(corpus_root), F.col("TIME_ORDER.TIME_SLOT").alias("_slots"), "TIER"), "eaf-documents")
    tiers = docs.select("recording_id", F.explode("TIER").alias("_t"))
    ann = tiers.select("recording_id", F.col("_t._TIER_ID").alias("tier"), F.explode("_t.ANNOTATION").alias("_a"))
    aligned = _aligned(ann.where("_a.ALIGNABLE_ANNOTATION IS NOT NULL").select("recording_id", "tier", "_a.ALIGNABLE_ANNOTATION.*"), docs)
    refs = ann.where("_a.REF_ANNOTATION IS NOT NULL").select("recording_id", "tier", "_a.REF_ANNOTATION.*")
    refs = refs.select("recording_id", "tier", F.col("_ANNOTATION_ID").alias("annotation_id"), F.col("_ANNOTATION_REF").alias("_root"), "ANNOTATION_VALUE")
    times = aligned.select("recording_id", F.col("annotation_id").alias("_root"), "start_ms", "end_ms")
    dependent = _with_roots(refs).join(times, ["recording_id", "_root"], "left")
    columns = ["recording_id", "tier", "annotation_id", "start_ms", "end_ms", F.coalesce("ANNOTATION_VALUE", F.lit("")).alias("value")]
    return aligned.select(columns).unionByName(dependent.select(columns)), tiers.select("recording_id", F.col("_t._TIER_ID").alias("tier"))


def _aligned(ann: DataFrame, docs: DataFrame) -> DataFrame:
    """Annotations with slots, with their times.

    In the order of their slots, the annotations of a tier from one with a timed start to one with a timed
    end share that span evenly.
    """
    slots = docs.select("recording_id", F.posexplode("_slots").alias("_at", "_s")).groupBy("recording_id", F.col("_s._TIME_SLOT_ID").alias("_slot")).agg(
        F.min("_at").alias("_at"), F.min("_s._TIME_VALUE").alias("_ms"))
    for bound, ref in (("_from", "_TIME_SLOT_REF1"), ("_to", "_TIME_SLOT_REF2")):
        ann = ann.withColumnRenamed(ref, "_slot").join(slots.select("recording_id", "_slot", F.struct("_at", "_ms").alias(bound)), ["recording_id", "_slot"], "left").drop("_slot")
    # A tier is part of one file, which is one row of the input.
    tier = Window.partitionBy("recording_id", "tier").orderBy("_from._at", "_to._at", "_ANNOTATION_ID")
    span = Window.partitionBy("recording_id", "tier", "_span")
    opens = F.col("_from._ms").isNotNull() | F.lag("_to._ms").over(tier).isNotNull()
    ann = ann.withColumn("_open", opens.cast("int")).withColumn("_span", F.sum("_open").over(tier))
    ann = ann.withColumns({"_start": F.min("_from._ms").over(span), "_end": F.max("_to._ms").over(span), "_n": F.count(F.lit(1)).over(span),
                           "_j": F.row_number().over(span.orderBy("_from._at", "_to._at", "_ANNOTATION_ID")) - 1})
    share = lambda j: F.col("_start") + F.floor(j * (F.col("_end") - F.col("_start")) / F.col("_n")).cast("long")
    alone = F.col("_n") == 1
    return ann.select("recording_id", "tier", F.col("_ANNOTATION_ID").alias("annotation_id"), "ANNOTATION_VALUE",
                      F.when(alone, F.col("_from._ms")).otherwise(share(F.col("_j"))).alias("start_ms"),
                      F.when(alone, F.col("_to._ms")).otherwise(share(F.col("_j") + 1)).alias("end_ms"))


def _with_roots(refs: DataFrame) -> DataFrame:
    """Follow references to the annotation that has slots.  Every pass doubles the steps taken, until none is left.

    References in a circle never end, which shows by a pass that settles none; they get no root.
    """
    before = None
    while True:
        refs = _stored(refs, "eaf-references")
        up = refs.select("recording_id", F.col("annotation_id").alias("_root"), F.col("_root").alias("_next"))
        open_ = refs.join(up, ["recording_id", "_root"], "left_semi").count()
        if open_ in (0, before):
            return refs
        before = open_
        refs = refs.join(up, ["recording_id", "_root"], "left").withColumn("_root", F.coalesce("_next", "_root")).drop("_next")


# -- writing --------------------------------------------------------------------------------------

WRITTEN_SCHEMA = T.StructType([
    T.StructField("recording_id", _S), T.StructField("tier", _S),
    T.StructField("n_annotations", T.LongType()), T.StructField("linked_wav", _S),
])


def _new_document(wav_path: str | None) -> ET.Element:
    doc = ET.Element("ANNOTATION_DOCUMENT", {"AUTHOR": "", "FORMAT": "3.0", "VERSION": "3.0"})
    header = ET.SubElement(doc, "HEADER", {"MEDIA_FILE": "", "TIME_UNITS": "milliseconds"})
    if wav_path:
        ET.SubElement(header, "MEDIA_DESCRIPTOR", {"MEDIA_URL": "file://" + wav_path, "MIME_TYPE": "audio/x-wav",
                                                   "RELATIVE_MEDIA_URL": "./" + os.path.basename(wav_path)})
    ET.SubElement(doc, "TIME_ORDER")
    return doc


def _parse(source) -> ET.Element:
    return ET.parse(source, ET.XMLParser(target=ET.TreeBuilder(insert_comments=True))).getroot()


def _insert_after(doc: ET.Element, new: ET.Element, tags: tuple[str, ...]) -> None:
    """Insert behind the last child that has one of the tags."""
    doc.insert(max((i + 1 for i, c in enumerate(doc) if c.tag in tags), default=0), new)


def _plain_type(doc: ET.Element) -> str:
    """A linguistic type for tiers that stand by themselves, added where the file has none."""
    for kind in doc.findall("LINGUISTIC_TYPE"):
        if kind.get("CONSTRAINTS") is None and kind.get("TIME_ALIGNABLE") != "false":
            return kind.get("LINGUISTIC_TYPE_ID")
    taken = {k.get("LINGUISTIC_TYPE_ID") for k in doc.findall("LINGUISTIC_TYPE")}
    name = next(n for n in ("default-lt", *(f"default-lt-{i}" for i in range(len(taken) + 1))) if n not in taken)
    kind = ET.Element("LINGUISTIC_TYPE", {"LINGUISTIC_TYPE_ID": name, "TIME_ALIGNABLE": "true", "GRAPHIC_REFERENCES": "false"})
    _insert_after(doc, kind, ("HEADER", "TIME_ORDER", "TIER", "LINGUISTIC_TYPE"))
    return name


def _tier(doc: ET.Element, name: str) -> ET.Element | None:
    return next((t for t in doc.findall("TIER") if t.get("TIER_ID") == name), None)


def _slot_times(doc: ET.Element) -> dict[str, str | None]:
    return {s.get("TIME_SLOT_ID"): s.get("TIME_VALUE") for s in doc.iter("TIME_SLOT")}


def _drop_annotations(doc: ET.Element, gone: set[str]) -> None:
    """Remove annotations, and those that refer to them over any number of steps."""
    while gone:
        for tier in doc.findall("TIER"):
            for holder in list(tier):
                if len(holder) and holder[0].get("ANNOTATION_ID") in gone:
                    tier.remove(holder)
        gone = {a.get("ANNOTATION_ID") for a in doc.iter("REF_ANNOTATION") if a.get("ANNOTATION_REF") in gone}


def set_tier(doc: ET.Element, name: str, rows: list[tuple[str, int, int, str]]) -> None:
    """Make a tier hold ``rows`` of ``(annotation_id, start_ms, end_ms, value)``.

    Annotations that it has already stay as they are, with all that refers to them; a tier that is missing is
    added.  A dependent tier keeps what it holds, as its annotations belong to those of its parent.
    Ids that another annotation of the file has are replaced by new ones.
    """
    tier = _tier(doc, name)
    if tier is None:
        tier = ET.Element("TIER", {"LINGUISTIC_TYPE_REF": _plain_type(doc), "TIER_ID": name})
        _insert_after(doc, tier, ("HEADER", "TIME_ORDER", "TIER"))
    elif tier.get("PARENT_REF") is not None or tier.find("ANNOTATION/REF_ANNOTATION") is not None:
        return
    times = _slot_times(doc)
    wanted: dict[tuple, list[str]] = {}
    for id_, start, end, value in rows:
        wanted.setdefault((str(start), str(end), value), []).append(id_)
    gone = set()
    for a in tier.iter("ALIGNABLE_ANNOTATION"):
        key = (times.get(a.get("TIME_SLOT_REF1")), times.get(a.get("TIME_SLOT_REF2")), a.findtext("ANNOTATION_VALUE") or "")
        same = wanted.get(key)
        if not same:
            gone.add(a.get("ANNOTATION_ID"))
        else:
            same.remove(a.get("ANNOTATION_ID") if a.get("ANNOTATION_ID") in same else same[0])
    _drop_annotations(doc, gone)
    used = {a.get("ANNOTATION_ID") for t in doc.findall("TIER") for h in t for a in h}
    number = max((int(i[1:]) for i in used if i[:1] == "a" and i[1:].isdecimal()), default=0)
    slots, last_slot = [], len(times)
    for (start, end, value), ids in sorted(wanted.items(), key=lambda w: (int(w[0][0]), int(w[0][1]), w[0][2])):
        for id_ in ids:
            if id_ in used:
                number += 1
                id_ = f"a{number}"
            used.add(id_)
            refs = []
            for ms in (start, end):
                last_slot += 1
                while f"ts{last_slot}" in times:
                    last_slot += 1
                refs.append(f"ts{last_slot}")
                slots.append((int(ms), refs[-1]))
            a = ET.SubElement(ET.SubElement(tier, "ANNOTATION"), "ALIGNABLE_ANNOTATION",
                              {"ANNOTATION_ID": id_, "TIME_SLOT_REF1": refs[0], "TIME_SLOT_REF2": refs[1]})
            ET.SubElement(a, "ANNOTATION_VALUE").text = value
    _set_slots(doc, slots)


def _set_slots(doc: ET.Element, new: list[tuple[int, str]]) -> None:
    """Merge new time slots into the file's by time, and take out those that nothing refers to."""
    order = doc.find("TIME_ORDER")
    if order is None:
        order = ET.Element("TIME_ORDER")
        _insert_after(doc, order, ("LICENSE", "HEADER"))
    refs = {a.get(k) for a in doc.iter("ALIGNABLE_ANNOTATION") for k in ("TIME_SLOT_REF1", "TIME_SLOT_REF2")}
    kept = [s for s in order if s.tag != "TIME_SLOT" or s.get("TIME_SLOT_ID") in refs]
    waiting, merged = sorted(new, reverse=True), []
    for slot in kept:
        while waiting and slot.get("TIME_VALUE") is not None and waiting[-1][0] < int(slot.get("TIME_VALUE")):
            ms, id_ = waiting.pop()
            merged.append(ET.Element("TIME_SLOT", {"TIME_SLOT_ID": id_, "TIME_VALUE": str(ms)}))
        merged.append(slot)
    merged += [ET.Element("TIME_SLOT", {"TIME_SLOT_ID": id_, "TIME_VALUE": str(ms)}) for ms, id_ in reversed(waiting)]
    order[:] = merged


def drop_tier(doc: ET.Element, name: str) -> None:
    """Remove a tier and all that depends on it."""
    tier = _tier(doc, name)
    if tier is not None:
        for child in [t.get("TIER_ID") for t in doc.findall("TIER") if t.get("PARENT_REF") == name]:
            drop_tier(doc, child)
        _drop_annotations(doc, {a.get("ANNOTATION_ID") for h in tier for a in h})
        doc.remove(tier)
        _set_slots(doc, [])


def _state(path: str) -> tuple[int, int] | None:
    try:
        at = os.stat(path)
    except FileNotFoundError:
        return None
    return at.st_mtime_ns, at.st_size


def write_atomically(path: str, doc: ET.Element) -> None:
    """Write ``doc`` to a temporary file beside ``path`` (a local path or file URI), then move it into place."""
    path = local_path(path)
    os.replace(_write_beside(path, doc), path)


def _write_beside(path: str, doc: ET.Element) -> str:
    folder = os.path.dirname(path) or "."
    os.makedirs(folder, exist_ok=True)
    fd, tmp = tempfile.mkstemp(prefix=".eaf-", suffix=".tmp", dir=folder)
    with os.fdopen(fd, "wb") as fh:
        ET.ElementTree(doc).write(fh, encoding="UTF-8", xml_declaration=True)
    return tmp


def _rows_of(pdf: pd.DataFrame, tier: str) -> list[tuple[str, int, int, str]]:
    """The tier's rows for ``set_tier``, each annotation id once."""
    rows = pdf[pdf["tier"] == tier].drop_duplicates("annotation_id")
    values = rows["value"].astype(object).where(rows["value"].notna(), "")
    return list(zip(rows["annotation_id"].astype(str), rows["start_ms"].astype("int64"), rows["end_ms"].astype("int64"), values))


def _under(folder: str, corpus_root: str, eaf_path: str) -> str:
    """The local path of a sidecar under ``folder``, which may be a file URI."""
    base = corpus_root.rstrip("/") + "/"
    return os.path.join(local_path(folder), eaf_path[len(base):] if eaf_path.startswith(base) else eaf_path.lstrip("/"))


def _writer(corpus_root: str, out_root: str, source_root: str | None, dropped: tuple[str, ...], changed: tuple[str, ...] | None):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        head = pdf.iloc[0]
        rows = pdf[pdf["annotation_id"].notna()]
        tiers = list(dict.fromkeys([*(head["tier_names"] if head["tier_names"] is not None else []), *rows["tier"].unique()]))
        source = _under(source_root or out_root, corpus_root, head["eaf_path"])
        exists = bool(head["eaf_exists"])
        doc = _parse(source) if exists and os.path.exists(source) else None
        # A file that is there needs only the tiers that changed.
        new = tiers if doc is None or changed is None else [t for t in tiers if t in changed]
        linked = None if exists else head["wav_path"]
        doc = _new_document(linked) if doc is None else doc
        for tier in dropped:
            drop_tier(doc, tier)
        for tier in new:
            set_tier(doc, tier, _rows_of(rows, tier))
        write_atomically(_under(out_root, corpus_root, head["eaf_path"]), doc)
        held = {t.get("TIER_ID"): len(t.findall("ANNOTATION")) for t in doc.findall("TIER")}
        return pd.DataFrame({
            "recording_id": pd.Series([key[0]] * len(tiers), dtype="object"),
            "tier": pd.Series(tiers, dtype="object"),
            "n_annotations": pd.Series([held.get(t, 0) for t in tiers], dtype="int64"),
            "linked_wav": pd.Series([linked] * len(tiers), dtype="object"),
        })

    return run


def write_eaf(annotations: DataFrame, recordings: DataFrame, corpus_root: str, out_root: str,
              source_root: str | None = None, dropped: tuple[str, ...] = (), changed: tuple[str, ...] | None = None) -> DataFrame:
    """Write one ELAN file per recording that has a sidecar, annotations or tiers to list.

    ``recordings`` supplies ``eaf_path`` (under ``corpus_root``; the file goes
    to the same relative path under ``out_root``), ``wav_path``,
    ``eaf_exists`` and ``tier_names`` (the tiers to write, in order; tiers of
    ``annotations`` not listed are appended).  Files created new link their
    WAV.  An existing sidecar (read from the same relative path under
    ``source_root``, by default ``out_root``) loses its ``dropped`` tiers and takes the ``changed`` ones (by default
    all that differ from the table); the rest of it stays as it is.  Returns what the
    files hold: ``recording_id, tier, n_annotations, linked_wav``.
    """
    info = recordings.select("recording_id", "eaf_path", "wav_path", "eaf_exists", "tier_names")
    rows = annotations.select("recording_id", "tier", "annotation_id", "start_ms", "end_ms", "value").distinct()
    has_rows = rows.select("recording_id").distinct()
    targets = info.join(has_rows.withColumn("_has", F.lit(True)), "recording_id", "left").where(
        F.col("eaf_exists") | F.col("_has").isNotNull() | (F.size("tier_names") > 0)).drop("_has")
    grouped = targets.join(rows, "recording_id", "left")
    return grouped.groupBy("recording_id").applyInPandas(_writer(corpus_root, out_root, source_root, dropped, changed), WRITTEN_SCHEMA)


# -- files that people edit -----------------------------------------------------------------------

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("recording_id", _S), T.StructField("tier", _S), T.StructField("participant", _S),
    T.StructField("n_annotations", T.LongType()), T.StructField("print", _S),
])


def _tier_print(tier: ET.Element, times: dict[str, str | None]) -> str:
    """A digest of all that a tier holds, with times in place of slot ids."""
    digest = hashlib.sha256(repr(sorted(tier.attrib.items())).encode())
    for holder in tier:
        for a in holder:
            bounds = [(k, times.get(v, v) if k.startswith("TIME_SLOT") else v) for k, v in sorted(a.attrib.items())]
            digest.update(repr((bounds, a.findtext("ANNOTATION_VALUE"))).encode("utf-8", "replace"))
    return digest.hexdigest()


def _tier_prints(doc: ET.Element) -> dict[str, str]:
    times = _slot_times(doc)
    return {t.get("TIER_ID"): _tier_print(t, times) for t in doc.findall("TIER")}


def _snapshots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for rid, content in zip(pdf["recording_id"], pdf["content"]):
            doc = _parse(io.BytesIO(content))
            prints = _tier_prints(doc)
            out += [(rid, t.get("TIER_ID"), t.get("PARTICIPANT"), len(t.findall("ANNOTATION")), prints[t.get("TIER_ID")]) for t in doc.findall("TIER")]
            if not prints:
                out.append((rid, None, None, 0, None))
        yield pd.DataFrame(out, columns=SNAPSHOT_SCHEMA.names)


def snapshot_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """The tiers of all ELAN files under ``folder`` as they are now, each with a digest (``print``) of what it holds.

    A file without tiers has one row with a null tier.  The result is stored, so it does not follow later edits.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.eaf").load(folder)
             .select(_recording_id(folder), "content"))
    return _stored(files.mapInPandas(_snapshots, SNAPSHOT_SCHEMA), "eaf-snapshot")


def _updater(folder: str, tier: str):
    """Puts new rows of one tier into a file that people may have changed since the snapshot."""
    def run(key: tuple, seen: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        path = os.path.join(local_path(folder), f"{key[0]}.eaf")
        before = {t: p for t, p in zip(seen["tier"], seen["print"]) if t is not None}
        rows = _rows_of(new[new["annotation_id"].notna()], tier)
        status = None
        while status is None:
            state = _state(path)
            doc = _parse(path)
            now = _tier_prints(doc)
            set_tier(doc, tier, rows)
            # A tier that needs no change was written by an earlier attempt of this task.
            if now.get(tier) not in (before.get(tier), _tier_prints(doc)[tier]):
                status = "kept"
                continue
            written = _write_beside(path, doc)
            if _state(path) == state:
                os.replace(written, path)
                others = [{t: p for t, p in prints.items() if t != tier} for prints in (before, now)]
                status = "written" if others[0] == others[1] else "merged"
            else:
                os.remove(written)  # somebody saved the file meanwhile: start from their version
        return pd.DataFrame({"recording_id": [key[0]], "status": [status]})

    return run


def update_tier(rows: DataFrame, processed: DataFrame, snapshot: DataFrame, folder: str, tier: str) -> DataFrame:
    """Replace a tier in the files of the ``processed`` recordings, unless people changed that tier since the snapshot.

    Returns ``recording_id, status``: ``kept`` (their tier stays), ``merged`` (they changed other tiers, which stay too) or
    ``written``.  Recordings without a file in the snapshot are left out.
    """
    seen = snapshot.join(processed.select("recording_id").distinct(), "recording_id", "left_semi")
    new = (rows.where(F.col("tier") == tier).select("recording_id", "tier", "annotation_id", "start_ms", "end_ms", "value")
           .join(seen.select("recording_id").distinct(), "recording_id", "left_semi"))
    return _stored(seen.groupBy("recording_id").cogroup(new.groupBy("recording_id")).applyInPandas(
        _updater(folder, tier), "recording_id string, status string"), "eaf-updates")
