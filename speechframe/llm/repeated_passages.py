"""Remove passages of 200 bytes or more that occur elsewhere in the corpus.

Texts are parsed into phrases at triggers of a rolling hash.  Every string of 200
bytes lies in exactly one phrase at each of its places, and equal strings have
equal triggers, so the parse stands for the corpus:

* a phrase that occurs twice repeats all its strings, however long its copies are;
* the other repeats are found in the dictionary of distinct phrases with the same
  trigger, whose suffixes are ordered by their first 200 bytes.

Only phrases whose trigger occurs twice are looked at again, so unique text costs
one pass and one count.  Suffixes are ordered by a 64-bit hash instead of by letters:
removal only asks which are equal.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.rows import row_key, saved

LENGTH = 200
#: Bytes under the rolling hash.
TRIGGER = 32
#: Places of a trigger inside a string of LENGTH bytes, and so the most strings in a phrase.
CHOICES = LENGTH - TRIGGER + 1
#: Very long texts are parsed in parts of so many strings.
PART = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
#: Distinct phrases with one trigger that one task compares; beyond it, their strings are shared out by hash.
MAX_RIVALS = 50_000
#: Phrases compared at a time, if their triggers allow.
CHUNK = 20_000

_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    factors = np.full((2, n), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
    factors[:, 0] = 1
    up, down = np.cumprod(factors, axis=1)
    return up, down


def rolling_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes along the last axis."""
    n = raw.shape[-1]
    up, down = _powers(PART + LENGTH if n > 2 * LENGTH else 2 * LENGTH)
    sums = np.zeros((*raw.shape[:-1], n + 1), np.uint64)
    np.cumsum(_BYTES[raw] * up[:n], axis=-1, out=sums[..., 1:])
    h = (sums[..., width:] - sums[..., :-width]) * down[: n - width + 1]
    h ^= h >> np.uint64(32)
    h *= _MIX
    return h ^ (h >> np.uint64(29))


def parse(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the phrases of a text, the number of strings in each, and the hashes of their triggers.

    A string's trigger is the smallest hash inside it, the first one on a tie;
    neighbouring strings with the same trigger form a phrase.
    """
    starts, spans, triggers = [], [], []
    for at in range(0, len(raw) - LENGTH + 1, PART):
        h = rolling_hashes(np.frombuffer(raw, np.uint8, min(PART + LENGTH - 1, len(raw) - at), at), TRIGGER)
        low = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while width * 2 <= CHOICES:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: len(low) - (CHOICES - width)], low[CHOICES - width :]) & _PLACE
        first = np.concatenate([[0], np.flatnonzero(np.diff(low)) + 1])
        starts.append(first + at)
        spans.append(np.diff(first, append=len(low)))
        triggers.append(h[low[first]])
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(spans), np.concatenate(triggers)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, phrases = [], [], []
        for text in batch.column(2).to_pylist():
            raw = (text or "").encode("utf-8", "replace")
            starts, spans, triggers = parse(raw)
            sizes.append(len(raw))
            digests.append(hashlib.sha256(raw).hexdigest())
            prints = [xxhash.xxh3_64_intdigest(raw[a : a + n + LENGTH - 1]) for a, n in zip(starts.tolist(), spans.tolist())]
            phrases.append((triggers.view(np.int64), np.array(prints, np.uint64).view(np.int64), starts.astype(np.int32), spans.astype(np.int16)))
        ends = np.concatenate([[0], np.cumsum([len(p[0]) for p in phrases])]).astype(np.int32)
        column = lambda k, kind: pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([p[k] for p in phrases]), kind))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests),
             column(0, pa.int64()), column(1, pa.int64()), column(2, pa.int32()), column(3, pa.int16())],
            ["id", "print", "n_bytes", "digest", "triggers", "phrases", "starts", "spans"])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """Strings of single phrases that another phrase of the table holds too."""
    spans = rows["span"].to_numpy().astype(np.int64)
    raw = np.frombuffer(b"".join(p.ljust(LENGTH + CHOICES, b"\0") for p in rows["bytes"].to_pylist()), np.uint8).reshape(len(spans), -1)
    owner, place = np.nonzero(np.arange(CHOICES) < spans[:, None])
    h = np.concatenate([rolling_hashes(part, LENGTH)[:, :CHOICES] for part in np.array_split(raw, -(-len(raw) // 2000))])[owner, place]
    mine = h % rows["slices"].to_numpy()[owner].astype(np.uint64) == rows["slice"].to_numpy()[owner].astype(np.uint64)
    owner, place, h = owner[mine], place[mine], h[mine]
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    twice = np.zeros(len(h), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    flags = np.zeros((len(spans), CHOICES + 1), bool)
    flags[owner[twice], place[twice]] = True
    flags[~rows["single"].to_numpy(zero_copy_only=False)] = False
    at, n = _runs(flags.ravel())
    who = at // (CHOICES + 1)
    doc = rows["doc"].combine_chunks().take(pa.array(who))
    return pa.RecordBatch.from_arrays(
        [doc, pa.array((rows["start"].to_numpy()[who] + at % (CHOICES + 1)).astype(np.int32)), pa.array(n.astype(np.int32))], ["doc", "start", "span"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare phrases sorted by trigger, in chunks that end where the trigger changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK:
            table = pa.Table.from_batches(held)
            triggers = table["trigger"].to_numpy()
            cut = int(np.searchsorted(triggers, triggers[-1]))
            if cut:
                yield _repeats(table.slice(0, cut))
            held = table.slice(cut).to_batches()
    if held and sum(b.num_rows for b in held):
        yield _repeats(pa.Table.from_batches(held))


def _cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the phrases asked for of each text."""
    for batch in batches:
        asked = batch.column("asked")
        owner = pc.list_parent_indices(asked)
        flat = asked.flatten()
        raw = [t.encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
        starts, spans = flat.field("start").to_pylist(), flat.field("span").to_pylist()
        cut = [raw[o][a : a + n + LENGTH - 1] for o, a, n in zip(owner.to_pylist(), starts, spans)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(owner), *[flat.field(c) for c in ("trigger", "start", "span", "single", "slices")], pa.array(cut, pa.binary())],
            ["doc", "trigger", "start", "span", "single", "slices", "bytes"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks")):
            raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            edge = np.zeros(len(raw) + 1, np.int64)
            np.add.at(edge, marks.values.field("start").to_numpy(), 1)
            np.add.at(edge, marks.values.field("start").to_numpy() + marks.values.field("span").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            rest = raw[~gone].tobytes()
            out.append((int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(rest).hexdigest(), rest))
        n, runs, digest, rest = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(n, pa.int64()), pa.array(runs, pa.int64()), pa.array(digest, pa.string()), pa.array(rest, pa.binary())],
                                         ["doc", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of 200 bytes covers which also starts elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` and ``kept_bytes`` (null where nothing was removed).  Places count in
    the input, in the same text too, and may overlap.  Null texts count as empty.
    Repeated rows are repeats of each other and lose all of their text but what is shorter than a string.
    """
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    doc_kind = f"struct<id:{id_kind},print:int>"
    parsed = saved(docs.select(row_key().alias("doc"), "text").select("doc.*", "text").mapInArrow(
        _parsed, f"id {id_kind}, print int, n_bytes long, digest string, triggers array<long>, phrases array<long>, starts array<int>, spans array<smallint>"), "passages-parsed")
    doc = F.struct("id", "print").alias("doc")
    again = parsed.select(F.explode("triggers").alias("trigger")).groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("trigger")
    places = parsed.select(doc, F.explode(F.arrays_zip("triggers", "phrases", "starts", "spans")).alias("p")).select(
        "doc", F.col("p.triggers").alias("trigger"), F.col("p.phrases").alias("phrase"), F.col("p.starts").alias("start"), F.col("p.spans").alias("span"))
    places = saved(places.join(again, "trigger"), "passages-places")
    phrases = places.groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "span")).alias("one"))
    phrases = saved(phrases, "passages-phrases")
    rivals = phrases.groupBy("trigger").agg(F.count(F.lit(1)).alias("rivals")).filter("rivals > 1")
    asked = (phrases.join(rivals, "trigger").select(
        "one.doc", F.struct("trigger", "one.start", F.col("one.span").cast("int").alias("span"), (F.col("n") == 1).alias("single"),
                            F.ceil(F.col("rivals") / MAX_RIVALS).cast("int").alias("slices")).alias("ask"))
             .groupBy("doc").agg(F.collect_list("ask").alias("asked")))
    whole = places.join(phrases.filter("n > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select("doc", "start", F.col("span").cast("int").alias("span"))
    concerned = places.select("doc").distinct().join(asked, "doc", "left")
    texts = docs.select(row_key().alias("doc"), "text").join(concerned, "doc")
    texts = saved(texts, "passages-texts")

    cut = texts.filter("asked IS NOT NULL").mapInArrow(
        _cut_phrases, f"doc {doc_kind}, trigger long, start int, span int, single boolean, slices int, bytes binary")
    slices = cut.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    # Slices of a trigger sort apart, so that each is compared on its own.
    slices = slices.withColumn("trigger", F.when(F.col("slices") > 1, F.xxhash64("trigger", "slice")).otherwise(F.col("trigger")))
    found = slices.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(_compared, f"doc {doc_kind}, start int, span int")
    marks = whole.unionByName(found).groupBy("doc").agg(F.collect_list(F.struct("start", "span")).alias("marks"))
    changed = texts.select("doc", "text").dropDuplicates(["doc"]).join(marks, "doc").mapInArrow(
        _removed, f"doc {doc_kind}, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")
    return parsed.select(doc, "n_bytes", "digest").join(changed, "doc", "left").select(
        F.col("doc.id").alias("doc_id"), "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "digest").alias("kept_sha256"), "kept_bytes")
