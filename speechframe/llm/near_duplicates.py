"""Group documents that share most of their word runs (HyperMinHash).

Each document becomes a set of hashed five-word shingles and a signature of
compressed registers: of each minimum only the number of leading zeros and a few
bits after them are kept.  Documents that agree in all registers of a band become
candidates.  Inside a cluster of candidates, the similarity estimated from the
registers, corrected for chance collisions, decides which pairs are checked on
their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.components import connected_components
from speechframe.llm.rows import saved

SHINGLE = 5
#: Links need 100 * |A and B| >= MIN_PERCENT * |A or B|.
MIN_PERCENT = 75
#: 32 bands of 4 registers: a pair at the limit escapes all bands once in 190,000 times.
BANDS, ROWS = 32, 4
#: Bits kept after the leading one of a register's minimum.
MANTISSA = 10
#: Pairs whose estimate lies this many standard errors under the limit are not checked.
MARGIN = 5.0
#: Shingles that one task compares at a time; larger clusters are cut into blocks.
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = (_RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | 1)[:, None]
_OFFSETS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_MIX = _RANDOM.integers(0, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words, ASCII letters in small form.
    A shorter text is one run; a text without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(h) - SHINGLE + 1
    runs = sum(h[i : i + n] * _MIX[i] for i in range(SHINGLE))
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(runs ^ (runs >> np.uint64(29)))


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed minima under 128 permutations: leading zeros and mantissa in 16 bits each."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(low, (x[at : at + 2048] * _FACTORS + _OFFSETS).min(1), out=low)
    _, exponent = np.frexp(low.astype(np.float64))  # 32 - exponent leading zeros
    shift = np.maximum(exponent - 1 - MANTISSA, 0)
    mantissa = (low >> shift.astype(np.uint32)) & np.uint32(2**MANTISSA - 1)
    return ((32 - exponent).astype(np.uint32) << np.uint32(MANTISSA) | mantissa).astype(np.uint16)


def estimated_similarity(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the share that agrees by chance."""
    equal = (signatures == one).mean(1)
    chance = 2.0**-MANTISSA
    return (equal - chance) / (1 - chance)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, prints, bands = [], [], []
        for text in batch.column("text").to_pylist():
            s = shingle_set(text)
            n.append(len(s))
            prints.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
            regs = registers(s).reshape(BANDS, ROWS) if len(s) else ()
            bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) - 2**63 for i, r in enumerate(regs)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "print", "bands"])


def _groups_of(links: list[np.ndarray], n: int) -> np.ndarray:
    """Smallest index reachable from each of n nodes."""
    root = np.arange(n)
    if links:
        a, b = np.concatenate(links, axis=1)
        while True:
            before = root.copy()
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            root = root[root]
            if (root == before).all():
                break
    return root


def similar_pairs(sets: list[np.ndarray], signatures: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest that links all sets connected by similar pairs.

    Only pairs of one of the ``first`` sets with any later one are looked at.  Sets
    that are already connected need no further check.
    """
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    found: list[tuple[int, int]] = []
    limit = MIN_PERCENT / 100
    error = np.sqrt(limit * (1 - limit) / signatures.shape[1])
    values, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_value = np.argsort(inverse, kind="stable")
    starts = np.searchsorted(inverse[by_value], np.arange(len(values) + 1))
    for i in range(first):
        other = np.arange(i + 1, len(sets))
        other = other[root[other] != root[i]]
        if len(other):
            other = other[estimated_similarity(signatures[other], signatures[i]) >= limit - MARGIN * error]
        if not len(other):
            continue
        mine = inverse[ends[i] - sizes[i] : ends[i]]
        spans = [owner[by_value[starts[v] : starts[v + 1]]] for v in mine]
        shared = np.bincount(np.concatenate(spans), minlength=len(sets))[other]
        linked = other[100 * shared >= MIN_PERCENT * (sizes[i] + sizes[other] - shared)]
        for j in linked:
            if root[j] != root[i]:
                found.append((i, int(j)))
                root[root == root[j]] = root[i]
    a = np.array(found, dtype=np.int64).reshape(-1, 2)
    return a[:, 0], a[:, 1]


def _verified(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs between the block of texts with side 0 and all texts of the group."""
    rows = rows.drop_duplicates("print").sort_values(["side", "print"], kind="stable")
    sets = [shingle_set(t) for t in rows["text"]]
    signatures = np.stack([registers(s) for s in sets])
    a, b = similar_pairs(sets, signatures, int((rows["side"] == 0).sum()))
    prints = rows["print"].to_numpy()
    return pd.DataFrame({"a": prints[a], "b": prints[b]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked at a Jaccard similarity of 0.75 of their shingle sets;
    a component holds all that are reachable, and is named by its smallest id.  Texts
    without words, null ones included, are linked with nothing.  Rows that repeat
    an id fall into the component of their own text.  A null id is never kept,
    unless its component has no other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    summary = saved(rows.mapInArrow(
        _summaries, f"doc_id {kind}, text_hash long, n_shingles long, print binary, bands array<long>"), "near-summaries")
    # Texts with the same set are one class from here on.
    first_row = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    classes = summary.filter("n_shingles > 0").groupBy("print").agg(first_row.alias("low"), F.min("doc_id").alias("low_id"), F.first("bands").alias("bands"), F.max("n_shingles").alias("n"))
    bands = saved(classes.select("print", F.explode("bands").alias("band")), "near-bands")
    shared = bands.groupBy("band").agg(F.min("print").alias("hub"), F.max("print").alias("_last")).filter("hub <> _last").drop("_last")
    clusters = saved(connected_components(bands.join(shared, "band").select(F.col("hub").alias("a"), F.col("print").alias("b"))), "near-clusters")

    sizes = clusters.join(classes.select(F.col("print").alias("node"), "n"), "node").groupBy("component").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # One text per class: that of its smallest id.  An id may stand for several texts, or be null.
    wanted = members.join(classes.select(F.col("print").alias("node"), "low"), "node").withColumnRenamed("node", "print")
    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(F.col("low.id")) & (rows["text_hash"] == F.col("low.hash")))
    # Block i meets every block j >= i; side 1 holds the blocks after i.
    pairs = texts.withColumn("pair", F.explode(F.expr(
        "transform(sequence(0, blocks - 1), o -> struct(least(o, block) AS i, greatest(o, block) AS j, int(o < block) AS side))")))
    checked = pairs.select("component", "pair.i", "pair.j", "pair.side", "print", "text").groupBy("component", "i", "j").applyInPandas(
        _verified, "a binary, b binary")
    groups = connected_components(saved(checked, "near-links"))
    named = (classes.select("print", "low_id").join(groups, F.col("print") == F.col("node"), "left")
             .select("print", "low_id", F.coalesce("component", "print").alias("component")))
    lowest = named.groupBy("component").agg(F.min("low_id").alias("component_id"))
    ids = named.join(lowest, "component").select(F.col("print").alias("_print"), "component_id")
    out = summary.join(ids, F.col("print") == F.col("_print"), "left")
    component = F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
