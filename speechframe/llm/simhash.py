"""Document fingerprints that differ in few bits where texts differ little (SimHash).

Every pair of neighbouring words votes on each of 128 bits by a bit of its hash, with a weight that
grows slowly with how often the pair occurs.  Fingerprints within a few bits of each
other are found exactly: cut into more blocks than bits may differ, two such
fingerprints agree in several whole blocks, so they meet in the table that is keyed by these.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechframe.llm.rows import saved

BITS = 128
DIGITS = BITS // 4
#: Bits in which near fingerprints may differ, and blocks that a fingerprint is cut into.
RADIUS, BLOCKS = 4, 6
#: Longer runs without white space are cut, so that scripts without spaces have several words.
LONGEST_WORD = 32
#: Terms that vote at a time, and fingerprints of one bucket that a task compares with the others.
VOTES, ROWS = 65_536, 2000


def fingerprint(text: str | None) -> str:
    """The fingerprint in hexadecimal digits; all zeros for a text without words."""
    words = (text or "").split()
    if words and len(max(words, key=len)) > LONGEST_WORD:
        words = re.findall(rf"\S{{1,{LONGEST_WORD}}}", text)
    terms = Counter(zip(["", *words], words))
    # Whole weights make the sums exact, so equal texts agree on every machine.
    weights = np.rint(16 * (1 + np.log2(np.fromiter(terms.values(), np.float64, len(terms)))))
    digests = b"".join([xxhash.xxh3_128_digest(f"{a} {b}".encode("utf-8", "replace")) for a, b in terms])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8)
    ahead = np.zeros(BITS)
    for i in range(0, len(hashes), VOTES):
        ahead += weights[i : i + VOTES] @ np.unpackbits(hashes[i : i + VOTES], axis=1).astype(np.float64)
    return np.packbits(2 * ahead > weights.sum()).tobytes().hex()


def _add(batches: Iterator[pa.RecordBatch], text: str, name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array([fingerprint(t) for t in batch.column(text).to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column.  A column that has this name already is replaced.  Null texts count as empty."""
    docs = docs.drop(name)
    return docs.mapInArrow(partial(_add, text=text, name=name), T.StructType([*docs.schema, T.StructField(name, T.StringType())]))


def _halves(digits: Column) -> list[Column]:
    """The fingerprint as two whole numbers, for bit operations."""
    return [F.conv(F.substring(digits, i, 16), 16, -10).cast("long") for i in (1, 17)]


def likeness(a: str, b: str) -> Column:
    """Share of bits in which two fingerprint columns agree."""
    return 1 - sum(F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(F.col(a)), _halves(F.col(b)))) / F.lit(float(BITS))


def count_near(docs: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """For every fingerprint of ``(doc_id, fingerprint)``: ``n_near``, the other documents whose fingerprint differs in ``radius`` bits at
    most, and ``first_near``, the smallest id among these and its own documents.

    Documents with one fingerprint are one row, and each pair is compared where its first common blocks meet, so no pair
    leaves its task.  More blocks make smaller buckets but more tables.  Rows without a fingerprint take no part.
    """
    if blocks <= radius:
        raise ValueError("more blocks than differing bits are needed")
    edges = [DIGITS * i // blocks for i in range(blocks + 1)]
    tables = list(combinations(range(blocks), blocks - radius))
    part = lambda digits, b: F.substring(digits, edges[b] + 1, edges[b + 1] - edges[b])
    prints = docs.filter("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"))
    prints = saved(prints, "fingerprints")
    keys = F.array(*(F.xxhash64(F.lit(n), *(part(F.col("fingerprint"), b) for b in table)) for n, table in enumerate(tables)))
    keyed = prints.select("*", F.posexplode(keys).alias("table", "key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", F.ceil(F.col("n") / ROWS).alias("shares"))
    met = saved(keyed.join(shared, "key"), "fingerprint-tables")
    a = met.withColumn("share", F.pmod(F.xxhash64("fingerprint"), F.col("shares"))).select("key", "share", "table", "fingerprint", *(h.alias(f"a{i}") for i, h in enumerate(_halves(F.col("fingerprint")))))
    b = met.select("key", F.explode(F.expr("sequence(0L, shares - 1)")).alias("share"), "copies", "first", *(h.alias(f"b{i}") for i, h in enumerate(_halves(F.col("fingerprint")))))
    differing = [F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}")) for i in range(2)]
    distance = sum(map(F.bit_count, differing))

    def differs(block: int) -> Column:
        """Whether the fingerprints differ in a block, by the bits of each half that belong to it."""
        mask = (1 << 4 * (DIGITS - edges[block])) - (1 << 4 * (DIGITS - edges[block + 1]))
        signed = lambda x: x - (1 << 64) if x >= 1 << 63 else x
        return sum((F.when(d.bitwiseAND(F.lit(signed(m))) != 0, 1).otherwise(0) for d, m in zip(differing, (mask >> 64, mask % (1 << 64)))), F.lit(0)) > 0

    first_common = F.lit(False)
    for n, table in enumerate(tables):
        earlier = [b_ for b_ in range(max(table)) if b_ not in table]
        first_common = first_common | ((F.col("table") == n) & (F.forall(F.array(*map(differs, earlier)), lambda x: x) if earlier else F.lit(True)))
    pairs = a.join(b, ["key", "share"]).filter((distance > 0) & (distance <= radius)).filter(first_common)
    near = pairs.groupBy("fingerprint").agg(F.sum("copies").alias("others"), F.min("first").alias("nearby"))
    return prints.join(near, "fingerprint", "left").select(
        "fingerprint", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_near"), F.least("first", "nearby").alias("first_near"))
