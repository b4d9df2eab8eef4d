"""Pack documents into training sequences of a fixed length, wasting as little as possible.

Documents are cut only if they are longer than a sequence.  Pieces are dealt to
groups of bounded size and packed best-fit decreasing.  A lower bound from
dual-feasible functions then certifies the round: no packing needs fewer
sequences.  While there is a gap, the groups exchange the pieces of all sequences that
are not full, and pack them again in fewer groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.rows import saved
from speechframe.llm.subwords import word_encoder

SEQUENCE = 2048
END = (0).to_bytes(4, "little")
#: Pieces that one task packs at a time.
GROUP = 100_000
MAX_ROUNDS = 6


def tokenizer_path(folder: str | None = None) -> str:
    """The word-end BPE vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """Each document's ids with an end mark, cut into pieces of at most ``length``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [(d, i, 4 * length * i, ids) for d, text in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()]))
                        for ids in [text + END] for i in range(-(-len(ids) // (4 * length)))]
                spans = [ids[start : start + 4 * length] for _, _, start, ids in rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], batch.schema.field(0).type), pa.array([r[1] for r in rows], pa.int32()),
                    pa.array([r[2] // 4 for r in rows], pa.int64()), pa.array([len(s) // 4 for s in spans], pa.int64()),
                    pa.array([zlib.crc32(s) for s in spans], pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fewest_bins(counts: np.ndarray, size: int) -> int:
    """Lower bound on the bins of ``size`` that hold ``counts[x]`` items of each length x.

    The largest of three families of dual-feasible functions: plain volume;
    ignoring items under a limit while rounding their complements up to a whole
    bin; and rounding to multiples of 1/k.
    """
    x = np.arange(len(counts), dtype=np.int64)
    best = -(-int(counts @ x) // size)
    above = np.concatenate([np.cumsum(counts[::-1])[::-1], [0]])  # items of length x or more
    volume = np.concatenate([[0], np.cumsum(counts * x)])
    for low in range(1, size // 2 + 1):
        best = max(best, int(above[size - low + 1]) + -(-int(volume[size - low + 1] - volume[low]) // size))
    for k in range(1, 21):
        share = (k + 1) * x
        scaled = np.where(share % size == 0, x * k, share // size * size)  # k * size is a whole bin
        best = max(best, -(-int(counts @ scaled) // (k * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in it of each item: longest first, each into the fullest bin that has room."""
    order = np.argsort(-lengths, kind="stable")
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]  # by room left
    room_bits = 0
    n = 0
    for i, need in zip(order.tolist(), lengths[order].tolist()):
        fitting = room_bits >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                room_bits ^= 1 << room
        else:
            room, b, n = size, n, n + 1
        bins[i], places[i] = b, size - room
        left = room - need
        if left:
            open_bins[left].append(b)
            room_bits |= 1 << left
    return bins, places


def _packed(size: int, round_: int):
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        lengths = rows["length"].to_numpy()
        bins, places = best_fit_decreasing(lengths, size)
        fill = np.bincount(bins, weights=lengths)
        return rows.drop(columns="_group").assign(sequence_id=(round_ << 56) + (int(key[0]) << 24) + bins, offset=places, final=fill[bins] == size)
    return pack


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens.

    In each round, full sequences are final; the other pieces are dealt anew, to
    fewer groups.  The rounds end when the pieces fit one group, when they meet
    their lower bound, or when a round saves no sequence; the better of the last
    two packings is kept.
    """
    columns = pieces.columns
    full = pieces.filter(F.col("length") == size).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    rest = pieces.filter(F.col("length") < size)
    done = [saved(full, "packing-full")]
    schema = rest.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "final": F.lit(True)}).schema
    last, previous = None, None
    for round_ in range(MAX_ROUNDS):
        n = rest.count()
        groups = max(1, -(-n // group))
        dealt = rest.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(round_)), F.lit(groups)))
        packed = saved(dealt.groupBy("_group").applyInPandas(_packed(size, round_), schema), "packing-round")
        used, = packed.agg(F.count_distinct("sequence_id")).first()
        if last is not None and used >= last:
            packed = previous
            break
        by_length = packed.groupBy("length").count().collect()  # at most `size` rows
        counts = np.zeros(size + 1, np.int64)
        for row in by_length:
            counts[row["length"]] = row["count"]
        previous = packed
        if groups == 1 or used == fewest_bins(counts, size):
            break
        done.append(packed.filter("final"))
        rest, previous = packed.filter("NOT final").select(*columns), packed.filter("NOT final")
        last, = previous.agg(F.count_distinct("sequence_id")).first()
    out = done[0].select(*columns, "sequence_id", "offset")
    for part in [*done[1:], previous]:
        out = out.unionByName(part.select(*columns, "sequence_id", "offset"))
    return out


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Pack whole documents: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``.

    Null texts count as empty and give one piece that holds the end mark.  Repeated
    rows are packed once each.  An empty table gives an empty result.
    """
    return pack_pieces(saved(token_pieces(docs, tokenizer or tokenizer_path(), size), "packing-pieces"), size)
