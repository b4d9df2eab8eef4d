"""Repair the turn structure of conversations with the fewest edits.

A repaired conversation has an optional system turn and then pairs of a user and an
assistant turn.  Four states say which turn may follow, and every turn moves between
them at a cost.  The cheapest edits are found by divide and conquer: costs from the
start and costs to the end meet in the middle, the cheapest crossing splits the problem in
two, and so on.  That takes memory for one vector of four costs instead of a whole table.

Long conversations are cut into blocks of turns.  A block acts like one turn, with a cost for each pair of
states, so the crossings between blocks are found first and then all blocks are repaired in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.rows import saved

#: States: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a further turn of a user or the assistant, and the role of that turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns that complete a conversation that ends in a state.
CLOSING = ("", "II", "I", "")
#: Limits of a block, in turns and characters.
BLOCK_TURNS, BLOCK_CHARS = 4096, 16_000_000
#: Tasks over which the turns of one key are dealt.
SHARES = 16

SPACE = " \t\n\x0b\x0c\r"

#: ``moves[a][b]`` is the cost and audit of the way from state a to b over a turn or block, or None.
Moves = tuple[tuple[tuple[int, str | int] | None, ...], ...]


@lru_cache(maxsize=None)
def turn_moves(initial: str, fault: str) -> Moves:
    """The ways over one turn: insertions, then keep, rerole or delete.  Equal costs go to the least audit."""
    table = []
    for a in range(4):
        best: list[tuple[int, str] | None] = [None] * 4
        at = a
        for inserted in range(3):
            ways = [(at, DELETE, "D")]
            if fault not in "bd":
                extra = TRUNCATED if fault == "t" else 0
                ways.append((NEXT[at], REROLE + extra, "R"))
                if initial == ROLE[NEXT[at]][0]:
                    ways.append((NEXT[at], extra, "K"))
                if initial == "s" and at == START:
                    ways.append((SYSTEM, extra, "K"))
            for b, cost, edit in ways:
                way = (cost + INSERT * inserted, "I" * inserted + edit)
                best[b] = way if best[b] is None else min(best[b], way)
            at = NEXT[at]
        table.append(tuple(best))
    return tuple(table)


def _forward(items: list[Moves], start: int) -> tuple[list[float], list[int]]:
    """Least cost of each state after the items, and the order of the least audits that lead there."""
    cost, rank = [inf] * 4, [0] * 4
    cost[start] = 0
    for moves in items:
        ways: list[tuple | None] = [None] * 4
        for a in range(4):
            if cost[a] < inf:
                for b, way in enumerate(moves[a]):
                    if way is not None:
                        new = (cost[a] + way[0], rank[a], way[1])
                        if ways[b] is None or new < ways[b]:
                            ways[b] = new
        order = sorted((b for b in range(4) if ways[b]), key=lambda b: ways[b][1:])
        cost = [w[0] if w else inf for w in ways]
        rank = [order.index(b) if b in order else 0 for b in range(4)]
    return cost, rank


def _backward(items: list[Moves], ends: list[float]) -> list[float]:
    """Least cost from each state before the items to the end."""
    for moves in reversed(items):
        ends = [min((way[0] + ends[b] for b, way in enumerate(moves[a]) if way is not None), default=inf) for a in range(4)]
    return ends


def crossings(items: list[Moves], start: int, ends: list[float]) -> list[int]:
    """The state after each item on the cheapest way, of equal ones that with the least audit."""
    if not items:
        return []
    middle = (len(items) + 1) // 2
    cost, rank = _forward(items[:middle], start)
    rest = _backward(items[middle:], ends)
    at = min((b for b in range(4) if cost[b] + rest[b] < inf), key=lambda b: (cost[b] + rest[b], rank[b]))
    if len(items) == 1:
        return [at]
    only = [0.0 if b == at else inf for b in range(4)]
    return [*crossings(items[:middle], start, only), *crossings(items[middle:], at, ends)]


def block_moves(items: list[Moves]) -> Moves:
    """A block of turns as one item; ways from the same state are told apart by the order of their audits."""
    table = []
    for a in range(4):
        cost, rank = _forward(items, a)
        table.append(tuple(None if c == inf else (int(c), r) for c, r in zip(cost, rank)))
    return tuple(table)


@lru_cache(maxsize=100_000)
def _edits(initials: str, faults: str, start: int, end: int) -> tuple[int, tuple[str, ...], tuple[int, ...]]:
    """Cost, edits and states of a block.  ``end`` is the state after it, or -1 where the conversation ends."""
    items = [turn_moves(i, f) for i, f in zip(initials, faults)]
    ends = [float(INSERT * len(c)) for c in CLOSING] if end < 0 else [0.0 if b == end else inf for b in range(4)]
    states = crossings(items, start, ends)
    ways = [m[a][b] for m, a, b in zip(items, [start, *states], states)]
    return sum(w[0] for w in ways), tuple(w[1] for w in ways), tuple(states)


def _repaired(initials: str, faults: str, start: int, end: int, roles: list[str], texts: list[str]) -> tuple[int, str, list[str], int]:
    """Cost, audit and lines of a repaired block, and the state after it."""
    cost, edits, states = _edits(initials, faults, start, end)
    lines, at = [], start
    for edit, state, role, text in zip(edits, states, roles, texts):
        for _ in edit[:-1]:
            at = NEXT[at]
            lines.append(f"{ROLE[at]}:")
        if edit[-1] != "D":
            lines.append(f"{ROLE[state] if edit[-1] == 'R' else role}:{text}")
        at = state
    return cost, "".join(edits), lines, at


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))


def _blocks(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns ``(part, conv, turn, role, text, fault)`` into blocks, none over two conversations."""
    kinds, block, held, n, done, ready = {}, [], 0, 0, [], 0

    def close() -> None:
        _, _, turns, roles, texts, faults = zip(*block)
        known = {t for t in turns if t is not None}
        done.append((block[0][1], block[0][0], n, "".join(r[0] if r[:1] in ("s", "u", "a") else "?" for r in roles), "".join(faults), roles, texts,
                     min(known, default=None), max(known, default=None), len(known)))

    for batch in batches:
        kinds = {"conv": batch.schema.field(1).type, **BLOCK_KINDS}
        for row in _rows([batch]):
            if block and (row[1] != block[0][1] or len(block) >= most_turns or held >= BLOCK_CHARS):
                close()
                block, n, ready, held = [], n + 1, ready + held, 0
                if ready >= BLOCK_CHARS:
                    yield _batch(done, kinds)
                    done, ready = [], 0
            block.append(row)
            held += len(row[4])
    if block:
        close()
        yield _batch(done, kinds)


BLOCK_KINDS = {"part": pa.int32(), "block": pa.int64(), "initials": pa.string(), "faults": pa.string(), "roles": pa.list_(pa.string()),
               "texts": pa.list_(pa.string()), "low": pa.int64(), "high": pa.int64(), "turns": pa.int64()}


def _with_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = []
        for initials, faults in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()):
            moves = block_moves([turn_moves(i, f) for i, f in zip(initials, faults)])
            tables.append([x for row in moves for way in row for x in (way or (-1, 0))])
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables, pa.list_(pa.int64()))], ["conv", "part", "block", "moves"])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each block of the conversations that have several."""
    first = next(batches, None)
    if first is None:
        return
    for conv, group in groupby(_rows(chain([first], batches)), key=lambda r: r[0]):
        rows = list(group)
        items = [tuple(tuple((c, r) if c >= 0 else None for c, r in zip(m[8 * a : 8 * a + 8 : 2], m[8 * a + 1 : 8 * a + 8 : 2])) for a in range(4)) for *_, m in rows]
        states = crossings(items, START, [float(INSERT * len(c)) for c in CLOSING])
        yield pa.RecordBatch.from_arrays(
            [pa.array([conv] * len(rows), first.schema.field(0).type), pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.int64()),
             pa.array([START, *states[:-1]], pa.int32()), pa.array([*states[:-1], -1], pa.int32())], ["conv", "part", "block", "before", "after"])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the roles and texts of each block by its cost, audit, closing state and repaired text."""
    for batch in batches:
        columns = {n: batch.column(n).to_pylist() for n in ("initials", "faults", "before", "after", "roles", "texts")}
        out = [_repaired(*values) for values in zip(*columns.values())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in ("conv", "part", "block", "initials", "faults", "low", "high", "turns")),
             pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out]), pa.array([o[3] for o in out], pa.int32()),
             pa.array(["\n".join(o[2]) if o[2] else None for o in out], pa.string())], REPAIRED_COLUMNS)


REPAIRED_COLUMNS = ["conv", "part", "block", "initials", "faults", "low", "high", "turns", "cost", "audit", "state", "repaired"]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its blocks in order.  Only digests and audits are held, never the texts."""
    first = next(batches, None)
    if first is None:
        return
    kinds, done = {"conv": first.schema.field(0).type, **RESULT_KINDS}, []
    for conv, blocks in groupby(_rows(chain([first], batches)), key=lambda r: r[0]):
        digest, audit, cost, distinct, illegal, started = hashlib.sha256(), [], 0, 0, 0, False
        faults, low, high, last, state = dict.fromkeys("bdt", 0), None, None, "", START
        for _, _, _, initials, marks, block_low, block_high, turns, block_cost, block_audit, state, repaired in blocks:
            near = last + initials
            illegal += sum(near[i : i + 2] not in ("su", "ua", "au") for i in range(len(near) - 1))
            last = initials[-1]
            for f in faults:
                faults[f] += marks.count(f)
            if turns:
                distinct += turns - (block_low == high)
                low, high = block_low if low is None else low, block_high
            cost += block_cost
            audit.append(block_audit)
            if repaired is not None:
                digest.update(("\n" * started + repaired).encode("utf-8", "replace"))
                started = True
        for _ in CLOSING[state]:
            state = NEXT[state]
            cost += INSERT
            digest.update(("\n" * started + f"{ROLE[state]}:").encode())
            audit.append("I")
            started = True
        gaps = 0 if low is None else high - low + 1 - distinct
        done.append((conv, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, "".join(audit), digest.hexdigest()))
        if len(done) == 1000:
            yield _batch(done, kinds)
            done = []
    yield _batch(done, kinds)


RESULT_KINDS = {**dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}


def _with_faults(turns: DataFrame) -> DataFrame:
    """One row per turn with its first fault: ``b`` blank, ``d`` duplicate, ``t`` truncated or ``-`` none.

    Equal turns are counted first, so that a turn repeated very often is one row until its copies are marked.
    """
    key = ["conv", "role", "text"]
    rows = saved(turns.groupBy("conv", "turn", "role", "text").agg(F.count(F.lit(1)).alias("n")), "turns")
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = rows.groupBy(*key).agg(F.min(when).alias("first"), F.max(when).alias("last")).filter("first <> last").select(*key, "first")
    dealt = again.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    rows = rows.withColumn("share", F.pmod(F.xxhash64("turn"), F.lit(SHARES)).cast("int")).join(dealt, [*key, "share"], "left")
    copies = rows.select("conv", "turn", "role", "text", "first", F.explode(F.expr("sequence(1L, n)")).alias("copy"))
    bare = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(bare == "", "b").when((F.col("copy") > 1) | F.coalesce(F.col("first") != when, F.lit(False)), "d")
             .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))
    return copies.select("conv", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per ``conv_id`` of turns ``(conv_id, turn, role, text)``: faults, the cheapest repair and a digest of its result.

    ``gaps`` counts turn numbers that are missing between the first and last; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault; ``illegal`` counts neighbours whose roles cannot follow each other.  ``audit`` lists the edits: K keeps a turn, R
    gives it the role of a user or assistant, D deletes it, I inserts an empty one.  Blank and duplicate turns are always deleted.  ``cost`` is
    least, and of equally cheap repairs the audit is the first by letters.

    Turns without a number come first, equal numbers go by role and text.  Null roles and texts are empty.  Null ids are one conversation.
    """
    turns = conversations.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                                 F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kind = turns.schema["conv"].dataType.simpleString()
    order = ["conv", "turn", "role", "text"]
    # Ranges of turns, so that several tasks share one very long conversation.
    ranged = _with_faults(turns).repartitionByRange("conv", "turn", "role", F.xxhash64("text")).sortWithinPartitions(*order)
    at = f"conv {kind}, part int, block long"
    blocks = saved(ranged.select(F.spark_partition_id().alias("part"), *order, "fault").mapInArrow(
        partial(_blocks, most_turns=block_turns), f"{at}, initials string, faults string, roles array<string>, texts array<string>, low long, high long, turns long"), "conversation-blocks")
    long = blocks.groupBy("conv").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col("conv").alias("_conv"))
    moves = (blocks.join(long, F.col("conv").eqNullSafe(F.col("_conv")), "left_semi").select("conv", "part", "block", "initials", "faults")
             .mapInArrow(_with_moves, f"{at}, moves array<long>"))
    place = ["conv", "part", "block"]
    borders = moves.repartition("conv").sortWithinPartitions(*place).mapInArrow(_borders, f"{at}, before int, after int")
    joined = blocks.join(borders.drop("conv"), ["part", "block"], "left").withColumns(
        {"before": F.coalesce("before", F.lit(START)), "after": F.coalesce("after", F.lit(-1))})
    fixed = joined.mapInArrow(_repair, f"{at}, initials string, faults string, low long, high long, turns long, cost long, audit string, state int, repaired string")
    return fixed.repartition("conv").sortWithinPartitions(*place).mapInArrow(
        _joined, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
