"""Conversation repair against a search over all edits; the conversations are made up."""

import hashlib
import heapq
import random

import pytest

from speechframe.llm.conversation_repair import repair_conversations

BLANKS = " \t\n\x0b\x0c\r"
TURN = "conv_id long, turn long, role string, text string, cost string"


def search(rows):
    """Faults, illegal neighbours, cost, audit and digest by trying edits in order of cost and audit."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.rstrip(BLANKS)
        faults.append("b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t")
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return (*(faults.count(f) for f in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, role[0], (*out, f"{role}:")))
        if i < len(rows):
            own, text = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in "bd":
                extra = faults[i] == "t"
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, role[0], (*out, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1], last) == ("s", ""):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, own[:1], (*out, f"{own}:{text}")))


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(7)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["a.", "b!", "c", "", " \n", None, "é?", "d. ", "$e"]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"t{draw.random()}.", "x")
            for c in [*range(150), None] for _ in range(draw.randint(1, 9))]
    rows += [(500, t, draw.choice(roles), draw.choice(["same.", f"t{t}.", f"t{t}"]), None) for t in range(0, 600, 2)]
    return rows + [(501, 1, "user", "again.", None)] * 40


@pytest.mark.parametrize("block_turns", [4096, 3, 1])
def test_repairs_equal_a_full_search(spark, conversations, block_turns):
    table = spark.createDataFrame(conversations, TURN).repartition(5)
    got = {r.conv_id: r for r in repair_conversations(table, block_turns).collect()}
    assert len(got) == 153
    for conv, r in got.items():
        rows = sorted(((t is not None, t or 0), role or "", text or "") for c, t, role, text, _ in conversations if c == conv)
        turns = {t for (known, t), _, _ in rows if known}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert tuple(r)[2:] == search([row[1:] for row in rows]), conv


def test_no_turns_give_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], TURN)).collect() == []
