"""The filter audit against running the filters in every order; the texts are made up."""

import re
from itertools import permutations

import numpy as np

from speechframe.llm.filter_audit import audit_filters

DOCUMENT = "doc_id long, text string, source string, n string, bits string"
LABEL = "doc_id long, quality int, toxic int"


def failures(text, first, doc_id):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": re.search(r"[#$%&*|]", text), "E": doc_id is not None and first.get(text, doc_id) < doc_id}
    return {f for f, failed in tests.items() if failed}


def test_counts_equal_running_every_order(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " ", "a|b", "É" * 300, "THE " * 250]
    for i in range(60):
        text = " ".join(f"w{x}" for x in rng.integers(0, [30, 4000][i % 2], int(rng.integers(150, 260))))
        texts += [text + " & more" * (i % 3 == 0) + " UPPER" * (i % 5)] * (1 + i % 4 // 3)
    rows = [(i, t, [None, "", "a", "b"][i % 4], "x", None) for i, t in enumerate(texts)] + [(1000 + i, "copied often", "b", None, None) for i in range(3000)]
    rows += [rows[7], rows[7], (None, texts[9], "a", None, None), (8, "a second text of one id", "a", None, None)]
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, 90)] + [(3, None, 1), (None, 1, 1), (1001, 1, None), (5000, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = [(part or "", failures(text or "", first, i), i is not None and i in good, i is not None and i in toxic) for i, text, part, *_ in rows]
    want, removed_by = {}, {}
    for order in permutations("ABCDE"):
        for part in {d[0] for d in docs}:
            every = live = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, live = [d for d in live if f in d[1]], [d for d in live if f not in d[1]]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
                want[part, "".join(order), step] = (len(live), len(gone), sum(f in d[1] for d in every) - len(gone), sum(d[1] == {f} for d in every),
                                                    sum(d[2] for d in gone), sum(d[3] for d in gone))
    got = audit_filters(spark.createDataFrame(rows, DOCUMENT).repartition(4), spark.createDataFrame(labels, LABEL)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert len(got) == 3 * 120 * 5


def test_no_documents_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], DOCUMENT), spark.createDataFrame([], LABEL)).collect() == []
