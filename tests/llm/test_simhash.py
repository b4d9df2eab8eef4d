"""Fingerprints and the search for near ones, against comparing all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from speechframe.llm.simhash import count_near, fingerprint, likeness, with_fingerprint


def test_fingerprints_follow_the_text(spark):
    draw = random.Random(1)
    words = [f"w{draw.randrange(5000)}" for _ in range(400)]
    texts = [None, "", " \n", "one", " ".join(words), "  ".join(words), " ".join([*words[:399], "other"]), " ".join(words[:200]), "漢字" * 400, "漢字" * 399 + "字字"]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int").repartition(3)
    got = {r.doc_id: r.fingerprint for r in with_fingerprint(table).collect()}
    assert [got[i] for i in range(len(texts))] == [fingerprint(t) for t in texts]
    assert got[0] == got[1] == got[2] == "0" * 32 and got[4] == got[5]
    pairs = spark.createDataFrame([(got[a], got[b]) for a, b in [(4, 5), (4, 6), (8, 9), (4, 7), (4, 3)]], "a string, b string")
    same, edited, unspaced, half, other = [r[0] for r in pairs.select(likeness("a", "b")).collect()]
    assert same == 1 and edited > 0.93 and unspaced > 0.85 and edited > half > 0.65 and 0.3 < other < 0.65


@pytest.mark.parametrize(("radius", "blocks"), [(4, 6), (3, 4), (0, 1)])
def test_near_fingerprints_equal_all_pairs(spark, radius, blocks):
    draw = random.Random(2)
    prints = [draw.getrandbits(128) for _ in range(30)] + [0, 2**128 - 1]
    for p in list(prints):
        for _ in range(draw.randrange(12)):
            prints.append(p ^ sum(1 << b for b in draw.sample(range(128), draw.randrange(7))))
    prints += [prints[0] ^ (1 << b) for b in range(128)] + [prints[1]] * 50
    rows = [(i, f"{p:032x}", None) for i, p in enumerate(prints)]
    table = spark.createDataFrame([*rows, (None, f"{prints[2]:032x}", "x"), (7000, None, "x")], "doc_id long, fingerprint string, first string")
    got = {int(r.fingerprint, 16): (r.n_near, r.first_near) for r in count_near(table, radius, blocks).collect()}
    every = [*enumerate(prints), (None, prints[2])]
    for p in set(prints):
        near = [i for i, q in every if bin(p ^ q).count("1") <= radius]
        assert got[p] == (len(near) - 1, min(i for i in near if i is not None))
    assert len(got) == len(set(prints))


def test_no_fingerprints(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_near(with_fingerprint(none)).collect() == []
    with pytest.raises(ValueError):
        count_near(none.withColumn("fingerprint", F.lit("")), 4, 4)
