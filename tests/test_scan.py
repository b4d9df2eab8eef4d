import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from speechframe.functions import scan


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    rows = []
    for key, n in (("hot", 200), ("a", 7), ("b", 1)):
        idx = np.sort(rng.choice(10_000, n, replace=False))
        for i in idx:
            v = None if rng.random() < 0.3 else int(rng.integers(0, 50))
            rows.append((key, int(i), v))
    return rows, spark.createDataFrame(rows, "k string, pos long, v long")


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["k", "pos", "v"]).sort_values(["k", "pos"])
    g = pdf.groupby("k")
    pdf["last"] = g.v.transform(lambda s: s.ffill())
    pdf["last_before"] = g.v.transform(lambda s: s.ffill().shift())
    pdf["sum"] = g.v.transform(lambda s: s.fillna(0).cumsum())
    pdf["max_before"] = g.v.transform(lambda s: s.cummax().shift().ffill())
    pdf["prev"] = g.v.shift()
    pdf["next"] = g.v.shift(-1)
    return pdf.set_index(["k", "pos"])


def _val(x):
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else int(x)


@pytest.mark.parametrize("block", [1, 3, 100_000])
def test_block_scans_equal_plain_windows(data, block):
    rows, df = data
    want = _expected(rows)
    d = scan.with_block(df, "pos", block)
    d = scan.running_last(d, ["k"], "pos", F.col("v"), "last", before="last_before")
    d = scan.running_sums(d, ["k"], "pos", {"sum": F.col("v")})
    d = scan.running_max(d, ["k"], "pos", F.col("v"), "max_before", inclusive=False)
    d = scan.neighbours(d, ["k"], "pos", F.col("v"), "prev", F.col("v"), "next")
    got = d.toPandas().set_index(["k", "pos"]).sort_index()
    for col in ("last", "last_before", "sum", "max_before", "prev", "next"):
        for key in want.index:
            assert _val(got.loc[key, col]) == _val(want.loc[key, col]), (col, key)
