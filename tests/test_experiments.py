import os

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from speechframe.operators.stats import mean_with_bca
from speechframe.plans import experiments


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bca_matches_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    runs = pd.read_parquet(os.path.join(root, "kshot_runs.parquet")).drop_duplicates()
    got = {(r.experiment, r.k): r for r in experiments.mean_with_bca_report(spark, root).collect()}
    assert len(got) == runs.groupby(["experiment", "k"]).ngroups
    for (e, k), g in runs.groupby(["experiment", "k"]):
        m, lo, hi = bf.bca(g.f1.tolist())
        r = got[(e, k)]
        assert r.mean == pytest.approx(m, abs=1e-12)
        assert r.conf_l == pytest.approx(lo, abs=1e-12) and r.conf_u == pytest.approx(hi, abs=1e-12)


def test_paired_differences_match_python(spark, sf001):
    runs = pd.read_parquet(os.path.join(sf001, "kshot_runs.parquet")).drop_duplicates()
    full = runs[runs.k == -1][["experiment", "i", "f1"]]
    got = {(r.experiment, r.comparison): r for r in experiments.sli_paired_differences(spark, sf001).collect()}
    for k in (1, 5, 10, 25, 50):
        j = runs[runs.k == k].merge(full, on=["experiment", "i"], suffixes=("", "_all"))
        for e, g in j.groupby("experiment"):
            d = (g.f1_all - g.f1).tolist()
            m, lo, hi = bf.bca(d)
            r = got[(e, f"All_v_{k:02d}")]
            assert r.n == len(d) and r.mean_diff == pytest.approx(m, abs=1e-12)
            assert r.conf_l == pytest.approx(lo, abs=1e-12) and r.conf_width == pytest.approx(hi - lo, abs=1e-12)


def test_report_labels_and_constant_group(spark, sf001):
    rep = experiments.sli_report(spark, sf001).toPandas()
    assert set(rep.k_label) <= {"1", "5", "10", "25", "50", "All"}
    assert (rep[rep.k_label == "All"].k_order == 6).all()
    df = spark.createDataFrame([("e", 1, 0.5), ("e", 1, 0.5), ("e", 2, 0.1)], "experiment string, k int, f1 double")
    got = {r.k: r for r in mean_with_bca(df, "f1", ["experiment", "k"]).collect()}
    assert (got[1].mean, got[1].conf_l, got[1].conf_u) == (0.5, 0.5, 0.5)
    assert got[2].conf_l == 0.1


@pytest.mark.parametrize("bins", [2, 7, 256])
def test_quantiles_at_matches_sorted_lists(spark, bins):
    from speechframe.operators.stats import quantiles_at
    rng = np.random.default_rng(11)
    rows, levels = [], []
    for g, n in (("a", 997), ("b", 3), ("c", 1)):
        xs = np.round(rng.normal(size=n), 2)
        xs[: n // 3] = 0.25
        rows += [(g, float(x)) for x in xs]
        levels.append((g, n, float(rng.random()), float(rng.choice([0.0, 1.0, 0.5]))))
    vals = spark.createDataFrame(rows, "g string, x double")
    lv = spark.createDataFrame(levels, "g string, n long, q_lo double, q_hi double")
    got = {r.g: r for r in quantiles_at(vals, ["g"], "x", lv, bins=bins).collect()}
    for g, n, lo, hi in levels:
        xs = [x for gg, x in rows if gg == g]
        assert got[g].x_lo == pytest.approx(bf.quantile7(xs, lo), abs=1e-12)
        assert got[g].x_hi == pytest.approx(bf.quantile7(xs, hi), abs=1e-12)
