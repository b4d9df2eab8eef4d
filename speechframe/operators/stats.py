"""Interval estimates over grouped scores.

``mean_with_bca`` gives each group's mean and a bias-corrected accelerated
(BCa, Efron 1987) interval, treating the group's rows as the bootstrap
replicates.  The moments are aggregates; the normal CDF and its inverse run
in a vectorised pandas UDF on one row per group; the quantile at the
group-specific level is read from cumulative counts over bins of each
group's values, so no group is ever sorted in one task as a whole.
"""

from __future__ import annotations

from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_N = NormalDist()


@pandas_udf(T.StructType([T.StructField("p_lo", T.DoubleType()), T.StructField("p_hi", T.DoubleType())]))
def _bca_levels(share_below: pd.Series, s2: pd.Series, s3: pd.Series, level: pd.Series) -> pd.DataFrame:
    lo, hi = [], []
    for b, u2, u3, lv in zip(share_below, s2, s3, level):
        if u2 is None or pd.isna(u2) or u2 <= 0 or b <= 0 or b >= 1:
            lo.append(None)
            hi.append(None)
            continue
        z0 = _N.inv_cdf(b)
        a = u3 / (6.0 * u2 ** 1.5)
        out = []
        for q in ((1 - lv) / 2, 1 - (1 - lv) / 2):
            z = _N.inv_cdf(q)
            out.append(_N.cdf(z0 + (z0 + z) / (1 - a * (z0 + z))))
        lo.append(out[0])
        hi.append(out[1])
    return pd.DataFrame({"p_lo": lo, "p_hi": hi})


#: Bins per group for locating order statistics (approximately equal-frequency).
QUANTILE_BINS = 256


def quantiles_at(values: DataFrame, group: list[str], value: str, levels: DataFrame,
                 bins: int = QUANTILE_BINS, accuracy: int = 100_000) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group at per-group
    levels.  ``levels`` holds the group columns, ``n`` (rows of the group) and
    one or more ``q_*`` level columns.  Position ``1 + (n - 1) q`` between order
    statistics, as in the usual sample quantile (type 7).

    Order statistics are found in two steps so that no group is ranked whole
    in one task: approximate equal-frequency bin edges per group place each
    distinct value in one of ``bins`` bins; cumulative counts over the bins
    (a window over at most ``bins`` rows per group) locate the bin holding
    each wanted position; only those bins' distinct values are ranked.
    Returns the group columns with ``x_*`` for each ``q_*``."""
    qcols = [c for c in levels.columns if c.startswith("q_")]
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    fractions = [i / bins for i in range(1, bins)]
    edges = values.groupBy(*group).agg(F.percentile_approx(value, fractions, accuracy).alias("_edges"))
    binned = counts.join(edges, group).withColumn(
        "_bin", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    per_bin = binned.groupBy(*group, "_bin").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    per_bin = per_bin.withColumn("_bhi", F.sum("_bc").over(w)).withColumn("_blo", F.col("_bhi") - F.col("_bc"))
    targets = levels.select(*group, F.explode(F.array(*[
        F.struct(F.lit(q).alias("q"), (F.lit(1.0) + (F.col("n") - 1) * F.col(q)).alias("pos")) for q in qcols
    ])).alias("_t")).select(*group, "_t.q", "_t.pos").where(F.col("pos").isNotNull())
    needed = targets.select(*group, "q", "pos", F.explode(F.array(
        F.floor("pos").cast("long"), F.ceil("pos").cast("long"))).alias("_j")).distinct()
    located = (needed.join(per_bin, group)
               .where((F.col("_j") > F.col("_blo")) & (F.col("_j") <= F.col("_bhi")))
               .select(*group, "q", "pos", "_j", "_bin", "_blo"))
    wanted_bins = located.select(*group, "_bin").distinct()
    inside = binned.join(wanted_bins, [*group, "_bin"], "left_semi")
    wb = Window.partitionBy(*group, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_hi", F.sum("_c").over(wb)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    picked = (located.join(ranked, [*group, "_bin"])
              .where((F.col("_j") - F.col("_blo") > F.col("_lo")) & (F.col("_j") - F.col("_blo") <= F.col("_hi")))
              .select(*group, "q", "pos", "_j", F.col(value).alias("_x")))
    interp = picked.groupBy(*group, "q", "pos").agg(
        F.min_by("_x", "_j").alias("_x1"), F.max_by("_x", "_j").alias("_x2"))
    interp = interp.select(*group, "q", (F.col("_x1") + (F.col("pos") - F.floor("pos")) * (F.col("_x2") - F.col("_x1")))
                           .alias("_v"))
    return interp.groupBy(*group).pivot("q", qcols).agg(F.first("_v")).select(
        *group, *[F.col(q).alias("x_" + q[2:]) for q in qcols])


def mean_with_bca(df: DataFrame, value: str, group: list[str], level: float = 0.95) -> DataFrame:
    """Mean and BCa interval of ``value`` per group; a constant group returns
    its value for all three.  Returns the group columns with ``n, mean,
    conf_l, conf_u``."""
    x = df.select(*group, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    counts = x.groupBy(*group, "_x").agg(F.count(F.lit(1)).alias("_c"))
    moments = counts.groupBy(*group).agg(
        F.sum("_c").alias("n"), (F.sum(F.col("_x") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    u = F.col("mean") - F.col("_x")
    spread = counts.join(moments.select(*group, "mean"), group).groupBy(*group).agg(
        F.sum(F.when(F.col("_x") < F.col("mean"), F.col("_c")).otherwise(0)).alias("_below"),
        F.sum(F.col("_c") * u * u).alias("_s2"), F.sum(F.col("_c") * u * u * u).alias("_s3"))
    g = moments.join(spread, group)
    g = g.withColumn("_lv", _bca_levels(F.col("_below") / F.col("n"), F.col("_s2"), F.col("_s3"), F.lit(level)))
    levels = g.select(*group, "n", F.col("_lv.p_lo").alias("q_lo"), F.col("_lv.p_hi").alias("q_hi"))
    bounds = quantiles_at(x, group, "_x", levels)
    constant = F.col("_min") == F.col("_max")
    return g.join(bounds, group, "left").select(
        *group, "n", F.when(constant, F.col("_min")).otherwise(F.col("mean")).alias("mean"),
        F.when(constant, F.col("_min")).otherwise(F.col("x_lo")).alias("conf_l"),
        F.when(constant, F.col("_max")).otherwise(F.col("x_hi")).alias("conf_u"))
