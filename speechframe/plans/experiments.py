"""Reports over logged language-identification experiments (k-shot trials):
mean F1 with BCa intervals, and paired differences against using all data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators.stats import mean_with_bca
from speechframe.session import output_path
from speechframe.sources.tables import read_table

#: Clips per language compared in the k-shot trials; -1 means all data.
KS = [1, 5, 10, 25, 50, -1]


def _runs(spark, root):
    """Logged trials with retried (identical) rows once."""
    return read_table(spark, root, "kshot_runs").distinct()


def mean_with_bca_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean F1 and 95 % BCa bounds per experiment and k."""
    r = mean_with_bca(_runs(spark, root), "f1", ["experiment", "k"], 0.95)
    return r.select("experiment", "k", "mean", "conf_l", "conf_u")


def k_label(k) -> "F.Column":
    return F.when(k == -1, F.lit("All")).otherwise(k.cast("string"))


def k_order(k) -> "F.Column":
    """Position of k in 1, 5, 10, 25, 50, All."""
    return F.array_position(F.array(*[F.lit(v) for v in KS]), k).cast("int")


def sli_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mean F1 with its 95 % BCa interval per experiment and k, k = -1 shown
    as All and ordered last; written as a summary table."""
    r = mean_with_bca(_runs(spark, root), "f1", ["experiment", "k"], 0.95)
    report = r.select("experiment", k_label(F.col("k")).alias("k_label"), k_order(F.col("k")).alias("k_order"),
                      "n", F.col("mean").alias("mean_f1"), "conf_l", "conf_u")
    path = output_path(spark, out, "sli_report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).orderBy("experiment", "k_order")


def sli_paired_differences(spark: SparkSession, root: str) -> DataFrame:
    """Per repeat, F1 with all data minus F1 with k clips; mean difference,
    BCa bounds and interval width per comparison (All_v_01, ...)."""
    runs = _runs(spark, root)
    full = runs.where(F.col("k") == -1).select("experiment", "i", F.col("f1").alias("f1_all"))
    some = runs.where(F.col("k").isin(*[k for k in KS if k > 0]))
    d = some.join(full, ["experiment", "i"]).select(
        "experiment", F.concat(F.lit("All_v_"), F.lpad(F.col("k").cast("string"), 2, "0")).alias("comparison"),
        (F.col("f1_all") - F.col("f1")).alias("d"))
    r = mean_with_bca(d, "d", ["experiment", "comparison"], 0.95)
    return r.select("experiment", "comparison", "n", F.col("mean").alias("mean_diff"), "conf_l", "conf_u",
                    (F.col("conf_u") - F.col("conf_l")).alias("conf_width"))
