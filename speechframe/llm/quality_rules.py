"""Rule-based quality filter with a robust multivariate outlier test.

Base rules reject documents that are too short or repeat themselves.  The others
are described by a vector of transformed statistics.  Per language and source, a
minimum-covariance-determinant (MCD) estimate gives the centre and scatter of the
bulk, and documents at a large Mahalanobis distance from it are rejected.

Everything is DataFrame functions.  A group's rows never meet in one task: each
concentration step needs only sums and an approximate quantile per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframe.llm.rows import saved, text_or_empty

GAP = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Share of a group's documents that the MCD estimate rests on.
CORE_SHARE = 0.75
#: Makes the covariance of the central 75 % consistent for normal data in five dimensions.
CONSISTENCY = 1.41
CONCENTRATION_STEPS = 3
#: A group's scatter is mixed with that of all groups as if it had so many more documents.
PRIOR_DOCUMENTS = 50.0
#: Squared distance beyond which a document is an outlier: the chi-square quantile
#: (five degrees of freedom) for one in ten million.
CUTOFF = 41.0
#: Smallest standard deviation of each statistic that counts as real spread.  By themselves, 4 % of
#: symbols or 52 % of repeated lines make an otherwise common text an outlier; one repeated line in three does not.
FLOORS = {"log_words": 0.3, "log_word_length": 0.08, "log_symbols": 0.25, "dup_lines": 0.08, "repeats": 0.06}


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Word, symbol and repetition counts of each whole text, beside the columns ``keep``.

    ``n_repeat_words`` counts the words inside 8-word windows that occur twice or
    more in the text, the first occurrence included.  A null text has no words.
    """
    words, grams, ranked, starts = (F.col(c) for c in ("_words", "_grams", "_ranked", "_starts"))
    # Each step is used more than once by the next, so that Spark computes it once per row.
    df = docs.select(*keep, text_or_empty().alias("_text")).select(
        *keep, "_text",
        F.array_remove(F.split("_text", GAP), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD_CHAR)).alias("_lines"),
    )
    n = F.size(words)
    df = df.select(
        *keep,
        n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", GAP, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(n > WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW),
                                       lambda i: F.xxhash64(*[words[i + j] for j in range(WINDOW)]))).alias("_grams"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    df = df.select(*keep, *counts, F.when(
        F.size(F.array_distinct(grams)) < F.size(grams),
        F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))).alias("_ranked"))
    twin = lambda s, k: (((k > 0) & (ranked[F.greatest(k - 1, F.lit(0))]["g"] == s["g"]))
                         | ((k + 1 < F.size(ranked)) & (ranked[F.least(k + 1, F.size(ranked) - 1)]["g"] == s["g"])))
    df = df.select(*keep, *counts, F.array_sort(F.transform(F.filter(ranked, twin), lambda s: s["i"])).alias("_starts"))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a["sum"] + F.least(F.lit(WINDOW), p - a["last"])).alias("sum"), p.alias("last")))
    return df.select(*keep, *counts, F.coalesce(covered["sum"], F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _vector() -> dict[str, Column]:
    words, chars = F.col("n_words"), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "log_words": F.log(words.cast("double")),
        "log_word_length": F.log(chars / words),
        "log_symbols": F.log1p(100.0 * F.col("n_symbols") / chars),
        "dup_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
    }


def _scatter(names: list[str]) -> list[Column]:
    """Mean and covariance aggregates of the statistics."""
    return ([F.count(F.lit(1)).alias("n")] + [F.avg(a).alias(f"m{i}") for i, a in enumerate(names)]
            + [F.covar_pop(a, b).alias(f"c{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])])


def _factorised(estimates: DataFrame, names: list[str]) -> DataFrame:
    """Regularise each covariance and replace it by its Cholesky factor and log-determinant."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    pooled = estimates.agg(*[(F.sum(F.col("n") * F.col(f"c{i}{j}")) / F.sum("n")).alias(f"c{i}{j}") for i, j in pairs]).first()
    df = estimates
    for i, j in pairs:
        target = float(pooled[f"c{i}{j}"] or 0.0)
        mixed = (F.col("n") * F.col(f"c{i}{j}") + PRIOR_DOCUMENTS * target) / (F.col("n") + PRIOR_DOCUMENTS)
        df = df.withColumn(f"c{i}{j}", CONSISTENCY * mixed + (FLOORS[names[i]] ** 2 if i == j else 0.0))
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        df = df.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    return df.withColumn("log_det", sum((2 * F.log(f"l{i}{i}") for i in range(len(names))), F.lit(0.0))).drop(
        *[f"c{i}{j}" for i, j in pairs], "n")


def _distance(df: DataFrame, names: list[str]) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance from the estimate joined to each row."""
    for i, a in enumerate(names):
        solved = sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        df = df.withColumn(f"y{i}", (F.col(a) - F.col(f"m{i}") - solved) / F.col(f"l{i}{i}"))
    return df.withColumn("d2", sum((F.col(f"y{i}") ** 2 for i in range(len(names))), F.lit(0.0)))


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on nullable group keys."""
    right = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = [rows[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return rows.join(right, on, "left").drop(*[f"_{k}" for k in keys])


def robust_estimates(vectors: DataFrame, names: list[str], groups: list[str]) -> DataFrame:
    """Centre and Cholesky factor of the MCD estimate per group.

    Two deterministic starts, distance from the mean and distance from the
    median in units of spread, are each refined by concentration steps: estimate
    from the closest 75 %, measure again.  The start with the smaller determinant wins.
    """
    centre = vectors.groupBy(*groups).agg(
        *[F.avg(a).alias(f"a{i}") for i, a in enumerate(names)],
        *[F.stddev_pop(a).alias(f"s{i}") for i, a in enumerate(names)],
        *[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, a in enumerate(names)])
    spread = lambda i, a: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(FLOORS[a]))
    plain = sum((((F.col(a) - F.col(f"a{i}")) / F.greatest(F.col(f"s{i}"), F.lit(FLOORS[a]))) ** 2 for i, a in enumerate(names)), F.lit(0.0))
    middle = sum((((F.col(a) - F.col(f"q{i}")[1]) / spread(i, a)) ** 2 for i, a in enumerate(names)), F.lit(0.0))
    keys = [*groups, "start"]
    measured = _join_groups(vectors, centre, groups).select(
        *groups, *names, F.posexplode(F.array(plain, middle)).alias("start", "d2"))
    starts = vectors.select(*groups, *names, F.explode(F.array(F.lit(0), F.lit(1))).alias("start"))
    for step in range(CONCENTRATION_STEPS + 1):
        reach = measured.groupBy(*keys).agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("reach"))
        core = _join_groups(measured, reach, keys).filter(F.col("d2") <= F.col("reach"))
        found = saved(core.groupBy(*keys).agg(*_scatter(names)), "quality-scatter")
        estimates = _factorised(found, names)
        if step < CONCENTRATION_STEPS:
            measured = _distance(_join_groups(starts, estimates, keys), names).select(*keys, *names, "d2")
    tightest = estimates.groupBy(*groups).agg(F.min_by("start", F.struct("log_det", "start")).alias("start"))
    return _join_groups(estimates.withColumnRenamed("start", "_of"), tightest, groups).filter("_of = start").drop("_of", "start", "log_det")


def quality_rules(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Score every document: ``doc_id``, the text statistics, ``base_failed``,
    ``distance`` (squared, null if the base rules failed) and ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``.  Null texts count as
    empty and fail the base rules; null languages and sources form groups of
    their own; repeated rows are scored alike; an empty table gives an empty result.
    """
    groups = ["lang", "source"]
    stats = saved(text_statistics(docs, ["doc_id", *groups]).withColumn("base_failed", base_failed()), "quality-statistics")
    names = list(FLOORS)
    vector = _vector()
    vectors = stats.filter(~F.col("base_failed")).select(*groups, *[vector[a].alias(a) for a in names])
    estimates = robust_estimates(vectors, names, groups)
    rows = stats.withColumns({a: F.when(~F.col("base_failed"), vector[a]) for a in names})
    out = _distance(_join_groups(rows, estimates, groups), names)
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("d2").alias("distance"),
        (~F.col("base_failed") & (F.coalesce(F.col("d2"), F.lit(0.0)) <= cutoff)).alias("kept"))
