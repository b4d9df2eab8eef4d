"""Mix documents so that their domains reach target shares of all words.

A classifier fitted on labelled documents gives each document a chance for every
domain.  Each document then gets a rate, the number of times to use it, such that the expected words
per domain meet the targets.  The rates solve a least-squares problem by projected
gradient descent; a step needs only one total per domain from the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.features import feature_matrix
from speechframe.llm.rows import row_key, saved

#: Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 20_000
PENALTY = 1e-3
MAX_STEPS = 50
TOLERANCE = 1e-4
#: Steps after which the rates are stored, so that a later step does not repeat the earlier ones.
STORED_STEPS = 8


def fit_domains(x: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multinomial logistic regression by Newton's method: means, scales and weights."""
    if not len(x):
        return np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros((x.shape[1] + 1, n))
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-3)
    z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    w = np.zeros((z.shape[1], n))
    hit = np.eye(n)[y]
    for _ in range(20):
        p = _softmax(z @ w)
        gradient = z.T @ (p - hit) / len(z) + PENALTY * w
        h = np.block([[(z * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ z / len(z) for b in range(n)] for a in range(n)])
        step = np.linalg.solve(h + PENALTY * np.eye(len(h)), gradient.T.ravel()).reshape(n, -1).T
        w -= step
        if np.abs(step).max() < 1e-5:
            break
    return mean, scale, w


def _softmax(s: np.ndarray) -> np.ndarray:
    e = np.exp(s - s.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def domain_rates(rates: np.ndarray, posteriors: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates after the given gradient steps, never under ``least``."""
    for g in steps:
        rates = np.maximum(least, rates - posteriors @ g)
    return rates


def mixing_rates(docs: DataFrame, labels: DataFrame, shares: dict[int, float], total: float | None = None, least: float = 0.0,
                 features: Callable[[pa.Array], np.ndarray] = feature_matrix) -> DataFrame:
    """``doc`` (the row's key), ``doc_id``, ``n_words``, ``posteriors`` and ``rate`` of every document.

    ``labels`` has ``doc_id`` and ``domain``; ``shares`` the wanted share of words per domain.
    By default the total is the smallest at which no domain has to shrink.  Null and empty
    texts have no words, so they keep the rate that their posteriors give; a domain that no document can
    belong to stays short of its target, which ``reached_shares`` shows.  No rate falls under ``least``: with 1, every document stays.
    ``features`` turns texts into the numbers that the classifier sees.
    """
    domains = sorted(shares)
    wanted = np.array([shares[d] for d in domains]) / sum(shares.values())
    picked = (labels.filter(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", F.col("domain").cast("int")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(MAX_LABELLED))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("domain"), pa.array(list(features(b.column("text"))), pa.list_(pa.float64()))], ["domain", "features"])

    sample = docs.join(F.broadcast(picked), "doc_id").select("domain", "text").mapInArrow(measured, "domain int, features array<double>").toArrow()
    x = np.array(sample["features"].to_pylist(), dtype=float).reshape(len(sample), features(pa.array([""])).shape[1])
    y = np.searchsorted(domains, sample["domain"].to_numpy())
    order = np.lexsort([*x.T, y]) if len(x) else []
    mean, scale, w = fit_domains(x[order], y[order], len(domains))

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            f = features(b.column("text"))
            p = _softmax(np.hstack([(f - mean) / scale, np.ones((len(f), 1))]) @ w) if len(f) else np.zeros((0, len(domains)))
            n = [len((t or "").split()) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("print"), pa.array(n, pa.int64()), pa.array(list(p), pa.list_(pa.float64()))], ["id", "print", "n_words", "posteriors"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    table = saved(docs.select(row_key().alias("doc"), "text").select("doc.*", "text").mapInArrow(
        classified, f"id {kind}, print int, n_words long, posteriors array<double>").withColumn("rate", F.lit(max(1.0, least))), "mixing-posteriors")

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected words per domain at the current rates, and how they respond to a step."""
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    p, n = np.stack(b.column("posteriors").to_numpy(zero_copy_only=False)), b.column("n_words").to_numpy()
                    rates = domain_rates(b.column("rate").to_numpy(), p, steps, least)
                    sums = np.concatenate([(n * rates) @ p, ((p * n[:, None]).T @ p).ravel()])
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums)), pa.int32()), pa.array(sums)], ["i", "x"])
        rows = table.select("n_words", "posteriors", "rate").mapInArrow(added, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()  # one per domain and pair
        sums = np.zeros(len(domains) * (len(domains) + 1))
        for row in rows:
            sums[row["i"]] = row["x"]
        return sums[: len(domains)], sums[len(domains) :].reshape(len(domains), -1)

    def rated(steps: list[np.ndarray]) -> DataFrame:
        """The table with its rates after the steps."""
        def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                p = np.stack(b.column("posteriors").to_numpy(zero_copy_only=False)) if b.num_rows else np.zeros((0, len(domains)))
                yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(domain_rates(b.column("rate").to_numpy(), p, steps, least))], b.schema.names)
        return table.mapInArrow(moved, table.schema)

    steps: list[np.ndarray] = []
    now, response = totals(steps)
    target = wanted * (total if total is not None else float(np.max(now / np.maximum(wanted, 1e-12))))
    # Residuals are measured in the metric of the response, in which a step of length one is safe.
    metric = np.linalg.pinv(response, rcond=1e-9)
    for _ in range(MAX_STEPS):
        if np.abs(now - target).max() <= TOLERANCE * max(target.sum(), 1e-12):
            break
        steps = [*steps, metric @ (now - target)]
        if len(steps) == STORED_STEPS:
            table, steps = saved(rated(steps), "mixing-rates"), []
        now, _ = totals(steps)
    return rated(steps).select(F.struct("id", "print").alias("doc"), F.col("id").alias("doc_id"), "n_words", "posteriors", "rate")


def reached_shares(rates: DataFrame, shares: dict[int, float]) -> DataFrame:
    """``domain``, ``wanted`` and ``reached`` share of words under the rates, one row per domain.

    They differ where the documents cannot meet a target, for want of a domain or of room above the least rate.
    """
    domains = sorted(shares)
    words = rates.select("n_words", "rate", F.posexplode("posteriors").alias("i", "chance")).groupBy("i").agg(F.sum(F.col("chance") * F.col("rate") * F.col("n_words")).alias("n"))
    wanted = rates.sparkSession.createDataFrame([(i, d, shares[d] / sum(shares.values())) for i, d in enumerate(domains)], "i int, domain int, wanted double")
    every = wanted.join(words, "i", "left").withColumn("n", F.coalesce("n", F.lit(0.0)))
    total = every.agg(F.sum("n").alias("total"))  # one row
    return every.join(F.broadcast(total)).select("domain", "wanted", F.coalesce(F.try_divide("n", "total"), F.lit(0.0)).alias("reached"))


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Use each document as often as its rate says: the whole part always, the rest by a fixed hash of its id."""
    use = rates.groupBy(F.col("doc").alias("_doc")).agg(F.first("rate").alias("_rate"))
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("_key")).join(use, F.col("_key") == F.col("_doc"))
    chance = F.pmod(F.xxhash64("_key", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.col("_rate") + chance).cast("int")
    return rows.filter(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).select("row.*")
