"""Quality scores learnt from preferences between documents (Bradley-Terry).

A document of label 1 is preferred to one of label 0.  The model gives each
document a strength ``w . x``; the chance that i beats j is the logistic function
of the difference.  A quantile of the strengths then divides good from poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.llm.features import SIZE, feature_matrix, with_features

#: Labelled documents that the model is fitted on, at most.
MAX_LABELLED = 20_000
#: Pairs compared for each document of the rarer label.
PAIRS_EACH = 50
MAX_PAIRS = 200_000
PENALTY = 1e-3
#: Scores from here on predict label 1.
THRESHOLD = 0.7


@dataclass(frozen=True)
class PreferenceModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float  # strength that maps to THRESHOLD

    def score(self, x: np.ndarray) -> np.ndarray:
        strength = ((x - self.mean) / self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = MAX_LABELLED) -> DataFrame:
    """Features and ``quality`` of at most ``size`` labelled documents, the same ones on every run."""
    picked = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(size))
    texts = docs.join(F.broadcast(picked), "doc_id").select("quality", "text")  # at most `size` ids
    return texts.mapInArrow(with_features, "quality int, features array<double>")


def fit_preferences(x: np.ndarray, y: np.ndarray, seed: int = 7) -> PreferenceModel:
    """Fit the strengths by Newton's method on the logistic loss of feature differences.

    If only one label occurs there is nothing to prefer: every document then
    scores as that label.
    """
    good, poor = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    mean, scale = (x.mean(0), np.maximum(x.std(0), 1e-3)) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    if not len(good) or not len(poor):
        return PreferenceModel(mean, scale, np.zeros(x.shape[1]), -10.0 if len(good) or not len(x) else 10.0)
    z = (x - mean) / scale
    rng = np.random.default_rng(seed)
    n = min(MAX_PAIRS, PAIRS_EACH * max(min(len(good), len(poor)), 20))
    diff = z[rng.choice(good, n)] - z[rng.choice(poor, n)]
    w = np.zeros(z.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(np.clip(diff @ w, -500, 500)))
        gradient = diff.T @ p / n - PENALTY * w
        hessian = (diff * (p * (1 - p))[:, None]).T @ diff / n + PENALTY * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    strength = z @ w
    # The quantile that leaves as many documents above as have label 1, midway to the next one.
    order = np.sort(strength)
    k = len(poor)
    return PreferenceModel(mean, scale, w, float((order[k - 1] + order[k]) / 2))


def train_preferences(docs: DataFrame, labels: DataFrame, size: int = MAX_LABELLED) -> PreferenceModel:
    rows = labelled_sample(docs, labels, size).toArrow()  # `size` rows at most
    x = np.array(rows["features"].to_pylist(), dtype=float).reshape(-1, SIZE)
    order = np.lexsort([*x.T, rows["quality"].to_numpy()]) if len(rows) else []
    return fit_preferences(x[order], rows["quality"].to_numpy()[order])


def score_quality(docs: DataFrame, model: PreferenceModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and each document's ``score`` from 0 to 1; null texts score as empty ones."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(model.score(feature_matrix(b.column(b.num_columns - 1))))], [*b.schema.names[:-1], "score"])

    rows = docs.select(*keep, "text")
    schema = rows.select(*keep, F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(scored, schema)
