"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Each table cuts random Gaussian projections into cells, which form its buckets.  A
query visits buckets in the order of their estimated chance to hold a neighbour, until the
chances add up to a target.  The target is fitted on a sample, so that the search
finds the wanted share of true neighbours; every vector is indexed.  A query that has found too few
by then visits all other buckets as well.  Candidates of all tables are ranked by their exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframe.llm.rows import saved

TABLES = 2
#: Projections of a table; larger ones get more, so that their buckets stay small.
PROJECTIONS = 2
#: Width of a cell in units of the longest vector.
WIDTH = 0.75
CELLS = 12
#: Vectors that a query meets in each table at least, whatever the chances say.
LEAST = 2000
#: Buckets whose chances are worked out at a time.
CHANCES = 4_000_000
#: Part of a query's best score within which rounding could change the order of candidates.
ROUNDING = 1e-9
#: Share of true neighbours that the fitted search finds on the sample.
RECALL = 0.96
SAMPLE = 20_000
SAMPLE_QUERIES = 400
#: Vectors and queries that meet in one task.
BLOCK, QUERY_BLOCK = 20_000, 5_000


def usable(vector: str, size: int | None = None) -> Column:
    """Whether a vector has only finite components and is not zero."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    right = F.size(x) > 0 if size is None else F.size(x) == size
    return F.col(vector).isNotNull() & right & ~F.coalesce(bad, F.lit(True)) & F.exists(x, lambda v: v != 0)


@dataclass(frozen=True)
class Hashing:
    """Random projections of vectors scaled to length 1 at most."""

    directions: np.ndarray  # dimension + 1, tables * projections of each
    offsets: np.ndarray
    longest: float
    similarity: float = 0.5
    target: float = 1.0

    @property
    def projections(self) -> int:
        return self.directions.shape[1] // TABLES

    def project(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Queries are scaled to length 1; vectors get one more component that makes them so.
        The nearest by inner product are then the nearest by distance."""
        length = np.linalg.norm(x, axis=1, keepdims=True)
        x = x / (length if query else self.longest)
        more = np.zeros_like(length) if query else np.sqrt(np.maximum(0, 1 - (length / self.longest) ** 2))
        return np.hstack([x, more]) @ self.directions

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """One bucket per vector and table."""
        cells = np.clip(np.floor((self.project(x, False) + self.offsets) / WIDTH) + CELLS // 2, 0, CELLS - 1).astype(int)
        return cells.reshape(len(x), TABLES, self.projections) @ (CELLS ** np.arange(self.projections))

    def chances(self, q: np.ndarray) -> np.ndarray:
        """Estimated chance per query, table and bucket that a near vector lies there."""
        edges = (np.arange(1, CELLS) - CELLS // 2) * WIDTH - self.offsets[:, None]
        spread = np.sqrt(1 - self.similarity**2)
        z = (edges - self.similarity * self.project(q, True)[:, :, None]) / spread
        below = 1 / (1 + np.exp(-np.clip(1.702 * z, -60, 60)))  # close to the normal distribution
        cells = np.diff(below, axis=2, prepend=0, append=1).reshape(len(q), TABLES, self.projections, CELLS)
        out = cells[:, :, 0]
        for j in range(1, self.projections):
            out = (cells[:, :, j, :, None] * out[:, :, None, :]).reshape(len(q), TABLES, -1)
        return out

    def visits(self, q: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
        """For each query, table and bucket, the chance already covered when its turn comes.

        With the ``sizes`` of all buckets, it is 0 until the query has met enough vectors.
        """
        chances = self.chances(q)
        order = np.argsort(-chances, axis=2, kind="stable")
        ranked = np.take_along_axis(chances, order, 2)
        before = np.empty_like(chances)
        covered = np.cumsum(ranked, 2) - ranked
        if sizes is not None:
            held = np.take_along_axis(np.broadcast_to(sizes, chances.shape), order, 2)
            covered[np.cumsum(held, 2) - held < LEAST] = 0
        np.put_along_axis(before, order, covered, 2)
        return before


def fit_hashing(sample: np.ndarray, longest: float, share: float, k: int, recall: float = RECALL, projections: int = PROJECTIONS, seed: int = 3) -> Hashing:
    """Choose the similarity that buckets are ordered by, and how far to go.

    ``share`` is the sample's part of all vectors: the k-th neighbour among all has rank
    ``k * share`` in the sample.
    """
    rng = np.random.default_rng(seed)
    n = TABLES * projections
    plain = Hashing(rng.normal(size=(sample.shape[1] + 1, n)), rng.uniform(0, WIDTH, n), longest)
    q = sample[:SAMPLE_QUERIES]
    if len(sample) < 2:
        return plain
    rank = min(max(1, round(k * share)), len(sample) - 1)
    scores = q @ sample.T
    scores[np.arange(len(q)), np.arange(len(q))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :rank]
    cosines = np.take_along_axis(scores, near, 1) / np.linalg.norm(q, axis=1, keepdims=True) / longest
    similarity = float(np.clip(np.median(cosines[:, -1]), 0.05, 0.95))
    fitted = Hashing(plain.directions, plain.offsets, longest, similarity)
    before = np.concatenate([fitted.visits(q[i : i + 20]) for i in range(0, len(q), 20)])
    of = fitted.buckets(sample)[near]  # query, neighbour, table
    turn = np.stack([np.take_along_axis(before[:, t], of[:, :, t], 1) for t in range(TABLES)]).min(0)
    return Hashing(plain.directions, plain.offsets, longest, similarity, float(np.quantile(turn, recall)) + 1e-9)


def _ranked(k: int):
    """The k nearest of a block of vectors for each query of a block."""
    def rank(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.drop_duplicates("vec_id").sort_values("vec_id")
        x, ids = np.stack(vectors["vector"].to_numpy()), vectors["vec_id"].to_numpy()
        # Equal vectors share one score; the k + 1 smallest ids of each can be needed.
        _, first, copy = np.unique(np.ascontiguousarray(x).view(np.dtype((np.void, x.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
        order = np.argsort(copy, kind="stable")
        starts = np.searchsorted(copy[order], np.arange(len(first) + 1))
        x = x[first]
        longest = np.linalg.norm(x, axis=1).max()
        out = []
        for at in range(0, len(queries), 500):
            part = queries.iloc[at : at + 500]
            q = np.stack(part["vector"].to_numpy())
            scores = q @ x.T
            # All that could be among the k nearest others, ties at the limit included.
            last = -np.partition(-scores, min(k, len(first) - 1), axis=1)[:, min(k, len(first) - 1)]
            slack = ROUNDING * np.linalg.norm(q, axis=1) * longest
            for query, vector, row, least in zip(part["vec_id"], q, scores, last - slack):
                columns = np.flatnonzero(row >= least)
                members = [order[starts[c] : min(starts[c + 1], starts[c] + k + 1)] for c in columns]
                found = ids[np.concatenate(members)]
                score = np.repeat((x[columns] * vector).sum(1), [len(m) for m in members])
                best = np.lexsort([found, -score])
                best = best[found[best] != query][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": found[best], "score": score[best]}))
        return pd.concat(out)
    return rank


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the k nearest found per query.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows without an id take no part,
    nor do vectors that are null, zero, not finite or of another size than most.
    A query is no neighbour of itself; ties go to the smaller id; rows that repeat an id
    count once.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query"))
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return empty
    rows = rows.filter(F.size("vector") == sizes["size"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    n, longest, n_queries = rows.agg(F.count(F.lit(1)), F.max(norm), F.count_if("query")).first()
    if not n_queries:
        return empty
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    hashing = fit_hashing(np.stack(sample["vector"].to_numpy()), longest, len(sample) / n, k,
                          projections=max(PROJECTIONS, math.ceil(math.log(n / BLOCK, CELLS))))

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(buckets=list(hashing.buckets(np.stack(b["vector"].to_numpy()))))

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, CHANCES // (TABLES * CELLS**hashing.projections))
        for b in batches:
            for at in range(0, len(b), step):
                part = b.iloc[at : at + step]
                query, table, bucket = np.nonzero((hashing.visits(np.stack(part["vector"].to_numpy()), sizes) <= hashing.target) & (sizes > 0))
                yield pd.DataFrame({"table": table, "bucket": bucket, "vec_id": part["vec_id"].to_numpy()[query], "vector": part["vector"].to_numpy()[query]})

    index = rows.select("vec_id", "vector").mapInPandas(indexed, "vec_id long, vector array<double>, buckets array<int>").select(
        F.posexplode("buckets").alias("table", "bucket"), "vec_id", "vector")
    index = saved(index, "neighbours-index")
    # A row per bucket; a larger table has more of them, but always thousands of vectors for each.
    counts = saved(index.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")), "neighbours-blocks")
    blocks = F.broadcast(counts.select("table", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    sizes = np.zeros((TABLES, CELLS**hashing.projections), int)
    for row in counts.collect():
        sizes[row["table"], row["bucket"]] = row["n"]
    keys = ["table", "bucket", "block", "share"]

    def searched(probes: DataFrame, n_queries: int) -> DataFrame:
        """The k nearest in each bucket that a query visits."""
        shares = -(-n_queries // QUERY_BLOCK)
        asked = (probes.join(blocks, ["table", "bucket"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int")))
        held = (index.join(blocks, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
                .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
        return asked.select(*keys, "vec_id", "vector").groupBy(*keys).cogroup(held.select(*keys, "vec_id", "vector").groupBy(*keys)).applyInPandas(
            _ranked(k), "query_id long, vec_id long, score double")

    def nearest(pairs: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    queries = rows.filter("query").select("vec_id", "vector")
    found = saved(nearest(searched(queries.mapInPandas(probed, "table int, bucket int, vec_id long, vector array<double>"), n_queries)), "neighbours-found")
    full = found.filter(F.col("rank") == min(k, n - 1)).select(F.col("query_id").alias("vec_id"))
    few = saved(queries.join(full, "vec_id", "left_anti"), "neighbours-few")
    n_few = few.count()
    if not n_few:
        return found
    # Every vector lies in one bucket of the first table, so these queries meet all vectors.
    everywhere = few.withColumn("table", F.lit(0)).join(blocks.select("table", "bucket"), "table")
    return found.join(few.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").select(found.columns).unionByName(nearest(searched(everywhere, n_few)))
