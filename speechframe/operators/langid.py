"""Spoken language identification over clip embeddings.

* labels from the clip folder, class weights, centroids and near-duplicates;
* seeded repeated 80/20 splits and k-shot samples, exact in size;
* a deployable classifier (MLlib multinomial logistic regression, saved and
  reloaded as a pipeline);
* the k-shot experiment: the same classifier, class-balanced, over many splits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechframe.functions.joins import join_small
from speechframe.functions.topk import top_k
from speechframe.operators.audio import slice_regions
from speechframe.operators.models import embed

#: Seed of the repeated splits and samples.
DEFAULT_SEED = 20210
#: Clips per language drawn in the k-shot trials; -1 keeps every training clip.
DEFAULT_KS = (1, 5, 10, 25, 50, -1)


def folder_label(path: Column) -> Column:
    """The clip's language: the name of the folder holding the file."""
    parts = F.split(path, "/")
    return F.element_at(parts, -2)


def scan_labelled_clips(paths: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Keep paths of the form ``<root>/<folder>/<name>.wav`` (one folder level,
    lower-case extension); the folder is the label as written.
    Returns ``clip_id, wav_path, lang``."""
    prefix = root.rstrip("/") + "/"
    pattern = "^" + prefix.replace("\\", "\\\\").replace(".", "\\.") + r"([^/]+)/([^/]+)\.wav$"
    p = F.col(path_col)
    return (paths.where(p.rlike(pattern))
            .select(F.regexp_extract(p, pattern, 1).alias("_f"), F.regexp_extract(p, pattern, 2).alias("_n"),
                    p.alias("wav_path"))
            .select(F.concat_ws("/", "_f", "_n").alias("clip_id"), "wav_path", F.col("_f").alias("lang")))


def usable_clips(clips: DataFrame) -> DataFrame:
    """Clips with an embedding, labelled by their folder."""
    return clips.where(F.col("embedding").isNotNull()).select(
        "clip_id", folder_label(F.col("wav_path")).alias("lang"), "embedding")


def language_centroids(clips: DataFrame) -> DataFrame:
    """Per language: clips, element-wise mean embedding, and mean Euclidean
    distance of the clips to it.  The mean is MLlib's ``Summarizer`` (a
    partially aggregated vector sum).  Returns ``lang, n_clips, centroid, spread``."""
    rows = clips.where(F.col("embedding").isNotNull()).select(
        "lang", array_to_vector(F.col("embedding")).alias("_v"), "embedding")
    cent = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n_clips"),
                                    Summarizer.mean(F.col("_v")).alias("_m"))
    cent = cent.select("lang", "n_clips", vector_to_array("_m").alias("centroid"))
    dist = F.sqrt(F.aggregate(F.zip_with("embedding", "centroid", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    spread = join_small(rows.select("lang", "embedding"), cent.select("lang", "centroid"), "lang").groupBy(
        "lang").agg(F.avg(dist).alias("spread"))
    return cent.join(spread, "lang")


def balanced_weights(clips: DataFrame, label: str = "lang") -> DataFrame:
    """Weight ``n / (classes * n_label)`` per row, so every label counts
    equally.  Returns ``clip_id, lang, weight``."""
    per = clips.groupBy(label).agg(F.count(F.lit(1)).alias("_n_l"))
    tot = per.agg(F.sum("_n_l").alias("n"), F.count(F.lit(1)).alias("c")).first()
    n, c = tot["n"] or 0, tot["c"] or 0
    per = per.select(label, (F.lit(float(n)) / (F.lit(float(c)) * F.col("_n_l"))).alias("weight"))
    return join_small(clips.select("clip_id", label), per, label)


def _hash01(*cols: Column) -> Column:
    """A seeded hash of the columns, as a long."""
    return F.xxhash64(*cols)


def repeated_splits(clips: DataFrame, n: int = 100, test_share: float = 0.2, seed: int = DEFAULT_SEED,
                    accuracy: int = 100_000) -> DataFrame:
    """For each repeat ``i`` in ``0..n-1``, exactly ``ceil(test_share * N)``
    test rows, drawn by a seeded hash of ``(seed, i, clip_id)`` without
    replacement and without stratification.

    The cut is found without ranking a whole repeat in one task: an
    approximate quantile of the hash per repeat brackets the cut, rows below
    the bracket are counted, and only the thin bracket is ranked exactly.  Its
    row at the cut then tells test from training rows, which never meet in a
    sort or join.  Returns ``i, clip_id, lang, is_test``.
    """
    base = clips.select("clip_id", "lang")
    n_rows = base.count()
    n_test = math.ceil(test_share * n_rows)
    rep = base.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"), "clip_id", "lang")
    rep = rep.withColumn("_h", _hash01(F.lit(seed), F.col("i"), F.col("clip_id")))
    margin = 4.0 / accuracy
    lo_q = max(0.0, n_test / max(n_rows, 1) - margin)
    hi_q = min(1.0, n_test / max(n_rows, 1) + margin)
    cuts = rep.groupBy("i").agg(F.percentile_approx("_h", [lo_q, hi_q], accuracy).alias("_c")).select(
        "i", F.col("_c")[0].alias("_lo"), F.col("_c")[1].alias("_hi"))
    j = join_small(rep, cuts, "i")
    n_below = j.where(F.col("_h") < F.col("_lo")).groupBy("i").agg(F.count(F.lit(1)).alias("_below"))
    band = j.where((F.col("_h") >= F.col("_lo")) & (F.col("_h") <= F.col("_hi"))).select("i", "clip_id", "_h")
    band = top_k(band, ["i"], [F.col("_h").asc(), F.col("clip_id").asc()], n_test, rank_col="_r")
    band = join_small(band, n_below, "i", "left").where(F.col("_r") <= F.lit(n_test) - F.coalesce("_below", F.lit(0)))
    last = band.groupBy("i").agg(F.max(F.struct("_h", "clip_id")).alias("_last"))
    in_band = F.coalesce(F.struct("_h", "clip_id") <= F.col("_last"), F.lit(False))
    return join_small(j, last, "i", "left").select(
        F.col("i").cast("int").alias("i"), "clip_id", "lang", ((F.col("_h") < F.col("_lo")) | in_band).alias("is_test"))


class NotEnoughClips(ValueError):
    """A language has fewer training clips than a k-shot sample needs."""


def _lowest(rows: DataFrame, k: int, bits: int = 10) -> DataFrame:
    """The rows of each repeat and language that can be among the ``k`` with the lowest hash ``_h``.

    Rows are counted by the leading bits of their hash.  Those beyond the range that holds the k-th drop out before any are sorted.
    """
    # Unlike a plain column, a struct with a null joins with its like.
    rows = rows.withColumns({"_range": F.shiftright("_h", 64 - bits), "_of": F.struct("i", "lang")})
    so_far = Window.partitionBy("_of").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_of", "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(so_far), F.lit(0)))
    ends = sizes.where(F.col("_before") < k).groupBy("_of").agg(F.max("_range").alias("_end"))
    return join_small(rows, ends, "_of").where(F.col("_range") <= F.col("_end")).drop("_of", "_range", "_end")


def kshot_sample(splits: DataFrame, ks=DEFAULT_KS, seed: int = DEFAULT_SEED, check: bool = True) -> DataFrame:
    """Exactly ``k`` training clips per language for each repeat and ``k``
    (distinct clips, seeded by the repeat); ``k < 0`` keeps every training
    clip.  Samples of different ``k`` are nested.  Raises
    :class:`NotEnoughClips` when a language has fewer than ``k`` training rows.
    Returns ``i, k, clip_id, lang``."""
    train = splits.where(~F.col("is_test")).select("i", "clip_id", "lang")
    positive = [k for k in ks if k >= 0]
    if check and positive:
        # Counted over all rows, so that a language whose clips are all test rows counts as having none.
        fewest = splits.groupBy("i", "lang").agg(F.count_if(~F.col("is_test")).alias("n")).agg(F.min("n")).first()[0]
        if fewest is not None and fewest < max(positive):
            raise NotEnoughClips(f"a language has {fewest} training clips, fewer than k = {max(positive)}")
    out = None
    if positive:
        ranked = top_k(_lowest(train.withColumn("_h", _hash01(F.lit(seed), F.col("i"), F.col("clip_id"))), max(positive)),
                       ["i", "lang"], [F.col("_h").asc(), F.col("clip_id").asc()], max(positive), rank_col="_r")
        sized = ranked.select("i", "clip_id", "lang", "_r", F.explode(F.array(*[F.lit(k) for k in positive])).alias("k"))
        out = sized.where(F.col("_r") <= F.col("k")).select("i", "k", "clip_id", "lang")
    if any(k < 0 for k in ks):
        everything = train.select("i", F.lit(-1).alias("k"), "clip_id", "lang")
        out = everything if out is None else out.unionByName(everything)
    return out.select(F.col("i").cast("int").alias("i"), F.col("k").cast("int").alias("k"), "clip_id", "lang")


# -- the deployable classifier ----------------------------------------------------

def classifier_pipeline(n_rows: int, c: float = 1.0, max_iter: int = 1000, weight_col: str | None = None,
                        tol: float = 1e-9) -> Pipeline:
    """Label indexing and multinomial logistic regression with an L2 penalty of
    inverse strength ``c``, an unpenalised intercept and raw features.

    The penalty ``0.5 |w|^2 / c`` against a summed loss equals MLlib's
    ``regParam / 2 |w|^2`` against a mean loss when ``regParam = 1 / (c n)``.
    """
    indexer = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    if weight_col:
        lr.setWeightCol(weight_col)
    return Pipeline(stages=[indexer, lr])


def with_features(clips: DataFrame) -> DataFrame:
    return clips.withColumn("features", array_to_vector(F.col("embedding")))


def fit_classifier(clips: DataFrame, c: float = 1.0, max_iter: int = 1000, balanced: bool = False,
                   tol: float = 1e-9) -> PipelineModel:
    """Fit the classifier on ``clip_id, lang, embedding`` rows."""
    data = with_features(clips)
    n = data.count()
    weight_col = None
    if balanced:
        data = data.join(balanced_weights(clips), ["clip_id", "lang"])
        weight_col = "weight"
    return classifier_pipeline(n, c, max_iter, weight_col, tol).fit(data)


def predict_languages(model: PipelineModel, clips: DataFrame) -> DataFrame:
    """``predicted`` language of each row from a fitted pipeline."""
    labels = model.stages[0].labelsArray[0]
    out = model.stages[-1].transform(with_features(clips))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels))
    return to_label.transform(out)


# -- the k-shot experiment: many classifiers over the same clips -----------------------------

def with_repeats(clips: DataFrame, splits: DataFrame) -> DataFrame:
    """Each clip once, with the repeats in which it is a training and a test
    row.  Returns ``clip_id, lang, embedding, train, test``."""
    of = splits.groupBy("clip_id").agg(F.collect_list(F.when(~F.col("is_test"), F.col("i"))).alias("train"),
                                       F.collect_list(F.when(F.col("is_test"), F.col("i"))).alias("test"))
    return clips.select("clip_id", "lang", "embedding").join(of, "clip_id")


def predict_by_each(models: dict[int, PipelineModel], clips: DataFrame) -> DataFrame:
    """The language that each of several classifiers, named by ``k``, gives each clip, in one pass over
    the clips.  Returns ``k, clip_id, truth, predicted``."""
    out = clips.select("clip_id", F.col("lang").alias("truth"), "embedding")
    told = []
    for k, model in models.items():
        told.append(F.struct(F.lit(k).alias("k"), F.col(f"by {k}").alias("predicted")))
        out = predict_languages(model, out).withColumnRenamed("predicted", f"by {k}").drop(
            "features", "rawPrediction", "probability", "prediction")
    return out.select("clip_id", "truth", F.explode(F.array(*told)).alias("p")).select("p.k", "clip_id", "truth", "p.predicted")


# -- near-duplicate clips ------------------------------------------------------------------

#: Random-hyperplane LSH: bands of bits.  Two clips with cosine 0.999 agree on
#: one bit with probability 1 - acos(0.999) / pi = 0.9858, on a 20-bit band with
#: 0.75, and share at least one of 6 bands with probability 0.9998.  Unrelated
#: clips (cosine near 0) share a band with probability about 6e-6.
LSH_BANDS, LSH_BITS = 6, 20


def _signature_udf(dim: int, bands: int, bits: int, seed: int, cell: float):
    from pyspark.sql.functions import pandas_udf

    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((dim, bands * bits))
    direction = rng.standard_normal(dim)
    direction /= np.linalg.norm(direction)
    weights = (1 << np.arange(bits)).astype(np.int64)

    @pandas_udf(T.StructType([T.StructField("bands", T.ArrayType(T.LongType())),
                              T.StructField("cell", T.LongType())]))
    def signature(emb: pd.Series) -> pd.DataFrame:
        x = np.vstack(emb.to_numpy()).astype(np.float64)
        b = (x @ planes > 0).reshape(len(x), bands, bits).astype(np.int64)
        keys = (b * weights).sum(axis=2) + (np.arange(bands) << bits)
        norms = np.linalg.norm(x, axis=1)
        unit = x / np.where(norms > 0, norms, 1.0)[:, None]
        cells = np.floor(unit @ direction / cell).astype(np.int64)
        return pd.DataFrame({"bands": list(keys), "cell": cells})

    return signature


def near_duplicate_clips(clips: DataFrame, min_cosine: float = 0.999, dim: int | None = None,
                         bands: int = LSH_BANDS, bits: int = LSH_BITS, seed: int = 7) -> DataFrame:
    """Pairs of clips whose embeddings have cosine similarity of at least
    ``min_cosine``.

    Clips with identical embeddings are grouped first (by a hash of the array
    and the array itself); all their pairs are reported, and one
    representative per distinct embedding enters the candidate search, so a
    hot group of copies never forms a hot LSH bucket.  Candidates share a band
    of random-hyperplane signature bits and lie in the same or adjacent cells
    of a random projection of the unit vectors: two unit vectors with cosine
    ``c`` are ``sqrt(2 - 2c)`` apart, so their projections differ by no more
    than that and the cell width loses no qualifying pair while keeping a
    bucket of merely similar clips from pairing all its members.  Every
    candidate's cosine is then computed exactly.
    Returns ``clip_a, clip_b, lang_a, lang_b, cosine``.
    """
    rows = clips.where(F.col("embedding").isNotNull()).select("clip_id", "lang", "embedding")
    rows = rows.withColumn("_e", F.xxhash64("embedding"))
    distinct = rows.groupBy("_e", "embedding").agg(F.min("clip_id").alias("_rep"))
    members = rows.join(distinct.select("_e", "embedding", "_rep"), ["_e", "embedding"]).select(
        "clip_id", "lang", "_rep")

    if dim is None:
        first = rows.select(F.size("embedding")).first()
        dim = first[0] if first else 0
    width = math.sqrt(max(2.0 - 2.0 * min_cosine, 0.0)) or 1e-9
    sig = _signature_udf(dim, bands, bits, seed, width)
    signed = distinct.select("_rep", sig(F.col("embedding")).alias("_sig"))
    keyed = signed.select("_rep", F.col("_sig.cell").alias("_cell"), F.explode("_sig.bands").alias("_band"))
    a = keyed.select(F.col("_rep").alias("ra"), "_band", "_cell")
    b = keyed.select(F.col("_rep").alias("rb"), "_band",
                     F.explode(F.array(F.col("_cell") - 1, F.col("_cell"), F.col("_cell") + 1)).alias("_cell"))
    cand = a.join(b, ["_band", "_cell"]).where(F.col("ra") < F.col("rb")).select("ra", "rb").distinct()
    emb = distinct.select("_rep", "embedding")
    ea = emb.select(F.col("_rep").alias("ra"), F.col("embedding").alias("va"))
    eb = emb.select(F.col("_rep").alias("rb"), F.col("embedding").alias("vb"))

    def dot(u, v):
        return F.aggregate(F.zip_with(u, v, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0),
                           lambda acc, t: acc + t)

    cos = dot("va", "vb") / (F.sqrt(dot("va", "va")) * F.sqrt(dot("vb", "vb")))
    near = (cand.join(ea, "ra").join(eb, "rb").select("ra", "rb", cos.alias("cosine"))
            .where(F.col("cosine") >= min_cosine))
    ma = members.select(F.col("clip_id").alias("clip_x"), F.col("lang").alias("lang_x"), F.col("_rep").alias("ra"))
    mb = members.select(F.col("clip_id").alias("clip_y"), F.col("lang").alias("lang_y"), F.col("_rep").alias("rb"))
    across = near.join(ma, "ra").join(mb, "rb").select("clip_x", "clip_y", "lang_x", "lang_y", "cosine")
    same = (members.select(F.col("clip_id").alias("clip_x"), F.col("lang").alias("lang_x"), "_rep")
            .join(members.select(F.col("clip_id").alias("clip_y"), F.col("lang").alias("lang_y"), "_rep"), "_rep")
            .where(F.col("clip_x") < F.col("clip_y"))
            .select("clip_x", "clip_y", "lang_x", "lang_y", F.lit(1.0).alias("cosine")))
    pairs = across.unionByName(same)
    swap = F.col("clip_x") > F.col("clip_y")
    return pairs.select(
        F.when(swap, F.col("clip_y")).otherwise(F.col("clip_x")).alias("clip_a"),
        F.when(swap, F.col("clip_x")).otherwise(F.col("clip_y")).alias("clip_b"),
        F.when(swap, F.col("lang_y")).otherwise(F.col("lang_x")).alias("lang_a"),
        F.when(swap, F.col("lang_x")).otherwise(F.col("lang_y")).alias("lang_b"),
        "cosine")


def classify_regions(regions: DataFrame, audio16: DataFrame, model: PipelineModel, encoder_factory,
                     pre_pad_ms: int = 250, tier: str = "_sli") -> DataFrame:
    """Language of each speech region: the region's audio, padded before its
    start, is embedded and classified; the label is written with the
    region's unpadded bounds.

    ``regions``: ``recording_id, annotation_id, start_ms, end_ms``; ``audio16``:
    mono 16 kHz chunks.  Returns ``recording_id, tier, start_ms, end_ms, value``.
    """
    cut = slice_regions(regions, audio16, pre_pad_ms)
    embedded = cut.where(F.size("samples") > 0).select(
        "recording_id", "annotation_id", embed(F.col("samples"), encoder_factory).alias("embedding"))
    predicted = predict_languages(model, embedded.withColumn("lang", F.lit(None).cast("string")))
    bounds = regions.select("recording_id", "annotation_id", "start_ms", "end_ms").distinct()
    return predicted.join(bounds, ["recording_id", "annotation_id"]).select(
        "recording_id", F.lit(tier).alias("tier"), "start_ms", "end_ms", F.col("predicted").alias("value"))
