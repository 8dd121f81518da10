"""K-means and mini-batch k-means training.

Each trainer is a short driver loop over distributed passes. A pass assigns every row
to its nearest centroid and folds the rows into per-centroid totals inside the tasks
(``cluster_stats``); only k totals come back. Every round starts a fresh plan from the
persisted input and the broadcast centroids, so lineage never grows.

Stop rules, as chosen by :func:`fit`: a fixed number of rounds when ``iterations > 0``,
else a change of the residual sum of squares of at most ``rss_tolerance`` when that is
positive, else no centroid turning by more than ``min_cosine`` (cosine of old and new).
Open-ended rules stop after ``max_iterations`` rounds and report ``converged=False``.

Lloyd rounds drop centroids that receive no rows (``on_empty="drop"``); mini-batch rounds
keep them unchanged (``on_empty="keep"``). Cluster ids are never renumbered.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectag.operators.assign import ClusterStats, assign_clusters, cluster_stats
from vectag.operators.model import Centroids
from vectag.operators.sampling import init_centroids, sample_batches


@dataclass
class TrainingResult:
    """Final centroids, their sizes over the full input, and per-round history."""

    centroids: Centroids
    sizes: np.ndarray | None
    rounds: int
    converged: bool
    history: list[dict] = field(default_factory=list)

    def table(self, spark, with_size: bool = True, with_weight: bool = False,
              with_status: bool = False) -> DataFrame:
        """The final centroids as a small table, one row per centroid."""
        c = self.centroids
        fields = [T.StructField("cluster_id", T.IntegerType(), False),
                  T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False)]
        if with_size:
            fields.append(T.StructField("size", T.LongType(), False))
        if with_weight:
            fields.append(T.StructField("weight", T.LongType(), False))
        if with_status:
            fields += [T.StructField("rounds", T.IntegerType(), False),
                       T.StructField("converged", T.BooleanType(), False)]
        rows = []
        for i in range(c.k):
            row = [int(c.ids[i]), [float(x) for x in c.matrix[i]]]
            if with_size:
                row.append(int(self.sizes[i]))
            if with_weight:
                row.append(int(c.weights[i]))
            if with_status:
                row += [int(self.rounds), bool(self.converged)]
            rows.append(tuple(row))
        return spark.createDataFrame(rows, T.StructType(fields))

    def history_table(self, spark) -> DataFrame:
        """One row per round: iteration, k, rss and min_cosine (null where not computed)."""
        schema = T.StructType([
            T.StructField("iteration", T.IntegerType(), False),
            T.StructField("k", T.IntegerType(), False),
            T.StructField("rss", T.DoubleType(), True),
            T.StructField("min_cosine", T.DoubleType(), True),
        ])
        rows = [(h["iteration"], h["k"], h["rss"], h["min_cosine"]) for h in self.history]
        return spark.createDataFrame(rows, schema)


def _min_cosine(old: Centroids, new: Centroids) -> float | None:
    """Least cosine between old and new values of centroids present in both; None if
    no pair has a defined cosine (a zero vector gives no value)."""
    common, oi, ni = np.intersect1d(old.ids, new.ids, return_indices=True)
    if len(common) == 0:
        return None
    a, b = old.matrix[oi], new.matrix[ni]
    dotp = np.zeros(len(common))
    na = np.zeros(len(common))
    nb = np.zeros(len(common))
    for j in range(a.shape[1]):
        dotp += a[:, j] * b[:, j]
        na += a[:, j] * a[:, j]
        nb += b[:, j] * b[:, j]
    denom = np.sqrt(na) * np.sqrt(nb)
    ok = denom != 0
    if not ok.any():
        return None
    return float(np.min(dotp[ok] / denom[ok]))


def _rule(iterations: int, rss_tolerance: float) -> str:
    if iterations > 0:
        return "fixed"
    if rss_tolerance > 0:
        return "rss"
    return "cosine"


def _stop(rule: str, r: int, iterations: int, rss: float, prev: float, tol: float,
          min_cos: float | None, threshold: float) -> bool:
    if rule == "fixed":
        return r >= iterations
    if rule == "rss":
        return abs(rss - prev) <= tol
    return min_cos is None or min_cos >= threshold


@contextmanager
def _persisted(df: DataFrame):
    """``df`` kept in memory, or on disk where that is short, for the length of a training run."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def lloyd_update(centroids: Centroids, stats: ClusterStats, on_empty: str = "drop") -> Centroids:
    """Centroids with members become their members' mean; empty ones are dropped or kept."""
    means = stats.means()
    has = stats.counts > 0
    matrix = np.where(has[:, None], means, centroids.matrix)
    out = Centroids(centroids.ids, matrix, stats.counts)
    return out.subset(has) if on_empty == "drop" else out


def minibatch_update(centroids: Centroids, stats: ClusterStats, rule: str = "running") -> Centroids:
    """Fold one batch into the centroids.

    ``running``: a centroid c with weight w receiving m rows summing to s becomes
    ``(w*c + s) / (w + m)`` and w becomes ``w + m`` (per-centroid learning rate 1/count).
    ``batch_mean``: a centroid receiving rows becomes their mean, with weight m.
    Centroids receiving nothing keep their value (and, for ``running``, their weight;
    for ``batch_mean`` the weight is 0).
    """
    m = stats.counts.astype(np.float64)
    has = m > 0
    if rule == "running":
        w = centroids.weights.astype(np.float64)
        with np.errstate(invalid="ignore", divide="ignore"):
            upd = (w[:, None] * centroids.matrix + stats.sums) / (w + m)[:, None]
        matrix = np.where(has[:, None], upd, centroids.matrix)
        weights = centroids.weights + stats.counts
    elif rule == "batch_mean":
        matrix = np.where(has[:, None], stats.means(), centroids.matrix)
        weights = stats.counts.copy()
    else:
        raise ValueError(f"unknown update rule {rule!r}")
    return Centroids(centroids.ids, matrix, weights)


def kmeans(vectors: DataFrame, init: Centroids, iterations: int = 0, rss_tolerance: float = 0.0,
           min_cosine: float = 0.8, max_iterations: int = 100, metric: str = "euclidean",
           on_empty: str = "drop", vec_col: str = "vec") -> TrainingResult:
    """Lloyd k-means from ``init`` with the stop rule picked by the arguments.

    One full pass per round. The pass that assigns rows to the round's new centroids
    also yields the round's residual sum of squares and, after the last round, the
    final cluster sizes, so a run of r rounds costs r + 1 passes.
    """
    with _persisted(vectors.select(F.col(vec_col).alias("vec"))) as data:
        return _kmeans(data, init, iterations, rss_tolerance, min_cosine, max_iterations, metric, on_empty)


def _kmeans(data, init, iterations, rss_tolerance, min_cosine, max_iterations, metric, on_empty="drop"):
    """The rounds of :func:`kmeans` over cached vectors."""
    rule = _rule(iterations, rss_tolerance)
    limit = iterations if rule == "fixed" else max_iterations
    current = init
    stats = cluster_stats(data, current, "vec", metric)
    prev_rss = float("inf")
    history, converged, r = [], rule == "fixed", 0
    for r in range(1, limit + 1):
        new = lloyd_update(current, stats, on_empty)
        new_stats = cluster_stats(data, new, "vec", metric)
        rss = float(new_stats.rss.sum())
        min_cos = _min_cosine(current, new)
        history.append({"iteration": r, "k": new.k, "rss": rss, "min_cosine": min_cos})
        stop = _stop(rule, r, iterations, rss, prev_rss, rss_tolerance, min_cos, min_cosine)
        current, stats, prev_rss = new, new_stats, rss
        if stop:
            converged = True
            break
    current = Centroids(current.ids, current.matrix, stats.counts)
    return TrainingResult(current, stats.counts.copy(), r, converged, history)


def minibatch_kmeans(vectors: DataFrame, init: Centroids, batch_size: int, seed: int = 42,
                     iterations: int = 0, rss_tolerance: float = 0.0, min_cosine: float = 0.8,
                     max_iterations: int = 100, update: str = "running", metric: str = "euclidean",
                     final_sizes: bool = True, id_col: str = "id",
                     vec_col: str = "vec") -> TrainingResult:
    """Mini-batch k-means: each round samples ``batch_size`` rows (seeded by round,
    counting from 1), assigns them and folds them into the centroids with ``update``.

    Batches are drawn ahead, ten rounds per scan, and kept until used. Each is assigned and
    summed by a distributed pass. The RSS rule needs a full pass per round; the other rules
    touch the full input only for the final sizes.
    """
    with _persisted(vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))) as data:
        return _minibatch_kmeans(data, init, batch_size, seed, iterations, rss_tolerance, min_cosine,
                                 max_iterations, update, metric, final_sizes)


def _minibatch_kmeans(data, init, batch_size, seed, iterations, rss_tolerance, min_cosine,
                      max_iterations, update="running", metric="euclidean", final_sizes=True):
    """The rounds of :func:`minibatch_kmeans` over cached rows."""
    rule = _rule(iterations, rss_tolerance)
    limit = iterations if rule == "fixed" else max_iterations
    n = data.count()
    current = init
    prev_rss = float("inf")
    history, converged, r = [], rule == "fixed", 0
    batches, drawn = None, []
    stats = None
    for r in range(1, limit + 1):
        if r not in drawn:
            if batches is not None:
                batches.unpersist()
            drawn = list(range(r, min(limit, r + 9) + 1))
            batches = sample_batches(data, batch_size, seed, drawn, n)
        bstats = cluster_stats(batches.where(F.col("round") == r), current, "vec", metric)
        new = minibatch_update(current, bstats, update)
        rss = None
        if rule == "rss":
            stats = cluster_stats(data, new, "vec", metric)
            rss = float(stats.rss.sum())
        min_cos = _min_cosine(current, new)
        history.append({"iteration": r, "k": new.k, "rss": rss, "min_cosine": min_cos})
        stop = _stop(rule, r, iterations, rss if rss is not None else 0.0, prev_rss,
                     rss_tolerance, min_cos, min_cosine)
        current = new
        prev_rss = rss if rss is not None else prev_rss
        if stop:
            converged = True
            break
    if batches is not None:
        batches.unpersist()
    sizes = None
    if final_sizes:
        if stats is None or rule != "rss":
            stats = cluster_stats(data, current, "vec", metric)
        sizes = stats.counts.copy()
    return TrainingResult(current, sizes, r, converged, history)


def fit(vectors: DataFrame, method: str = "kmeans", k: int = 0, iterations: int = 0,
        batch_size: int = 1000, rss_tolerance: float = 0.0, min_cosine: float = 0.8,
        seed: int = 42, max_iterations: int = 100, metric: str = "euclidean",
        init: Centroids | None = None, id_col: str = "id", vec_col: str = "vec") -> TrainingResult:
    """Train by options, as a command line would: method ``kmeans`` or ``minibatch``;
    ``k = 0`` picks the heuristic k; the start is the seeded sample unless ``init`` is
    given; the stop rule follows ``iterations``, then ``rss_tolerance``, then
    ``min_cosine``. Mini-batch uses running per-centroid counts."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    if iterations < 0 or k < 0:
        raise ValueError("iterations and k must not be negative")
    src = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))
    with _persisted(src) as data:
        if init is None:
            init = init_centroids(data, k if k > 0 else None, seed)
        if method == "kmeans":
            return _kmeans(data.select("vec"), init, iterations, rss_tolerance, min_cosine, max_iterations, metric)
        if method == "minibatch":
            return _minibatch_kmeans(data, init, batch_size, seed, iterations, rss_tolerance,
                                     min_cosine, max_iterations, "running", metric)
        raise ValueError(f"unknown method {method!r}; expected 'kmeans' or 'minibatch'")


def custom_clusterer(vectors: DataFrame, trainer: Callable[[DataFrame], DataFrame],
                     metric: str = "euclidean", vec_col: str = "vec") -> tuple[Centroids, DataFrame]:
    """Build an index from any trainer: ``trainer(vectors)`` returns a centroid table
    ``(cluster_id, centroid)``; every row is then assigned to its nearest centroid."""
    centroids = Centroids.from_dataframe(trainer(vectors))
    return centroids, assign_clusters(vectors, centroids, vec_col, metric)


def mllib_kmeans_trainer(k: int, seed: int = 42, max_iter: int = 20,
                         vec_col: str = "vec") -> Callable[[DataFrame], DataFrame]:
    """A trainer backed by ``pyspark.ml.clustering.KMeans`` (k-means||, Euclidean)."""

    def train(vectors: DataFrame) -> DataFrame:
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.functions import array_to_vector

        feats = vectors.select(array_to_vector(vec_col).alias("features"))
        model = KMeans(k=max(2, k), seed=seed, maxIter=max_iter).fit(feats)
        centers = [c.tolist() for c in model.clusterCenters()]
        return Centroids(np.arange(len(centers)), np.array(centers)).to_dataframe(
            vectors.sparkSession
        )

    return train
