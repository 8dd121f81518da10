"""Nearest-centroid jobs: assignment, routing, all-centroid distances, silhouette, statistics.

Each job is a ``mapInArrow`` over the vector table with the centroid set broadcast: rows
never shuffle, and every task computes distances for whole Arrow batches with NumPy.
Rows whose vector is null or of the wrong length get null results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectag.functions import euclidean_distance, manhattan_distance
from vectag.operators import kernels, model
from vectag.operators.aggregates import sum_vectors_by
from vectag.operators.model import Centroids
from vectag.session import ship_package


def _arrow_map(df: DataFrame, vec_col: str, keep: list[str], out_fields: list[T.StructField],
               compute, drop_vec: bool):
    """Run ``compute(matrix) -> (row_take, {name: array})`` on every Arrow batch.

    ``row_take`` indexes the usable rows (those with a ``dim``-element vector) and may
    repeat them; the kept columns are taken along it and the new columns appended.
    Unusable rows are passed through once with null new columns.
    """
    spark = df.sparkSession
    ship_package(spark)
    cols = list(dict.fromkeys(keep + [vec_col]))
    src = df.select(*cols)
    kept_fields = [f for f in src.schema.fields if not (drop_vec and f.name == vec_col)]
    out_schema = T.StructType(kept_fields + out_fields)
    out_names = [f.name for f in out_schema.fields]
    new_names = [f.name for f in out_fields]
    kept_names = [f.name for f in kept_fields if f.name not in new_names]

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            mat, ok = compute.to_matrix(batch.column(vec_col))
            good = np.nonzero(ok)[0]
            take, new_cols = compute(mat)
            rows = good[take] if len(good) else np.zeros(0, dtype=np.int64)
            bad = np.nonzero(~ok)[0]
            all_rows = np.concatenate([rows, bad]).astype(np.int64)
            # Rows may repeat many times, so columns that end here stay out of it.
            base = batch.select(kept_names).take(pa.array(all_rows))
            arrays = []
            for name in out_names:
                if name in new_names:
                    f = out_fields[new_names.index(name)]
                    vals = new_cols[name]
                    arr = pa.array(vals, type=_arrow_type(f.dataType))
                    if len(bad):
                        arr = pa.concat_arrays([arr, pa.nulls(len(bad), type=arr.type)])
                    arrays.append(arr)
                else:
                    arrays.append(base.column(name))
            yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    return src.mapInArrow(run, out_schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StringType):
        return pa.string()
    raise TypeError(dt)


class _Kernel:
    """Picklable callable that reads the broadcast centroids inside the task."""

    def __init__(self, bc, dim: int):
        self.bc = bc
        self.dim = dim

    def to_matrix(self, arr):
        return kernels.list_to_matrix(arr, self.dim)


class _Nearest(_Kernel):
    def __init__(self, bc, dim, metric):
        super().__init__(bc, dim)
        self.metric = metric

    def __call__(self, mat):
        ids, c = self.bc.value
        idx, dist = kernels.nearest(mat, c, self.metric)
        return np.arange(len(mat)), {"cluster_id": ids[idx].astype(np.int32), "distance": dist}


class _NearestM(_Kernel):
    def __init__(self, bc, dim, metric, m):
        super().__init__(bc, dim)
        self.metric, self.m = metric, m

    def __call__(self, mat):
        ids, c = self.bc.value
        idx, dist = kernels.nearest_m(mat, c, self.m, self.metric)
        m = idx.shape[1]
        take = np.repeat(np.arange(len(mat)), m)
        probe = np.tile(np.arange(1, m + 1, dtype=np.int32), len(mat))
        return take, {
            "probe": probe,
            "cluster_id": ids[idx.reshape(-1)].astype(np.int32),
            "distance": dist.reshape(-1),
        }


class _AllCentroids(_Kernel):
    def __init__(self, bc, dim, measure):
        super().__init__(bc, dim)
        self.measure = measure

    def __call__(self, mat):
        ids_desc, c_desc = self.bc.value
        ids, c = ids_desc[::-1], c_desc[::-1]
        k = len(ids)
        if self.measure == "cosine":
            vals = np.zeros((len(mat), k))
            for j in range(mat.shape[1]):
                vals += mat[:, j, None] * c[None, :, j]
            nq = np.sqrt(_seq_sq(mat))
            nc = np.sqrt(_seq_sq(c))
            denom = nq[:, None] * nc[None, :]
            with np.errstate(invalid="ignore", divide="ignore"):
                vals = vals / denom
            vals = np.where(denom == 0, np.nan, vals)
            flat = vals.reshape(-1)
            value = pa.array(flat, mask=np.isnan(flat))
        else:
            value = kernels.distance_matrix(mat, c, self.measure).reshape(-1)
        take = np.repeat(np.arange(len(mat)), k)
        return take, {"cluster_id": np.tile(ids.astype(np.int32), len(mat)), "value": value}


def _seq_sq(m: np.ndarray) -> np.ndarray:
    acc = np.zeros(m.shape[0])
    for j in range(m.shape[1]):
        acc += m[:, j] * m[:, j]
    return acc


class _Silhouette(_Kernel):
    def __init__(self, bc, dim, metric):
        super().__init__(bc, dim)
        self.metric = metric

    def __call__(self, mat):
        ids, c = self.bc.value
        idx, dist = kernels.nearest_m(mat, c, 2, self.metric)
        n = len(mat)
        cid = ids[idx[:, 0]].astype(np.int32) if n else np.zeros(0, dtype=np.int32)
        a = dist[:, 0] if n else np.zeros(0)
        if idx.shape[1] < 2:
            sil = pa.nulls(n, type=pa.float64())
        else:
            b = dist[:, 1]
            mx = np.maximum(a, b)
            with np.errstate(invalid="ignore", divide="ignore"):
                s = (b - a) / mx
            sil = pa.array(s, mask=(mx == 0))
        return np.arange(n), {"cluster_id": cid, "a": a, "silhouette": sil}


_INT = T.IntegerType()
_DBL = T.DoubleType()


def _fits(centroids: Centroids) -> bool:
    return centroids.nbytes <= model.MAX_BROADCAST_BYTES


def _centroid_blocks(centroids: Centroids) -> list[Centroids]:
    """Contiguous slices of the centroid set, each small enough to broadcast."""
    per = max(1, model.MAX_BROADCAST_BYTES // (centroids.dim * 8 + 8))
    blocks = []
    for start in range(0, centroids.k, per):
        mask = np.zeros(centroids.k, dtype=bool)
        mask[start:start + per] = True
        blocks.append(centroids.subset(mask))
    return blocks


def metric_expression(metric) -> callable:
    """The column function for ``metric``: a built-in name or a user-supplied callable
    ``(Column, Column) -> Column`` built from native expressions."""
    if callable(metric):
        return metric
    if isinstance(metric, kernels.MatrixDistance):
        raise TypeError("a distance between matrices can't be used on columns; pass a function of two columns")
    return {"euclidean": euclidean_distance, "manhattan": manhattan_distance}[metric]


def _expr_ranked(df: DataFrame, centroids: Centroids, vec_col: str, metric) -> DataFrame:
    """Rows with ``_ranked``: every centroid as ``struct(d, neg_id)`` sorted by distance,
    then higher cluster id, computed by a user-supplied metric expression.

    The centroids are one array, from a scalar subquery that Spark evaluates once, so the job
    stays a projection without a join or shuffle, however many centroids there are.
    """
    fn = metric_expression(metric)
    cents = centroids.to_dataframe(df.sparkSession).agg(
        F.collect_list(F.struct("cluster_id", "centroid"))).scalar()
    scored = F.transform("_centroids", lambda c: F.struct(
        F.coalesce(fn(F.col(vec_col), c["centroid"]), F.lit(float("inf"))).alias("d"),
        (-c["cluster_id"]).alias("neg_id")))
    return df.withColumn("_centroids", cents).withColumn("_ranked", F.array_sort(scored)).drop("_centroids")


def _expr_nearest(df: DataFrame, centroids: Centroids, m: int, vec_col: str, metric,
                  keep: list[str]) -> DataFrame:
    ranked = _expr_ranked(df.select(*list(dict.fromkeys(keep + [vec_col]))), centroids, vec_col, metric)
    out = ranked.select(*keep, F.posexplode(F.slice("_ranked", 1, m)).alias("pos", "best"))
    return out.select(*keep, (F.col("pos") + 1).cast("int").alias("probe"),
                      (-F.col("best.neg_id")).cast("int").alias("cluster_id"),
                      F.col("best.d").alias("distance"))


_PROBE_FIELDS = [T.StructField("probe", _INT), T.StructField("cluster_id", _INT),
                 T.StructField("distance", _DBL)]


def _blocked_nearest(df: DataFrame, centroids: Centroids, m: int, vec_col: str,
                     metric: str) -> DataFrame:
    """The ``m`` nearest centroids of every distinct vector, for centroid sets too large to
    broadcast: ``_v, probe, cluster_id, distance``.

    Distinct vectors are scored against one broadcast block at a time; each block gives
    at most m candidates per vector and a per-vector ranking of the ``m x blocks``
    candidates keeps the best m. Equal vectors get equal results, so callers join the
    result back on the vector.
    """
    vecs = df.select(F.col(vec_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    parts = [
        _arrow_map(vecs, "_v", ["_v"], _PROBE_FIELDS,
                   _NearestM(block.broadcast(df.sparkSession), block.dim, metric, m), drop_vec=False)
        for block in _centroid_blocks(centroids)
    ]
    cands = reduce(DataFrame.unionByName, parts).where(F.col("cluster_id").isNotNull())
    w = Window.partitionBy("_v").orderBy(F.col("distance"), F.col("cluster_id").desc())
    return cands.withColumn("probe", F.row_number().over(w)).where(F.col("probe") <= m)


def _join_back(df: DataFrame, per_vector: DataFrame, vec_col: str, keep: list[str],
               new_cols: list[str]) -> DataFrame:
    out = [c for c in keep if c != vec_col] + ([vec_col] if vec_col in keep else [])
    joined = df.select(*list(dict.fromkeys(keep + [vec_col]))).join(
        per_vector, F.col(vec_col) == F.col("_v"), "left")
    return joined.select(*out, *new_cols)


def assign_clusters(df: DataFrame, centroids: Centroids, vec_col: str = "vec",
                    metric: str = "euclidean", keep: list[str] | None = None) -> DataFrame:
    """Every row with its nearest centroid: adds ``cluster_id`` and ``distance``.

    Ties go to the highest cluster id. The centroids are broadcast after a size check;
    rows stay where they are, so the job costs one pass and no shuffle. A centroid set
    too large to broadcast is scored block by block over the distinct vectors instead.
    """
    keep = keep if keep is not None else df.columns
    if callable(metric):
        return _expr_nearest(df, centroids, 1, vec_col, metric, keep).drop("probe")
    if not _fits(centroids):
        best = _blocked_nearest(df, centroids, 1, vec_col, metric).drop("probe")
        return _join_back(df, best, vec_col, keep, ["cluster_id", "distance"])
    bc = centroids.broadcast(df.sparkSession)
    return _arrow_map(df, vec_col, keep,
                      [T.StructField("cluster_id", _INT), T.StructField("distance", _DBL)],
                      _Nearest(bc, centroids.dim, metric), drop_vec=vec_col not in keep)


def nearest_clusters(df: DataFrame, centroids: Centroids, m: int, vec_col: str = "vec",
                     metric: str = "euclidean", keep: list[str] | None = None) -> DataFrame:
    """The ``m`` nearest centroids of every row, one row each: adds ``probe`` (1 = nearest),
    ``cluster_id`` and ``distance``. Equal distances put the higher cluster id first."""
    keep = keep if keep is not None else df.columns
    if callable(metric):
        return _expr_nearest(df, centroids, m, vec_col, metric, keep)
    if not _fits(centroids):
        best = _blocked_nearest(df, centroids, m, vec_col, metric)
        return _join_back(df, best, vec_col, keep, ["probe", "cluster_id", "distance"])
    bc = centroids.broadcast(df.sparkSession)
    return _arrow_map(df, vec_col, keep, _PROBE_FIELDS, _NearestM(bc, centroids.dim, metric, m),
                      drop_vec=vec_col not in keep)


def centroid_measures(df: DataFrame, centroids: Centroids, measure: str, vec_col: str = "vec",
                      keep: list[str] | None = None) -> DataFrame:
    """One row per input row and centroid with ``cluster_id`` and ``value``: the Euclidean
    or Manhattan distance, or the cosine similarity (null for an all-zero vector)."""
    keep = keep if keep is not None else [c for c in df.columns if c != vec_col]
    fields = [T.StructField("cluster_id", _INT), T.StructField("value", _DBL)]
    blocks = [centroids] if _fits(centroids) else _centroid_blocks(centroids)
    parts = [_arrow_map(df, vec_col, keep, fields,
                        _AllCentroids(b.broadcast(df.sparkSession), b.dim, measure),
                        drop_vec=vec_col not in keep) for b in blocks]
    # A row without a usable vector appears once (from the first block), with nulls.
    parts = parts[:1] + [p.where(F.col("cluster_id").isNotNull()) for p in parts[1:]]
    return reduce(DataFrame.unionByName, parts)


def silhouette_scores(df: DataFrame, centroids: Centroids, vec_col: str = "vec",
                      metric: str = "euclidean", keep: list[str] | None = None) -> DataFrame:
    """Simplified silhouette of every row against ``centroids``.

    ``a`` is the distance to the nearest centroid and ``b`` to the second nearest;
    ``silhouette = (b - a) / max(a, b)``, null when fewer than two centroids exist or
    both distances are 0. Pass only the non-empty centroids.
    """
    keep = keep if keep is not None else df.columns
    if callable(metric):
        ranked = _expr_ranked(df.select(*list(dict.fromkeys(keep + [vec_col]))), centroids,
                              vec_col, metric)
        a, b = F.get(F.col("_ranked"), 0)["d"], F.get(F.col("_ranked"), 1)["d"]
        top = F.greatest(a, b)
        return ranked.select(
            *keep, (-F.get(F.col("_ranked"), 0)["neg_id"]).cast("int").alias("cluster_id"),
            a.alias("a"),
            F.when(b.isNull() | (top == 0), F.lit(None)).otherwise((b - a) / top).alias("silhouette"))
    if not _fits(centroids):
        best = _blocked_nearest(df, centroids, 2, vec_col, metric)
        per_vec = best.groupBy("_v").agg(
            F.max(F.when(F.col("probe") == 1, F.col("cluster_id"))).alias("cluster_id"),
            F.max(F.when(F.col("probe") == 1, F.col("distance"))).alias("a"),
            F.max(F.when(F.col("probe") == 2, F.col("distance"))).alias("b"),
        )
        top = F.greatest("a", "b")
        per_vec = per_vec.select(
            "_v", "cluster_id", "a",
            F.when(F.col("b").isNull() | (top == 0), F.lit(None))
            .otherwise((F.col("b") - F.col("a")) / top).alias("silhouette"))
        return _join_back(df, per_vec, vec_col, keep, ["cluster_id", "a", "silhouette"])
    bc = centroids.broadcast(df.sparkSession)
    fields = [T.StructField("cluster_id", _INT), T.StructField("a", _DBL),
              T.StructField("silhouette", _DBL)]
    return _arrow_map(df, vec_col, keep, fields, _Silhouette(bc, centroids.dim, metric),
                      drop_vec=vec_col not in keep)


def mean_silhouette(df: DataFrame, centroids: Centroids, vec_col: str = "vec",
                    metric: str = "euclidean", sizes: np.ndarray | None = None) -> DataFrame:
    """Mean simplified silhouette against the non-empty centroids, with its grade:
    one row ``n, k, silhouette, band`` (``poor`` <= 0 < ``fair`` <= 0.5 < ``good``).

    ``sizes`` are the centroids' member counts, found by a pass of their own if not given.
    """
    if sizes is None:
        sizes = cluster_stats(df, centroids, vec_col, metric).counts
    live = centroids.subset(sizes > 0)
    scored = silhouette_scores(df.select(vec_col), live, vec_col, metric, keep=[])
    s = F.col("silhouette")
    band = F.when(s.isNull(), F.lit(None)).when(s <= 0, "poor").when(s <= 0.5, "fair").otherwise("good")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg("silhouette").alias("silhouette")).select(
        "n", F.lit(live.k).cast("int").alias("k"), "silhouette", band.alias("band"))


@dataclass
class ClusterStats:
    """Per-centroid totals of one assignment pass."""

    ids: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    rss: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counts.sum())

    def means(self) -> np.ndarray:
        with np.errstate(invalid="ignore", divide="ignore"):
            return self.sums / self.counts[:, None]


# Totals of one centroid's rows: squared distances, row count, then the vector sum.
_TOTALS_SCHEMA = "cluster_id int, task int, totals array<double>"


def _totals_batch(ids: np.ndarray, task: int, totals: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * totals.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids.astype(np.int32)), pa.array(np.full(len(ids), task, dtype=np.int32)),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(totals.reshape(-1)))],
        names=["cluster_id", "task", "totals"])


class _TaskTotals:
    """Fold a task's rows into one array of totals per centroid."""

    def __init__(self, bc, dim, metric, vec_col):
        self.bc, self.dim, self.metric, self.vec_col = bc, dim, metric, vec_col

    def __call__(self, batches):
        ids, c = self.bc.value
        totals = np.zeros((len(ids), self.dim + 2))
        for batch in batches:
            mat, _ok = kernels.list_to_matrix(batch.column(self.vec_col), self.dim)
            if len(mat):
                idx, dist = kernels.nearest(mat, c, self.metric)
                counts, sums, rss = kernels.partial_sums(idx, mat, dist, len(ids))
                totals += np.column_stack([rss, counts, sums])
        live = totals[:, 1] > 0
        yield _totals_batch(ids[live], TaskContext.get().partitionId(), totals[live])


def _merge_totals(batches):
    """Add up the totals of each centroid; a centroid's rows follow one another."""
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for cid, values in zip(batch.column("cluster_id").to_pylist(), batch.column("totals")):
            values = values.values.to_numpy()
            held[cid] = held[cid] + values if cid in held else values
    if held:
        yield _totals_batch(np.array(list(held)), 0, np.stack(list(held.values())))


def cluster_stats(df: DataFrame, centroids: Centroids, vec_col: str = "vec",
                  metric: str = "euclidean") -> ClusterStats:
    """Assign every row and total count, vector sum and squared distance per centroid.

    Each task folds its rows into one array per centroid it meets, so at most ``tasks x k``
    rows shuffle, whatever the data size or skew. Spark brings the arrays of a centroid
    together in task order, which makes the sums repeatable, and the k totals are collected.
    """
    spark = df.sparkSession
    ship_package(spark)
    if callable(metric) or not _fits(centroids):
        return _blocked_stats(df, centroids, vec_col, metric)
    bc = centroids.broadcast(spark)
    partial = df.select(vec_col).mapInArrow(
        _TaskTotals(bc, centroids.dim, metric, vec_col), _TOTALS_SCHEMA)
    table = (
        partial.repartition("cluster_id").sortWithinPartitions("cluster_id", "task")
        .mapInArrow(_merge_totals, _TOTALS_SCHEMA).toArrow()
    )
    bc.unpersist(blocking=False)
    totals = np.zeros((centroids.k, centroids.dim + 2))
    if table.num_rows:
        row = np.searchsorted(centroids.ids, table.column("cluster_id").to_numpy())
        totals[row] = kernels.list_to_matrix(table.column("totals"), centroids.dim + 2)[0]
    return ClusterStats(centroids.ids.copy(), totals[:, 1].astype(np.int64), totals[:, 2:], totals[:, 0])


def _blocked_stats(df: DataFrame, centroids: Centroids, vec_col: str, metric) -> ClusterStats:
    """:func:`cluster_stats` by a Spark aggregation: for a user-supplied metric, or a
    centroid set too large to broadcast (rows are then assigned block by block). Vectors
    are summed per cluster with Spark's partial aggregation."""
    assigned = assign_clusters(df.select(vec_col), centroids, vec_col, metric)
    assigned = assigned.where(F.col("cluster_id").isNotNull())
    sums = sum_vectors_by(assigned, ["cluster_id"], vec_col, "total", "n_rows")
    rss = assigned.groupBy("cluster_id").agg(F.sum(F.col("distance") * F.col("distance")).alias("rss"))
    table = sums.join(rss, "cluster_id").toArrow()
    k, d = centroids.k, centroids.dim
    counts, sum_m, rss_v = np.zeros(k, dtype=np.int64), np.zeros((k, d)), np.zeros(k)
    if table.num_rows:
        row = np.searchsorted(centroids.ids, table.column("cluster_id").to_numpy())
        counts[row] = table.column("n_rows").to_numpy()
        sum_m[row] = kernels.list_to_matrix(table.column("total"), d)[0]
        rss_v[row] = table.column("rss").to_numpy()
    return ClusterStats(centroids.ids.copy(), counts, sum_m, rss_v)
