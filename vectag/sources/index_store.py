"""The on-disk index: a self-contained folder of Parquet tables.

Layout of an index folder::

    centroids/          cluster_id, centroid, size (one row per final centroid)
    items/cluster_id=N/ id, vec, tags, distance (items assigned to centroid N)
    _index.json         {"metric": ..., "dimension": ..., "k": ...}, written last

Items are partitioned by ``cluster_id``, so a search that probes a few clusters reads
only their folders. Large clusters are spread over several write tasks (and files) so
that no single task writes a skewed cluster alone. Saving never overwrites: an existing
path is an error and is left untouched.
"""

from __future__ import annotations

import json
import math
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectag.operators.model import Centroids
from vectag.operators.search import ClusterIndex
from vectag.session import list_names, path_exists, read_text_file, rename, write_text_file

ITEMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("distance", T.DoubleType()),
    T.StructField("cluster_id", T.IntegerType()),
])

CENTROIDS_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("size", T.LongType()),
])

ROWS_PER_FILE = 500_000


def save_index(index: ClusterIndex, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``index`` to a new folder ``path``; fail if the path exists."""
    spark = index.items.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"index path already exists: {path}")
    base = path.rstrip("/")
    index.centroid_table(spark).coalesce(1).write.mode("errorifexists").parquet(f"{base}/centroids")

    files = [(int(c), max(1, math.ceil(int(s) / rows_per_file)))
             for c, s in zip(index.centroids.ids, index.sizes) if s > 0]
    plan = F.broadcast(spark.createDataFrame(files, "cluster_id int, files int"))
    items = (
        index.items.select("id", "vec", "tags", "distance", "cluster_id")
        .join(plan, "cluster_id")
        # Made from content alone, so that a recomputed row goes where the lost one went.
        .withColumn("part", F.pmod(F.xxhash64("id", "tags", "vec"), F.col("files")))
    )
    # Several small clusters share a write task; a large cluster spreads over many.
    n_files = max(1, sum(f for _, f in files))
    shuffle_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_files, max(shuffle_parts, math.ceil(n_files / 8)))
    (
        items.repartition(n_tasks, "cluster_id", "part")
        .select("id", "vec", "tags", "distance", "cluster_id")
        .write.mode("errorifexists").partitionBy("cluster_id").parquet(f"{base}/items")
    )
    metric = index.metric if isinstance(index.metric, str) else getattr(index.metric, "__name__", "custom")
    meta = {"metric": metric, "dimension": int(index.centroids.dim), "k": int(index.centroids.k)}
    write_text_file(spark, f"{base}/_index.json", json.dumps(meta))


def load_index(spark: SparkSession, path: str, metric=None) -> ClusterIndex:
    """Read an index folder written by :func:`save_index`.

    The items are read with their declared schema, so filtering on ``cluster_id``
    prunes to the matching folders. A folder without its metric or dimension entry is
    rejected. An index built with a user-supplied metric records only its name; pass
    the same callable as ``metric`` to search it.
    """
    base = path.rstrip("/")
    text = read_text_file(spark, f"{base}/_index.json")
    if text is None:
        raise ValueError(f"not an index folder (no _index.json): {path}")
    meta = json.loads(text)
    for key in ("metric", "dimension"):
        if key not in meta:
            raise ValueError(f"index metadata lacks {key!r}: {path}")
    cents = spark.read.schema(CENTROIDS_SCHEMA).parquet(f"{base}/centroids").collect()
    ids = np.array([r["cluster_id"] for r in cents], dtype=np.int64)
    mat = np.array([r["centroid"] for r in cents], dtype=np.float64).reshape(len(cents), -1 if cents else meta["dimension"])
    if len(cents) and mat.shape[1] != meta["dimension"]:
        raise ValueError("centroid dimension does not match the index metadata")
    sizes = np.array([r["size"] for r in cents], dtype=np.int64)
    centroids = Centroids(ids, mat)
    order = np.argsort(ids, kind="stable")
    items = spark.read.schema(ITEMS_SCHEMA).parquet(f"{base}/items").select(
        "id", "vec", "tags", "cluster_id", "distance")
    if metric is None:
        if meta["metric"] not in ("euclidean", "manhattan"):
            raise ValueError(f"index uses the metric {meta['metric']!r}; pass it as metric=")
        metric = meta["metric"]
    return ClusterIndex(centroids, sizes[order], items, metric, clustered=True)


def load_index_items(spark: SparkSession, path: str, cluster_ids: list[int] | None = None) -> DataFrame:
    """The stored items, optionally only those of ``cluster_ids`` (reads only their folders)."""
    items = load_index(spark, path).items
    if cluster_ids is not None:
        items = items.where(F.col("cluster_id").isin([int(c) for c in cluster_ids]))
    return items


def publish(spark: SparkSession, path: str, version: str) -> None:
    """Point the readers of the indexes in folder ``path`` to ``version``.

    Every publication is a numbered file and the last one counts, so readers switch at once, when the finished file gets
    its name. Publishing an older version again goes back to it.
    """
    folder = f"{path.rstrip('/')}/published"
    last = max(map(int, list_names(spark, folder)), default=0)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    write_text_file(spark, draft, version)
    rename(spark, draft, f"{folder}/{last + 1:08d}")


def published_version(spark: SparkSession, path: str) -> str | None:
    """The version last published in folder ``path``; None if there is none."""
    folder = f"{path.rstrip('/')}/published"
    last = max(list_names(spark, folder), default=None)
    return last and read_text_file(spark, f"{folder}/{last}")
