"""A tree over the catalog: groups of similar items, split into ever smaller ones, and searches that descend it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectag.operators import kernels, model
from vectag.operators.search import search_groups
from vectag.session import ship_package, stored

# Larger groups are split, each into at most so many.
LEAF_ROWS = 100
BRANCHES = 16
# Groups of more items are split by passes over all of them, smaller ones as a whole in one task.
TASK_ROWS = 50_000
# Items of each large group that its split is learned from.
LEARN_FROM = 10_000

NODE = "path array<int>, centroid array<double>"


def split(x: np.ndarray, branches: int, rounds: int = 25, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """K-means on vectors that aren't all equal: the group of each, and at least two centroids.

    Starting points are drawn far from each other. Equal vectors share a group.
    """
    rng = np.random.default_rng(seed)
    centroids = x[[rng.integers(len(x))]]
    far = ((x - centroids[0]) ** 2).sum(1)
    while len(centroids) < branches and far.max() > 0:
        new = x[rng.choice(len(x), p=far / far.sum())]
        centroids, far = np.vstack([centroids, new]), np.minimum(far, ((x - new) ** 2).sum(1))
    group, found = None, (None, None)
    for _ in range(rounds):
        new, _ = kernels.nearest(x, centroids, "euclidean")
        used, new = np.unique(new, return_inverse=True)
        if len(used) < 2 or (group is not None and len(centroids) == len(used) and (new == group).all()):
            break
        group = new
        found = group, np.stack([np.bincount(group, column) for column in x.T], axis=1) / np.bincount(group)[:, None]
        centroids = found[1]
    return found


def _subtree(path: list[int], rows: np.ndarray, x: np.ndarray, leaf_rows: int) -> Iterator[tuple]:
    """(path, rows) of the leaves and (path, centroid) of all nodes below one group."""
    own = x[rows]
    if len(rows) <= leaf_rows or (own == own[0]).all():
        yield path, rows, None
        return
    group, centroids = split(own, min(BRANCHES, max(2, -(-len(rows) // (leaf_rows // 2 or 1)))))
    for number, centroid in enumerate(centroids):
        yield [*path, number], None, centroid
        yield from _subtree([*path, number], rows[group == number], x, leaf_rows)


def _descend(batches: Iterator[pa.RecordBatch], splits: dict[tuple, np.ndarray], keep: list[str]
             ) -> Iterator[pa.RecordBatch]:
    """Items of groups that were split, one level further down."""
    for batch in batches:
        paths = batch.column("path").to_pylist()
        x, _ = kernels.list_to_matrix(batch.column("vec"), next(iter(splits.values())).shape[1])
        groups = defaultdict(list)
        for row, path in enumerate(paths):
            groups[tuple(path)].append(row)
        for path, rows in groups.items():
            if path in splits:
                for row, number in zip(rows, kernels.nearest(x[rows], splits[path], "euclidean")[0].tolist()):
                    paths[row].append(number)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(paths, pa.list_(pa.int32()))],
                                         [*keep, "path"])


def build_tree(items: DataFrame, leaf_rows: int = LEAF_ROWS, task_rows: int = TASK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Split ``(id, vec, tags)`` until no group has more than ``leaf_rows`` items, unless all their vectors are equal.

    While groups are large, each pass over the items takes all of them one level down, by centroids learned from
    samples. Each smaller group is then finished in one task. Returns the items with their ``path``, the
    numbers of their groups from the top, and the nodes as ``(path, centroid)``.
    """
    spark = items.sparkSession
    ship_package(spark)
    keep, path = ["id", "vec", "tags"], F.array().cast("array<int>")
    rows = items.select(*keep, path.alias("path"))
    tags = items.schema["tags"].dataType.simpleString()
    schema = f"id long, vec array<double>, tags {tags}, path array<int>"
    nodes = spark.createDataFrame([], NODE)

    def learned(group: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([*group.vec, group.lowest.iloc[0], group.highest.iloc[0]])
        centroids = split(x, BRANCHES)[1]
        return pd.DataFrame({"path": [group.path.iloc[0]] * len(centroids), "centroid": list(centroids)})

    def finished(group: pd.DataFrame) -> pd.DataFrame:
        x, parts = np.stack(group.vec), []
        for path, members, centroid in _subtree(list(group.path.iloc[0]), np.arange(len(x)), x, leaf_rows):
            if members is None:
                parts.append(pd.DataFrame({"id": [None], "vec": [centroid], "tags": [None], "path": [path]}))
            else:
                parts.append(group.iloc[members][keep].assign(path=[path] * len(members)))
        return pd.concat(parts).astype({"id": "Int64"})

    while True:
        rows = stored(rows, "tree-level")
        groups = rows.groupBy("path").agg(F.count("*").alias("n"), F.min("vec").alias("lowest"), F.max("vec").alias("highest"))
        groups = stored(groups.where((F.col("n") > leaf_rows) & (F.col("lowest") != F.col("highest"))), "open-groups")
        large = groups.where(F.col("n") > task_rows)
        if large.isEmpty():
            break
        # The two vectors that differ make sure that a group is split, even if its sample is all equal.
        some = F.pmod(F.xxhash64("id", "vec"), F.lit(1 << 30)) < (F.lit(float(1 << 30) * LEARN_FROM) / F.col("n"))
        sample = rows.join(F.broadcast(large), "path").where(some).select("path", "vec", "lowest", "highest")
        sample = sample.unionByName(large.select("path", F.col("lowest").alias("vec"), "lowest", "highest"))
        splits = stored(sample.groupBy("path").applyInPandas(learned, NODE), "splits")
        by_path: dict[tuple, list] = {}
        for r in splits.collect():
            by_path.setdefault(tuple(r.path), []).append(r.centroid)
        by_path = {key: np.array(centroids) for key, centroids in by_path.items()}
        level = [(list(key) + [i], c.tolist()) for key, centroids in by_path.items() for i, c in enumerate(centroids)]
        nodes = nodes.union(spark.createDataFrame(level, NODE))
        rows = rows.mapInArrow(partial(_descend, splits=by_path, keep=keep), schema)
    small = groups.select("path")
    done = rows.join(small, "path", "left_anti").select(*keep, "path")
    split_ = stored(rows.join(small, "path").groupBy("path").applyInPandas(finished, schema), "subtrees")
    nodes = nodes.union(split_.where("id IS NULL").select("path", F.col("vec").alias("centroid")))
    return done.unionByName(split_.where("id IS NOT NULL")), nodes


def _beam(batches: Iterator[pa.RecordBatch], tree: Broadcast, width: int, dim: int) -> Iterator[pa.RecordBatch]:
    """For every query, the leaves that a descent along the ``width`` nearest nodes of each level reaches."""
    children, centroids = tree.value
    for batch in batches:
        x, _ = kernels.list_to_matrix(batch.column("vec"), dim)
        row, leaf = [], []
        for i, v in enumerate(x):
            beam = [()]
            while any(node in children for node in beam):
                options = [c for node in beam for c in (children.get(node) or [node])]
                far = [((centroids[c] - v) ** 2).sum() if c else 0.0 for c in options]
                beam = [options[k] for k in np.argsort(far, kind="stable")[:width]]
            row += [i] * len(beam)
            leaf += map(list, beam)
        found = batch.take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays([found.column("query_id"), found.column("vec"),
                                          pa.array(leaf, pa.list_(pa.int32()))], ["query_id", "vec", "path"])


def search_tree(queries: DataFrame, items: DataFrame, nodes: DataFrame, dim: int, n: int = 4, width: int = 12) -> DataFrame:
    """The ``n`` items nearest to each ``(query_id, vec)`` in the leaves that its descent reaches.

    The nodes go to every task, after a check of their size. Returns ``query_id, rank, id, distance, tags``.
    """
    spark = queries.sparkSession
    ship_package(spark)
    if nodes.count() * dim * 8 > model.MAX_BROADCAST_BYTES:
        raise ValueError("the tree has more nodes than every executor can hold; build it with larger leaves")
    children, centroids = {}, {}
    for r in nodes.toLocalIterator():
        centroids[tuple(r.path)] = np.array(r.centroid)
        children.setdefault(tuple(r.path[:-1]), []).append(tuple(r.path))
    tree = spark.sparkContext.broadcast((children, centroids))
    id_type = queries.schema["query_id"].dataType.simpleString()
    reached = stored(queries.select("query_id", "vec").mapInArrow(
        partial(_beam, tree=tree, width=width, dim=dim), f"query_id {id_type}, vec array<double>, path array<int>"), "leaves")
    # Only leaves that some query reached get a number.
    number = F.row_number().over(Window.orderBy("path")).alias("cluster_id")
    numbers = stored(reached.select("path").distinct().select("path", number), "leaf-numbers")
    return search_groups(reached.join(numbers, "path"), items.join(numbers, "path"), n, "euclidean", dim)
