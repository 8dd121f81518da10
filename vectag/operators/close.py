"""Which vectors lie within a given distance of each other: a range join pruned by pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.operators import kernels
from vectag.operators.aggregates import distinct_vectors
from vectag.operators.components import connected_components
from vectag.operators.sampling import init_centroids
from vectag.session import ship_package, stored

# Vectors per pivot, and most vectors of each side that one task compares.
CELL_ROWS = 40_000
PART_ROWS = 50_000
# Distances to pivots that a task holds at once.
_BLOCK = 4_000_000


class _Cells:
    """Send every vector to its nearest pivot's cell, and as a guest to each cell within half the ``radius``.

    Of two vectors within the radius, one is at least as near to the plane between their cells: it meets the other there.
    """

    def __init__(self, pivots: np.ndarray, radius: float):
        self.pivots, self.radius = pivots, radius

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = self.pivots
        for batch in batches:
            vectors, _ = kernels.list_to_matrix(batch.column("vec"), p.shape[1])
            for start in range(0, len(vectors), max(1, _BLOCK // len(p))):
                x = vectors[start : start + max(1, _BLOCK // len(p))]
                home, near = kernels.reachable_cells(x, p, self.radius / 2)
                row, cell = np.nonzero(near)
                rows = batch.take(pa.array(row + start))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), rows.column("id"), rows.column("vec"), pa.array(home[row] == cell)],
                    ["cell", "id", "vec", "home"])


def _stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least number that each of ``n`` nodes is connected with."""
    label = np.arange(n)
    while True:
        least, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _connected(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Few links, as two rows of ends, that connect the same identifiers as those from ``a`` to ``b``."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    star = ids[_stars(*np.split(place, 2), len(ids))]
    return np.stack([star, ids])[:, star != ids]


def close_links(vectors: DataFrame, radius: float, seed: int = 42) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``(id, vec)`` within ``radius``.

    Vectors meet in the cells of pivots, which are drawn from them, and large cells are compared in parts. Of the pairs in
    a part only as many links are kept as connect the same vectors, so many near copies don't multiply.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    total = vectors.count()
    if not total:
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))
    pivots = init_centroids(vectors, max(1, total // CELL_ROWS), seed)
    pivots.broadcast(spark).unpersist()  # refuses more pivots than every executor can hold
    id_type = vectors.schema["id"].dataType.simpleString()
    cells = stored(vectors.select("id", "vec").mapInArrow(
        _Cells(pivots.matrix, radius), f"cell long, id {id_type}, vec array<double>, home boolean"), "cells")
    parts = cells.groupBy("cell").agg(F.ceil(F.count_if("home") / PART_ROWS).alias("left_parts"),
                                      F.ceil(F.count("*") / PART_ROWS).alias("right_parts")).where("left_parts > 0")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.select(*(F.col(c).alias(c) for c in rows.columns))  # both sides come from one table
        return rows.join(parts, "cell").withColumn(own, F.pmod(F.xxhash64("id"), f"{own}s")).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).drop("left_parts", "right_parts")

    def linked(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"a": left.id[:0], "b": left.id[:0]})
        a, b = left.id.to_numpy(), right.id.to_numpy()
        links = [_connected(a[i], b[j]) for i, j in kernels.pairs_within(np.stack(left.vec), np.stack(right.vec), radius)]
        return pd.DataFrame(dict(zip("ab", _connected(*np.concatenate([np.empty((2, 0), a.dtype), *links], axis=1)))))

    key = ["cell", "left_part", "right_part"]
    homes = dealt(cells.where("home"), "left_part", "right_part").groupBy(*key)
    return homes.cogroup(dealt(cells, "right_part", "left_part").groupBy(*key)).applyInPandas(
        linked, f"a {id_type}, b {id_type}")


def close_groups(photos: DataFrame, radius: float) -> DataFrame:
    """Groups of ``(photo_id, vec)`` connected by distances of at most ``radius``.

    Equal vectors are compared once, however many photos share them. Returns ``photo_id, group_id, photos`` for
    groups of at least two; a group is named after its smallest photo_id.
    """
    vectors = stored(distinct_vectors(photos, "photo_id"), "distinct-vectors")
    links = close_links(vectors.select(F.col("first_id").alias("id"), "vec"), radius)
    found = connected_components(links).select(F.col("node").alias("first_id"), "component")
    groups = stored(vectors.join(found, "first_id", "left").select(
        "vec", "copies", F.coalesce("component", "first_id").alias("group_id")), "vector-groups")
    sizes = groups.groupBy("group_id").agg(F.sum("copies").alias("photos")).where("photos > 1")
    same = F.transform("vec", lambda x: x + F.lit(0.0))  # one zero, as in distinct_vectors
    return photos.select("photo_id", same.alias("vec")).join(
        groups.join(sizes, "group_id").select("vec", "group_id", "photos"), "vec").select("photo_id", "group_id", "photos")
