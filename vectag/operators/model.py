"""Centroid sets held on the Spark driver.

A centroid set is the model: k vectors with stable integer ids, plus optional weights
(points folded in so far, for mini-batch training). It is small by construction (k rows),
is collected once per training round, and reaches the tasks as a broadcast variable.
Its size is checked before every broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Largest centroid set (in bytes) sent to every executor. Beyond it, ask for a smaller k.
MAX_BROADCAST_BYTES = 1 << 30

CENTROIDS_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
    ]
)


@dataclass
class Centroids:
    """k centroids with ascending integer ids; ``weights`` counts points folded in."""

    ids: np.ndarray
    matrix: np.ndarray
    weights: np.ndarray = field(default=None)

    def __post_init__(self):
        self.ids = np.asarray(self.ids, dtype=np.int64)
        matrix = np.asarray(self.matrix, dtype=np.float64)
        # Without centroids, the dimension can only be that of the empty matrix.
        self.matrix = matrix.reshape(len(self.ids), -1 if len(self.ids) else matrix.shape[-1])
        if self.weights is None:
            self.weights = np.zeros(len(self.ids), dtype=np.int64)
        self.weights = np.asarray(self.weights, dtype=np.int64)
        order = np.argsort(self.ids, kind="stable")
        self.ids, self.matrix, self.weights = self.ids[order], self.matrix[order], self.weights[order]

    @property
    def k(self) -> int:
        return len(self.ids)

    @property
    def dim(self) -> int:
        return self.matrix.shape[1]

    @property
    def nbytes(self) -> int:
        return int(self.matrix.nbytes + self.ids.nbytes)

    def subset(self, mask: np.ndarray) -> Centroids:
        return Centroids(self.ids[mask], self.matrix[mask], self.weights[mask])

    def descending(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids and vectors in descending id order, the order the kernels expect."""
        return self.ids[::-1].copy(), self.matrix[::-1].copy()

    def broadcast(self, spark: SparkSession):
        """Broadcast ``(ids_desc, matrix_desc)`` after checking the size."""
        if self.nbytes > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{self.k} centroids of dimension {self.dim} take {self.nbytes} bytes, more "
                f"than the {MAX_BROADCAST_BYTES} bytes sent to every executor; choose a smaller k"
            )
        return spark.sparkContext.broadcast(self.descending())

    @classmethod
    def from_dataframe(
        cls,
        df: DataFrame,
        id_col: str = "cluster_id",
        vec_col: str = "centroid",
        weight_col: str | None = None,
    ) -> Centroids:
        """Collect a centroid table (k rows) to the driver."""
        cols = [id_col, vec_col] + ([weight_col] if weight_col else [])
        rows = df.select(*cols).collect()
        if not rows:
            return cls(np.zeros(0, dtype=np.int64), np.zeros((0, 0)))
        ids = [r[0] for r in rows]
        vecs = [r[1] for r in rows]
        dims = {len(v) for v in vecs if v is not None}
        if None in vecs or len(dims) != 1:
            raise ValueError("centroids must all be non-null vectors of one dimension")
        weights = [r[2] for r in rows] if weight_col else None
        return cls(np.array(ids), np.array(vecs, dtype=np.float64), weights)

    def to_dataframe(self, spark: SparkSession, with_weight: bool = False) -> DataFrame:
        """The centroid set as a small DataFrame (cluster_id, centroid[, weight])."""
        schema = CENTROIDS_SCHEMA
        if with_weight:
            schema = schema.add(T.StructField("weight", T.LongType(), False))
        rows = []
        for i in range(self.k):
            row = [int(self.ids[i]), [float(v) for v in self.matrix[i]]]
            if with_weight:
                row.append(int(self.weights[i]))
            rows.append(tuple(row))
        return spark.createDataFrame(rows, schema)
