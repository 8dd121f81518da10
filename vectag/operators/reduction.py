"""Shortening vectors to the directions that hold most of their variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectag.operators import kernels
from vectag.session import ship_package


@dataclass
class Components:
    """Principal components: the mean, the directions (a row each, most variance first) and variances."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def kept(self, share: float = 0.9) -> int:
        """The fewest first components that hold ``share`` of the variance; 0 if there is none."""
        total = self.variances.sum()
        return int(np.searchsorted(np.cumsum(self.variances) / total, share - 1e-12)) + 1 if total > 0 else 0

    def table(self, spark: SparkSession, share: float = 0.9) -> DataFrame:
        """``component`` (from 1), ``variance, cumulative_share, kept``, and the ``direction`` and ``mean`` that
        shorten new vectors."""
        total, kept = self.variances.sum(), self.kept(share)
        so_far = np.cumsum(self.variances) / total if total > 0 else [None] * len(self.variances)
        rows = [(i + 1, float(v), None if s is None else float(s), i < kept, d.tolist(), self.mean.tolist())
                for i, (v, s, d) in enumerate(zip(self.variances, so_far, self.directions))]
        return spark.createDataFrame(rows, "component int, variance double, cumulative_share double, kept boolean, "
                                           "direction array<double>, mean array<double>")


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's sums of (1, x) times (1, x), where x is a vector less ``centre``."""
    total = np.zeros((len(centre) + 1,) * 2)
    for batch in batches:
        x, _ = kernels.list_to_matrix(batch.column("vec"), len(centre))
        x = np.column_stack([np.ones(len(x)), x - centre])
        total += x.T @ x
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])


def principal_components(vectors: DataFrame, dim: int) -> Components | None:
    """The principal components of all ``vec``, repeated rows included; None without rows.

    Each task sends one matrix of sums, whatever its rows. A first vector is taken off before, so that sums stay exact
    where vectors lie far from zero.
    """
    first = vectors.select("vec").first()
    if first is None:
        return None
    ship_package(vectors.sparkSession)
    centre = np.array(first.vec, np.float64)
    rows = vectors.select("vec").mapInArrow(partial(_products, centre=centre), "place long, total double").groupBy(
        "place").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros((dim + 1) ** 2)
    sums[[r.place for r in rows]] = [r.total for r in rows]
    sums = sums.reshape(dim + 1, dim + 1) / sums[0]
    offset = sums[0, 1:]
    variances, directions = np.linalg.eigh(sums[1:, 1:] - np.outer(offset, offset))
    variances = np.where(variances < 1e-9, 0.0, variances)
    return Components(centre + offset, directions.T[::-1], variances[::-1])


def _shorten(batches: Iterator[pa.RecordBatch], found: Components, kept: int, keep: list[str]
             ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, _ = kernels.list_to_matrix(batch.column("vec"), len(found.mean))
        short = (x - found.mean) @ found.directions[:kept].T
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * kept)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), pa.ListArray.from_arrays(offsets, pa.array(short.ravel()))], [*keep, "short"])


def shorten(vectors: DataFrame, found: Components, share: float = 0.9) -> DataFrame:
    """``vectors`` with ``short`` in place of ``vec``: its place along the components that are kept."""
    ship_package(vectors.sparkSession)
    keep = [c for c in vectors.columns if c != "vec"]
    fields = vectors.select(*keep).schema.add("short", T.ArrayType(T.DoubleType()))
    return vectors.mapInArrow(partial(_shorten, found=found, kept=found.kept(share), keep=keep), fields)
