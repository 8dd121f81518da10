"""Centroid sets too large to broadcast are scored block by block with the same results."""

import numpy as np
import pyarrow as pa
import pytest

from vectag.operators import model
from vectag.operators.assign import (
    assign_clusters,
    centroid_measures,
    cluster_stats,
    nearest_clusters,
    silhouette_scores,
)
from vectag.operators.model import Centroids
from vectag.operators.training import kmeans


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(300, 3)), 2)
    x[50:60] = x[49]  # repeated vectors
    rows = [(i, x[i].tolist()) for i in range(300)] + [(999, None), (998, [1.0])]
    df = spark.createDataFrame(rows, "id bigint, vec array<double>")
    c = np.round(rng.normal(size=(9, 3)), 2)
    c[8] = c[2]  # duplicate centroid: ties go to the higher id
    return df, Centroids(np.arange(9) * 3, c)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _both(monkeypatch, make):
    whole = make()
    monkeypatch.setattr(model, "MAX_BROADCAST_BYTES", 100)  # about four centroids per block
    blocked = make()
    monkeypatch.undo()
    return whole, blocked


def test_blocked_assignment_equals_broadcast(spark, data, monkeypatch):
    df, cents = data
    for make in (lambda: _rows(assign_clusters(df, cents, keep=["id"])),
                 lambda: _rows(nearest_clusters(df, cents, 3, keep=["id"])),
                 lambda: _rows(silhouette_scores(df, cents, keep=["id"])),
                 lambda: _rows(centroid_measures(df, cents, "euclidean", keep=["id"]))):
        whole, blocked = _both(monkeypatch, make)
        assert whole == blocked


def test_blocked_training_equals_broadcast(spark, data, monkeypatch):
    df, cents = data
    good = df.where("id < 900")

    def train():
        stats = cluster_stats(good, cents)
        res = kmeans(good, cents, iterations=3)
        return stats.counts.tolist(), np.round(stats.sums, 9).tolist(), \
            res.centroids.ids.tolist(), np.round(res.centroids.matrix, 9).tolist(), res.sizes.tolist()

    whole, blocked = _both(monkeypatch, train)
    assert whole == blocked


@pytest.mark.parametrize("measure", ["manhattan", "cosine", "euclidean"])
def test_measures_do_not_repeat_vectors(spark, monkeypatch, measure):
    """A row is repeated for every centroid, its vector is not."""
    rows = spark.createDataFrame([(1, [0.5] * 64)], "query_id bigint, vec array<double>")
    runs = []
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, run, schema: runs.append(run) or self)
    centroid_measures(rows, Centroids(np.arange(32), np.ones((32, 64))), measure)
    monkeypatch.undo()
    vectors = pa.FixedSizeListArray.from_arrays(np.ones(5000 * 64), 64).cast(pa.list_(pa.float64()))
    before = pa.total_allocated_bytes()
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), vectors], ["query_id", "vec"])
    used = [(out.num_rows, pa.total_allocated_bytes() - before) for out in runs[0]([batch])]
    assert sum(rows for rows, _ in used) == 5000 * 32
    assert max(size for _, size in used) < 20_000_000
