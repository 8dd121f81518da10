"""A metric supplied as a column expression drives assignment, training and search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectag.functions import euclidean_distance
from vectag.functions.vectors import cosine_distance
from vectag.operators.assign import assign_clusters, nearest_clusters, silhouette_scores
from vectag.operators.items import join_items
from vectag.operators.kernels import MatrixDistance, cosine_distances
from vectag.operators.model import Centroids
from vectag.operators.search import build_index, nearest_items, route_queries
from vectag.operators.training import kmeans


def weighted(a, b):
    """Euclidean distance with the first coordinate counted four times (an example metric)."""
    return F.sqrt(F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
        lambda acc, v: acc + v) + 3 * (F.get(a, 0) - F.get(b, 0)) * (F.get(a, 0) - F.get(b, 0)))


@pytest.fixture(scope="module")
def setup(spark, example):
    vectors, tags = example
    items = join_items(vectors, tags).cache()
    init = Centroids(np.arange(2), np.array([[1.0, 0.0], [10.0, 10.0]]))
    return items, init


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_expression_euclidean_equals_built_in(spark, setup):
    items, init = setup
    assert _rows(assign_clusters(items, init, keep=["id"], metric=euclidean_distance)) == \
        _rows(assign_clusters(items, init, keep=["id"]))
    assert _rows(nearest_clusters(items, init, 2, keep=["id"], metric=euclidean_distance)) == \
        _rows(nearest_clusters(items, init, 2, keep=["id"]))
    assert _rows(silhouette_scores(items, init, keep=["id"], metric=euclidean_distance)) == \
        _rows(silhouette_scores(items, init, keep=["id"]))
    a = kmeans(items, init, iterations=2, metric=euclidean_distance)
    b = kmeans(items, init, iterations=2)
    assert np.allclose(a.centroids.matrix, b.centroids.matrix) and a.sizes.tolist() == b.sizes.tolist()


def test_weighted_metric_search_matches_numpy(spark, setup):
    items, init = setup
    res = kmeans(items, init, iterations=1, metric=weighted)
    index = build_index(items, res.centroids, res.sizes, metric=weighted)
    q = spark.createDataFrame([(1, [3.0, 3.0]), (2, [6.0, 6.0])], "query_id bigint, vec array<double>")
    got = nearest_items(route_queries(q, index, 2), index, 3).orderBy("query_id", "rank").collect()
    pts = {r["id"]: np.array(r["vec"]) for r in items.collect()}

    def dist(u, v):
        d = u - v
        return float(np.sqrt((d * d).sum() + 3 * d[0] * d[0]))

    for qid, qv in [(1, np.array([3.0, 3.0])), (2, np.array([6.0, 6.0]))]:
        want = sorted(pts, key=lambda i: (dist(pts[i], qv), i))[:3]
        assert [r["id"] for r in got if r["query_id"] == qid] == want


def test_a_distance_between_matrices_equals_that_of_columns(spark, setup):
    items, init = setup
    q = spark.createDataFrame([(1, [3.0, 3.0]), (2, [0.0, 6.0]), (3, [0.0, 0.0])], "query_id bigint, vec array<double>")
    found = []
    for metric in (cosine_distance, MatrixDistance(cosine_distances)):
        res = kmeans(items, init, iterations=2, metric=metric)
        index = build_index(items, res.centroids, res.sizes, metric=metric)
        found.append((res.sizes.tolist(), _rows(index.items.select("id", "cluster_id", "distance")),
                      _rows(nearest_items(route_queries(q, index, 2), index, 3))))
    assert found[0] == found[1] and len(found[0][2]) == 9
