import numpy as np
import pytest

from vectag.operators.assign import assign_clusters, cluster_stats, silhouette_scores
from vectag.operators.items import join_items
from vectag.operators.model import Centroids
from vectag.operators.training import (
    fit,
    kmeans,
    minibatch_kmeans,
    minibatch_update,
)


@pytest.fixture(scope="module")
def items(example):
    vectors, tags = example
    return join_items(vectors, tags).cache()


def _init(*rows):
    return Centroids(np.arange(len(rows)), np.array(rows, dtype=float))


def test_join_drops_unmatched_and_keeps_empty_lists(items):
    assert sorted(r["id"] for r in items.collect()) == [1, 2, 3, 4, 5, 6]


def test_one_lloyd_round_and_assignment(items):
    res = kmeans(items, _init([1, 0], [10, 10]), iterations=1)
    assert res.centroids.matrix.tolist() == [[1.0, 1.0], [11.0, 10.0]]
    assigned = assign_clusters(items, res.centroids).collect()
    members = {}
    for r in assigned:
        members.setdefault(r["cluster_id"], []).append(r["id"])
    assert sorted(members[0]) == [1, 2, 3, 4] and sorted(members[1]) == [5, 6]
    stats = cluster_stats(items, res.centroids)
    assert stats.rss.tolist() == pytest.approx([10.0, 2.0], rel=1e-12)


def test_later_rounds_change_nothing(items):
    one = kmeans(items, _init([1, 0], [10, 10]), iterations=1)
    three = kmeans(items, _init([1, 0], [10, 10]), iterations=3)
    assert np.array_equal(one.centroids.matrix, three.centroids.matrix)


def test_cosine_and_rss_rules_stop_after_round_two(items):
    cos = kmeans(items, _init([1, 0], [10, 10]), min_cosine=0.8)
    assert cos.rounds == 2 and cos.converged
    assert round(cos.history[0]["min_cosine"], 6) == 0.707107
    rss = kmeans(items, _init([1, 0], [10, 10]), rss_tolerance=0.01)
    assert rss.rounds == 2 and rss.converged
    assert [h["rss"] for h in rss.history] == pytest.approx([12.0, 12.0], rel=1e-12)


def test_round_limit_reports_not_converged(items):
    res = kmeans(items, _init([1, 0], [10, 10]), min_cosine=0.8, max_iterations=1)
    assert res.rounds == 1 and not res.converged


def test_far_centroid_dropped_by_lloyd_kept_by_minibatch(items):
    init = _init([1, 0], [10, 10], [100, 100])
    lloyd = kmeans(items, init, iterations=2)
    assert lloyd.centroids.ids.tolist() == [0, 1]
    mb = minibatch_kmeans(items, init, batch_size=2, iterations=2)
    assert mb.centroids.ids.tolist() == [0, 1, 2]
    assert mb.centroids.matrix[2].tolist() == [100.0, 100.0]
    assert mb.centroids.weights.sum() == 4


def test_minibatch_update_rules():
    class S:
        pass

    init = Centroids(np.array([0]), np.array([[0.0, 0.0]]))
    first = S()
    first.counts, first.sums = np.array([2]), np.array([[1.0, 0.0]])
    first.means = lambda: first.sums / first.counts[:, None]
    after = minibatch_update(init, first, "running")
    assert after.matrix.tolist() == [[0.5, 0.0]] and after.weights.tolist() == [2]
    second = S()
    second.counts, second.sums = np.array([2]), np.array([[3.0, 4.0]])
    second.means = lambda: second.sums / second.counts[:, None]
    running = minibatch_update(after, second, "running")
    assert running.matrix.tolist() == [[1.0, 1.0]] and running.weights.tolist() == [4]
    batch = minibatch_update(after, second, "batch_mean")
    assert batch.matrix.tolist() == [[1.5, 2.0]] and batch.weights.tolist() == [2]


def test_silhouette_worked_example(items):
    res = kmeans(items, _init([1, 0], [10, 10]), iterations=1)
    scored = {r["id"]: r["silhouette"] for r in silhouette_scores(items, res.centroids).collect()}
    want = [0.904870, 0.929289, 0.896025, 0.802358, 0.921433, 0.929640]
    assert [round(scored[i], 6) for i in range(1, 7)] == want


def test_single_centroid_gives_null_silhouette(items):
    one = _init([1, 1])
    assert all(r["silhouette"] is None for r in silhouette_scores(items, one).collect())


def test_results_ignore_partitioning(items):
    init = _init([1, 0], [10, 10])
    a = kmeans(items.repartition(1), init, iterations=2)
    b = kmeans(items.repartition(5), init, iterations=2)
    assert np.allclose(a.centroids.matrix, b.centroids.matrix, rtol=0, atol=1e-12)
    c = minibatch_kmeans(items.repartition(1), init, batch_size=3, iterations=3)
    d = minibatch_kmeans(items.repartition(4), init, batch_size=3, iterations=3)
    assert np.allclose(c.centroids.matrix, d.centroids.matrix, rtol=0, atol=1e-12)


def test_euclidean_rss_never_rises(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, vec array<double>")
    init = Centroids(np.arange(5), np.array([r[1] for r in rows[:5]]))
    res = kmeans(df, init, iterations=6)
    rss = [h["rss"] for h in res.history]
    assert all(b <= a + 1e-9 for a, b in zip(rss, rss[1:]))


def test_fit_dispatch_and_validation(items):
    res = fit(items, method="kmeans", k=2, iterations=2, seed=42)
    assert res.centroids.k <= 2 and res.rounds == 2
    with pytest.raises(ValueError):
        fit(items, method="other", k=2, iterations=1)
    with pytest.raises(ValueError):
        fit(items, batch_size=0)


def test_mean_silhouette_worked_example(items):
    from vectag.operators.assign import mean_silhouette

    res = kmeans(items, _init([1, 0], [10, 10]), iterations=1)
    row = mean_silhouette(items, res.centroids).first()
    assert row["n"] == 6 and row["k"] == 2 and row["band"] == "good"
    assert round(row["silhouette"], 6) == 0.897269
