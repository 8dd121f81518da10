"""Similarity jobs against NumPy brute force."""

import itertools
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from vectag.operators import close
from vectag.operators.capacity import assign_limited
from vectag.operators.close import close_groups
from vectag.operators.model import Centroids
from vectag.operators.tree import build_tree
from vectag.session import stored

VECTORS = "id long, vec array<double>"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def usable(v):
    return v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)


@pytest.fixture(scope="module")
def photos(folder):
    latest = {}
    for r in pq.read_table(f"{folder}/photo_features.parquet").to_pylist():
        if usable(r["vec"]) and r["crawled_at"] >= latest.get(r["photo_id"], (r["crawled_at"],))[0]:
            latest[r["photo_id"]] = r["crawled_at"], r["vec"]
    ids = sorted(latest)
    return np.array(ids), np.array([latest[i][1] for i in ids])


def distances(x, y):
    return np.sqrt(((x[:, None] - y[None]) ** 2).sum(2))


def slow_groups(ids, x, radius):
    near, group = distances(x, x) <= radius, ids.copy()
    while True:
        new = np.where(near, group[None], ids.max() + 1).min(1)
        if (new == group).all():
            sizes = Counter(group.tolist())
            return {(int(i), int(g), sizes[g]) for i, g in zip(ids, group) if sizes[g] > 1}
        group = new


def test_close_groups_in_many_small_cells(spark, monkeypatch):
    monkeypatch.setattr("vectag.operators.close.CELL_ROWS", 30)
    monkeypatch.setattr("vectag.operators.close.PART_ROWS", 40)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 3)) * 4 + rng.integers(0, 2, (700, 1)) * 9
    x[50:400] = x[rng.integers(0, 5, 350)] + rng.integers(0, 2, (350, 1)) * 0.1
    ids = rng.permutation(5000)[:700]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "photo_id long, vec array<double>")
    for radius in (0.0, 0.7, 1.5):
        assert {tuple(r) for r in close_groups(table, radius).collect()} == slow_groups(ids, x, radius)
    assert close_groups(table.limit(0), 1.0).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_limited_assignment_is_nearly_the_best(spark, seed):
    rng = np.random.default_rng(seed)
    x, c = rng.normal(size=(9, 2)), rng.normal(size=(3, 2)) + [[0, 0], [1, 0], [4, 4]]
    x[3:6] = x[0]  # equal rows may part
    best = min(d for pick in itertools.product(range(3), repeat=9) if max(Counter(pick).values()) <= 3
               for d in [distances(x, c)[range(9), pick].sum()])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], VECTORS)
    found = assign_limited(table, Centroids([5, 7, 9], c), 3)
    assert max(Counter(r.cluster_id for r in found.rows.collect()).values()) == 3
    assert found.at_least - 1e-9 <= best <= found.total + 1e-9 and found.total <= 1.05 * best
    with pytest.raises(ValueError):
        assign_limited(table, Centroids([5, 7, 9], c), 2)


def check_tree(rows, leaf_rows):
    """``rows`` are (path, vector): every split's groups, sizes and nearest means."""
    members = {}
    for path, v in rows:
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(v)
    good = total = 0
    for path, inside in members.items():
        children = [np.array(m) for p, m in members.items() if p[:-1] == path and p]
        inside = np.array(inside)
        assert bool(children) == (len(inside) > leaf_rows and bool((inside != inside[0]).any())), path
        if children:
            assert 2 <= len(children) <= 16 and sum(map(len, children)) == len(inside)
            means = np.array([c.mean(0) for c in children])
            good += sum((distances(c, means).argmin(1) == k).sum() for k, c in enumerate(children))
            total += len(inside)
    assert total and good >= 0.9 * total
    paths = {}
    assert all(paths.setdefault(tuple(v), tuple(path)) == tuple(path) for path, v in rows)


def test_tree_with_passes_over_large_groups(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 4)) + 5 * rng.integers(0, 3, (3000, 4))
    x[:900] = x[0]  # more equal vectors than a task takes
    table = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], VECTORS + ", tags array<string>")
    items, nodes = build_tree(table, 20, 300)
    rows = items.collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    check_tree([(r.path, r.vec) for r in rows], 20)
    paths = {tuple(r.path[:d]) for r in rows for d in range(1, len(r.path) + 1)}
    assert sorted(paths) == sorted(tuple(r.path) for r in nodes.collect())
    assert [tuple(r.path) for r in build_tree(table.limit(5))[0].collect()] == [()] * 5
    assert build_tree(table.limit(0))[0].count() == 0


def slow_neighbours(ids, x, clusters, n):
    """Places of each photo's nearest others in its cluster, by distance, then id."""
    d = distances(x, x)
    return [sorted((j for j in range(len(ids)) if j != i and clusters[i] == clusters[j]),
                   key=lambda j: (d[i, j], ids[j]))[:n] for i in range(len(ids))]


def solved(near, own):
    """Scores of all photos and hashtags, repeated until they no longer change."""
    scores = own
    for _ in range(200):
        scores = 0.2 * own + 0.8 * np.array([scores[js].mean(0) if js else 0 * own[0] for js in near])
    return scores


def check_scores(got, want):
    """``got`` and ``want`` map (photo, hashtag) to scores, ``want`` including those below the threshold."""
    assert all(want[key] == pytest.approx(score, abs=1e-3) for key, score in got.items())
    assert {key for key, score in want.items() if score >= 0.101} <= got.keys()
    assert min(got.values()) >= 0.1 and max(got.values()) <= 1


def test_a_vector_visits_other_cells_only_within_half_the_radius(spark):
    cells = close._Cells(np.array([[0.0], [10.0]]), 2.0)
    table = spark.createDataFrame([(1, [3.5]), (2, [4.1]), (3, [5.9])], VECTORS).toArrow()
    found = [(r["id"], r["cell"]) for batch in cells(table.to_batches()) for r in batch.to_pylist()]
    assert sorted(found) == [(1, 0), (2, 0), (2, 1), (3, 0), (3, 1)]
