import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vectag.operators import kernels


def _exact(x, c):
    return kernels.distance_matrix(x, c, "euclidean")


def test_tie_goes_to_highest_cluster_id():
    # Point [1, 0] is equally far from centroids 0: [0, 0] and 1: [2, 0].
    c_desc = np.array([[2.0, 0.0], [0.0, 0.0]])  # ids 1, 0 in descending order
    idx, dist = kernels.nearest(np.array([[1.0, 0.0]]), c_desc, "euclidean")
    assert idx[0] == 0 and dist[0] == 1.0


def test_duplicate_centroids_choose_higher_id():
    c_desc = np.array([[1.0, 1.0], [5.0, 5.0], [1.0, 1.0]])
    idx, _ = kernels.nearest(np.array([[1.1, 0.9]]), c_desc, "euclidean")
    assert idx[0] == 0


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 60), st.integers(1, 12), st.integers(1, 8), st.integers(0, 10_000))
def test_candidate_pass_equals_exact_search(n, k, d, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d)) * rng.choice([1e-3, 1.0, 1e3])
    c = rng.normal(size=(k, d))
    # Repeat some rows and centroids to force exact ties.
    x[: n // 3] = x[0]
    c[: k // 2] = c[0]
    exact = _exact(x, c)
    idx, dist = kernels.nearest(x, c, "euclidean")
    best = exact.min(axis=1)
    first_best = np.argmax(exact == best[:, None], axis=1)
    assert np.array_equal(dist, best)
    assert np.array_equal(idx, first_best)
    m = min(3, k)
    idx_m, dist_m = kernels.nearest_m(x, c, m, "euclidean")
    order = np.argsort(exact, axis=1, kind="stable")[:, :m]
    assert np.array_equal(idx_m, order)
    assert np.array_equal(dist_m, np.take_along_axis(exact, order, axis=1))


@settings(max_examples=30, deadline=None)
@given(st.integers(1, 30), st.integers(1, 40), st.integers(1, 6), st.integers(1, 5),
       st.integers(0, 10_000))
def test_top_n_keeps_every_query_best_and_ties(nq, ni, d, n, seed):
    rng = np.random.default_rng(seed)
    q = rng.normal(size=(nq, d))
    x = np.round(rng.normal(size=(ni, d)), 1)
    x[: ni // 2] = x[0]
    qi, xi, dist = kernels.top_n_pairs(q, x, n)
    exact = _exact(q, x)
    for r in range(nq):
        got = dist[qi == r]
        want_cut = np.sort(exact[r])[min(n, ni) - 1]
        want = exact[r][exact[r] <= want_cut]
        assert np.array_equal(np.sort(got), np.sort(want))


def test_manhattan_nearest():
    c_desc = np.array([[0.0, 3.0], [2.0, 2.0]])
    idx, dist = kernels.nearest(np.array([[0.0, 0.0]]), c_desc, "manhattan")
    assert idx[0] == 0 and dist[0] == 3.0


def test_partial_sums():
    idx = np.array([0, 1, 0])
    x = np.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])
    counts, sums, rss = kernels.partial_sums(idx, x, np.array([1.0, 2.0, 3.0]), 2)
    assert counts.tolist() == [2, 1]
    assert sums.tolist() == [[6.0, 8.0], [3.0, 4.0]]
    assert rss.tolist() == [10.0, 4.0]


def test_very_large_values_keep_their_own_cluster():
    x = np.array([[1e160, 0.0], [1.0, 1.0], [0.0, -1e160]])
    c = np.array([[2.0, 2.0], [1e160, 0.0]])
    idx, dist = kernels.nearest(x, c, "euclidean")
    assert idx[0] == 1 and dist[0] == 0 and idx[1] == 0 and len(idx) == 3


def test_outliers_and_exclusions_in_a_search_of_several_blocks():
    rng = np.random.default_rng(8)
    q, x = rng.normal(size=(600, 5)) + 1000, rng.normal(size=(5000, 5)) + 1000
    x[:900], x[-1], q[-1] = x[0], 1e9, -1e7
    excluded, ids = rng.integers(0, 20, 600), rng.integers(0, 20, 5000)
    exact = kernels.distance_matrix(q, x)
    exact[excluded[:, None] == ids] = np.inf
    row, item, distance = kernels.top_n_pairs(q, x, 4, "euclidean", excluded, ids)
    order = np.lexsort((item, row))
    want = np.nonzero(exact <= np.sort(exact, axis=1)[:, 3:4])
    assert np.array_equal(row[order], want[0]) and np.array_equal(item[order], want[1])
    assert np.array_equal(distance[order], exact[want])
