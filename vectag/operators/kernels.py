"""NumPy kernels that run inside Spark tasks (``mapInArrow`` and grouped ``applyInPandas``).

Distances match the expression functions in ``vectag.functions`` bit for bit: the
squared (or absolute) differences are summed left to right over the elements, then the
square root is taken. Doing that for every pair is bound by memory traffic, so Euclidean
searches first run a matrix-product pass (``|x|^2 - 2 x.c + |c|^2``) to find, for every
row, the columns that can be among its nearest; everything within a proven rounding
margin of the cut-off is then recomputed exactly in element order. The result is the
same as computing every pair exactly, ties included.

Ties on distance go to the highest cluster id: centroids are held in descending id
order and the first minimum wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

METRICS = ("euclidean", "manhattan")


@dataclass(frozen=True)
class MatrixDistance:
    """A distance of the user's choice that compares many vectors at once.

    ``between`` takes two matrices and returns the distance of every row of the first (n, d) to every row of the second
    (k, d) as a matrix (n, k). It must be a function of the two vectors alone. An infinite distance or NaN means that
    they are never neighbours.
    """

    between: Callable[[np.ndarray, np.ndarray], np.ndarray]


def cosine_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """One minus the cosine similarity, to 12 decimal places; 1 when either vector is all zeros."""
    lengths = np.sqrt(_sq_norms(x))[:, None] * np.sqrt(_sq_norms(c))
    cosine = np.divide(x @ c.T, lengths, out=np.zeros(lengths.shape), where=lengths != 0)
    return np.round(1 - cosine, 12) + 0.0

# Largest number of distance cells computed in one block (rows x centroids).
_BLOCK_CELLS = 1 << 21


def list_to_matrix(arr: pa.Array | pa.ChunkedArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Arrow list column -> (matrix of the usable rows, boolean mask of usable rows).

    A row is usable when it holds ``dim`` non-null elements. Unusable rows are left out
    of the matrix; callers give them null results.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim)), np.zeros(0, dtype=bool)
    lengths = arr.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    ok = lengths == dim
    if ok.all() and arr.null_count == 0:
        flat = arr.flatten()
        if flat.null_count == 0:
            return flat.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(n, dim), ok
    rows = arr.to_pylist()
    mat = np.zeros((int(ok.sum()), dim))
    j = 0
    for i, r in enumerate(rows):
        if ok[i]:
            if any(x is None for x in r):
                ok[i] = False
                continue
            mat[j] = r
            j += 1
    return mat[:j], ok


def distance_matrix(x: np.ndarray, c: np.ndarray, metric: str | MatrixDistance = "euclidean") -> np.ndarray:
    """Distances between every row of ``x`` (n, d) and every row of ``c`` (k, d)."""
    if isinstance(metric, MatrixDistance):
        return np.array(metric.between(x, c), dtype=np.float64)
    n, d = x.shape
    k = c.shape[0]
    acc = np.zeros((n, k))
    if metric == "euclidean":
        for j in range(d):
            diff = x[:, j, None] - c[None, :, j]
            acc += diff * diff
        np.sqrt(acc, out=acc)
    elif metric == "manhattan":
        for j in range(d):
            acc += np.abs(x[:, j, None] - c[None, :, j])
    else:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return acc


def _blocks(n: int, k: int):
    step = max(1, _BLOCK_CELLS // max(k, 1))
    for start in range(0, n, step):
        yield start, min(n, start + step)


def _sq_norms(m: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", m, m)


def _norms_are_finite(*matrices: np.ndarray) -> bool:
    """Whether squared lengths fit a double with room to spare, as the matrix product needs."""
    return all(np.abs(m).max(initial=0.0) < 1e150 for m in matrices)


def _approx_sq(x: np.ndarray, c: np.ndarray, xn: np.ndarray, cn: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances through one matrix product (fast, slightly inexact)."""
    d2 = x @ c.T
    d2 *= -2.0
    d2 += xn[:, None]
    d2 += cn[None, :]
    return d2


def _margin(xn: np.ndarray, cn_max: float) -> np.ndarray:
    """Bound on twice the rounding error of :func:`_approx_sq`, with a wide safety factor.

    The matrix-product form errs by at most about (d + 2) * 2^-53 * (|x|^2 + |c|^2);
    anything within this margin of a cut-off is recomputed exactly.
    """
    return 1e-9 * (xn + cn_max) + 1e-300


def exact_pairs(x: np.ndarray, c: np.ndarray, xi: np.ndarray, ci: np.ndarray,
                metric: str = "euclidean") -> np.ndarray:
    """Exact distances of the pairs (x[xi], c[ci]), summed in element order."""
    acc = np.zeros(len(xi))
    for j in range(x.shape[1]):
        diff = x[xi, j] - c[ci, j]
        if metric == "euclidean":
            acc += diff * diff
        else:
            acc += np.abs(diff)
    return np.sqrt(acc) if metric == "euclidean" else acc


def _candidates(x: np.ndarray, c: np.ndarray, m: int, x_exclude: np.ndarray | None = None,
                c_ids: np.ndarray | None = None):
    """Pairs that can be among each row's ``m`` nearest columns, with exact distances.

    A matrix-product pass finds each row's m-th smallest approximate squared distance;
    every column within the rounding margin of it is kept and recomputed exactly, so
    the exact m nearest (and all exact ties) are always among the candidates. With
    ``x_exclude``, columns whose id (``c_ids``) equals the row's value are skipped.
    """
    xn, cn = _sq_norms(x), _sq_norms(c)
    cn_max = float(cn.max()) if len(cn) else 0.0
    rows, cols = [], []
    for s, e in _blocks(x.shape[0], c.shape[0]):
        d2 = _approx_sq(x[s:e], c, xn[s:e], cn)
        if x_exclude is not None:
            d2[x_exclude[s:e, None] == c_ids[None, :]] = np.inf
        k = c.shape[0]
        if m < k:
            cut = np.partition(d2, m - 1, axis=1)[:, m - 1]
        else:
            cut = np.max(np.where(np.isfinite(d2), d2, -np.inf), axis=1)
        keep = (d2 <= (cut + _margin(xn[s:e], cn_max))[:, None]) & np.isfinite(d2)
        r, col = np.nonzero(keep)
        rows.append(r + s)
        cols.append(col)
    xi = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int64)
    ci = np.concatenate(cols) if cols else np.zeros(0, dtype=np.int64)
    return xi, ci, exact_pairs(x, c, xi, ci)


def nearest(x: np.ndarray, c_desc: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Index (into ``c_desc``) and distance of each row's nearest centroid.

    ``c_desc`` must be ordered by descending cluster id so that the first minimum gives
    the highest cluster id among equally distant centroids.
    """
    idx, dist = nearest_m(x, c_desc, 1, metric)
    return idx[:, 0], dist[:, 0]


def nearest_m(
    x: np.ndarray, c_desc: np.ndarray, m: int, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """The ``m`` nearest centroids of each row, nearest first (ties: higher id first)."""
    n = x.shape[0]
    m = min(m, c_desc.shape[0])
    if n == 0 or m == 0:
        return np.zeros((n, m), dtype=np.int64), np.zeros((n, m))
    if metric == "euclidean" and _norms_are_finite(x, c_desc):
        xi, ci, d = _candidates(x, c_desc, m)
        order = np.lexsort((ci, d, xi))
        xi, ci, d = xi[order], ci[order], d[order]
        start = np.searchsorted(xi, np.arange(n))
        pick = start[:, None] + np.arange(m)[None, :]
        return ci[pick], d[pick]
    idx = np.zeros((n, m), dtype=np.int64)
    dist = np.zeros((n, m))
    for s, e in _blocks(n, c_desc.shape[0]):
        dm = distance_matrix(x[s:e], c_desc, metric)
        order = np.argsort(dm, axis=1, kind="stable")[:, :m]
        idx[s:e] = order
        dist[s:e] = np.take_along_axis(dm, order, axis=1)
    return idx, dist


# Queries and items that one block of a search compares, and the largest values it does so for in single precision.
_QUERY_BLOCK, _ITEM_BLOCK, _LARGEST_SINGLE = 512, 2_048, 1e15


def _excluded_pairs(q_exclude: np.ndarray, x_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query row, item row) where the item has the id that the query excludes."""
    order = np.argsort(x_ids, kind="stable")
    first, last = (np.searchsorted(x_ids, q_exclude, side, order) for side in ("left", "right"))
    many = last - first
    place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
    return np.repeat(np.arange(len(q_exclude)), many), order[place]


def _set_places(flags: np.ndarray, n: int) -> np.ndarray:
    """Where the first ``n`` flags are set; eight are looked at together, as few are."""
    flags[n : -(-n // 8) * 8] = False
    some = np.flatnonzero(flags[: -(-n // 8) * 8].view(np.uint64) != 0)
    eight, place = np.nonzero(flags.reshape(-1, 8)[some])
    return some[eight] * 8 + place


def _search(q: np.ndarray, x: np.ndarray, n: int, q_exclude: np.ndarray | None, x_ids: np.ndarray | None):
    """:func:`top_n_pairs` for Euclidean distances.

    Items pass in blocks. A product in single precision gives every pair a squared distance that is too small by at
    most twice a proven rounding error. Only pairs within a query's n-th distance so far get their exact distance.
    """
    centre = x.mean(0)
    a, b = (q - centre).astype(np.float32), (x - centre).astype(np.float32)
    an, bn = _sq_norms(a), _sq_norms(b)
    part = np.float32((q.shape[1] + 8) * 2.0**-21)
    a_error = part * an + np.float32(1e-20 * float(centre @ centre) + 1e-30)
    b_error = part * bn
    # One product gives the whole bound: the last column adds an item's own share.
    a = np.column_stack([a, np.ones(len(a), np.float32)])
    b = np.column_stack([-2 * b, bn - b_error])
    found = []
    # All blocks use the same memory, as getting new takes longer than the product.
    block, within = np.empty(_QUERY_BLOCK * _ITEM_BLOCK, np.float32), np.empty(_QUERY_BLOCK * _ITEM_BLOCK, bool)
    for s in range(0, len(q), _QUERY_BLOCK):
        e = min(len(q), s + _QUERY_BLOCK)
        rows, cols, dist, cut = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.full(e - s, np.inf)
        if q_exclude is not None:
            out_row, out_col = _excluded_pairs(q_exclude[s:e], x_ids)
        for t in range(0, len(x), _ITEM_BLOCK):
            u = min(len(x), t + _ITEM_BLOCK)
            low = np.matmul(a[s:e], b[t:u].T, out=block[: (e - s) * (u - t)].reshape(e - s, u - t))
            if q_exclude is not None:
                here = (out_col >= t) & (out_col < u)
                low[out_row[here], out_col[here] - t] = np.inf
            limit = (cut * cut - an[s:e] + a_error[s:e]).astype(np.float32)
            if n < u - t and np.isinf(cut).any():
                nth = np.partition(low + 2 * b_error[t:u], n - 1, axis=1)[:, n - 1]
                limit = np.minimum(limit, nth + 2 * a_error[s:e])
            np.less_equal(low, limit[:, None], out=within[: low.size].reshape(low.shape))
            near = _set_places(within, low.size)
            r, c = np.divmod(near[np.isfinite(low.ravel()[near])], u - t)
            if not len(r):
                continue
            rows, cols = np.concatenate([rows, r]), np.concatenate([cols, c + t])
            dist = np.concatenate([dist, exact_pairs(q, x, r + s, c + t)])
            order = np.lexsort((dist, rows))
            rows, cols, dist = rows[order], cols[order], dist[order]
            nth = np.searchsorted(rows, np.arange(e - s)) + n - 1
            full = np.searchsorted(rows, np.arange(e - s), "right") > nth
            cut[full] = dist[nth[full]]
            near = dist <= cut[rows]
            rows, cols, dist = rows[near], cols[near], dist[near]
        found.append((rows + s, cols, dist))
    return tuple(np.concatenate(part) for part in zip(*found))


def top_n_pairs(
    q: np.ndarray,
    x: np.ndarray,
    n: int,
    metric: str = "euclidean",
    q_exclude: np.ndarray | None = None,
    x_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate (query row, item row, distance) triples holding every query's top ``n``.

    All items tied with the n-th distance are kept, so the caller can break ties on
    other keys exactly. With ``q_exclude``, items whose id equals the query's excluded
    id are never candidates.
    """
    nq, ni = q.shape[0], x.shape[0]
    if nq == 0 or ni == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0)
    if metric == "euclidean" and max(np.abs(q).max(initial=0.0), np.abs(x).max(initial=0.0)) < _LARGEST_SINGLE:
        return _search(q, x, min(n, ni), q_exclude, x_ids)
    if metric == "euclidean" and _norms_are_finite(q, x):
        return _candidates(q, x, min(n, ni), q_exclude, x_ids)
    qi_out, xi_out, d_out = [], [], []
    for s, e in _blocks(nq, ni):
        dm = distance_matrix(q[s:e], x, metric)
        if q_exclude is not None:
            dm[q_exclude[s:e, None] == x_ids[None, :]] = np.inf
        if ni > n:
            kth = np.partition(dm, n - 1, axis=1)[:, n - 1 : n]
            mask = (dm <= kth) & np.isfinite(dm)
        else:
            mask = np.isfinite(dm)
        qi, xi = np.nonzero(mask)
        qi_out.append(qi + s)
        xi_out.append(xi)
        d_out.append(dm[qi, xi])
    return np.concatenate(qi_out), np.concatenate(xi_out), np.concatenate(d_out)


def partial_sums(
    idx: np.ndarray, x: np.ndarray, dist: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per-centroid member count, element-wise vector sum and sum of squared distances."""
    counts = np.bincount(idx, minlength=k).astype(np.float64)
    sums = np.zeros((k, x.shape[1]))
    if len(idx):
        for j in range(x.shape[1]):
            sums[:, j] = np.bincount(idx, weights=x[:, j], minlength=k)
    rss = np.bincount(idx, weights=dist * dist, minlength=k) if len(idx) else np.zeros(k)
    return counts, sums, rss


def first_copies(x: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Rows that a search for ``n`` items needs, of items in the order that breaks ties between equal vectors.

    These are the first ``n`` rows of each id with the same vector, and of those the first ``2 n``: whichever id a query
    excludes, ``n`` of them are left if there are so many.
    """
    rows = np.ascontiguousarray(x + 0.0)
    same = np.unique(rows.view(np.dtype((np.void, rows.shape[1] * 8))).ravel(), return_inverse=True)[1]
    table = pd.DataFrame({"same": same, "id": ids})
    table = table[table.groupby(["same", "id"]).cumcount() < n]
    return table.index[table.groupby("same").cumcount() < 2 * n].to_numpy()


def reachable_cells(x: np.ndarray, pivots: np.ndarray, radius: float | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest pivot, and a matrix of the pivots whose cells may hold a vector within ``radius`` of it.

    A vector of another cell is nearer to that cell's pivot, so it lies behind the plane halfway between both pivots; a
    row further than the radius from this plane has no neighbour there.
    """
    square = _sq_norms(pivots)
    far = square - 2 * x @ pivots.T  # squared distance but for the row's own square
    home = far.argmin(1)
    apart = np.sqrt(np.maximum(square[home][:, None] + square - 2 * pivots[home] @ pivots.T, 0))
    slack = 1e-9 * (_sq_norms(x)[:, None] + square)
    row = np.arange(len(x))
    near = ~(far - far[row, home][:, None] > 2 * np.reshape(radius, (-1, 1)) * apart + slack)
    near[row, home] = True
    return home, near


def pairs_within(x: np.ndarray, y: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of the pairs (row of x, row of y) at a distance of at most ``radius``.

    Products in single precision, unless values are too large for it, leave out most others.
    """
    largest = max(np.abs(x).max(initial=0.0), np.abs(y).max(initial=0.0))
    kind, centre = np.float32 if largest < _LARGEST_SINGLE else np.float64, y.mean(0)
    a, b = (x - centre).astype(kind), (y - centre).astype(kind)
    part = (x.shape[1] + 8) * 2.0**-21
    most = (radius**2 * (1 + 1e-6) + 1e-20 * float(centre @ centre) + 1e-30 - (1 - part) * _sq_norms(a)).astype(kind)
    least = ((1 - part) * _sq_norms(b)).astype(kind)
    b *= -2
    block = np.empty(_QUERY_BLOCK * _ITEM_BLOCK, kind)
    for s in range(0, len(x), _QUERY_BLOCK):
        for t in range(0, len(y), _ITEM_BLOCK):
            p, q = a[s : s + _QUERY_BLOCK], b[t : t + _ITEM_BLOCK]
            low = np.matmul(p, q.T, out=block[: len(p) * len(q)].reshape(len(p), len(q)))
            low += least[t : t + _ITEM_BLOCK]
            i, j = np.divmod(np.flatnonzero(low <= most[s : s + _QUERY_BLOCK, None]), len(q))
            near = np.sqrt(((x[i + s] - y[j + t]) ** 2).sum(1)) <= radius
            if near.any():
                yield i[near] + s, j[near] + t
