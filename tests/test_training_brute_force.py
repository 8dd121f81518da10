"""Training and search jobs checked against plain NumPy versions on the small and odd tables.

The NumPy versions are written straight from the definitions: every row against every
centroid, one round after another, batches drawn by sorting on the MD5 order.
"""

import hashlib
import math
import os

import duckdb
import numpy as np
import pytest

from vectag.plans import recommend, training

VALID = ("vec IS NOT NULL AND len(vec) = 64 AND "
         "list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))")


def _tables(folder):
    con = duckdb.connect()
    items = con.execute(
        f"SELECT f.photo_id, f.vec, coalesce(t.tags, []::VARCHAR[]) FROM "
        f"read_parquet('{folder}/photo_features.parquet') f JOIN "
        f"read_parquet('{folder}/photo_tags.parquet') t ON f.photo_id = t.photo_id WHERE {VALID}"
    ).fetchall()
    cents = con.execute(
        f"SELECT cluster_id, centroid FROM read_parquet('{folder}/initial_centroids.parquet') "
        "ORDER BY cluster_id").fetchall()
    ids = np.array([r[0] for r in items], dtype=np.int64)
    x = np.array([r[1] for r in items], dtype=float)
    tags = [list(r[2]) for r in items]
    return ids, x, tags, np.array([c[0] for c in cents]), np.array([c[1] for c in cents], dtype=float)


def _dist(x, c):
    return np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))


def _nearest(x, cids, c):
    d = _dist(x, c)
    best = d.min(axis=1)
    # Highest cluster id among equally distant centroids.
    pick = np.array([max(j for j in range(len(cids)) if d[i, j] == best[i]) for i in range(len(x))])
    return pick, best


def _cos(a, b):
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return None if na == 0 or nb == 0 else float(a @ b / (na * nb))


def _lloyd(x, cids, c, rule, tol=0.0, min_cos=0.8, rounds=3, limit=100):
    prev = math.inf
    history = []
    converged = rule == "fixed"
    for r in range(1, (rounds if rule == "fixed" else limit) + 1):
        pick, _ = _nearest(x, cids, c)
        keep = [j for j in range(len(cids)) if (pick == j).any()]
        new_c = np.array([x[pick == j].mean(axis=0) for j in keep])
        new_ids = cids[keep]
        _, d = _nearest(x, new_ids, new_c)
        rss = float((d * d).sum())
        coss = [v for v in (_cos(c[j], new_c[i]) for i, j in enumerate(keep)) if v is not None]
        mc = min(coss) if coss else None
        history.append((r, len(keep), rss, mc))
        cids, c = new_ids, new_c
        stop = (rule == "fixed" and r == rounds) or (rule == "rss" and abs(rss - prev) <= tol) or (
            rule == "cosine" and (mc is None or mc >= min_cos))
        prev = rss
        if stop:
            converged = True
            break
    pick, _ = _nearest(x, cids, c)
    sizes = np.array([(pick == j).sum() for j in range(len(cids))])
    return cids, c, sizes, history, converged


def _batch(ids, x, size, seed, r):
    order = sorted(range(len(ids)), key=lambda i: (
        hashlib.md5(f"{seed}:{r}:{ids[i]}".encode()).hexdigest(), ids[i], tuple(x[i])))
    return x[order[:size]]


def _minibatch(ids, x, cids, c, rule, update, tol=0.0, min_cos=0.8, rounds=10, limit=100):
    w = np.zeros(len(cids))
    prev = math.inf
    converged = rule == "fixed"
    r = 0
    for r in range(1, (rounds if rule == "fixed" else limit) + 1):
        b = _batch(ids, x, 1000, 42, r)
        pick, _ = _nearest(b, cids, c)
        new_c, new_w = c.copy(), (w.copy() if update == "running" else np.zeros(len(cids)))
        for j in range(len(cids)):
            m = (pick == j).sum()
            if m:
                s = b[pick == j].sum(axis=0)
                new_c[j] = (w[j] * c[j] + s) / (w[j] + m) if update == "running" else s / m
                new_w[j] = (w[j] + m) if update == "running" else m
        coss = [v for v in (_cos(c[j], new_c[j]) for j in range(len(cids))) if v is not None]
        c, w = new_c, new_w
        stop = r == rounds if rule == "fixed" else False
        if rule == "rss":
            _, d = _nearest(x, cids, c)
            rss = float((d * d).sum())
            stop = abs(rss - prev) <= tol
            prev = rss
        if rule == "cosine":
            stop = not coss or min(coss) >= min_cos
        if stop:
            converged = True
            break
    pick, _ = _nearest(x, cids, c)
    sizes = np.array([(pick == j).sum() for j in range(len(cids))])
    return c, w, sizes, r, converged


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, _tables(folder)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_kmeans_rss_and_cosine(spark, case):
    folder, (ids, x, _tags, cids, c) = case
    for job, rule, kw in [(training.kmeans_rss, "rss", {"tol": 0.001}),
                          (training.kmeans_cosine, "cosine", {})]:
        want_ids, want_c, sizes, hist, conv = _lloyd(x, cids, c, rule, **kw)
        got = job(spark, folder).orderBy("cluster_id").collect()
        assert [r["cluster_id"] for r in got] == want_ids.tolist()
        assert np.allclose([r["centroid"] for r in got], want_c, rtol=1e-9, atol=1e-12)
        assert [r["size"] for r in got] == sizes.tolist()
        assert {r["rounds"] for r in got} == {len(hist)}
        assert {r["converged"] for r in got} == {conv}


def test_training_history(spark, case):
    folder, (ids, x, _tags, cids, c) = case
    _, _, _, hist, _ = _lloyd(x, cids, c, "cosine")
    got = training.training_history(spark, folder).orderBy("iteration").collect()
    assert [(r["iteration"], r["k"]) for r in got] == [(h[0], h[1]) for h in hist]
    assert np.allclose([r["rss"] for r in got], [h[2] for h in hist], rtol=1e-9)
    assert np.allclose([r["min_cosine"] for r in got], [h[3] for h in hist], rtol=1e-9)


def test_minibatch_rss_and_cosine(spark, case):
    folder, (ids, x, _tags, cids, c) = case
    want_c, _, sizes, rounds, conv = _minibatch(ids, x, cids, c, "rss", "batch_mean", tol=1.0,
                                                limit=20)
    got = training.minibatch_rss(spark, folder).orderBy("cluster_id").collect()
    assert np.allclose([r["centroid"] for r in got], want_c, rtol=1e-9, atol=1e-12)
    assert [r["size"] for r in got] == sizes.tolist()
    assert {(r["rounds"], r["converged"]) for r in got} == {(rounds, conv)}
    want_c, w, _, rounds, conv = _minibatch(ids, x, cids, c, "cosine", "running")
    got = training.minibatch_cosine(spark, folder).orderBy("cluster_id").collect()
    assert np.allclose([r["centroid"] for r in got], want_c, rtol=1e-9, atol=1e-12)
    assert [r["weight"] for r in got] == w.astype(int).tolist()
    assert {(r["rounds"], r["converged"]) for r in got} == {(rounds, conv)}


def test_exclude_self(spark, case):
    folder, (ids, x, tags, cids, c) = case
    fin_ids, fin_c, _, _, _ = _lloyd(x, cids, c, "fixed", rounds=3)
    pick, _ = _nearest(x, fin_ids, fin_c)
    counts = {i: int((ids == i).sum()) for i in set(ids.tolist())}
    want = []
    for q in range(len(ids)):
        if counts[ids[q]] != 1:
            continue
        members = [j for j in range(len(ids)) if pick[j] == pick[q] and ids[j] != ids[q]]
        d = np.sqrt(((x[members] - x[q]) ** 2).sum(axis=1))
        nb = sorted(zip(d, [ids[j] for j in members], [" ".join(tags[j]) for j in members],
                        members))[:4]
        freq = {}
        for _, _, _, j in nb:
            for t in tags[j]:
                freq[t] = freq.get(t, 0) + 1
        ranked = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))
        want += [(int(ids[q]), rank, t, f) for rank, (t, f) in enumerate(ranked, 1)]
    got = _rows(recommend.recommend_tags_exclude_self(spark, folder), ["query_id", "rank", "tag", "freq"])
    assert got == sorted(want)
