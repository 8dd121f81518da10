"""Laws between jobs, and the default training checked against NumPy."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_training_brute_force import _lloyd, _minibatch, _nearest, _tables
from vectag.plans import index, media, recommend, streams, training

REC = ["query_id", "rank", "tag", "freq"]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_saved_index_and_stream_answer_like_the_batch_job(spark, folder):
    want = _rows(recommend.recommend_tags(spark, folder), REC)
    assert _rows(index.recommend_from_saved_index(spark, folder), REC) == want
    assert _rows(streams.recommend_tags_stream(spark, folder), REC) == want


def test_request_stream_answers_like_the_batch_job(spark, folder):
    cols = ["request_id", "rank", "tag", "freq"]
    want = _rows(media.recommend_from_media(spark, folder), cols)
    assert _rows(streams.recommend_requests_stream(spark, folder), cols) == want


def test_assign_stream_matches_batch_assignment(spark, folder):
    got = streams.assign_clusters_stream(spark, folder)
    cols = ["photo_id", "crawled_at", "cluster_id", "distance"]
    assert got.count() == got.select("photo_id", "crawled_at").distinct().count()
    idx = index.standard_index(spark, folder)
    from vectag.operators.assign import assign_clusters
    from vectag.plans import catalog
    feats = catalog.valid_features(spark, folder).dropDuplicates(["photo_id", "crawled_at"])
    want = assign_clusters(feats, idx.non_empty(), keep=["photo_id", "crawled_at"])
    assert _rows(got, cols) == _rows(want, cols)


def test_save_then_load_changes_nothing(spark, folder):
    cols = ["id", "cluster_id", "distance", "tags"]
    loaded = _rows(index.load_index(spark, folder), cols)
    direct = index.standard_index(spark, folder).items
    assert loaded == _rows(direct.select(*cols), cols)


def _init(ids, x, seed=42):
    k = max(1, math.isqrt(len(ids) // 2))
    order = sorted(range(len(ids)), key=lambda i: (
        hashlib.md5(f"{seed}:{ids[i]}".encode()).hexdigest(), ids[i], tuple(x[i])))[:k]
    return np.arange(len(order)), x[order]


def test_train_index_matches_numpy(spark, folder):
    ids, x, _tags, _cids, _c = _tables(folder)
    cids, c = _init(ids, x)
    fin_ids, fin_c, _, _, _ = _lloyd(x, cids, c, "cosine")
    pick, dist = _nearest(x, fin_ids, fin_c)
    want = sorted(zip(ids.tolist(), fin_ids[pick].tolist(), np.round(dist, 9).tolist()))
    got = training.train_index(spark, folder).select(
        "id", "cluster_id", F.round("distance", 9).alias("d")).collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == want


def test_fit_matches_numpy(spark, folder):
    ids, x, _tags, _cids, _c = _tables(folder)
    cids, c = _init(ids, x)
    want_c, _w, sizes, _r, _conv = _minibatch(ids, x, cids, c, "fixed", "running", rounds=5)
    got = training.fit(spark, folder).orderBy("cluster_id").collect()
    assert np.allclose([r["centroid"] for r in got], want_c, rtol=1e-9, atol=1e-12)
    assert [r["size"] for r in got] == sizes.tolist()


def test_silhouette_grade(spark, folder):
    row = training.train_index_with_silhouette(spark, folder).first()
    assert row["n"] > 0 and row["k"] >= 1
    if row["silhouette"] is not None:
        assert 0 <= row["silhouette"] <= 1
        assert row["band"] == ("poor" if row["silhouette"] <= 0 else
                               "fair" if row["silhouette"] <= 0.5 else "good")


def test_train_index_from_text_matches_numpy(spark, folder):
    from vectag.plans import text_import

    feats = text_import.read_feature_lines(spark, folder).collect()
    tags = text_import.read_tag_lines(spark, folder).collect()
    by_id = {}
    for t in tags:
        by_id.setdefault(t["id"], []).append(t["tags"])
    ids, vecs = [], []
    for f in feats:
        for _ in by_id.get(f["id"], []):
            ids.append(f["id"])
            vecs.append(f["vec"])
    x = np.array(vecs, dtype=float)
    _i, _x, _t, cids, c = _tables(folder)
    fin_ids, fin_c, _, _, _ = _lloyd(x, cids, c, "cosine")
    pick, dist = _nearest(x, fin_ids, fin_c)
    want = sorted(zip(ids, fin_ids[pick].tolist(), np.round(dist, 9).tolist()))
    got = training.train_index_from_text(spark, folder).select(
        "id", "cluster_id", F.round("distance", 9)).collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == want


def test_recommend_from_media_matches_numpy(spark, folder):
    import duckdb

    from vectag.operators.embed import HistogramEncoder

    ids, x, tags, cids, c = _tables(folder)
    fin_ids, fin_c, _, _, _ = _lloyd(x, cids, c, "fixed", rounds=3)
    pick, _ = _nearest(x, fin_ids, fin_c)
    live = sorted(set(pick.tolist()))
    con = duckdb.connect()
    reqs = con.execute(f"SELECT request_id, image_ref FROM read_parquet('{folder}/image_requests.parquet')").fetchall()
    files = {p: bytes(b) for p, b in con.execute(
        f"SELECT path, content FROM read_parquet('{folder}/media_files.parquet')").fetchall()}
    encoder = HistogramEncoder()
    want = []
    for rid, ref in reqs:
        ref = (ref or "").strip()
        if not ref or ref.lower().startswith(("http://", "https://")):
            continue
        uri = "file:" + ref if ref.startswith("/") else ref
        if uri not in files or not uri.lower().endswith((".jpg", ".jpeg", ".png")):
            continue
        vec, err = encoder.encode([files[uri]])[0]
        if err:
            continue
        q = np.array(vec)
        dq = np.sqrt(((fin_c[live] - q) ** 2).sum(axis=1))
        best = max(j for j in range(len(live)) if dq[j] == dq.min())
        members = [j for j in range(len(ids)) if pick[j] == live[best]]
        d = np.sqrt(((x[members] - q) ** 2).sum(axis=1))
        nb = sorted(zip(d, [ids[j] for j in members], [" ".join(tags[j]) for j in members], members))[:4]
        freq = {}
        for *_rest, j in nb:
            for t in tags[j]:
                freq[t] = freq.get(t, 0) + 1
        ranked = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))
        want += [(rid, rank, t, f) for rank, (t, f) in enumerate(ranked, 1)]
    got = _rows(media.recommend_from_media(spark, folder), ["request_id", "rank", "tag", "freq"])
    assert got == sorted(want)


def test_image_request_errors_match_python(spark, folder):
    import duckdb

    from vectag.operators.embed import HistogramEncoder

    con = duckdb.connect()
    reqs = con.execute(f"SELECT request_id, image_ref FROM read_parquet('{folder}/image_requests.parquet')").fetchall()
    files = {p: bytes(b) for p, b in con.execute(
        f"SELECT path, content FROM read_parquet('{folder}/media_files.parquet')").fetchall()}
    want = []
    for rid, ref in reqs:
        ref = (ref or "").strip(" \t\n\r\f\v")
        if not ref:
            want.append((rid, "invalid"))
        elif ref.lower().startswith(("http://", "https://")):
            want.append((rid, "remote"))
        else:
            uri = "file:" + ref if ref.startswith("/") else ref
            if uri not in files:
                want.append((rid, "missing"))
            elif uri.lower().endswith((".jpg", ".jpeg", ".png")):
                err = HistogramEncoder().encode([files[uri]])[0][1]
                if err:
                    want.append((rid, err))
            else:
                want.append((rid, "undecodable"))
    got = _rows(media.image_request_errors(spark, folder), ["request_id", "error"])
    assert got == sorted(want)


def test_tag_coverage_counts_leave_one_out_hits(spark, folder):
    import duckdb

    recs = recommend.recommend_tags_exclude_self(spark, folder).collect()
    tags_of = {}
    for r in recs:
        tags_of.setdefault(r["query_id"], set()).add(r["tag"])
    pairs = duckdb.connect().execute(
        f"SELECT DISTINCT photo_id, crawl_tag FROM read_parquet('{folder}/photo_features.parquet')").fetchall()
    want = {}
    for pid, tag in pairs:
        if pid in tags_of:
            photos, hits = want.get(tag, (0, 0))
            want[tag] = (photos + 1, hits + (tag in tags_of[pid]))
    got = {r["crawl_tag"]: (r["photos"], r["hits"]) for r in recommend.tag_coverage(spark, folder).collect()}
    assert got == want
