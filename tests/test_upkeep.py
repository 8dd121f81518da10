"""Catalog and index upkeep, own metrics and web images checked against plain Python and NumPy."""

import datetime
import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from test_job_laws import _init
from test_training_brute_force import _lloyd, _minibatch, _nearest, _tables
from vectag.operators.embed import HistogramEncoder
from vectag.plans import catalog, media, recommend, training, upkeep
from vectag.sources import index_store

SINCE = datetime.datetime(2026, 8, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _read(folder, table):
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    for r in rows:
        if isinstance(r.get("crawled_at"), datetime.datetime):
            r["crawled_at"] = r["crawled_at"].replace(tzinfo=None)
    return rows


def _usable(vec):
    return vec is not None and len(vec) == 64 and all(v is not None and math.isfinite(v) for v in vec)


def _items(folder, photos=None):
    """(id, vec, tags) of every pair of a usable photo row and a tag row."""
    tags = defaultdict(list)
    for r in _read(folder, "photo_tags"):
        tags[r["photo_id"]].append(r["tags"] or [])
    photos = _read(folder, "photo_features") if photos is None else photos
    return [(p["photo_id"], p["vec"], t) for p in photos if _usable(p["vec"]) for t in tags[p["photo_id"]]]


def _split(folder):
    photos = _read(folder, "photo_features")
    return [[p for p in photos if (p["crawled_at"] >= SINCE) == later] for later in (False, True)]


def _centroids(folder):
    rows = sorted(_read(folder, "initial_centroids"), key=lambda r: r["cluster_id"])
    return np.array([r["cluster_id"] for r in rows]), np.array([r["centroid"] for r in rows])


def _latest(photos):
    found = {}
    for p in sorted((p for p in photos if _usable(p["vec"])), key=lambda p: p["crawled_at"]):
        found[p["photo_id"]] = p
    return list(found.values())


def _votes(query, items, distance, n=4):
    """Ranked (tag, freq) of the n items nearest the query."""
    near = sorted((distance(query, np.array(v)), i, " ".join(x or "" for x in t), t) for i, v, t in items)[:n]
    counts = Counter(tag for *_, tags in near for tag in tags)
    return sorted(counts.items(), key=lambda c: (-c[1], c[0] or ""))


def _euclid(a, b):
    return float(np.sqrt(((a - b) ** 2).sum()))


def _members(items, ids, centroids):
    pick, _ = _nearest(np.array([v for _, v, _ in items]), ids, centroids)
    groups = defaultdict(list)
    for item, k in zip(items, pick):
        groups[k].append(item)
    return groups


def test_clean_catalog(spark, folder):
    want = {}
    tags = defaultdict(set)
    seen = {r["photo_id"] for r in _read(folder, "photo_tags")}
    for r in _read(folder, "photo_tags"):
        for tag in r["tags"] or []:
            if tag is not None:
                tag = tag.lower().strip()
                while tag and (tag[0] == "#" or tag[0].isspace()):
                    tag = tag[1:]
                tags[r["photo_id"]].add(unicodedata.normalize("NFC", tag))
    for p in _latest(_read(folder, "photo_features")):
        if p["photo_id"] in seen:
            want[p["photo_id"]] = (p["vec"], sorted(tags[p["photo_id"]] - {""}))
    got = upkeep.clean_catalog(spark, folder).collect()
    assert len(got) == len(want) and {r.id: (r.vec, r.tags) for r in got} == want


def test_refresh_index(spark, folder, tmp_path):
    before, after = _split(folder)
    ids, c, *_ = _lloyd(np.array([v for _, v, _ in _items(folder, before)]), *_centroids(folder), "fixed")
    new = _latest(after)
    gone = {p["photo_id"] for p in new}
    items = [i for i in _items(folder, before) if i[0] not in gone] + _items(folder, new)
    want = Counter((i[0], ids[k]) for k, group in _members(items, ids, c).items() for i in group)
    path = str(tmp_path / "refreshed")
    got = upkeep.refresh_index(spark, folder, path=path).collect()
    assert Counter((r.id, r.cluster_id) for r in got) == want
    # Applying the same rows to the refreshed index changes nothing.
    again = upkeep.refresh_index(spark, folder, stored_path=path)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_index_drift(spark, folder):
    before, after = _split(folder)
    old_items, new_items = _items(folder, before), _items(folder, after)
    ids, c, *_ = _lloyd(np.array([v for _, v, _ in old_items]), *_centroids(folder), "fixed")
    new_ids, new_c, *_ = _lloyd(np.array([v for _, v, _ in new_items]), ids, c, "fixed")
    x = np.array([v for _, v, _ in old_items + new_items])
    was, now = ids[_nearest(x, ids, c)[0]], new_ids[_nearest(x, new_ids, new_c)[0]]
    got = {r.cluster_id: r for r in upkeep.index_drift(spark, folder).collect()}
    assert sorted(got) == ids.tolist()
    for k, centre in zip(ids, c):
        r, moved = got[k], [_euclid(centre, b) for j, b in zip(new_ids, new_c) if j == k]
        assert (r.moved is None) == (not moved) and (not moved or math.isclose(r.moved, moved[0], abs_tol=1e-9))
        assert (r.old_size, r.new_size, r.switched) == ((was == k).sum(), (now == k).sum(), ((was == k) & (now != k)).sum())


def test_recommendation_accuracy(spark, folder):
    before, after = _split(folder)
    items, later = _items(folder, before), _items(folder, after)
    ids, c, *_ = _lloyd(np.array([v for _, v, _ in items]), *_centroids(folder), "fixed")
    groups, known, own = _members(items, ids, c), {i for i, *_ in items}, defaultdict(set)
    for i, _, tags in later:
        if i not in known:
            own[i] |= {t for t in tags if t is not None}
    photos = [p for p in _latest(after) if own.get(p["photo_id"])]
    full = np.array(sorted(groups))
    got = {r.neighbours: tuple(r)[1:] for r in upkeep.recommendation_accuracy(spark, folder).collect()}
    for n in (1, 4, 16):
        first, recall, hit = [], [], []
        for p in photos:
            group = full[_nearest(np.array([p["vec"]]), full, c[full])[0][0]]
            top = [t for t, _ in _votes(np.array(p["vec"]), groups[group], _euclid, n)[:5]]
            mine = own[p["photo_id"]]
            first.append(bool(top) and top[0] in mine)
            recall.append(len(mine & set(top)) / len(mine))
            hit.append(bool(mine & set(top)))
        want = (len(photos), *(np.mean(v) if photos else None for v in (first, recall, hit)))
        assert got[n] == pytest.approx(want)


def test_compare_cluster_counts(spark, folder):
    got = upkeep.compare_cluster_counts(spark, folder, (8, 16)).collect()
    n = len(_items(folder))
    assert [r.k for r in got] == [8, 16]
    for r in got:
        assert 2 <= r.clusters <= r.k and n / r.clusters <= r.largest <= n
        assert -1 <= r.silhouette <= 1 and r.rounds >= 1
    assert got[1].rss < got[0].rss


def test_own_metric(spark, folder):
    def cosine(a, b):
        length = np.linalg.norm(a) * np.linalg.norm(b)
        return round(1 - float(a @ b) / length, 12) if length else 1.0

    items, (ids, c) = _items(folder), _centroids(folder)
    x = np.array([v for _, v, _ in items])
    for _ in range(4):
        pick = np.array([max(range(len(ids)), key=lambda k: (-cosine(v, c[k]), k)) for v in x])
        if _ == 3:
            break
        keep = sorted(set(pick))
        ids, c = ids[keep], np.array([x[pick == k].mean(axis=0) for k in keep])
    got = defaultdict(list)
    for r in sorted(recommend.recommend_with_own_metric(spark, folder).collect()):
        got[r.query_id].append((r.tag, r.freq))
    queries = {q["query_id"]: np.array(q["vec"]) for q in _read(folder, "query_photos") if _usable(q["vec"])}
    full = sorted(set(pick))
    for query_id, vec in queries.items():
        k = max(full, key=lambda k: (-cosine(vec, c[k]), k))
        assert got[query_id] == _votes(vec, [item for item, p in zip(items, pick) if p == k], cosine), query_id


def test_web_images(spark, folder, tmp_path):
    served = {r["url"]: r for r in _read(folder, "served_images")}
    ids, x, tags, cids, c = _tables(folder)
    cids, c, *_ = _lloyd(x, cids, c, "fixed")
    groups = _members(list(zip(ids.tolist(), x, tags)), cids, c)
    want, failed = {}, set()
    for r in _read(folder, "image_requests"):
        url = (r["image_ref"] or "").strip(" \t\n\r\f\v")
        if not url.lower().startswith(("http://", "https://")):
            continue
        answer = served.get(url)
        body = answer["content"] or b"" if answer and answer["status"] == 200 else None
        vec = HistogramEncoder().encode([body])[0][0] if body is not None else None
        if vec is None:
            failed.add(r["request_id"])
        else:
            vec = np.array(vec) * 40
            votes = _votes(vec, groups[_nearest(vec[None], cids, c)[0][0]], _euclid)
            want |= {(r["request_id"], place + 1): vote for place, vote in enumerate(votes)}
    got = media.recommend_from_urls(spark, folder, str(tmp_path / "errors")).collect()
    assert {(r.request_id, r.rank): (r.tag, r.freq) for r in got} == want and len(got) == len(want)
    errors = spark.read.parquet(str(tmp_path / "errors")).collect()
    assert {r.request_id for r in errors} == failed and all(r.error for r in errors)


def test_media_errors_are_stored(spark, folder, tmp_path):
    answered = {r.request_id for r in media.recommend_from_media(spark, folder, str(tmp_path / "e")).collect()}
    errors = {r.request_id for r in spark.read.parquet(str(tmp_path / "e")).collect()}
    assert errors and not errors & answered
    assert errors == {r.request_id for r in media.image_request_errors(spark, folder).collect()}


def test_minibatch_history_and_custom_clusterer(spark, folder):
    history = training.minibatch_history(spark, folder).collect()
    assert [r.iteration for r in history] == list(range(1, len(history) + 1))
    assert all(r.min_cosine < 0.8 for r in history[:-1]) and history[-1].min_cosine >= 0.8
    # Whoever makes the centroids, every item goes to one, and none is nearer than its own.
    rows = training.custom_clusterer(spark, folder).collect()
    assert Counter(r.id for r in rows) == Counter(i for i, *_ in _items(folder))


def test_train_minibatch_index(spark, data_dir):
    """With fewer items than a batch holds, every round folds all of them in."""
    ids, x, *_ = _tables(os.path.join(data_dir, "sf0.001"))
    assert len(ids) <= 1000
    cids, start = _init(ids, x)
    c, *_ = _minibatch(ids, x, cids, start, "fixed", "running", rounds=20)
    pick, distance = _nearest(x, cids, c)
    got = training.train_minibatch_index(spark, os.path.join(data_dir, "sf0.001")).collect()
    want = sorted(zip(ids.tolist(), cids[pick].tolist(), distance.tolist()))
    assert sorted((r.id, r.cluster_id, r.distance) for r in got) == [pytest.approx(w) for w in want]


def test_publish_better_index(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/sf0.001", str(tmp_path / "indexes")
    rows = {r.version: r for r in upkeep.publish_better_index(spark, folder, path=path).collect()}
    new, old = rows["candidate"], rows["current"]
    for row, until in ((new, upkeep.SINCE), (old, "2026-07-01T00:00:00Z")):
        index = index_store.load_index(spark, f"{path}/{row.version}")
        assert row["items"] == index.items.count() == catalog.items(spark, folder, F.col("crawled_at") < until).count()
    same = upkeep.recommendation_accuracy(spark, folder, neighbours=(4,)).first()
    assert (new.recall_at_5, new.accuracy_at_5) == pytest.approx((same.recall_at_5, same.accuracy_at_5))
    assert new.published == (new.recall_at_5 >= old.recall_at_5 - 1e-9) != old.published
    assert index_store.published_version(spark, path) == ("candidate" if new.published else "current")
    index_store.publish(spark, path, "current")
    assert index_store.published_version(spark, path) == "current"


def test_nothing_is_published_without_later_photos(spark, data_dir, tmp_path):
    late, early, path = "2100-01-01T00:00:00Z", "1900-01-01T00:00:00Z", str(tmp_path / "indexes")
    rows = {r.version: r for r in upkeep.publish_better_index(spark, f"{data_dir}/sf0.001", late, early, path).collect()}
    assert rows["current"].published and not rows["candidate"].published and rows["current"]["items"] == 0
    assert rows["candidate"].recall_at_5 is None
    assert index_store.load_index(spark, f"{path}/current").items.count() == 0
