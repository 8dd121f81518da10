"""Predicted hashtags against a dense ridge regression in NumPy."""

import numpy as np
import pytest

from test_upkeep import _items, _latest, _split, folder
from vectag.operators import predict
from vectag.plans import upkeep


def _dense(items, vectors):
    x = np.array([v for _, v, _ in items])
    tags = sorted({t for *_, row in items for t in row if t is not None})
    y = np.array([[t in row for t in tags] for *_, row in items], float)
    centred = x - x.mean(0)
    cov = centred.T @ centred / len(x)
    cov += 0.1 * np.trace(cov) / len(cov) * np.eye(len(cov))
    scores = y.mean(0) + (np.array(vectors) - x.mean(0)) @ np.linalg.solve(cov, centred.T @ (y - y.mean(0)) / len(x))
    return tags, scores


def test_predict_hashtags(spark, folder, tmp_path):
    before, after = _split(folder)
    items = _items(folder, before)
    known = {i for i, *_ in items}
    own = {}
    for i, _, tags in _items(folder, after):
        if i not in known:
            own.setdefault(i, set()).update(t for t in tags if t is not None)
    own = {i: tags for i, tags in own.items() if tags}
    vectors = {p["photo_id"]: p["vec"] for p in _latest(after) if p["photo_id"] in own}
    tags, scores = _dense(items, list(vectors.values()))
    place = {t: i for i, t in enumerate(tags)}
    got = {}
    for r in sorted(upkeep.predict_hashtags(spark, folder, path=str(tmp_path / "m")).collect(), key=lambda r: r.rank):
        got.setdefault(r.photo_id, []).append(r)
    assert set(got) == set(vectors)
    for photo, row in zip(vectors, scores):
        found = got[photo]
        assert [r.rank for r in found] == [1, 2, 3, 4, 5] and len({r.tag for r in found}) == 5
        assert np.allclose([r.score for r in found], np.sort(row)[::-1][:5])
        assert np.allclose([r.score for r in found], [row[place[r.tag]] for r in found])
    recall = spark.read.parquet(str(tmp_path / "m" / "recall")).first()
    want = np.mean([len({r.tag for r in got[p]} & own[p]) / len(own[p]) for p in own])
    assert recall.photos == len(own) and np.isclose(recall.recall_at_5, want)
    count = {t: sum(t in row for *_, row in items) for t in tags}
    frequent = set(sorted(tags, key=lambda t: (-count[t], t))[:5])
    assert np.isclose(recall.frequent_recall_at_5, np.mean([len(frequent & o) / len(o) for o in own.values()]))
    assert recall.recall_at_5 > 2 * recall.frequent_recall_at_5


ITEMS = "id bigint, vec array<double>, tags array<string>"


def test_small_and_empty_models(spark):
    photos = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [5.0, 0.0])], "photo_id bigint, vec array<double>")
    nothing = predict.hashtag_model(spark.createDataFrame([], ITEMS), 2)
    assert nothing.count() == 0 and predict.predict_hashtags(photos, nothing).count() == 0
    # Items that all look alike: only the hashtags' frequency is left, ties by name.
    alike = spark.createDataFrame([(1, [1.0, 1.0], ["b", "a", "a"]), (2, [1.0, 1.0], ["b", None]), (3, [1.0, 1.0], ["c"])], ITEMS)
    got = predict.predict_hashtags(photos, predict.hashtag_model(alike, 2)).orderBy("photo_id", "rank").collect()
    assert [(r.photo_id, r.tag) for r in got] == [(p, t) for p in (1, 2, 3) for t in "bac"]
    assert np.allclose([r.score for r in got[:3]], [2 / 3, 1 / 3, 1 / 3])


def test_large_models_are_sent_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.random(4).tolist(), [f"t{t}" for t in rng.integers(0, 40, 3)]) for i in range(200)]
    items = spark.createDataFrame(rows, ITEMS)
    model = spark.createDataFrame(predict.hashtag_model(items, 4).collect(), predict.MODEL_SCHEMA)
    photos = items.select("id", "vec")
    whole = sorted(map(tuple, predict.predict_hashtags(photos, model, id_col="id").collect()))
    monkeypatch.setattr(predict, "BLOCK_BYTES", 500)
    monkeypatch.setattr(predict, "BLOCK_CELLS", 50)
    assert sorted(map(tuple, predict.predict_hashtags(photos, model, id_col="id").collect())) == whole
    assert len(whole) == 1000
