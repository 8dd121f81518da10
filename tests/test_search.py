import numpy as np
import pytest
from pyspark.sql import functions as F

from vectag.operators import aggregates, search
from vectag.operators.items import join_items
from vectag.operators.model import Centroids
from vectag.operators.recommend import recommend
from vectag.operators.search import build_index
from vectag.operators.training import kmeans
from vectag.plans import recommend as recommend_jobs


@pytest.fixture(scope="module")
def index(example):
    vectors, tags = example
    items = join_items(vectors, tags).cache()
    init = Centroids(np.arange(2), np.array([[1.0, 0.0], [10.0, 10.0]]))
    res = kmeans(items, init, iterations=1)
    return build_index(items, res.centroids, res.sizes)


def _queries(spark, *vecs):
    return spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(vecs)],
                                 "query_id bigint, vec array<double>")


def _votes(df):
    return [(r["tag"], r["freq"]) for r in df.orderBy("rank").collect()]


def test_route_and_nearest_by_query(spark, index):
    q = _queries(spark, [3, 3])
    routes = search.route_queries(q, index, 1)
    assert [r["cluster_id"] for r in routes.collect()] == [0]
    nb = search.nearest_items(routes, index, 2).orderBy("rank").collect()
    assert [r["id"] for r in nb] == [4, 3]
    assert _votes(recommend(q, index, 2)) == [("boat", 2), ("sun", 2), ("sea", 1)]
    tags = search.nearest_item_tags(search.nearest_items(routes, index, 2)).orderBy("pos")
    assert [r["tag"] for r in tags.collect()] == ["boat", "sea"]


def test_rank_by_centroid(spark, index):
    q = _queries(spark, [3, 3])
    central = search.central_items(index, 2).where("cluster_id = 0").orderBy("rank").collect()
    assert [r["id"] for r in central] == [2, 1]
    assert _votes(recommend(q, index, 2, rank_by="centroid")) == [("sea", 2), ("sand", 1), ("sun", 1)]


def test_small_cluster_gives_fewer_neighbours(spark, index):
    q = _queries(spark, [11, 10])
    routes = search.route_queries(q, index, 1)
    nb = search.nearest_items(routes, index, 4).orderBy("rank").collect()
    assert [r["id"] for r in nb] == [5, 6]
    assert _votes(recommend(q, index, 4)) == [("snow", 1)]


@pytest.mark.parametrize("in_place", [True, False])
def test_probing_every_cluster_equals_brute_force(spark, monkeypatch, in_place):
    if not in_place:
        # Force the bucketed co-grouped search, with tiny buckets.
        monkeypatch.setattr(search, "MAX_BROADCAST_CANDIDATES", 0)
    rng = np.random.default_rng(7)
    n = 400
    vecs = rng.normal(size=(n, 3))
    vecs[10:20] = vecs[9]  # exact copies tie on distance
    items = spark.createDataFrame(
        [(int(i % 350), vecs[i].tolist(), [f"t{i % 7}"]) for i in range(n)],
        "id bigint, vec array<double>, tags array<string>")
    init = Centroids(np.arange(6), vecs[:6] + 0.01)
    res = kmeans(items, init, iterations=2)
    index = build_index(items, res.centroids, res.sizes)
    qv = rng.normal(size=(25, 3))
    q = spark.createDataFrame([(i, qv[i].tolist()) for i in range(25)],
                              "query_id bigint, vec array<double>")
    routes = search.route_queries(q, index, int((res.sizes > 0).sum()))
    got = search.nearest_items(routes, index, 5, item_bucket_rows=40, query_bucket_rows=7).collect()
    got = sorted((r["query_id"], r["rank"], r["id"], r["distance"]) for r in got)
    want = []
    for qi in range(25):
        d = np.sqrt(((vecs - qv[qi]) ** 2).sum(axis=1))
        order = sorted(range(n), key=lambda j: (d[j], j % 350, f"t{j % 7}"))[:5]
        want += [(qi, r + 1, order[r] % 350) for r in range(5)]
    assert [g[:3] for g in got] == sorted(want)


def test_exclude_self(spark, index):
    q = index.items.select(F.col("id").alias("query_id"), "vec", "cluster_id")
    nb = search.nearest_items(q, index, 4, exclude_col="query_id").collect()
    assert all(r["id"] != r["query_id"] for r in nb)
    assert sorted(r["id"] for r in nb if r["query_id"] == 5) == [6]


def test_tag_counts_are_exact(spark):
    nb = spark.createDataFrame(
        [(1, 1, ["Sea", "sea", "#sea", "café", "café", "sea"])],
        "query_id bigint, rank int, tags array<string>")
    freqs = {r["tag"]: r["freq"] for r in aggregates.tag_frequencies(nb).collect()}
    assert freqs == {"Sea": 1, "sea": 2, "#sea": 1, "café": 1, "café": 1}


def test_photos_that_query_themselves_are_found_without_a_join(spark, tmp_path, monkeypatch):
    """Photo 1 has two vectors and photo 2 two tag rows, so neither is a query."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    photos = [1, 1, 2, 3, 4, 5]
    save("photo_features", [(p, [float(i)] * 64) for i, p in enumerate(photos)], "photo_id bigint, vec array<double>")
    save("photo_tags", [(p, [f"t{p}"]) for p in (1, 2, 2, 3, 4)], "photo_id bigint, tags array<string>")
    save("initial_centroids", [(0, [0.0] * 64)], "cluster_id int, centroid array<double>")
    routes, usual = [], search.nearest_items
    monkeypatch.setattr(search, "nearest_items", lambda q, *args, **kw: routes.append(q) or usual(q, *args, **kw))
    got = recommend_jobs.recommend_tags_exclude_self(spark, str(tmp_path)).collect()
    assert {r.query_id for r in got} == {3, 4}
    assert all(r.tag != f"t{r.query_id}" for r in got)
    assert "Join" not in routes[0]._jdf.queryExecution().optimizedPlan().toString()


def test_coverage_uses_the_recommendations_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "sea"), (1, "sun"), (2, "sea"), (3, "sea")], "photo_id bigint, crawl_tag string").write.parquet(
        f"{tmp_path}/photo_features.parquet")
    recs = spark.createDataFrame([(1, 1, "sea", 2), (1, 2, "sky", 1), (2, 1, "sun", 1)],
                                 "query_id bigint, rank int, tag string, freq bigint")
    monkeypatch.setattr(recommend_jobs, "recommend_tags_exclude_self", lambda *_: recs)
    got = recommend_jobs.tag_coverage(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [("sea", 2, 1, 0.5), ("sun", 1, 0, 0.0)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
