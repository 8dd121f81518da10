"""The broadcast search over a stored index equals the co-grouped search."""

import dataclasses

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vectag.operators import search
from vectag.operators.model import Centroids
from vectag.operators.search import build_index, nearest_items, route_queries
from vectag.operators.training import kmeans
from vectag.sources import index_store


def _rows(df):
    return sorted(tuple(r[c] for c in ["query_id", "rank", "id", "distance"]) for r in df.collect())


def test_broadcast_and_cogroup_agree(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)
    vecs = np.round(rng.normal(size=(600, 4)), 1)
    vecs[100:150] = vecs[99]  # exact copies
    items = spark.createDataFrame(
        [(int(i % 500), vecs[i].tolist(), [f"t{i % 9}"]) for i in range(600)],
        "id bigint, vec array<double>, tags array<string>").repartition(4)
    res = kmeans(items, Centroids(np.arange(7), vecs[:7] + 0.05), iterations=2)
    path = str(tmp_path / "idx")
    index_store.save_index(build_index(items, res.centroids, res.sizes), path, rows_per_file=50)
    stored = index_store.load_index(spark, path)
    assert stored.clustered
    plain = dataclasses.replace(stored, clustered=False)

    q = spark.createDataFrame([(i, np.round(rng.normal(size=4), 1).tolist()) for i in range(40)],
                              "query_id bigint, vec array<double>")
    for probes in (1, 3):
        routes = route_queries(q, stored, probes)
        assert _rows(nearest_items(routes, stored, 5)) == _rows(nearest_items(routes, plain, 5))

    self_q = stored.items.select(F.col("id").alias("query_id"), "vec", "cluster_id").dropDuplicates(["query_id"])
    a = nearest_items(self_q, stored, 4, exclude_col="query_id")
    b = nearest_items(self_q, plain, 4, exclude_col="query_id")
    assert _rows(a) == _rows(b)

    # The in-memory index (items not grouped by cluster) with the co-grouped search forced.
    mem = build_index(items, res.centroids, res.sizes)
    routes = route_queries(q, mem, 2)
    broadcast = _rows(nearest_items(routes, mem, 5))
    monkeypatch.setattr(search, "MAX_BROADCAST_CANDIDATES", 0)
    assert _rows(nearest_items(routes, mem, 5)) == broadcast
    monkeypatch.undo()

    # Beyond the size limit the co-grouped search is used.
    monkeypatch.setattr(search, "MAX_QUERY_BROADCAST_BYTES", 10)
    assert search.broadcast_plan(route_queries(q, stored, 1), 4) is None


def test_many_equal_vectors_give_n_rows_per_query(spark):
    """Thousands of photos share one placeholder vector; each query still gets n neighbours."""
    items = spark.range(5000).selectExpr(
        "id", "array(1.0D, 2.0D) AS vec", "array('t') AS tags", "0 AS cluster_id", "0.0D AS distance").repartition(6)
    routes = spark.range(50).selectExpr("id AS query_id", "array(1.0D, id * 1.0D) AS vec", "0 AS cluster_id")
    plan = search.broadcast_plan(routes, 2)
    found = search._BroadcastTopN(spark.sparkContext.broadcast(plan), 4, "euclidean", 2, pa.int64())
    batch = items.withColumn("tag_key", F.lit("t")).toArrow().to_batches()
    assert sum(b.num_rows for b in found(batch)) == 200
    got = search.search_groups(routes, items, 4, "euclidean", 2).collect()
    assert sorted((r.query_id, r.rank, r.id) for r in got) == [(q, k + 1, k) for q in range(50) for k in range(4)]


@pytest.mark.parametrize("rows", [5_000, 80_000])
def test_a_cluster_that_fits_a_task_is_searched_in_one(spark, monkeypatch, rows):
    """Queries and items are sent once each, not again for many small parts of the other side."""
    class Sizes:
        def __init__(self, *_):
            pass

        def __call__(self, queries, items):
            return pd.DataFrame({"query_id": [len(queries)], "id": [len(items)], "distance": 0.0, "tags": [[]], "tag_key": ""})

    monkeypatch.setattr(search, "_GroupTopN", Sizes)
    items = spark.range(rows).selectExpr("id", "array(1.0D * id) AS vec", "array('t') AS tags", "0 AS cluster_id")
    routes = items.selectExpr("id AS query_id", "vec", "cluster_id")
    found = search.top_n_by_group(routes, items, 9, "euclidean", 1).select("query_id", "id").collect()
    assert [tuple(r) for r in found] == [(rows, rows)]


def test_a_cluster_of_many_items_is_sent_to_its_queries_once(spark, monkeypatch):
    class Sizes:
        def __init__(self, *_):
            pass

        def __call__(self, queries, items):
            return pd.DataFrame({"query_id": [len(queries)], "id": [len(items)], "distance": 0.0, "tags": [[]], "tag_key": ""})

    monkeypatch.setattr(search, "_GroupTopN", Sizes)
    items = spark.range(150_000).selectExpr("id", "array(1.0D * id) AS vec", "array('t') AS tags", "0 AS cluster_id")
    routes = items.where("id < 50").selectExpr("id AS query_id", "vec", "cluster_id")
    found = search.top_n_by_group(routes, items, 9, "euclidean", 1).select("query_id", "id").collect()
    assert [tuple(r) for r in found] == [(50, 150_000)]


def test_queries_pass_by_the_items_of_their_part_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)
    seen = []

    def kernel(queries, items):
        seen.append((queries["id"].to_pylist(), items["id"].to_pylist()))
        return pa.table({"id": queries["id"]})

    # Part 0 has two items and three queries, part 1 only an item, part 2 only a query, part 3 one of each.
    table = pa.table({"place": [0, 0, 1, 1, 1, 2, 5, 6, 7], "id": list(range(9))})
    parts = search._SearchParts(kernel, pa.schema([("id", pa.int64())]))
    found = [i for batch in parts(table.to_batches(max_chunksize=4)) for i in batch.column("id").to_pylist()]
    assert found == [2, 3, 4, 8]
    assert seen == [([2, 3], [0, 1]), ([4], [0, 1]), ([8], [7])]


def test_a_cluster_with_most_of_the_work_is_shared_among_tasks(spark, monkeypatch):
    class Sizes:
        def __init__(self, *_):
            pass

        def __call__(self, queries, items):
            return pd.DataFrame({"query_id": [len(queries)], "id": [len(items)], "distance": 0.0, "tags": [[]], "tag_key": ""})

    monkeypatch.setattr(search, "_GroupTopN", Sizes)
    monkeypatch.setattr(search, "LEAST_PAIRS", 1_000)
    items = spark.range(1_000).selectExpr("id", "array(1.0D * id) AS vec", "array('t') AS tags", "0 AS cluster_id")
    found = search.top_n_by_group(items.selectExpr("id AS query_id", "vec", "cluster_id"), items, 99, "euclidean", 1).collect()
    assert len(found) == 2 * spark.sparkContext.defaultParallelism
    assert sum(r.query_id for r in found) == 1_000 and {r.id for r in found} == {1_000}
