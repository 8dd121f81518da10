"""Recommendation quality on generated, well-separated clusters.

Items are made in Spark from ``spark.range``: item i belongs to group ``i % groups``,
its vector is the group's centre plus small hash-derived noise, and its tags are the
group's tag and a tag of its own. Queries are fresh noisy points near each centre. The
top recommendation must be the query's group tag, and the indexed search must find the
same neighbours as the exact search.
"""

import numpy as np
from pyspark.sql import functions as F

from vectag.operators.model import Centroids
from vectag.operators.recommend import recommend
from vectag.operators.search import build_index, nearest_items, route_queries
from vectag.operators.training import fit
from vectag.plans.recommend import exact_neighbours

GROUPS, PER_GROUP, DIM = 8, 125, 8


def _centre(g):
    return [F.lit(float(10 * ((g * 7 + j * 3) % 11))) for j in range(DIM)]


def _points(df, id_col, seed):
    group = (F.col(id_col) % GROUPS).cast("int")
    centre = F.array(*[
        F.element_at(F.array(*[c[j] for c in (_centre(g) for g in range(GROUPS))]), group + 1)
        for j in range(DIM)])
    noise = F.array(*[
        (F.abs(F.xxhash64(F.col(id_col), F.lit(seed), F.lit(j))) % 1000) / 1000.0 - 0.5
        for j in range(DIM)])
    return df.withColumn("group", group).withColumn(
        "vec", F.zip_with(centre, noise, lambda c, e: c + e))


def test_top_tag_is_the_group_tag(spark):
    items = _points(spark.range(GROUPS * PER_GROUP), "id", 1).select(
        "id", "vec", F.array(F.concat(F.lit("group"), F.col("group").cast("string")),
                             F.concat(F.lit("item"), F.col("id").cast("string"))).alias("tags"),
        "group")
    queries = _points(spark.range(40).withColumnRenamed("id", "query_id"), "query_id", 2)
    model = fit(items, method="kmeans", k=GROUPS, iterations=5, seed=3)
    index = build_index(items.select("id", "vec", "tags"), model.centroids, model.sizes)

    recs = recommend(queries.select("query_id", "vec"), index, n=4, n_probe=2)
    top = {r["query_id"]: r["tag"] for r in recs.where("rank = 1").collect()}
    want = {r["query_id"]: f"group{r['group']}" for r in queries.collect()}
    assert top == want

    all_probes = route_queries(queries.select("query_id", "vec"), index, model.centroids.k)
    indexed = nearest_items(all_probes, index, 4)
    exact = exact_neighbours(queries.select("query_id", "vec"), items, DIM, 4)
    key = ["query_id", "rank", "id"]
    assert sorted(tuple(r) for r in indexed.select(*key).collect()) == sorted(
        tuple(r) for r in exact.select(*key).collect())
    assert isinstance(model.centroids, Centroids) and np.all(model.sizes >= 0)
