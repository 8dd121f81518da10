"""Recommendation jobs: route queries, find neighbours, vote their hashtags.

All queries of a table are answered in one distributed job; nothing per query runs on
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectag.functions import tag_key
from vectag.operators import aggregates, exact, search
from vectag.operators.kernels import MatrixDistance, cosine_distances
from vectag.operators.recommend import N_NEIGHBOURS, N_PROBES, recommend
from vectag.plans import catalog
from vectag.plans.index import standard_index
from vectag.session import stored
from vectag.sources.tables import read_table

def _neighbours(spark: SparkSession, folder: str, n_probe: int = 1) -> DataFrame:
    idx = standard_index(spark, folder)
    routes = search.route_queries(catalog.queries(spark, folder), idx, n_probe)
    return search.nearest_items(routes, idx, N_NEIGHBOURS)


def recommend_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags for every query from its four nearest photos in its nearest cluster."""
    return recommend(catalog.queries(spark, folder), standard_index(spark, folder))


def recommend_tags_centroid_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags from the four members nearest the routed cluster's centroid."""
    return recommend(catalog.queries(spark, folder), standard_index(spark, folder),
                     rank_by="centroid")


def recommend_tags_multi_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags from the four nearest photos across the three nearest clusters."""
    return recommend(catalog.queries(spark, folder), standard_index(spark, folder),
                     n_probe=N_PROBES)


def recommend_with_own_metric(spark: SparkSession, folder: str, metric=MatrixDistance(cosine_distances)) -> DataFrame:
    """Hashtags for every query where a distance of the user's choice drives training, routing and the choice of
    neighbours: a ``MatrixDistance``, or a function of two vector columns, which takes far longer."""
    return recommend(catalog.queries(spark, folder), standard_index(spark, folder, metric=metric))


def route_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Every query's nearest non-empty cluster and the distance to its centroid."""
    idx = standard_index(spark, folder)
    return search.route_queries(catalog.queries(spark, folder), idx, 1).select(
        "query_id", "cluster_id", "distance")


def route_queries_multi_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Every query's three nearest non-empty clusters, nearest first."""
    idx = standard_index(spark, folder)
    return search.route_queries(catalog.queries(spark, folder), idx, N_PROBES).select(
        "query_id", "probe", "cluster_id", "distance")


def candidate_items(spark: SparkSession, folder: str) -> DataFrame:
    """All members of each query's cluster with their distance to the query."""
    idx = standard_index(spark, folder)
    routes = search.route_queries(catalog.queries(spark, folder), idx, 1)
    return search.candidate_items(routes, idx)


def nearest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's four nearest members of its cluster."""
    return _neighbours(spark, folder)


def neighbour_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour ids in rank order."""
    return search.neighbour_ids(_neighbours(spark, folder))


def nearest_item_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The hashtags of each query's closest photo, in posted order."""
    return search.nearest_item_tags(_neighbours(spark, folder))


def tag_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Unranked hashtag counts over each query's neighbours."""
    return aggregates.tag_frequencies(_neighbours(spark, folder)).select("query_id", "tag", "freq")


def exact_neighbours(queries: DataFrame, items: DataFrame, dim: int, n: int = N_NEIGHBOURS,
                     query_id: str = "query_id") -> DataFrame:
    """Exact k-nearest-neighbour search over all items, without a cluster index."""
    return exact.nearest_of_all(queries, items, n, dim, query_id)


def exact_nearest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's four nearest catalog items, searching the whole catalog."""
    return exact_neighbours(catalog.queries(spark, folder), catalog.stored_items(spark, folder),
                            catalog.DIM)


def recommend_tags_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags from the exact four nearest photos: the ceiling of the indexed search."""
    nb = exact_nearest_items(spark, folder)
    return aggregates.rank_tags(aggregates.tag_frequencies(nb))


def recommend_tags_exclude_self(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags for catalog photos from their cluster neighbours, leaving the photo out.

    Queries are the items whose id occurs in exactly one item; each searches its own
    item's cluster and skips every item carrying its id.
    """
    # The join that makes the items has brought equal ids together, so they are counted without moving vectors again.
    once = F.count(F.lit(1)).over(Window.partitionBy("id")) == 1
    items = stored(catalog.items(spark, folder).withColumn("once", once), "items")
    idx = standard_index(spark, folder, items)
    q = idx.items.where("once").select(F.col("id").alias("query_id"), "vec", "cluster_id")
    neighbours = search.nearest_items(q, idx, N_NEIGHBOURS, exclude_col="query_id")
    return aggregates.rank_tags(aggregates.tag_frequencies(neighbours))


def recommend_for_untagged_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags for catalog photos that have no tag row, from their latest usable vector."""
    idx = standard_index(spark, folder)
    feats = catalog.valid_features(spark, folder)
    tagged = read_table(spark, folder, "photo_tags").select("photo_id")
    latest = (
        feats.join(tagged, "photo_id", "left_anti")
        .groupBy("photo_id").agg(F.max_by("vec", "crawled_at").alias("vec"))
    )
    return recommend(latest, idx, query_id="photo_id")


def search_recall(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the exact answer the indexed search finds.

    For every query, the share of its exact four nearest catalog items (by distinct
    item id) that the indexed search returns with one probe and with three probes;
    one row: ``queries, recall_one_probe, recall_three_probes`` (means over queries).
    """
    items = catalog.stored_items(spark, folder)
    idx = standard_index(spark, folder, items)
    queries = catalog.queries(spark, folder)
    truth = exact_neighbours(queries, items, catalog.DIM).select("query_id", "id").distinct()
    # Each probe asks for itself, so that one search answers for one probe as well as for three.
    asked = search.route_queries(queries, idx, N_PROBES).withColumn("asked", F.concat_ws(" ", "probe", "query_id"))
    probe, query = (F.split("asked", " ")[i] for i in (0, 1))
    closest = Window.partitionBy("query_id").orderBy("distance", "id", tag_key("tags"))
    found = (
        search.nearest_items(asked, idx, N_NEIGHBOURS, "asked")
        .withColumn("query_id", query.cast(queries.schema["query_id"].dataType))
        .withColumn("of_all", F.row_number().over(closest))
        .groupBy("query_id", "id").agg(F.max(F.when(probe == "1", 1)).alias("hit1"),
                                       F.max(F.when(F.col("of_all") <= N_NEIGHBOURS, 1)).alias("hit3"))
    )
    per_query = truth.join(found, ["query_id", "id"], "left").groupBy("query_id").agg(
        (F.count("hit1") / F.count(F.lit(1))).alias("r1"), (F.count("hit3") / F.count(F.lit(1))).alias("r3"))
    return per_query.agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg("r1").alias("recall_one_probe"),
        F.avg("r3").alias("recall_three_probes"),
    )


def tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """A label-free quality measure of the recommender, per crawl tag.

    Every catalog photo answered by :func:`recommend_tags_exclude_self` (its own item
    left out) counts once per crawl tag it was found under; it is a hit when that crawl
    tag is among its recommended hashtags. One row per crawl tag:
    ``crawl_tag, photos, hits, coverage``.
    """
    # One row per photo, so that the search runs once.
    recs = recommend_tags_exclude_self(spark, folder).groupBy("query_id").agg(F.collect_set("tag").alias("tags"))
    crawl = read_table(spark, folder, "photo_features").select(
        F.col("photo_id").alias("query_id"), "crawl_tag").distinct()
    hit = F.when(F.array_contains("tags", F.col("crawl_tag")), 1)
    return crawl.join(recs, "query_id").groupBy("crawl_tag").agg(
        F.count(F.lit(1)).alias("photos"), F.count(hit).alias("hits"),
    ).withColumn("coverage", F.col("hits") / F.col("photos"))
