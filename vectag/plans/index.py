"""The standard index and the jobs that inspect it.

The standard index is what the recommender serves from: the items clustered by three
Lloyd rounds of k-means starting from the user-supplied initial centroids (Euclidean
distance, empty clusters dropped), with every item assigned to its nearest final
centroid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.operators import aggregates, search
from vectag.operators.assign import silhouette_scores
from vectag.operators.search import ClusterIndex, build_index
from vectag.operators.training import TrainingResult, kmeans
from vectag.operators.recommend import recommend_from_saved
from vectag.plans import catalog
from vectag.session import new_scratch_path
from vectag.sources import index_store

STANDARD_ROUNDS = 3


def standard_model(spark: SparkSession, folder: str, items: DataFrame | None = None,
                   metric="euclidean") -> TrainingResult:
    """Three Lloyd rounds from the initial centroids over the catalog items."""
    items = catalog.items(spark, folder) if items is None else items
    return kmeans(items, catalog.initial_centroids(spark, folder), iterations=STANDARD_ROUNDS, metric=metric)


def standard_index(spark: SparkSession, folder: str, items: DataFrame | None = None,
                   metric="euclidean") -> ClusterIndex:
    """The items assigned to the final centroids of :func:`standard_model`.

    They are joined once, for training, assignment and search alike; ``items`` takes the place
    of the catalog's and ``metric`` that of the Euclidean distance.
    """
    items = catalog.stored_items(spark, folder) if items is None else items
    model = standard_model(spark, folder, items, metric)
    return build_index(items, model.centroids, model.sizes, metric)


def kmeans_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Final centroids of the standard training run with their sizes."""
    return standard_model(spark, folder).table(spark)


def cluster_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Member ids of every non-empty cluster of the standard index."""
    return aggregates.cluster_lists(standard_index(spark, folder).items)


def cluster_members(spark: SparkSession, folder: str, cluster_ids=(0, 1, 2)) -> DataFrame:
    """Items of the chosen clusters: ``id, cluster_id, tags``."""
    return search.cluster_members(standard_index(spark, folder), cluster_ids).select(
        "id", "cluster_id", "tags")


def central_items(spark: SparkSession, folder: str) -> DataFrame:
    """The four members of every cluster nearest its centroid."""
    return search.central_items(standard_index(spark, folder), 4)


def cluster_tag_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent tags of every cluster."""
    return aggregates.cluster_tag_profiles(standard_index(spark, folder).items, 10)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-empty cluster: size, residual sum of squares and mean silhouette."""
    idx = standard_index(spark, folder)
    scored = silhouette_scores(idx.items.select("vec"), idx.non_empty(), "vec", idx.metric,
                               keep=[])
    return scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(F.col("a") * F.col("a")).alias("rss"),
        F.avg("silhouette").alias("silhouette"),
    )


def save_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store the standard index in a new folder; returns the stored centroid rows."""
    path = path or new_scratch_path(spark, "index")
    index_store.save_index(standard_index(spark, folder), path)
    return spark.read.schema(index_store.CENTROIDS_SCHEMA).parquet(f"{path}/centroids")


def load_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the standard index, then read its items back from the folder alone."""
    path = path or new_scratch_path(spark, "index")
    index_store.save_index(standard_index(spark, folder), path)
    return index_store.load_index(spark, path).items.select("id", "cluster_id", "distance", "tags")


def recommend_from_saved_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Answer the query table from a stored index, reading only the probed clusters."""
    if path is None:
        path = new_scratch_path(spark, "index")
        index_store.save_index(standard_index(spark, folder), path)
    return recommend_from_saved(catalog.queries(spark, folder), path, 4)
