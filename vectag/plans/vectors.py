"""Catalog-wide vector jobs: validation, assignment to the initial centroids, cluster
statistics, distances and element-wise arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.functions import format_vector as format_vector_expr
from vectag.functions import vector_divide as vector_divide_expr
from vectag.functions import vector_reject_reason, vector_scale as vector_scale_expr
from vectag.functions import vector_subtract
from vectag.operators import aggregates
from vectag.operators.assign import assign_clusters as assign, centroid_measures, cluster_stats
from vectag.operators.assign import silhouette_scores
from vectag.operators.items import lookup_items as lookup, project_vectors as project
from vectag.operators.model import MAX_BROADCAST_BYTES
from vectag.plans import catalog
from vectag.session import new_scratch_path
from vectag.sources.tables import read_table

SIMILARITY_THRESHOLD = 0.8
SCALE = 0.5


def _assigned(spark: SparkSession, folder: str) -> DataFrame:
    feats = catalog.valid_features(spark, folder)
    return assign(feats, catalog.initial_centroids(spark, folder))


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable catalog vector with its nearest initial centroid and the distance."""
    return _assigned(spark, folder).select("photo_id", "crawled_at", "cluster_id", "distance")


def cluster_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vector and member count of every initial cluster that has members."""
    return aggregates.cluster_means(_assigned(spark, folder).select("cluster_id", "vec"))


def cluster_rss(spark: SparkSession, folder: str) -> DataFrame:
    """Members and residual sum of squares per initial cluster, plus the total."""
    return aggregates.cluster_rss(_assigned(spark, folder).select("cluster_id", "distance"))


def centroid_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine between each initial centroid and the mean of its members."""
    old = read_table(spark, folder, "initial_centroids")
    return aggregates.centroid_similarity(old, cluster_means(spark, folder), SIMILARITY_THRESHOLD)


def _silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    feats = catalog.valid_features(spark, folder)
    init = catalog.initial_centroids(spark, folder)
    live = init.subset(cluster_stats(feats, init).counts > 0)
    return silhouette_scores(feats, live, keep=["photo_id", "crawled_at"])


def point_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Simplified silhouette of every usable catalog vector against the initial centroids."""
    return _silhouettes(spark, folder).select("photo_id", "crawled_at", "cluster_id", "silhouette")


def mean_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Mean simplified silhouette of the catalog and its grade."""
    s = _silhouettes(spark, folder).agg(
        F.count(F.lit(1)).alias("n"), F.avg("silhouette").alias("silhouette"))
    return s.select("n", "silhouette", aggregates.silhouette_band(F.col("silhouette")).alias("band"))


def _measure(spark: SparkSession, folder: str, measure: str, name: str) -> DataFrame:
    out = centroid_measures(catalog.queries(spark, folder), catalog.initial_centroids(spark, folder),
                            measure, keep=["query_id"])
    return out.select("query_id", "cluster_id", F.col("value").alias(name))


def euclidean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance of every query to every initial centroid."""
    return _measure(spark, folder, "euclidean", "distance")


def manhattan_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Manhattan distance of every query to every initial centroid."""
    return _measure(spark, folder, "manhattan", "distance")


def cosine_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of every query with every initial centroid."""
    return _measure(spark, folder, "cosine", "cosine")


def vector_add(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum and row count of the usable vectors per crawl tag."""
    return aggregates.sum_vectors_by(catalog.valid_features(spark, folder), ["crawl_tag"], "vec",
                                     "total", "n_rows")


def vector_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vector per crawl tag, as the sum divided by the integer row count."""
    sums = aggregates.sum_vectors_by(catalog.valid_features(spark, folder), ["crawl_tag"], "vec",
                                     "total", "n_rows")
    return sums.select("crawl_tag", vector_divide_expr("total", "n_rows").alias("mean"))


def vector_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every query vector multiplied by 0.5."""
    q = catalog.queries(spark, folder)
    return q.select("query_id", vector_scale_expr("vec", SCALE).alias("vec"))


def centroid_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable vector minus its nearest initial centroid."""
    init = catalog.initial_centroids(spark, folder)
    cents = init.to_dataframe(spark)
    if init.nbytes <= MAX_BROADCAST_BYTES:
        cents = F.broadcast(cents)
    assigned = assign(catalog.valid_features(spark, folder), init)
    return assigned.join(cents, "cluster_id").select(
        "photo_id", "crawled_at", "cluster_id", vector_subtract("vec", "centroid").alias("residual"))


def distinct_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows grouped by exact vector: first id and number of copies."""
    return aggregates.distinct_vectors(catalog.valid_features(spark, folder), "photo_id", "vec")


def format_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Each initial centroid in text form, ``{x1,x2,...,}``."""
    return read_table(spark, folder, "initial_centroids").select(
        "cluster_id", format_vector_expr("centroid").alias("text"))


def validate_vectors(spark: SparkSession, folder: str, clean_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Split the catalog into a clean table and a quarantine with the reason.

    Both tables are written, each by a scan that computes the reason inside the scan's
    projection; the quarantine is returned: ``photo_id, crawled_at, reason``.
    """
    feats = read_table(spark, folder, "photo_features")
    tagged = feats.withColumn("reason", vector_reject_reason("vec", catalog.DIM))
    clean_path = clean_path or new_scratch_path(spark, "clean-photo-features")
    quarantine_path = quarantine_path or new_scratch_path(spark, "quarantine-photo-features")
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean_path)
    tagged.where(F.col("reason").isNotNull()).select("photo_id", "crawled_at", "reason") \
        .write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def join_items(spark: SparkSession, folder: str) -> DataFrame:
    """Usable catalog vectors joined with their hashtag lists."""
    return catalog.items(spark, folder)


def project_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The items reduced to the ``(id, vec)`` training set."""
    return project(catalog.items(spark, folder))


def lookup_items(spark: SparkSession, folder: str, crawl_tag: str = "boat") -> DataFrame:
    """The items of every photo crawled under ``crawl_tag``."""
    ids = read_table(spark, folder, "photo_features").where(F.col("crawl_tag") == crawl_tag) \
        .select(F.col("photo_id").alias("id"))
    return lookup(catalog.items(spark, folder), ids)
