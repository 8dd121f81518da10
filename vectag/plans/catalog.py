"""The catalog as the jobs read it: photo vectors, hashtag lists, queries and centroids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.operators.items import distinct_queries, join_items, valid_vectors
from vectag.operators.model import Centroids
from vectag.session import stored
from vectag.sources.tables import read_table

# Length of the photo feature vectors.
DIM = 64


def valid_features(spark: SparkSession, folder: str) -> DataFrame:
    """``photo_features`` rows whose vector is usable; repeated rows are kept."""
    return valid_vectors(read_table(spark, folder, "photo_features"), DIM)


def items(spark: SparkSession, folder: str, crawled: Column | None = None) -> DataFrame:
    """The items: usable photo vectors joined with their hashtag lists. ``crawled`` is a
    condition on ``crawled_at`` that narrows the photo rows."""
    feats = valid_features(spark, folder)
    feats = (feats if crawled is None else feats.where(crawled)).select(F.col("photo_id").alias("id"), "vec")
    tags = read_table(spark, folder, "photo_tags").select(F.col("photo_id").alias("id"), "tags")
    return join_items(feats, tags)


def stored_items(spark: SparkSession, folder: str) -> DataFrame:
    """The items, joined once and kept in the shared scratch folder for several passes."""
    return stored(items(spark, folder), "items")


def queries(spark: SparkSession, folder: str) -> DataFrame:
    """Query vectors: usable rows of ``query_photos``, one per query id."""
    q = valid_vectors(read_table(spark, folder, "query_photos"), DIM)
    return distinct_queries(q.select("query_id", "vec"))


def initial_centroids(spark: SparkSession, folder: str) -> Centroids:
    """The user-supplied starting centroids."""
    return Centroids.from_dataframe(read_table(spark, folder, "initial_centroids"))
