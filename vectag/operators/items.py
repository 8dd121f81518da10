"""Building the item table that training and search use, and simple lookups on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.functions import is_valid_vector


def valid_vectors(df: DataFrame, dim: int, vec_col: str = "vec") -> DataFrame:
    """Rows whose vector has ``dim`` finite, non-null elements (a pushed-down filter)."""
    return df.where(is_valid_vector(vec_col, dim))


def join_items(vectors: DataFrame, tags: DataFrame, id_col: str = "id") -> DataFrame:
    """Inner join of ``(id, vec)`` rows with ``(id, tags)`` rows on the id.

    Every matching pair is one item, so repeated ids on either side multiply, and rows
    without a partner vanish. A null tag list counts as an empty list. The join shuffles
    both sides on the id; adaptive execution splits a skewed id range.
    """
    v = vectors.select(F.col(id_col).alias("id"), "vec")
    t = tags.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
    )
    return v.join(t, "id", "inner").select("id", "vec", "tags")


def project_vectors(items: DataFrame) -> DataFrame:
    """The ``(id, vec)`` training set: the items without their tags, one row per item."""
    return items.select("id", "vec")


def lookup_items(items: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Every item whose id occurs in ``ids`` (a left semi join, so ids never multiply)."""
    return items.join(ids.select(F.col(id_col).alias("id")), "id", "left_semi")


def distinct_queries(queries: DataFrame, id_col: str = "query_id") -> DataFrame:
    """One row per query id; repeats are retries of the same request."""
    return queries.dropDuplicates([id_col])
