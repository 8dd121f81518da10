"""Aggregations over vector and tag columns.

Vector sums are computed without any Python: each vector is exploded into
``(position, value)`` pairs inside the scan's code-generated stage, summed per
``(key, position)`` with map-side partial aggregation, and packed back in position order.
Partial aggregation means a hot key (a crawl tag holding a tenth of the rows, say) costs
one row per task and position in the shuffle, not one per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectag.functions import cosine_similarity


def sum_vectors_by(df: DataFrame, keys: list[str], vec_col: str = "vec",
                   sum_name: str = "total", count_name: str = "n_rows") -> DataFrame:
    """Element-wise vector sum and row count per key: ``keys..., total, n_rows``."""
    exploded = df.select(*keys, F.posexplode(vec_col).alias("pos", "x"))
    per_pos = exploded.groupBy(*keys, "pos").agg(
        F.sum("x").alias("s"), F.count(F.lit(1)).alias("c"))
    return per_pos.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s"))), lambda e: e["s"]).alias(sum_name),
        F.max("c").alias(count_name),
    )


def mean_vectors_by(df: DataFrame, keys: list[str], vec_col: str = "vec",
                    mean_name: str = "mean", count_name: str = "n_rows") -> DataFrame:
    """Element-wise mean vector per key (sum divided by the row count)."""
    sums = sum_vectors_by(df, keys, vec_col, "_sum", count_name)
    return sums.select(
        *keys,
        F.transform("_sum", lambda s: s / F.col(count_name).cast("double")).alias(mean_name),
        count_name,
    )


def cluster_means(assigned: DataFrame, vec_col: str = "vec") -> DataFrame:
    """Mean vector and member count per cluster: ``cluster_id, centroid, weight``."""
    return mean_vectors_by(assigned, ["cluster_id"], vec_col, "centroid", "weight").select(
        "cluster_id", "centroid", F.col("weight").cast("long").alias("weight"))


def cluster_rss(assigned: DataFrame) -> DataFrame:
    """Members and residual sum of squares per cluster, plus a total row with null id."""
    return assigned.rollup("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(F.col("distance") * F.col("distance")).alias("rss"),
    )


def centroid_similarity(old: DataFrame, new: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cosine between old and new centroids paired by ``cluster_id``; ``below`` flags
    pairs under ``threshold`` (a null cosine, from a zero vector, is never below)."""
    pairs = old.select("cluster_id", F.col("centroid").alias("old")).join(
        new.select("cluster_id", F.col("centroid").alias("new")), "cluster_id")
    cos = cosine_similarity("old", "new")
    return pairs.select("cluster_id", cos.alias("cosine")).select(
        "cluster_id", "cosine", F.coalesce(F.col("cosine") < threshold, F.lit(False)).alias("below"))


def cluster_lists(assigned: DataFrame) -> DataFrame:
    """Inverted lists: ``cluster_id, size, ids`` (ascending, repeated once per item).

    The lists are a view for inspection; searches never go through them.
    """
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("id")).alias("ids"))


def tag_frequencies(neighbours: DataFrame, keys: list[str] | str = "query_id") -> DataFrame:
    """Every tag occurrence in the neighbours' lists, counted per key: ``keys..., tag, freq``.

    Tags compare exactly; repeats within one list all count.
    """
    keys = [keys] if isinstance(keys, str) else keys
    return (
        neighbours.select(*keys, F.explode("tags").alias("tag"))
        .groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("freq"))
    )


def rank_tags(freqs: DataFrame, keys: list[str] | str = "query_id", limit: int | None = None) -> DataFrame:
    """Rank tags per key by frequency, then tag (code point order): ``keys..., rank, tag, freq``."""
    keys = [keys] if isinstance(keys, str) else keys
    w = Window.partitionBy(*keys).orderBy(F.col("freq").desc(), F.col("tag"))
    out = freqs.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        out = out.where(F.col("rank") <= limit)
    return out.select(*keys, "rank", "tag", F.col("freq").cast("long").alias("freq"))


def distinct_vectors(df: DataFrame, id_col: str = "id", vec_col: str = "vec") -> DataFrame:
    """One row per distinct vector: ``vec, first_id`` (smallest id) ``, copies``.

    Vectors compare by value (-0.0 equals 0.0); ids are ignored, as point identity is
    the coordinates. The placeholder vector shared by many rows is combined map-side.
    """
    norm = F.transform(vec_col, lambda x: x + F.lit(0.0))
    return df.select(norm.alias("vec"), F.col(id_col).alias("id")).groupBy("vec").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))


def cluster_tag_profiles(assigned: DataFrame, top: int = 10) -> DataFrame:
    """Most frequent tags per cluster: ``cluster_id, rank, tag, freq`` (top ``top``)."""
    return rank_tags(tag_frequencies(assigned, "cluster_id"), "cluster_id", top)


def silhouette_band(s: Column) -> Column:
    """Grade of a mean silhouette: poor (<= 0), fair (<= 0.5) or good."""
    return F.when(s.isNull(), F.lit(None)).when(s <= 0, "poor").when(s <= 0.5, "fair").otherwise("good")
