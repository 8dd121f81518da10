"""Predicting hashtags from a photo's vector alone, with a linear score per hashtag.

The scores are the ridge regression of "the photo has this hashtag" on the vector. All hashtags share one matrix, that
of the vectors' variances, so training takes two passes of sums however many hashtags there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectag.operators import kernels
from vectag.operators.aggregates import sum_vectors_by
from vectag.operators.reduction import principal_components
from vectag.session import ship_package

MODEL_SCHEMA = "tag string, items bigint, intercept double, weights array<double>"

# Part of the model that is sent to the executors at a time, in bytes.
BLOCK_BYTES = 128 << 20
# Scores held at a time, rows times hashtags.
BLOCK_CELLS = 1 << 21


def hashtag_model(items: DataFrame, dim: int, smoothing: float = 0.1) -> DataFrame:
    """A model of ``tag, items, intercept, weights`` from items of ``vec, tags``; empty without items.

    ``items`` counts those that have the hashtag. ``smoothing``, a share of the vectors' mean variance, keeps directions
    with little variance from weighing much.
    """
    spark = items.sparkSession
    found = principal_components(items, dim)
    if found is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    ship_package(spark)
    n, mean = items.count(), found.mean
    spread = found.variances + smoothing * found.variances.mean()
    inverse = (found.directions.T * np.divide(1, spread, out=np.zeros(dim), where=spread > 0)) @ found.directions

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for sums in batches:
            share = sums["n_rows"].to_numpy() / n
            weights = (np.stack(sums["total"]) / n - np.outer(share, mean)) @ inverse
            yield pd.DataFrame({"tag": sums["tag"], "items": sums["n_rows"], "intercept": share - weights @ mean,
                                "weights": list(weights)})

    held = items.select(F.explode(F.array_distinct("tags")).alias("tag"), "vec").where("tag IS NOT NULL")
    return sum_vectors_by(held, ["tag"]).mapInPandas(weigh, MODEL_SCHEMA)


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``n`` highest scores, ties to the first columns."""
    n = min(n, scores.shape[1])
    least = np.partition(scores, -n, axis=1)[:, -n]
    rows, columns = np.nonzero(scores >= least[:, None])
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
    return rows[kept], columns[kept]


def predict_hashtags(photos: DataFrame, model: DataFrame, n: int = 5, id_col: str = "photo_id") -> DataFrame:
    """The ``n`` hashtags with the highest scores for every photo: ``photo_id, rank, tag, score``.

    ``photos`` has one row per id, with a usable ``vec``. Ties go to the first hashtag by code point. Equal vectors get
    equal predictions: scores are added up in the order of the elements, whatever rows share a batch.
    """
    spark = photos.sparkSession
    ship_package(spark)
    first = model.select(F.size("weights")).first()
    dim = first[0] if first else 0
    blocks = max(1, -(-model.count() * (dim + 1) * 8 // BLOCK_BYTES))
    photos = photos.select(id_col, "vec")
    schema = photos.select(id_col).schema.add("tag", "string").add("score", "double")

    def scored(block: DataFrame) -> DataFrame:
        rows = block.select("tag", "intercept", "weights").toArrow().sort_by("tag")
        weights, _ = kernels.list_to_matrix(rows["weights"], dim)
        part = spark.sparkContext.broadcast((rows["tag"].to_pylist(), rows["intercept"].to_numpy(), weights.T.copy()))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tags, intercept, weights = part.value
            at_once = max(1, BLOCK_CELLS // max(1, len(tags)))
            for batch in (b.slice(i, at_once) for b in batches if tags for i in range(0, b.num_rows, at_once)):
                vectors, _ = kernels.list_to_matrix(batch.column("vec"), dim)
                scores = np.tile(intercept, (len(vectors), 1))
                for element, weight in zip(vectors.T, weights):
                    scores += element[:, None] * weight
                rows, columns = _best(scores, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).take(pa.array(rows)), pa.array([tags[c] for c in columns], pa.string()),
                     pa.array(scores[rows, columns])], schema.names)

        return photos.mapInArrow(score, schema)

    block_of = F.pmod(F.xxhash64("tag"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (scored(model.where(block_of == b)) for b in range(blocks)))
    order = Window.partitionBy(id_col).orderBy(F.col("score").desc(), "tag")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        id_col, "rank", "tag", "score")
