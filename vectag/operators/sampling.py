"""Seeded, exact-size sampling and the choice of k.

Rows are ranked by the MD5 of ``"<seed>:<id>"`` (or ``"<seed>:<round>:<id>"`` for
mini-batch rounds), then id, then the vector element by element, and the first ``size``
rows are taken. The result therefore depends only on the data, never on partitioning.

A plain ``orderBy().limit()`` sends each task's best ``size`` rows to a single task.
To keep that final step small, rows are first filtered on a hash prefix that provably
keeps at least ``size`` rows: a histogram of hash prefixes, or the row count and a
generous margin that is checked afterwards.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectag.operators.model import Centroids

_PREFIX = 4  # hex digits of the hash histogram: at most 65,536 buckets


def order_key(id_col: str, seed: int, round_: int | Column | None = None) -> Column:
    """Lowercase hex MD5 of ``"<seed>:<id>"`` or ``"<seed>:<round>:<id>"``."""
    parts = [F.lit(f"{seed}:")]
    if round_ is not None:
        parts += [F.lit(round_).cast("string") if isinstance(round_, int) else round_.cast("string"),
                  F.lit(":")]
    parts.append(F.col(id_col).cast("string"))
    return F.md5(F.concat(*parts))


def estimate_k(n: int) -> int:
    """Heuristic number of clusters: ``max(1, floor(sqrt(floor(n / 2))))``."""
    return max(1, math.isqrt(n // 2))


def estimate_k_table(vectors: DataFrame) -> DataFrame:
    """One row ``(n, k)`` with the number of rows and the heuristic k."""
    return vectors.agg(F.count(F.lit(1)).alias("n")).select(
        "n", F.greatest(F.lit(1), F.floor(F.sqrt(F.floor(F.col("n") / 2)))).cast("int").alias("k")
    )


def _histogram(keyed: DataFrame) -> list:
    """Rows per hash prefix, in prefix order: one aggregation job, at most 65,536 rows."""
    return keyed.groupBy(F.substring("h", 1, _PREFIX).alias("p")).count().orderBy("p").collect()


def _cut(hist: list, size: int) -> str | None:
    """Largest hash prefix needed so that ``prefix <= cut`` keeps at least ``size`` rows;
    None means all rows."""
    total = 0
    for row in hist:
        total += row["count"]
        if total >= size:
            return row["p"]
    return None


def _prefix_cut(keyed: DataFrame, size: int) -> str | None:
    return _cut(_histogram(keyed), size)


def sample_batch(vectors: DataFrame, size: int, seed: int, round_: int | None = 1,
                 id_col: str = "id", vec_col: str = "vec") -> DataFrame:
    """Exact-size seeded sample without replacement (all rows if there are fewer).

    Runs one small histogram job now; the sample itself stays lazy.
    """
    keyed = vectors.withColumn("h", order_key(id_col, seed, round_))
    cut = _prefix_cut(keyed, size)
    if cut is not None:
        keyed = keyed.where(F.substring("h", 1, _PREFIX) <= F.lit(cut))
    return keyed.orderBy("h", id_col, vec_col).limit(size).drop("h")


def init_centroids(vectors: DataFrame, k: int | None, seed: int, id_col: str = "id",
                   vec_col: str = "vec") -> Centroids:
    """The first ``k`` rows in seeded order become centroids 0 to k-1, in that order.

    With ``k=None`` the heuristic k of the row count is used; the count comes from the
    same hash histogram, so no separate counting job runs.
    """
    keyed = vectors.withColumn("h", order_key(id_col, seed))
    hist = _histogram(keyed)
    if k is None:
        k = estimate_k(sum(row["count"] for row in hist))
    cut = _cut(hist, k)
    if cut is not None:
        keyed = keyed.where(F.substring("h", 1, _PREFIX) <= F.lit(cut))
    rows = keyed.orderBy("h", id_col, vec_col).limit(k).select(vec_col).collect()
    return Centroids(np.arange(len(rows)), np.array([r[0] for r in rows], dtype=np.float64))


def init_centroids_table(vectors: DataFrame, k: int | None, seed: int, id_col: str = "id",
                         vec_col: str = "vec") -> DataFrame:
    """:func:`init_centroids` as a table ``(cluster_id, centroid)``."""
    return init_centroids(vectors, k, seed, id_col, vec_col).to_dataframe(vectors.sparkSession)


def _threshold_hex(fraction: float) -> str:
    """8-hex-digit bound such that ``h < bound`` keeps about ``fraction`` of uniform hashes."""
    return format(min(0xFFFFFFFF, int(math.ceil(fraction * 0x100000000))), "08x")


# Rows of one mini-batch that a task folds.
BATCH_ROWS_PER_TASK = 5_000


def _spread(batches: DataFrame, size: int) -> DataFrame:
    """Deal the rows of every batch to as many tasks as its size asks for, in an order that never varies."""
    tasks = max(1, math.ceil(size / BATCH_ROWS_PER_TASK))
    return batches.repartition(tasks, "id").sortWithinPartitions("round", "id", "vec")


def sample_batches(vectors: DataFrame, size: int, seed: int, rounds: list[int], n: int,
                   id_col: str = "id", vec_col: str = "vec") -> DataFrame:
    """The batches of several mini-batch rounds at once: ``(round, id, vec)``, persisted.

    Rounds do not depend on the centroids, so one scan hashes every row for every
    round. A hash threshold sized from ``n`` with a wide margin keeps about 1.2 x size
    rows per round before the per-round ranking; a round that comes out short (which
    the margin makes vanishingly rare) is redrawn with its own histogram.
    """
    want = min(size, n)
    expect = 1.2 * size + 10 * math.sqrt(size) + 100
    fraction = expect / max(n, 1)
    keyed = vectors.select(
        F.col(id_col).alias("id"), F.col(vec_col).alias("vec"),
        F.explode(F.array(*[F.lit(r) for r in rounds])).alias("round"),
    ).withColumn("h", order_key("id", seed, F.col("round")))
    if fraction < 1:
        keyed = keyed.where(F.substring("h", 1, 8) < F.lit(_threshold_hex(fraction)))
    w = Window.partitionBy("round").orderBy("h", "id", "vec")
    drawn = keyed.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= size).select("round", "id", "vec")
    batches = _spread(drawn, want).persist(StorageLevel.MEMORY_AND_DISK)
    got = {r["round"]: r["count"] for r in batches.groupBy("round").count().collect()}
    short = [r for r in rounds if got.get(r, 0) < want]
    if short:
        redrawn = batches.where(~F.col("round").isin(short))
        for r in short:
            b = sample_batch(vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")),
                             size, seed, r)
            redrawn = redrawn.unionByName(b.select(F.lit(r).alias("round"), "id", "vec"))
        redrawn = _spread(redrawn, want).persist(StorageLevel.MEMORY_AND_DISK)
        redrawn.count()
        batches.unpersist()
        batches = redrawn
    return batches
