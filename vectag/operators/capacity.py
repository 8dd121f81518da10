"""Assigning rows to clusters of limited size at the least total distance.

Every cluster has a price, which a row pays on top of its distance; a row goes where the sum is least. Clusters with too
many rows raise their price just so far that the rows with the best alternatives leave. All clusters do so at
once, from a price of zero, and so approach the lowest prices at which all fit. Clusters that were too full lately
and are still full only pass rows among themselves, so they also rise together, until enough rows leave them all.
Few rows are left over then, mostly equal ones that only part of a cluster's room is left for; these go to the next
best cluster with room, cheapest moves first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectag.operators import kernels
from vectag.operators.model import Centroids
from vectag.session import ship_package, stored

# Savings are counted in steps of a sixteenth of an octave, from 2**-40 to 2**40.
_STEPS, _LOWEST = 16, -40
_BINS = 80 * _STEPS
# For so many rounds a cluster that was too full counts as such while it is full.
RECENT = 3


@dataclass
class Assignment:
    """The rows (those given, with ``cluster_id`` and ``distance``) and what the limit costs."""

    rows: DataFrame
    total: float
    unlimited: float
    at_least: float  # no assignment within the limit has a smaller total


def _distances(batches: Iterator[pa.RecordBatch], matrix: np.ndarray, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, _ = kernels.list_to_matrix(batch.column("vec"), matrix.shape[1])
        d = kernels.distance_matrix(x, matrix, "euclidean")
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(matrix))
        lists = pa.ListArray.from_arrays(offsets, pa.array(d.ravel()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists], [*keep, "distances"])


def _choices(distances: np.ndarray, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's cheapest cluster, what it pays there, and what it saves compared with the next."""
    cost = distances + prices
    best = cost.argmin(1)
    rows = np.arange(len(cost))
    paid = cost[rows, best]
    cost[rows, best] = np.inf
    return best, paid, cost.min(1) - paid


def _savings(batches: Iterator[pa.RecordBatch], prices: np.ndarray, full: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows per cluster and step of savings, first compared with all other clusters, then with those not
    in ``full``. What all rows pay comes as place -1."""
    k = len(prices)
    counts, paid_all = np.zeros(2 * k * _BINS, np.int64), 0.0
    for batch in batches:
        distances = batch.column("distances").flatten().to_numpy().reshape(-1, k)
        best, paid, saved = _choices(distances, prices)
        outside = (distances + np.where(full, np.inf, prices)).min(1) - paid
        for part, saving in enumerate((saved, outside)):
            with np.errstate(divide="ignore"):
                step = np.clip((np.log2(np.maximum(saving, 0)) - _LOWEST) * _STEPS, 0, _BINS - 1).astype(np.int64)
            counts += np.bincount((part * k + best) * _BINS + step, minlength=len(counts))
        paid_all += float(paid.sum())
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], 0)),
         pa.array(np.append(np.zeros(len(seen)), paid_all))], ["place", "n", "paid"])


def _assigned(batches: Iterator[pa.RecordBatch], prices: np.ndarray, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = batch.column("distances").flatten().to_numpy().reshape(-1, len(prices))
        best, _, saved = _choices(distances, prices)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), batch.column("distances"), pa.array(best),
                                          pa.array(saved)], [*keep, "distances", "cluster", "saved"])


def _find_prices(rows: DataFrame, k: int, limit: int, rounds: int, least: float) -> tuple[np.ndarray, float, float]:
    """Prices at which few rows are left over, the unlimited total and a bound for the limited one."""
    prices, full, unlimited, bound = np.zeros(k), np.zeros(k, bool), 0.0, -np.inf
    idle, lately = 0, np.full(k, -RECENT)  # the last round in which a cluster was too full
    for round_ in range(rounds):
        table = rows.select("distances").mapInArrow(partial(_savings, prices=prices, full=full),
                                                    "place long, n long, paid double")
        counts = np.zeros(2 * k * _BINS, np.int64)
        for r in table.groupBy("place").agg(F.sum("n").alias("n"), F.sum("paid").alias("paid")).collect():
            if r.place < 0:
                unlimited = r.paid if round_ == 0 else unlimited
                bound = max(bound, r.paid - limit * prices.sum())
            else:
                counts[r.place] = r.n
        alone, together = counts.reshape(2, k, _BINS)
        surplus = alone.sum(1) - limit
        over = surplus > 0

        def edge(savings: np.ndarray, leave: np.ndarray) -> np.ndarray:
            """The lower edge of the step in which so many rows would have left."""
            return 2.0 ** ((np.cumsum(savings, axis=1) < leave[:, None]).sum(1) / _STEPS + _LOWEST)

        rise = np.where(over, edge(alone, surplus), 0.0)
        excess = surplus[full].sum()
        if excess > 0 and not full.all():
            share = np.full(k, -(-excess // full.sum()))
            rise = np.where(full, np.maximum(rise, edge(together, share)[full].min()), rise)
        lately[over] = round_
        full = (lately > round_ - RECENT) & (surplus >= 0)
        # A least rise makes rows leave that are about to. When nothing else is left, they go to and fro.
        idle = idle + 1 if (rise <= least).all() else 0
        if not over.any() or idle > RECENT:
            break
        prices += np.where(rise > 0, np.maximum(rise, least), 0.0)
    return prices, unlimited, bound


def assign_limited(rows: DataFrame, centroids: Centroids, limit: int, rounds: int = 60) -> Assignment:
    """Assign every row to one centroid, none to more than ``limit`` rows, at nearly the least total distance.

    ``rows`` has ``vec`` and columns to keep; repeated rows count each time and may part. Rows and
    distances are stored once; a round of prices is a pass over them that returns a few numbers per cluster.
    """
    n, k = rows.count(), centroids.k
    if n > limit * k:
        raise ValueError(f"{k} clusters of at most {limit} rows can't hold {n}")
    spark = rows.sparkSession
    ship_package(spark)
    keep = [c for c in rows.columns if c != "vec"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    fields += ", " * bool(fields) + "distances array<double>"
    measured = stored(rows.mapInArrow(partial(_distances, matrix=centroids.matrix, keep=keep), fields), "distances")
    mean = measured.agg(F.avg(F.array_min("distances"))).first()[0] or 0.0
    prices, unlimited, bound = _find_prices(measured, k, limit, rounds, 1e-4 * mean + 2.0 ** (_LOWEST + 1))

    placed = stored(measured.mapInArrow(partial(_assigned, prices=prices, keep=keep), f"{fields}, cluster long, saved double")
                    .withColumn("row", F.monotonically_increasing_id()), "priced-rows")
    step = F.floor(F.log2(F.greatest("saved", F.lit(2.0**_LOWEST))) * _STEPS)
    counts = defaultdict(list)
    for r in placed.groupBy("cluster", step.alias("step")).count().collect():
        counts[r.cluster].append((r.step, r["count"]))
    sizes = np.array([sum(n for _, n in counts[i]) for i in range(k)], np.int64)
    surplus = []
    for i in np.flatnonzero(sizes > limit).tolist():
        steps, ns = zip(*sorted(counts[i]))
        over = int(sizes[i]) - limit
        surplus.append((i, over, steps[int(np.searchsorted(np.cumsum(ns), over))]))
    surplus = F.broadcast(spark.createDataFrame(surplus, "cluster long, surplus long, last_step long"))
    # Only rows whose savings are among the least are ranked.
    cheapest = Window.partitionBy("cluster").orderBy("saved", "row")
    leaving = stored(placed.join(surplus, "cluster").where(step <= F.col("last_step"))
                     .withColumn("place", F.row_number().over(cheapest)).where("place <= surplus")
                     .select("row", "distances"), "rows-left-over")
    free = np.maximum(limit - sizes, 0)
    moves, left = [], leaving
    while not left.isEmpty():
        # Everyone asks for the cheapest cluster with room; those who would lose most otherwise go first.
        cost = [F.when(F.lit(bool(free[i])), F.struct((F.col("distances")[i] + float(prices[i])).alias("cost"),
                                                       F.lit(i).cast("long").alias("to"))) for i in range(k)]
        ranked = F.array_sort(F.filter(F.array(*cost), lambda c: c.isNotNull()))
        loss = F.coalesce(F.get(ranked, F.lit(1))["cost"] - ranked[0]["cost"], F.lit(float("inf")))
        asked = left.select("row", "distances", ranked[0]["to"].alias("to"), loss.alias("loss")).withColumn(
            "place", F.row_number().over(Window.partitionBy("to").orderBy(F.desc("loss"), "row")))
        room = F.broadcast(spark.createDataFrame([(i, int(f)) for i, f in enumerate(free) if f], "to long, room long"))
        asked = stored(asked.join(room, "to"), "requests")
        moves.append(asked.where("place <= room").select("row", "to"))
        for r in moves[-1].groupBy("to").count().collect():
            free[r.to] -= r["count"]
        left = asked.where("place > room").select("row", "distances")
    final = F.col("cluster")
    if moves:
        moved = moves[0]
        for more in moves[1:]:
            moved = moved.union(more)
        placed, final = placed.join(moved, "row", "left"), F.coalesce("to", "cluster")
    ids = F.array(*(F.lit(int(i)) for i in centroids.ids))
    done = stored(placed.select(*keep, ids[final].cast("int").alias("cluster_id"),
                                F.col("distances")[final].alias("distance")), "limited-clusters")
    return Assignment(done, done.agg(F.sum("distance")).first()[0] or 0.0, unlimited, max(bound, unlimited))
