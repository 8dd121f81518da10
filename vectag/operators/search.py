"""The cluster index and the neighbour search over it.

An index is the final centroid set plus the items, each with the ``cluster_id`` of its
nearest final centroid and the distance to it. Searching routes each query to its
nearest non-empty cluster(s) and ranks that cluster's members by distance to the query.

Queries that fit a checked size are broadcast, and every task ranks its own items for them.
Beyond that, queries and items meet in parts, one for each ``(cluster_id, item_bucket, query_bucket)``. A
cluster with many items is split into item buckets, one with many queries into query
buckets; each query is sent to every item bucket of its cluster and each item to every
query bucket. A part therefore has at most about ``item_bucket_rows`` items and
``query_bucket_rows`` queries, however skewed the clusters are. A task reads a part's items first and
holds them while the queries pass. The distances are computed by blocks in NumPy and only each query's
best ``n`` items are emitted; a final ranking per query merges the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectag.functions import tag_key
from vectag.operators import kernels
from vectag.operators.assign import assign_clusters, metric_expression, nearest_clusters
from vectag.operators.model import Centroids
from vectag.session import ship_package

# Most items and queries that one part of a search compares. Every bucket is sent again for each bucket on the other
# side, so they are as large as a task's memory (items) and time (queries) allow.
ITEM_BUCKET_ROWS = 200_000
QUERY_BUCKET_ROWS = 250_000
# Queries that a task holds at once, and rows that it hands on together.
QUERIES_AT_ONCE, _ROWS_PER_BATCH = 100_000, 10_000
# Pairs that one part may always compare. Larger parts are split if they would keep others waiting.
LEAST_PAIRS = 10_000_000_000


@dataclass
class ClusterIndex:
    """Final centroids, members per centroid and the assigned items.

    ``items`` has ``id, vec, tags, cluster_id, distance``.
    """

    centroids: Centroids
    sizes: np.ndarray
    items: DataFrame
    metric: str = "euclidean"
    # True when the items are stored grouped by cluster (an index read from storage), so
    # that a task's items come from one or a few clusters.
    clustered: bool = False

    def non_empty(self) -> Centroids:
        """Centroids with at least one item: the only ones queries are routed to."""
        return self.centroids.subset(self.sizes > 0)

    def size_of(self) -> dict[int, int]:
        return {int(i): int(s) for i, s in zip(self.centroids.ids, self.sizes)}

    def centroid_table(self, spark) -> DataFrame:
        """``(cluster_id, centroid, size)``, one row per final centroid."""
        schema = T.StructType([
            T.StructField("cluster_id", T.IntegerType(), False),
            T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
            T.StructField("size", T.LongType(), False),
        ])
        c = self.centroids
        rows = [(int(c.ids[i]), [float(x) for x in c.matrix[i]], int(self.sizes[i]))
                for i in range(c.k)]
        return spark.createDataFrame(rows, schema)


def build_index(items: DataFrame, centroids: Centroids, sizes: np.ndarray,
                metric: str = "euclidean") -> ClusterIndex:
    """Assign every item to its nearest centroid (lazily) and wrap it as an index."""
    assigned = assign_clusters(items, centroids, "vec", metric)
    return ClusterIndex(centroids, np.asarray(sizes), assigned, metric)


def cluster_members(index: ClusterIndex, cluster_ids) -> DataFrame:
    """The items of the chosen clusters. On an index read from storage the filter reaches
    the scan as a partition filter, so only those clusters' files are read."""
    return index.items.where(F.col("cluster_id").isin([int(c) for c in cluster_ids]))


def route_queries(queries: DataFrame, index: ClusterIndex, n_probe: int = 1,
                  vec_col: str = "vec") -> DataFrame:
    """Each query's ``n_probe`` nearest non-empty clusters: adds ``probe``, ``cluster_id``
    and ``distance`` (to the centroid); ties put the higher cluster id first."""
    return nearest_clusters(queries, index.non_empty(), n_probe, vec_col, index.metric)


def candidate_items(routes: DataFrame, index: ClusterIndex, query_id: str = "query_id") -> DataFrame:
    """Every item of each query's routed cluster with its distance to the query.

    The output has one row per (query, member) pair by definition, so it is an
    equi-join on ``cluster_id``; adaptive execution splits clusters that are skewed.
    """
    dist = metric_expression(index.metric)
    q = routes.select(query_id, F.col("vec").alias("qvec"), "cluster_id")
    return (
        q.join(index.items.select("id", "vec", "cluster_id"), "cluster_id")
        .select(query_id, "id", "cluster_id", dist("vec", "qvec").alias("distance"))
    )


_CAND_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("tag_key", T.StringType()),
]


def _candidate_schema(qid_type: T.DataType) -> pa.Schema:
    qid = pa.int64() if isinstance(qid_type, T.LongType) else (
        pa.int32() if isinstance(qid_type, T.IntegerType) else pa.string())
    return pa.schema([("query_id", qid), ("id", pa.int64()), ("distance", pa.float64()),
                      ("tags", pa.list_(pa.string())), ("tag_key", pa.string())])


class _GroupTopN:
    """Each query's best n items, of the queries and items of one part of the search."""

    def __init__(self, n: int, metric: str, dim: int, has_exclude: bool):
        self.n, self.metric, self.dim, self.has_exclude = n, metric, dim, has_exclude

    def __call__(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        q, x = (kernels.list_to_matrix(side.column("vec"), self.dim)[0] for side in (queries, items))
        ids = items.column("id").to_numpy()
        # The order among equally distant items.
        order = pc.sort_indices(items, sort_keys=[("id", "ascending"), ("tag_key", "ascending")]).to_numpy()
        order = order[kernels.first_copies(x[order], ids[order], self.n)]
        x = x[order]
        excluded = (queries.column("id").to_numpy(), ids[order]) if self.has_exclude else ()
        row, item, distance = kernels.top_n_pairs(q, x, self.n, self.metric, *excluded)
        best = np.lexsort((item, distance, row))
        row = row[best]
        first = np.arange(len(row)) - np.searchsorted(row, row) < self.n
        row, best = row[first], best[first]
        found = items.select(["id", "tags", "tag_key"]).take(order[item[best]])
        return found.append_column("query_id", queries.column("query_id").take(row)).append_column(
            "distance", pa.array(distance[best]))


class _SearchParts:
    """Search rows that are sorted by ``place``: each part's items (even), then its queries (odd).

    A part's items are held together, but its queries only ``QUERIES_AT_ONCE`` at a time.
    """

    def __init__(self, kernel, schema: pa.Schema):
        self.kernel, self.schema = kernel, schema

    def _found(self, queries: list[pa.RecordBatch], items: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if queries and items:
            found = self.kernel(pa.Table.from_batches(queries), pa.Table.from_batches(items))
            table = pa.table({name: found[name] for name in self.schema.names}, self.schema)
            yield from table.to_batches(max_chunksize=_ROWS_PER_BATCH)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, items, queries, waiting = None, [], [], 0
        for batch in batches:
            place = batch.column("place").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                here, asks = divmod(int(place[start]), 2)
                if here != part:
                    yield from self._found(queries, items)
                    part, items, queries, waiting = here, [], [], 0
                (queries if asks else items).append(batch.slice(start, end - start))
                waiting += asks * (end - start)
                if waiting >= QUERIES_AT_ONCE:
                    yield from self._found(queries, items)
                    queries, waiting = [], 0
        yield from self._found(queries, items)


def nearest_items(routes: DataFrame, index: ClusterIndex, n: int = 4,
                  query_id: str = "query_id", exclude_col: str | None = None,
                  item_bucket_rows: int = ITEM_BUCKET_ROWS,
                  query_bucket_rows: int = QUERY_BUCKET_ROWS) -> DataFrame:
    """The ``n`` items nearest each query among the members of its routed clusters.

    ``routes`` has ``query_id, vec, cluster_id`` (one row per probed cluster). Items are
    ordered by distance to the query, then id, then their tags joined with spaces; a
    query gets fewer than ``n`` rows when its clusters are smaller. With
    ``exclude_col``, items whose id equals that column's value are skipped. Output:
    ``query_id, rank, id, distance, tags``.

    A query side within ``MAX_QUERY_BROADCAST_BYTES`` is broadcast and the items are
    searched where they lie, without a shuffle, when the rows this emits stay few: each
    item task emits n items at most per query of the clusters it holds
    (``MAX_BROADCAST_CANDIDATES`` bounds them all). Otherwise queries and items meet in
    the bucketed search.
    """
    return search_groups(routes, index.items, n, index.metric, index.centroids.dim,
                         index.size_of(), index.clustered, query_id, exclude_col,
                         item_bucket_rows, query_bucket_rows)


def search_groups(routes: DataFrame, items: DataFrame, n: int, metric, dim: int,
                  item_counts: dict[int, int] | None = None, clustered: bool = False,
                  query_id: str = "query_id", exclude_col: str | None = None,
                  item_bucket_rows: int = ITEM_BUCKET_ROWS,
                  query_bucket_rows: int = QUERY_BUCKET_ROWS) -> DataFrame:
    """Exact top-n of queries against the items sharing their ``cluster_id``, choosing the
    in-place broadcast search when its output is bounded, else the bucketed one."""
    if not callable(metric):
        if item_counts is None:
            item_counts = _rows_per_cluster(items)
        found = search_in_place(routes, items, n, metric, dim, item_counts, clustered, query_id, exclude_col)
        if found is not None:
            return found
    return top_n_by_group(routes, items, n, metric, dim, item_counts, query_id, exclude_col,
                          item_bucket_rows, query_bucket_rows)


def search_in_place(routes: DataFrame, items: DataFrame, n: int, metric: str, dim: int, item_counts: dict[int, int],
                    clustered: bool = False, query_id: str = "query_id",
                    exclude_col: str | None = None) -> DataFrame | None:
    """The broadcast search, or None if its queries or its output would be too large."""
    tasks = _tasks_per_query(items.sparkSession, item_counts, dim, clustered)
    plan = broadcast_plan(routes, dim, query_id, exclude_col, MAX_BROADCAST_CANDIDATES // max(1, tasks * n))
    return None if plan is None else _top_n_broadcast(plan, routes, items, n, metric, dim, query_id)


# Items read by one task at least; Spark's usual splits are larger.
_SPLIT_BYTES = 16 << 20


def _rows_per_cluster(rows: DataFrame) -> dict[int, int]:
    return {r["cluster_id"]: r["count"] for r in rows.groupBy("cluster_id").count().collect()
            if r["cluster_id"] is not None}


def _tasks_per_query(spark, item_counts: dict[int, int], dim: int, clustered: bool) -> int:
    """Most tasks that hold items of one cluster, from the items' size."""
    rows = max(item_counts.values(), default=0) if clustered else sum(item_counts.values())
    return (1 if clustered else spark.sparkContext.defaultParallelism) + rows * (8 * dim + 64) // _SPLIT_BYTES


def top_n_by_group(routes: DataFrame, items: DataFrame, n: int, metric: str, dim: int,
                   item_counts: dict[int, int] | None = None, query_id: str = "query_id",
                   exclude_col: str | None = None,
                   item_bucket_rows: int = ITEM_BUCKET_ROWS,
                   query_bucket_rows: int = QUERY_BUCKET_ROWS) -> DataFrame:
    """Exact top-n search of queries against the items sharing their ``cluster_id``.

    ``item_counts`` (items per cluster) sizes the item buckets; it is counted when not
    given. Queries per cluster are counted with one k-row aggregate.
    """
    if callable(metric):
        return _top_n_by_expression(routes, items, n, metric, query_id, exclude_col)
    spark = routes.sparkSession
    ship_package(spark)
    qid_type = routes.schema[query_id].dataType

    if item_counts is None:
        item_counts = _rows_per_cluster(items)
    query_counts = _rows_per_cluster(routes)
    # Only clusters that some query probes are searched. Their parts are numbered through.
    plan_rows, parts = [], 0
    pairs = sum(nq * int(item_counts.get(cid, 0)) for cid, nq in query_counts.items())
    fair = max(LEAST_PAIRS, pairs // (2 * spark.sparkContext.defaultParallelism))
    for cid, nq in query_counts.items():
        ni = int(item_counts.get(cid, 0))
        if ni == 0:
            continue
        item_buckets = math.ceil(ni / item_bucket_rows)
        query_buckets = math.ceil(max(nq / query_bucket_rows, nq * ni / item_buckets / fair))
        plan_rows.append((int(cid), item_buckets, query_buckets, parts))
        parts += item_buckets * query_buckets
    plan_df = F.broadcast(spark.createDataFrame(
        plan_rows, "cluster_id int, item_buckets int, query_buckets int, first_part long"))
    part = F.col("first_part") + F.col("ib") * F.col("query_buckets") + F.col("qb")

    # Fresh column identities: both sides may derive from the same items table.
    q = (
        routes.select(F.col(query_id).alias("query_id"), F.col("vec").alias("vec"),
                      (F.col(exclude_col) if exclude_col else F.lit(None)).cast("long").alias("id"),
                      F.col("cluster_id").cast("int").alias("cluster_id"))
        .join(plan_df, "cluster_id")
        .withColumn("qb", F.pmod(F.xxhash64("query_id"), F.col("query_buckets")))
        .withColumn("ib", F.explode(F.sequence(F.lit(0), F.col("item_buckets") - 1)))
        .select((2 * part + 1).alias("place"), "query_id", "id", "vec",
                F.lit(None).cast("array<string>").alias("tags"), F.lit(None).cast("string").alias("tag_key"))
    )
    it = (
        items.select(F.col("id").alias("id"), F.col("vec").alias("vec"), F.col("tags").alias("tags"),
                     F.col("cluster_id").cast("int").alias("cluster_id"), tag_key("tags").alias("tag_key"))
        .join(plan_df, "cluster_id")
        # Made from content alone, so that a recomputed row goes where the lost one went.
        .withColumn("ib", F.pmod(F.xxhash64("id", "tag_key", "vec"), F.col("item_buckets")))
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("query_buckets") - 1)))
        .select((2 * part).alias("place"), F.lit(None).cast(qid_type).alias("query_id"), "id", "vec", "tags", "tag_key")
    )
    search = _SearchParts(_GroupTopN(n, metric, dim, bool(exclude_col)), _candidate_schema(qid_type))
    cands = (
        it.unionByName(q).repartition(F.shiftright("place", 1)).sortWithinPartitions("place")
        .mapInArrow(search, T.StructType([T.StructField("query_id", qid_type)] + _CAND_FIELDS))
    )
    w = Window.partitionBy("query_id").orderBy("distance", "id", "tag_key")
    return (
        cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        .select(F.col("query_id").alias(query_id), "rank", "id", "distance", "tags")
    )


# Largest routed query side (vectors and ids) broadcast for an in-place search.
MAX_QUERY_BROADCAST_BYTES = 256 << 20
# Fewest new candidates that a task ranks together.
_LEAST_TO_RANK = 50_000
# Most candidate rows an in-place search may emit before the final per-query ranking.
MAX_BROADCAST_CANDIDATES = 5_000_000


def broadcast_plan(routes: DataFrame, dim: int, query_id: str = "query_id",
                   exclude_col: str | None = None, max_rows: int | None = None):
    """Routed queries grouped by cluster, ready to broadcast, or None when too many.

    The size is checked with a count first; only a query side within
    ``MAX_QUERY_BROADCAST_BYTES`` (and ``max_rows`` rows, when given) is collected.
    """
    per_row = dim * 8 + 64
    count = routes.count()
    if count * per_row > MAX_QUERY_BROADCAST_BYTES or (max_rows is not None and count > max_rows):
        return None
    cols = [F.col(query_id).alias("query_id"), F.col("vec"), F.col("cluster_id")]
    if exclude_col:
        cols.append(F.col(exclude_col).cast("long").alias("exclude_id"))
    table = routes.select(*cols).where(F.col("cluster_id").isNotNull()).toArrow()
    cids = table.column("cluster_id").to_numpy()
    qids = np.array(table.column("query_id").to_pylist(), dtype=object)
    mat, _ok = kernels.list_to_matrix(table.column("vec"), dim)
    excl = table.column("exclude_id").to_numpy() if exclude_col else None
    plan = {}
    for cid in np.unique(cids):
        rows = np.nonzero(cids == cid)[0]
        plan[int(cid)] = (qids[rows], mat[rows], None if excl is None else excl[rows])
    return plan


class _BroadcastTopN:
    """Per task: a running top-n of the task's items for every broadcast query of the items'
    clusters, emitted once the task's items are consumed."""

    def __init__(self, bc, n: int, metric: str, dim: int, qid_arrow_type):
        self.bc, self.n, self.metric, self.dim = bc, n, metric, dim
        self.qid_arrow_type = qid_arrow_type

    def _prune(self, cand: pd.DataFrame) -> pd.DataFrame:
        cand = cand.sort_values(["query_id", "distance", "id", "tag_key"], kind="stable")
        return cand.groupby("query_id", sort=False).head(self.n)

    def __call__(self, batches):
        plan = self.bc.value
        kept, waiting, n_waiting = None, [], 0
        for batch in batches:
            cids = batch.column("cluster_id").to_numpy(zero_copy_only=False)
            mat, _ok = kernels.list_to_matrix(batch.column("vec"), self.dim)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            keys = np.array(batch.column("tag_key").to_pylist(), dtype=object)
            tags = np.array(batch.column("tags").to_pylist() + [None], dtype=object)[:-1]
            for cid in np.unique(cids):
                if int(cid) not in plan:
                    continue
                qids, q, excl = plan[int(cid)]
                rows = np.nonzero(cids == cid)[0]
                qi, xi, dist = kernels.top_n_pairs(q, mat[rows], self.n, self.metric, excl,
                                                   ids[rows] if excl is not None else None)
                waiting.append(pd.DataFrame({
                    "query_id": qids[qi],
                    "id": ids[rows][xi], "distance": dist, "tag_key": keys[rows][xi],
                    "tags": tags[rows][xi]}))
                n_waiting += len(qi)
            # Ranked anew only when the new rows outnumber those kept.
            if n_waiting > max(_LEAST_TO_RANK, 0 if kept is None else len(kept)):
                kept, waiting, n_waiting = self._prune(pd.concat([kept, *waiting])), [], 0
        if waiting:
            kept = self._prune(pd.concat([kept, *waiting]))
        if kept is None or len(kept) == 0:
            return
        yield pa.RecordBatch.from_pandas(
            kept[["query_id", "id", "distance", "tags", "tag_key"]].reset_index(drop=True),
            schema=pa.schema([("query_id", self.qid_arrow_type), ("id", pa.int64()),
                              ("distance", pa.float64()), ("tags", pa.list_(pa.string())),
                              ("tag_key", pa.string())]), preserve_index=False)


def _top_n_broadcast(plan, routes: DataFrame, items: DataFrame, n: int, metric: str, dim: int,
                     query_id: str) -> DataFrame:
    """Top-n search with the routed queries broadcast: items stay where they are and each
    task emits only its candidates; a per-query ranking merges the tasks."""
    spark = routes.sparkSession
    ship_package(spark)
    qid_type = routes.schema[query_id].dataType
    qid_arrow = pa.int64() if isinstance(qid_type, T.LongType) else (
        pa.int32() if isinstance(qid_type, T.IntegerType) else pa.string())
    bc = spark.sparkContext.broadcast(plan)
    src = items.where(F.col("cluster_id").isin(list(plan))).select(
        "id", "vec", "tags", F.col("cluster_id").cast("int").alias("cluster_id"),
        tag_key("tags").alias("tag_key"))
    out_schema = T.StructType([T.StructField("query_id", qid_type)] + _CAND_FIELDS)
    cands = src.mapInArrow(_BroadcastTopN(bc, n, metric, dim, qid_arrow), out_schema)
    w = Window.partitionBy("query_id").orderBy("distance", "id", "tag_key")
    return (
        cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        .select(F.col("query_id").alias(query_id), "rank", "id", "distance", "tags")
    )


def _top_n_by_expression(routes: DataFrame, items: DataFrame, n: int, metric, query_id: str,
                         exclude_col: str | None) -> DataFrame:
    """Top-n search with a user-supplied metric expression.

    A metric written as a Spark expression cannot run in the vectorised kernel, so each
    query meets every member of its clusters in an equi-join on ``cluster_id`` and the
    per-query window keeps the best n (Spark applies the limit before the shuffle).
    This is the slow path; the built-in metrics use the bucketed kernel.
    """
    q_cols = [F.col(query_id).alias("query_id"), F.col("vec").alias("qvec"),
              F.col("cluster_id").cast("int").alias("cluster_id")]
    if exclude_col:
        q_cols.append(F.col(exclude_col).cast("long").alias("exclude_id"))
    q = routes.select(*q_cols)
    it = items.select(F.col("id").alias("id"), F.col("vec").alias("vec"), F.col("tags").alias("tags"),
                      F.col("cluster_id").cast("int").alias("cluster_id"))
    pairs = q.join(it, "cluster_id")
    if exclude_col:
        pairs = pairs.where(F.col("id") != F.col("exclude_id"))
    pairs = pairs.select("query_id", "id", "tags", metric(F.col("vec"), F.col("qvec")).alias("distance"),
                         tag_key("tags").alias("tag_key"))
    w = Window.partitionBy("query_id").orderBy("distance", "id", "tag_key")
    return (
        pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        .select(F.col("query_id").alias(query_id), "rank", "id", "distance", "tags")
    )


def central_items(index: ClusterIndex, n: int = 4, decimals: int = 9) -> DataFrame:
    """The ``n`` members of every cluster nearest its centroid.

    Ordered by the distance rounded to ``decimals`` places (so members at equal
    distance up to rounding tie), then id, then tags joined with spaces. The ranking is
    a per-cluster window limited to ``n``, which Spark runs as a partial top-n before
    the shuffle, so even a very large cluster sends only n rows per task.
    """
    w = Window.partitionBy("cluster_id").orderBy(
        F.round("distance", decimals), "id", tag_key("tags"))
    return (
        index.items.select("cluster_id", "id", "distance", "tags")
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        .select("cluster_id", "rank", "id", "distance", "tags")
    )


def nearest_item_tags(neighbours: DataFrame, query_id: str = "query_id") -> DataFrame:
    """The first neighbour's tags in stored order: ``query_id, pos`` (from 1) ``, tag``."""
    return neighbours.where(F.col("rank") == 1).select(
        query_id, F.posexplode("tags").alias("pos", "tag")
    ).select(query_id, (F.col("pos") + 1).cast("int").alias("pos"), "tag")


def neighbour_ids(neighbours: DataFrame, query_id: str = "query_id") -> DataFrame:
    """Neighbour ids in rank order: ``query_id, rank, id``."""
    return neighbours.select(query_id, "rank", "id")
