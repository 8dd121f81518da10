"""Exact search for the largest inner products with cover trees over queries and vectors."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vectag.session import ship_package

# Vectors and queries that are searched together, each with a tree of its own.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048

# A child's radius as a share of its parent's, and the fewest points that get a node.
SHRINK = 0.7
LEAST_POINTS = 32


@dataclass
class Node:
    """Rows of points within ``radius`` of ``centre``: some in child nodes, the others loose."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    loose: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_tree(points: np.ndarray, rows: np.ndarray, centre: int) -> Node:
    """Build a cover tree over ``points[rows]`` around the point ``centre``.

    Each level covers what its parent covers with balls of a smaller radius, whose centres lie
    further than that radius apart. Balls with few points stay loose in the parent.
    """
    distance = np.linalg.norm(points[rows] - points[centre], axis=1)
    node = Node(points[centre], float(distance.max(initial=0.0)), rows, rows)
    radius = node.radius * SHRINK
    if len(rows) < 2 * LEAST_POINTS or not radius:
        return node
    loose, rest = [], rows[np.argsort(distance, kind="stable")]
    while len(rest):
        near = np.linalg.norm(points[rest] - points[rest[0]], axis=1) <= radius
        ball = rest[near]
        if len(ball) < LEAST_POINTS:
            loose.append(ball)
        else:
            node.children.append(build_tree(points, ball, int(rest[0])))
        rest = rest[~near]
    node.loose = np.concatenate(loose) if loose else rows[:0]
    return node


class TopScores:
    """The best ``k`` (score, id) of every query so far; of equal scores the smaller id is better."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.worst = np.full(n_queries, -np.inf)
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = order[place < self.k]
        self.worst[query[place == self.k - 1]] = score[order[place == self.k - 1]]
        self.query, self.score, self.id = query[place < self.k], score[best], ids[best]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> TopScores:
    """The ``k`` vectors with the largest inner product for every query, but for its own id.

    Pairs of nodes are visited together. The product of any two of their points is at most that of
    the centres plus what both radii can add; a pair is passed over if this is less than the worst
    kth score among the query node's queries. Pairs with high bounds come first.
    """
    top = TopScores(len(queries), k)

    def bound(a: Node, b: Node) -> float:
        length_a, length_b = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        most = a.centre @ b.centre + a.radius * length_b + b.radius * length_a + a.radius * b.radius
        return most + 1e-9 * (length_a + a.radius) * (length_b + b.radius)  # for rounding

    def visit(group: Node, node: Node) -> None:
        rows = group.rows
        if bound(group, node) < top.worst[rows].min(initial=np.inf):
            return
        if group.children and group.radius > node.radius:
            parts = [*group.children, Node(group.centre, group.radius, group.loose, group.loose)]
            for part in parts:
                visit(part, node)
            return
        if len(node.loose):
            scores = queries[rows] @ vectors[node.loose].T
            query, at = np.nonzero(scores >= top.worst[rows][:, None])
            other = query_ids[rows[query]] != ids[node.loose[at]]
            query, at = query[other], at[other]
            top.add(rows[query], scores[query, at], ids[node.loose[at]])
        for child in sorted(node.children, key=lambda c: -bound(group, c)):
            visit(group, child)

    visit(build_tree(queries, np.arange(len(queries)), 0), build_tree(vectors, np.arange(len(vectors)), 0))
    return top


def usable(vector) -> F.Column:
    """Whether a vector can be searched: neither null nor with a null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """For every query, the ``k`` vectors with the largest inner product, exactly.

    Both tables have vec_id (long) and embedding (numbers). Queries and vectors are dealt into blocks of
    bounded size by hash, and every query block meets every vector block in a task of its own; the
    best of each task are then ranked per query. Whole numbers give exact scores up to 2**53.

    Returns query_id, rank (from 1), vec_id and score (double), with all candidates if there are
    fewer than ``k``. Equal scores go to the smaller vec_id. Rows with the query's own id are no
    candidates. Vectors that are null or hold a null, NaN or infinite component take no part, and
    only vectors of equal length are compared. Repeated rows are candidates of their own, but a
    repeated query is answered once. Queries that share a vec_id and differ in their vectors are
    answered one by one, so each rank then occurs once per vector.
    """
    ship_package(vectors.sparkSession)
    sides = []
    for table, size in ((queries, QUERY_BLOCK), (vectors, VECTOR_BLOCK)):
        table = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        table = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        sides.append((table.withColumn("dim", F.size("embedding")), max(1, -(-table.count() // size))))
    (queries, n_query), (vectors, n_vector) = sides
    # Tells queries with the same vec_id apart.
    queries = queries.dropDuplicates(["vec_id", "embedding"]).withColumn("asked", F.xxhash64("embedding"))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def best(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "asked": [], "vec_id": [], "score": []})
        query_ids = asked.vec_id.to_numpy()
        top = search(np.stack(asked.embedding), query_ids, np.stack(block.embedding), block.vec_id.to_numpy(), k)
        return pd.DataFrame({"query_id": query_ids[top.query], "asked": asked.asked.to_numpy()[top.query],
                             "vec_id": top.id, "score": top.score})

    cell = ["dim", "query_block", "vector_block"]
    found = (
        dealt(queries, "query_block", n_query, "vector_block", n_vector).groupBy(*cell)
        .cogroup(dealt(vectors, "vector_block", n_vector, "query_block", n_query).groupBy(*cell))
        .applyInPandas(best, "query_id long, asked long, vec_id long, score double")
    )
    rank = F.row_number().over(W.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
