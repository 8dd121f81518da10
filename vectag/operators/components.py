"""Connected components of a graph given as links between identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.session import stored


def _to_smallest(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, smallest): the smallest of each ``a`` and all its ``b``, as a stored table.

    The minimum is taken where the rows lie before anything moves. Being read from storage, it
    joins the pairs of a node with very many links in as many tasks as Spark splits them into.
    """
    smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return pairs, stored(smallest, "smallest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has columns a and b; direction, repeats and self-links don't matter, and links with
    a null end are ignored. Each round first ties every node's larger neighbours, then its smaller
    ones, to its smallest neighbour. Components shrink to stars in a logarithmic number of rounds.
    Returns (node, component), without nodes that have no link to another.
    """
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, seen = stored(ends.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        pairs, least = _to_smallest(both)
        larger = stored(pairs.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        pairs, least = _to_smallest(larger)
        edges = stored(
            pairs.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
