"""Mixing sources to target weights by fitting document lengths to word budgets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vectag.llm.common import WORDS
from vectag.session import ship_package, stored

# Draws of one source and length are ranked within this many parts, so that a very common
# length does not end in one task.
DRAW_PARTS = 256

# The gap that the knapsack fills: this many of the longest documents, up to this many words.
GAP_DOCUMENTS = 8
GAP_WORDS = 1 << 21


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget``.

    ``sizes`` are distinct positive lengths with ``counts`` documents each. Every length first
    gives its proportional share, rounded down, and then one more where that still fits. Some
    are then given back, in a fixed shuffled order, to leave a gap worth a few long documents,
    which a bounded knapsack over all documents left fills: bit ``s`` of an integer says that
    some choice sums to ``s``. If no choice fits exactly, the largest sum below the gap wins.
    """
    if budget >= int((sizes * counts).sum()):
        return counts.copy()
    share = counts * (budget / int((sizes * counts).sum()))
    taken = np.floor(share).astype(np.int64)
    gap = budget - int((taken * sizes).sum())
    for i in np.lexsort((sizes, taken - share)):
        if sizes[i] <= gap and taken[i] < counts[i]:
            taken[i] += 1
            gap -= int(sizes[i])
    shuffled = np.random.default_rng(0).permutation(len(sizes))
    for i in shuffled:
        if taken[i] and gap < min(GAP_DOCUMENTS * int(sizes.max()), GAP_WORDS):
            taken[i] -= 1
            gap += int(sizes[i])
    reachable, steps, window = 1, [], (1 << gap + 1) - 1
    for i in shuffled:
        left, part = int(min(counts[i] - taken[i], gap // sizes[i])), 1
        while left > 0 and not reachable >> gap & 1:
            part = min(part, left)
            steps.append((i, part, reachable))
            reachable |= reachable << part * int(sizes[i]) & window
            left, part = left - part, part * 2
    goal = reachable.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> goal & 1:
            taken[i] += part
            goal -= part * int(sizes[i])
    return taken


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int
                   ) -> DataFrame:
    """Add ``target``, each source's words in the mix, to (key, source_size).

    Sources in the order of their keys carry ``weights`` in turn and divide ``share`` times
    all words by weight. No target exceeds ``most_repeats`` times its source's size; what is cut
    off goes to the others by weight until none is above. That is a common level per unit of
    weight, found by filling the sources in the order in which they reach their limit. There is
    one row per source here, so a single sort serves.
    """
    order = W.orderBy("key")
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), "no")
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(0, W.unboundedFollowing)
    everything = W.orderBy(F.lit(0)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.col("no") - 1, F.lit(len(weights))) + 1).cast("int"))
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(from_here))
    return (
        totals.withColumn("no", F.row_number().over(order))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * most_repeats)
        .withColumn("level", level)
        # The first source that does not reach its limit sets the level for all after it.
        .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
        .withColumn("first", F.struct((F.col("limit") / F.col("weight")).alias("fill"), "no", "level"))
        .withColumn("level", F.min(F.when(F.col("open"), F.col("first"))).over(everything)["level"])
        # least() skips the null level that is left when every source reaches its limit.
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
        .select("key", "source_size", "target")
    )


def _choose(frame: pd.DataFrame) -> pd.DataFrame:
    """For the lengths of one source: whole passes over it, and draws per length on top."""
    total, target = int(frame.source_size.iloc[0]), round(float(frame.target.iloc[0]))
    passes = target // total
    frame = frame.sort_values("size")
    draws = fit_budget(frame["size"].to_numpy(), frame["n"].to_numpy(), target - passes * total)
    return frame.assign(passes=passes, draws=draws)[["key", "size", "passes", "draws"]]


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most_repeats: int = 2, seed: int = 7, row_col: str | None = None) -> DataFrame:
    """Decide how often each document enters a mix whose sources follow target weights.

    Documents are counted by exact length for every source. A source's target is made of whole
    passes over it and a choice of lengths that sums to the rest (see ``fit_budget``); for each
    length, that many documents are drawn in the order of a seeded hash, so reruns agree.

    Reads doc_id, text and source. Returns one row per input row: doc_id, source, size, source_size,
    target, repeats (times the document enters the mix) and taken = repeats * size. Documents
    without words are never taken. A null source is a source of its own. Repeated rows are drawn
    independently; an empty input gives an empty result. ``row_col`` names a column that differs in
    every row; if given, it is returned as well, to tell which of the repeated rows are drawn.
    """
    ship_package(docs.sparkSession)
    row = [row_col] if row_col else []
    # Named so that a null source is a key like any other and sorts last.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))
    sizes = stored(docs.select(
        "doc_id", "source", key.alias("key"), word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"), *row), "document-sizes")
    sizes = sizes.withColumn("part", F.pmod("draw", F.lit(DRAW_PARTS)).cast("int"))
    lengths = sizes.groupBy("key", "size").agg(F.count("*").alias("n"))
    totals = lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most_repeats), "source-targets")
    chosen = lengths.where("size > 0").join(targets, "key").groupBy("key").applyInPandas(
        _choose, "key string, size long, passes long, draws long")

    parts = sizes.groupBy("key", "size", "part").agg(F.count("*").alias("n"))
    before = W.partitionBy("key", "size").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("key", "size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    rows = sizes.join(parts.join(chosen, ["key", "size"]), ["key", "size", "part"], "left")
    rank = F.row_number().over(W.partitionBy("key", "size", "part").orderBy("draw", "doc_id", *row))
    drawn = (F.col("earlier") + rank <= F.col("draws")).cast("long")
    rows = rows.withColumn("repeats", F.coalesce(F.col("passes") + drawn, F.lit(0)))
    return rows.join(targets, "key").select(
        "doc_id", "source", "size", "source_size", "target", "repeats",
        (F.col("repeats") * F.col("size")).alias("taken"), *row)
