"""Exact deduplication by merging runs of text digests up a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.llm.common import SPACES
from vectag.session import stored

# Runs that meet in one merge, and merge rounds: 8 ** 3 = 512 runs at the leaves.
FAN_IN_BITS = 3
ROUNDS = 3


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge runs of (digest, check, run, lead, size) that share digest, check and run number.

    ``lead`` is the smallest identifier so far. Being a struct, its minimum is taken by Spark's
    sort-based aggregation: each task sorts and shrinks its own rows first, and the shuffle's
    receivers merge what is left in digest order.
    """
    return runs.groupBy("digest", "check", "run").agg(
        F.min("lead").alias("lead"), F.sum("size").alias("size"))


def deduplicate_exact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal up to white space and name the one that stays.

    Each run of ASCII white space counts as one space; a null text counts as empty. Every row
    falls into one of 512 runs by its identifier. In each of three binomial rounds, eight runs
    merge into the one whose low bits are cleared, keeping for every digest the smallest
    identifier and the number of rows. A digest (SHA-256) only merges with rows that agree on a
    second, independent hash. The result then travels back to the rows run by run, so a text
    with very many copies is spread over 512 keys on the way up and on the way down.

    Returns one row per input row: ``id_col``, keep_id, group_size, kept, text_sha256. Null
    identifiers stay only if their group has no other; rows that repeat an identifier share its
    fate. An empty input gives an empty result. Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")
    leaves = stored(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text").alias("check"),
            F.pmod(F.xxhash64("id"), F.lit(1 << FAN_IN_BITS * ROUNDS)).cast("int").alias("run")),
        "text-digests")
    first = merge_runs(leaves.select(
        "digest", "check", "run", F.struct(F.col("id").isNull().alias("none"), "id").alias("lead"),
        F.lit(1).cast("long").alias("size")))
    merged = first
    for _ in range(ROUNDS):
        merged = merge_runs(merged.withColumn("run", F.shiftright("run", FAN_IN_BITS)))
    # Texts without a copy need no answer from above.
    groups = merged.where("size > 1").select("digest", "check", F.col("lead.id").alias("keep_id"),
                                             F.col("size").alias("group_size"))
    answers = first.select("digest", "check", "run").join(groups, ["digest", "check"])
    rows = leaves.join(answers, ["digest", "check", "run"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return rows.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
