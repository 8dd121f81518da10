"""Turning logged conversations into training texts, without those that a longer log contains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vectag.session import stored

# A conversation is hashed and rendered in parts of so many turn numbers.
PART_TURNS = 1000

START, END = "<|im_start|>", "<|im_end|>"


def turns_of(log: DataFrame) -> DataFrame:
    """(conv_id, part, turn, role, text) with nulls replaced; unnumbered turns close the first part."""
    return log.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).alias("part"),
        F.struct(F.col("turn").isNull().alias("none"), "turn").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, n, a, b): 128 bits that stand for the first ``n`` turns of a conversation.

    A turn's hashes cover its place, role and text, and XOR adds them up as the conversation goes
    on. This runs in every part by itself; the parts' totals then add what came before.
    """
    order = W.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    this = F.struct("turn", "role", "text")
    running = order.rowsBetween(W.unboundedPreceding, 0)
    parts = stored(
        turns.withColumn("again", F.coalesce(this == F.lag(this).over(order), F.lit(False)))
        .where(~F.col("again"))  # a turn logged twice
        .withColumn("place", F.row_number().over(order))
        .select("conv_id", "part", F.col("place").cast("long").alias("n"),
                F.bit_xor(F.xxhash64("part", "place", "role", "text")).over(running).alias("a"),
                F.bit_xor(F.xxhash64("text", "role", "place", "part")).over(running).alias("b")),
        "turn-hashes")
    totals = parts.groupBy("conv_id", "part").agg(F.max(F.struct("n", "a", "b")).alias("last"))
    before = W.partitionBy("conv_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    earlier = totals.select(
        "conv_id", "part", F.coalesce(F.sum("last.n").over(before), F.lit(0)).alias("n0"),
        F.coalesce(F.bit_xor("last.a").over(before), F.lit(0)).alias("a0"),
        F.coalesce(F.bit_xor("last.b").over(before), F.lit(0)).alias("b0"))
    return parts.join(earlier, ["conv_id", "part"]).select(
        "conv_id", (F.col("n") + F.col("n0")).alias("n"),
        F.col("a").bitwiseXOR(F.col("a0")).alias("a"), F.col("b").bitwiseXOR(F.col("b0")).alias("b"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_logs) of the conversations that no longer one begins with.

    Logs with the same turns count as one, under the smallest conv_id; ``n_logs`` is their number.
    """
    hashes = stored(prefix_hashes(turns), "prefix-hashes")
    whole = hashes.groupBy("conv_id").agg(F.max(F.struct("n", "a", "b")).alias("all")).select("conv_id", "all.*")
    logs = whole.groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logs"))
    # Prefixes are counted by how many conversations have them; some of these may end there.
    shared = hashes.groupBy("n", "a", "b").agg(F.count("*").alias("n_begun"))
    going_on = shared.join(logs, ["n", "a", "b"]).where("n_begun > n_logs").select("n", "a", "b")
    return logs.join(going_on, ["n", "a", "b"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_logs")


def format_chats(log: DataFrame) -> DataFrame:
    """Render every logged conversation that isn't the beginning of a longer one.

    ``log`` has conv_id, turn, role and text. Services often log a conversation anew after every
    turn, under a new id; only the last of such snapshots stays. Turns are ordered by number, then by
    role and text; those without a number close the first thousand; exact repeats count once. A null
    role reads "unknown", a null text is empty, and rows without conv_id are left out. Markers that
    occur in a role or text are broken up, so they can't end its turn.

    Returns conv_id, part, n_turns and n_logs of the whole conversation, and text. A conversation has
    one row, or one for every thousand turn numbers. An empty input gives an empty result.
    """
    turns = turns_of(log)
    kept = stored(longest_conversations(turns), "longest-conversations")

    def plain(said: Column) -> Column:
        return F.regexp_replace(said, r"<\|(im_start|im_end)\|>", "< |$1|>")

    return (
        turns.join(kept, "conv_id")
        .groupBy("conv_id", "part", "n_turns", "n_logs")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", F.dense_rank().over(W.partitionBy("conv_id").orderBy("part")).alias("part"),
                "n_turns", "n_logs",
                F.array_join(F.transform("turns", lambda t: F.concat(
                    F.lit(START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(END + "\n"))), "").alias("text"))
    )
