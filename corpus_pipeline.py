"""Prepare the ``documents`` table for language-model training, stage by stage.

Toxic documents go, then exact and near duplicates but for one of each group; what is left is mixed
to the sources' target weights and encoded. Every stage is written to the shared scratch folder
and read back before the next, so a lost executor never costs more than one stage. Stages decide
row by row: identifiers may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.llm.exact_dedup import deduplicate_exact
from vectag.llm.jobs import toxic_lexicon
from vectag.llm.mixing import mix_sources
from vectag.llm.pieces import encode_texts
from vectag.llm.simhash import near_duplicates
from vectag.llm.toxicity import toxicity
from vectag.session import stored
from vectag.sources.tables import read_table

# Documents from this toxicity score on are left out.
TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold, scored with a lexicon learned from labels."""
    lexicon = toxic_lexicon(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(lexicon, F.col("text")) < TOXIC_FROM)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a different ``row_id`` in every row, stored so that every reader sees the same."""
    return stored(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-rows")


def _ranked(rows: DataFrame) -> DataFrame:
    """Numbered rows with a unique ``rank``: by doc_id, null last, then by row."""
    return rows.withColumn("rank", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id"))


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Numbered rows without those whose ranks are in ``gone``. Their numbers are stored first: if they
    turn out to be few, Spark sends them to the texts rather than moving all texts."""
    return rows.join(stored(gone.select("rank.row_id"), "dropped"), "row_id", "left_anti").drop("row_id")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group whose texts are equal up to white space."""
    rows = _numbered(docs)
    return _without(rows, deduplicate_exact(_ranked(rows), "rank").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group with linked SimHash fingerprints."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates(_ranked(rows), "rank").where("rank != component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it: not at all, once or twice."""
    rows = _numbered(docs)
    taken = mix_sources(rows, row_col="row_id").where("repeats > 0")
    copies = taken.select("row_id", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).select("row_id")
    return rows.join(copies, "row_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document in the mix."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
