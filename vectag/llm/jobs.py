"""The corpus operators applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.llm.chat import format_chats
from vectag.llm.common import remainder
from vectag.llm.cover_tree import largest_products, usable
from vectag.llm.exact_dedup import deduplicate_exact
from vectag.llm.importance import resample
from vectag.llm.language import identify_languages, learn_languages
from vectag.llm.mixing import mix_sources
from vectag.llm.pieces import encode_texts
from vectag.llm.pii import find_personal_data
from vectag.llm.quality import learn_quality, score_quality
from vectag.llm.repeats import remove_repeats
from vectag.llm.simhash import near_duplicates
from vectag.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from vectag.llm.vector_codes import compress_vectors
from vectag.session import stored
from vectag.sources.tables import read_table


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation as a training text, without snapshots of longer ones."""
    return format_chats(read_table(spark, folder, "conversations"))


def toxic_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon learned from three quarters of the labels; the rest is held out for measuring."""
    return learn_lexicon(docs, labels.where(remainder(F.col("doc_id"), 4) != 2))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether its label may be used to judge the score."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxic_lexicon(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays of all texts equal to its own."""
    return deduplicate_exact(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    return identify_languages(docs, learn_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of 150% of all words, weighted by source."""
    return mix_sources(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    return encode_texts(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out for measuring."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_quality(docs, labels.where(remainder(F.col("doc_id"), 5) != 0))
    return score_quality(docs, model).select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors for every hundredth, by products of 1024ths.

    Unusable vectors are left out before rounding, which would turn NaN and infinity into numbers.
    """
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = read_table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", whole.alias("embedding"))
    return largest_products(vectors.where("vec_id % 100 = 0"), vectors).withColumn("score", F.col("score").cast("long"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as eight codes of four bits, with the error per vector and per label."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"), ["label"])
    coded = stored(coded, "codes")
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    numbers = "" if books is None else ",".join(map(str, books.ravel().tolist()))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
