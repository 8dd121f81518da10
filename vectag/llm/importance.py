"""Drawing the documents that look most like a target collection, by hashed n-gram importance."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.llm.common import map_arrow, ranked, slices
from vectag.session import stored

# Words are runs of letters, digits and anything outside ASCII, after A-Z became a-z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Bytes of text whose n-grams share one table, so that the table stays in the processor's cache.
TABLE_TEXT = 1_000_000


def intern(grams: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number equal n-grams alike, with an open-addressed table of NumPy arrays.

    All n-grams look for their slot at once: the slot that their hash names or, while that is taken by
    different bytes, the next one. Returns the slot of every n-gram, and the bucket and number of
    occurrences of every slot.
    """
    n = len(grams)
    size = 1 << (2 * n).bit_length()
    keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, n)
    text = np.empty(n, object)
    text[:] = grams
    slot = (keys & np.uint64(size - 1)).astype(np.int64)
    owner = np.full(size, -1, np.int64)  # the n-gram that a slot was given to
    waiting = np.arange(n)
    while len(waiting):
        at = slot[waiting]
        free = owner[at] < 0
        owner[at[free]] = waiting[free]
        found = owner[at]
        same = keys[found] == keys[waiting]
        same[same] = text[found[same]] == text[waiting[same]]
        waiting = waiting[~same]
        slot[waiting] = slot[waiting] + 1 & size - 1
    taken = np.flatnonzero(owner >= 0)
    bucket = np.zeros(size, np.int64)
    bucket[taken] = np.fromiter(map(zlib.crc32, text[owner[taken]]), np.int64, len(taken)) % buckets
    return slot, bucket, np.bincount(slot, minlength=size)


def features(texts: list[bytes | None], most_words: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All runs of 1 to ``most_words`` words of all texts, how many each text has, and its words."""
    grams, sizes, n_words = [], [], []
    for text in texts:
        words, before = WORD.findall((text or b"").lower()), len(grams)
        grams += words
        for n in range(2, most_words + 1):
            grams += map(b" ".join, zip(*(words[i:] for i in range(n))))
        sizes.append(len(grams) - before)
        n_words.append(len(words))
    return grams, np.array(sizes, np.int64), np.array(n_words, np.int64)


def _bytes(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _counts(batches: Iterator[pa.RecordBatch], most_words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in slices(batches, "text", TABLE_TEXT):
        _, bucket, count = intern(features(_bytes(batch), most_words)[0], buckets)
        np.add.at(total, bucket, count)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def bucket_counts(docs: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """Occurrences of the n-grams of each bucket in all texts; each task sends at most one row a bucket."""
    counts = np.zeros(buckets, np.int64)
    found = map_arrow(docs.select("text"), partial(_counts, most_words=most_words, buckets=buckets),
                      "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier a bucket is in the target than in the documents: 1000ths of the log ratio."""
    share = (target + 1.0) * (docs.sum() + len(docs)) / ((docs + 1.0) * (target.sum() + len(docs)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def _weights(batches: Iterator[pa.RecordBatch], most_words: int, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TABLE_TEXT):
        grams, sizes, n_words = features(_bytes(batch), most_words)
        slot, bucket, _ = intern(grams, len(gains))
        running = np.concatenate([[0], np.cumsum(gains[bucket][slot])])
        ends = np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, (sizes, n_words, running[ends] - running[ends - sizes]))],
            ["doc_id", "n_features", "n_words", "weight"])


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw documents without replacement, likelier the more their n-grams resemble the target's.

    ``docs`` has doc_id and text, ``target`` text. A document's weight is the sum of its n-grams' gains;
    its score adds noise that depends on ``seed`` and doc_id alone (Gumbel noise, so that the highest scores are
    a draw in proportion to the weights' exponentials). Of the documents with at least ``least_words`` words,
    the ``percent`` % with the highest scores are drawn; ties go to the smaller doc_id.

    Returns doc_id, n_features, weight, score and rank, one row per input row; rank counts from 1 and is null for documents
    not drawn. Null and empty texts have no features and weight 0. A null doc_id draws noise like an empty
    one and comes first among ties. Repeated rows are drawn one by one. Other columns are ignored, and an empty table gives
    an empty result.
    """
    gains = bucket_gains(*(bucket_counts(table, most_words, buckets) for table in (docs, target)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighted = map_arrow(docs.select("doc_id", "text"), partial(_weights, most_words=most_words, gains=gains),
                         f"doc_id {id_type}, n_features long, n_words long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = stored(weighted.withColumn("score", F.col("weight") + noise), "scores")
    allowed = F.col("n_words") >= least_words
    drawn = scored.where(allowed).count() * percent // 100
    order = [(~allowed).asc(), F.desc("score"), F.asc("doc_id")]
    return ranked(scored, order, "place").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
