"""Removing passages that repeat across documents, found by recompression.

Recompression shortens a text in rounds. A round first replaces every run of one symbol by a new symbol, then
every pair of neighbours of which the first falls on the left and the second on the right side of a
division of all symbols. A new symbol's name is a hash of what it replaces. Names are thus global without any
exchange: wherever the same words stand, the same symbols arise, but for a few near the edges.

One such symbol inside a window of words stands for the window. Neighbouring windows mostly share it and form a
stretch. Stretches with the same symbol in several documents reveal what repeats: mostly whole stretches are equal, and only
those that differ, at the ends of a repeated passage, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectag.llm.common import map_arrow, numbered, slices
from vectag.session import stored

# After so many rounds symbols have about four words, and about 14 words determine each.
ROUNDS = 5

# Odd factors of rolling hashes, one for each half of a digest.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)

WINDOW = "a long, b long, place long, text_key long, span long"
STRETCH = "name long, " + WINDOW


def mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of two numbers in order."""
    x = a * np.uint64(0xD6E8FEB86659FD93) + np.asarray(b).astype(np.uint64)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ x >> np.uint64(29)


class Words:
    """The words of several texts, one after the other, with digests of any passage."""

    def __init__(self, texts: list[bytes | None]):
        words = [(text or b"").split() for text in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        which, distinct = numbered([w for row in words for w in row])
        raw = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, distinct)), "<u8").reshape(-1, 2)[which]
        n = len(which)
        self.names = np.append(raw[:, 0], NONE)
        self.edge = np.zeros(n + 1, bool)  # where a text begins or ends
        self.edge[self.starts], self.edge[self.ends] = True, True
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.running, self.shift = [], []
        for lane, factor in enumerate(FACTORS):
            powers = np.cumprod(np.append(np.uint64(1), np.full(n, factor, np.uint64)))
            self.running.append(np.append(np.uint64(0), np.cumsum(raw[:, lane] * powers[:-1])))
            back = np.full(n, pow(factor, -1, 1 << 64), np.uint64)
            self.shift.append(np.cumprod(np.append(np.uint64(1), back)))

    def digests(self, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """Two signed numbers for each passage; equal passages, and only they, have equal ones."""
        return [((total[end] - total[start]) * shift[start]).view(np.int64)
                for total, shift in zip(self.running, self.shift)]


@dataclass
class Symbols:
    """Symbols that replace all words, in order.

    Each has a name, the words ``start`` to ``end`` below it, and the words ``low`` to ``high`` that
    determine it: wherever these stand, so does the symbol. All four never fall from one symbol to the next.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def replace_runs(s: Symbols, words: Words) -> Symbols:
    """Replace each run of equal symbols. It is determined by its own words and proof that it ends there:
    a neighbouring word that differs is enough, else it takes the whole next symbol."""
    same = (s.name[1:] == s.name[:-1]) & ~words.edge[s.start[1:]]
    first = np.flatnonzero(np.append(True, ~same))
    last = np.append(first[1:], len(s.name)) - 1
    start, end, length = s.start[first], s.end[last], last - first + 1
    name = np.where(length > 1, mixed(s.name[first], length), s.name[first])
    unlike = words.edge[start] | (words.names[start - 1] != words.names[end - 1])
    low = np.where(unlike, np.minimum(s.low[first], start - 1), s.low[first - 1])
    unlike = words.edge[end] | (words.names[end] != words.names[start])
    high = np.where(unlike, np.maximum(s.high[last], end + 1), s.high[np.minimum(last + 1, len(s.name) - 1)])
    return Symbols(name, start, end, low, high)


def replace_pairs(s: Symbols, words: Words, round_: int) -> Symbols:
    """Replace each pair of a left and a right symbol. A symbol that stays depends on the neighbour it
    could have joined; a pair depends on nothing else."""
    right = mixed(s.name, round_) & np.uint64(1) == 1
    pair = ~right[:-1] & right[1:] & ~words.edge[s.start[1:]]
    first = np.flatnonzero(~np.append(False, pair))
    paired = np.append(pair, False)[first]
    last = first + paired
    start, end = s.start[first], s.end[last]
    name = np.where(paired, mixed(s.name[first], s.name[last]), s.name[first])
    before = np.where(words.edge[start], np.minimum(s.low[first], start - 1), s.low[first - 1])
    after = np.where(words.edge[end], np.maximum(s.high[last], end + 1), s.high[np.minimum(last + 1, len(s.name) - 1)])
    low = np.where(~paired & right[first], before, s.low[first])
    high = np.where(~paired & ~right[first], after, s.high[last])
    return Symbols(name, start, end, low, high)


def recompress(words: Words, rounds: int = ROUNDS) -> Symbols:
    """The symbols that are left after the given number of rounds."""
    at = np.arange(len(words.text))
    s = Symbols(words.names[:-1], at, at + 1, at, at + 1)
    for round_ in range(1, rounds + 1):
        s = replace_pairs(replace_runs(s, words), words, round_)
    return s


def smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for each range; ranges must not be empty."""
    return np.minimum.reduceat(np.append(values, NONE), np.column_stack([start, end]).ravel())[::2]


def stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, start, end) of all stretches: words covered by neighbouring windows of one name.

    A window's name is the smallest digest of the words that determine a symbol, among the symbols that its own words
    determine. Without any, as in a text that repeats few words, it is the smallest name of a word. Either
    way equal windows have equal names.
    """
    n_windows = np.maximum(words.sizes - window + 1, 0)
    at = np.arange(n_windows.sum()) + np.repeat(words.starts - np.cumsum(n_windows) + n_windows, n_windows)
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    s = recompress(words)
    roots = words.digests(np.maximum(s.low, 0), np.minimum(s.high, len(words.text)))[0].view(np.uint64)
    first, end = np.searchsorted(s.low, at), np.searchsorted(s.high, at + window, "right")
    names, some = np.empty(len(at), np.uint64), first < end
    names[some] = smallest(roots, first[some], end[some])
    names[~some] = smallest(words.names[:-1], at[~some], at[~some] + window)
    new = (names[1:] != names[:-1]) | (words.text[at[1:]] != words.text[at[:-1]])
    first = np.flatnonzero(np.append(True, new))
    last = np.append(first[1:], len(at)) - 1
    return names[first], at[first], at[last] + window


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _spans(words: Words, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Where passages start in their text and how many words they have, in one number."""
    return pa.array(start - words.starts[words.text[start]] << 32 | end - start)


def _stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(_texts(batch))
        names, start, end = stretches(words, window)
        row = pa.array(words.text[start])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), *map(pa.array, words.digests(start, end)), batch.column("place").take(row),
             batch.column("text_key").take(row), _spans(words, start, end)], STRETCH.replace(" long", "").split(", "))


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All windows of the given spans."""
    for batch in slices(batches, "text"):
        words, spans = Words(_texts(batch)), batch.column("spans")
        span = spans.flatten().to_numpy()
        start = (span >> 32) + np.repeat(words.starts, spans.value_lengths().to_numpy())
        n = (span & 0xFFFFFFFF) - window + 1
        at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        row = pa.array(words.text[at])
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, words.digests(at, at + window)), batch.column("place").take(row),
             batch.column("text_key").take(row), _spans(words, at, at + window)], WINDOW.replace(" long", "").split(", "))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their spans."""
    for batch in slices(batches, "text"):
        texts, n_words, n_removed = [], [], []
        for text, spans in zip(_texts(batch), batch.column("spans")):
            words = (text or b"").split()
            n_words.append(len(words))
            if spans.is_valid:
                spans = spans.values.to_numpy()
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, spans >> 32, 1)
                np.add.at(change, (spans >> 32) + (spans & 0xFFFFFFFF), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(texts, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also stands in a document with a smaller doc_id.

    ``docs`` has doc_id (whole numbers) and text. Words are separated by ASCII white space and compared as they are. What repeats
    is judged on the given texts, not on what is left of them. Passages are compared by 128-bit digests.

    Returns doc_id, n_words, n_removed and kept, the words that stay, joined by single spaces; one row per input row. Null
    and empty texts have no words. A null doc_id counts as larger than all others. Rows that share a doc_id don't
    remove anything from each other. Other columns are ignored, and an empty table gives an empty result.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    docs = docs.select("doc_id", "text", place.alias("place"), F.xxhash64("text").alias("text_key"))
    texts, row = docs.select("text", "place", "text_key"), ["place", "text_key"]

    found = stored(map_arrow(texts, partial(_stretches, window=window), STRETCH), "stretches")
    equal = found.groupBy("name", "a", "b").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
    names = equal.groupBy("name").agg(F.min("earliest").alias("first"), F.max("latest").alias("last"),
                                      F.count("*").alias("variants")).where("first < last")
    shared = equal.join(names, "name").select("name", "a", "b", "earliest", "variants")
    # The first document with a stretch must show its windows only if others have variants of it.
    shared = stored(found.join(shared, ["name", "a", "b"]).where("place > earliest or variants > 1").select(
        *row, "span", (F.col("place") > F.col("earliest")).alias("repeats")), "shared-stretches")

    unsure = shared.where("not repeats").groupBy(*row).agg(F.collect_set("span").alias("spans"))
    windows = stored(map_arrow(texts.join(unsure, row), partial(_windows, window=window), WINDOW), "windows")
    earliest = windows.groupBy("a", "b").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
    repeated = windows.join(earliest.where("earliest < latest"), ["a", "b"]).where("place > earliest")
    spans = shared.where("repeats").select(*row, "span").unionByName(repeated.select(*row, "span"))
    spans = spans.groupBy(*row).agg(F.collect_set("span").alias("spans"))
    kept = map_arrow(docs.join(spans, row, "left").select("doc_id", "text", "spans"), _kept,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept binary")
    return kept.withColumn("kept", F.col("kept").cast("string"))
