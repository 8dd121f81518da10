"""Language identification by a linear-chain conditional random field over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vectag.llm.common import Folding, map_arrow, numbered, slices

UNKNOWN = "und"

# Character sequences of up to so many letters are features; with the space before and after a
# word they include its first and last letters. They share a table of this many rows by hash.
MOST_LETTERS = 5
TABLE_BITS = 18

# Training cuts whole texts into spans of so many words, and strings so many of them together.
SPAN_WORDS = 24
SPANS = 4

LETTERS = Folding(lambda c: c.lower() if c.isalpha() else " ")


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return text.translate(LETTERS).split()


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Table rows for 64-bit hashes: the top bits after multiplication by a large odd number."""
    return (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word's features, and where each word's begin.

    Features are its character sequences, including those at either end, and the word as a whole.
    """
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    spaces = np.flatnonzero(codes == 32)
    starts, ends = spaces[:-1], spaces[1:]
    sizes = ends - starts + 1  # with both spaces
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(word)) - first[word]
    at = starts[word] + place
    rows, factor = [], np.uint64(1_000_003)
    running = np.zeros(len(at), np.uint64)
    for n in range(MOST_LETTERS):
        # Sequences that would run over the word's end repeat the next shorter one.
        inside = place + n < sizes[word]
        running = np.where(inside, running * factor + codes[np.minimum(at + n, len(codes) - 1)] + np.uint64(1), running)
        rows.append(_mixed(running))
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), 6364136223846793005, np.uint64))
    whole = np.add.reduceat(codes[at] * powers[place], first) if len(words) else first.astype(np.uint64)
    rows = np.column_stack(rows)
    rows[first, 0] = _mixed(whole)  # in place of the leading space, which tells nothing
    return rows.ravel(), first * MOST_LETTERS


def marginals(emission: np.ndarray, lengths: np.ndarray, start: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probability of every label for every word, by the forward-backward algorithm.

    ``emission`` holds the positive weights of the words of all sequences, one after the other.
    All sequences advance together, longest first, so each step works on those that still go on.
    """
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    going = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    forward = np.empty_like(emission)
    state = np.broadcast_to(start, (len(lengths), len(start)))
    for t, n in enumerate(going):
        at = begins[:n] + t
        state = (state[:n] @ change if t else state[:n]) * emission[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    state = np.ones((0, len(start)))
    for t in range(len(going) - 1, -1, -1):
        at = begins[: going[t]] + t
        # Sequences whose last word this is join with an even outlook.
        state = np.concatenate([state, np.ones((going[t] - len(state), len(start)))])
        weighted = emission[at] * state
        forward[at] *= state
        state = weighted @ change.T
        state /= state.sum(1, keepdims=True)
    return forward / forward.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """Feature weights, first-label weights and transition weights per language."""

    languages: list[str]
    weights: np.ndarray
    start: np.ndarray
    change: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        rows, first = word_features(words)
        return np.add.reduceat(self.weights[rows], first) if len(words) else np.zeros((0, len(self.languages)))

    def label(self, texts: list[list[str]]) -> np.ndarray:
        """Language probabilities of every word, for the words of all texts in order."""
        ids, distinct = numbered([w for words in texts for w in words])
        scores = self.word_scores(distinct)
        weight = np.exp(np.maximum(scores - scores.max(1, keepdims=True, initial=-np.inf), -30))
        return marginals(weight[ids], np.array([len(words) for words in texts]), np.exp(self.start), np.exp(self.change))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of most words of each text, and its share of the probability."""
        words = [words_of(text) for text in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        totals = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(lengths)
        if len(full) and self.languages:
            sums = np.cumsum(self.label(words), axis=0)
            last = np.cumsum(lengths)[full] - 1
            totals[full] = np.diff(sums[last], axis=0, prepend=0) / lengths[full, None]
        best = totals.argmax(1) if self.languages else lengths
        return [(self.languages[k], float(min(row[k], 1.0))) if n and self.languages else (UNKNOWN, 0.0)
                for k, row, n in zip(best, totals, lengths)]


def fit_languages(spans: list[tuple[str, list[str]]], steps: int = 50, rate: float = 0.3,
                  decay: float = 1e-6, seed: int = 0) -> LanguageModel:
    """Learn the field from (language, words) spans by gradient ascent on the likelihood.

    Spans of different texts are strung together, so transitions learn that languages change now
    and then within a text but mostly stay.
    """
    spans = [(language, words) for language, words in sorted(spans) if words]
    languages = sorted({language for language, _ in spans})
    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros(k), np.zeros((k, k)))
    if not k:
        return model
    order = np.random.default_rng(seed).permutation(len(spans))
    ids, distinct = numbered([w for i in order for w in spans[i][1]])
    sizes = np.array([len(spans[i][1]) for i in order])
    truth = np.repeat([languages.index(spans[i][0]) for i in order], sizes)
    lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), SPANS))
    begins = np.cumsum(lengths) - lengths
    inner = np.setdiff1d(np.arange(1, len(ids)), begins)  # words with another before them

    rows, first = word_features(distinct)
    per_row = np.repeat(np.arange(len(distinct)), np.diff(np.append(first, len(rows))))
    known = np.eye(k)[truth]
    parts = [model.weights, model.start, model.change]
    speed = [np.full(p.shape, 1e-8) for p in parts]
    for _ in range(steps):
        scores = np.add.reduceat(model.weights[rows], first)[ids]
        weight = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))
        change = np.exp(model.change)
        p = marginals(weight, lengths, np.exp(model.start), change)
        missing = known - p
        by_word = np.column_stack([np.bincount(ids, missing[:, c], len(distinct)) for c in range(k)])
        emission = np.column_stack([np.bincount(rows, by_word[per_row, c], 1 << TABLE_BITS) for c in range(k)])
        # Expected transitions from the labels' probabilities on either side of each step.
        pair = p[inner - 1][:, :, None] * change * p[inner][:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        seen = np.bincount(truth[inner - 1] * k + truth[inner], minlength=k * k).reshape(k, k)
        slopes = [emission, missing[begins].sum(0), seen - pair.sum(0)]
        for part, slope, squares in zip(parts, slopes, speed):
            slope = slope / len(ids) - decay * part
            squares += slope**2
            part += rate * slope / np.sqrt(squares)
    return model


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        languages, spans = [], []
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words = words_of(text or "")
            cut = [" ".join(words[i : i + SPAN_WORDS]) for i in range(0, len(words), SPAN_WORDS)]
            languages += [language] * len(cut)
            spans += cut
        yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(spans, pa.string())],
                                         ["lang", "words"])


def learn_languages(docs: DataFrame, most_rows: int = 900, most_chars: int = 250_000) -> LanguageModel:
    """Learn from whole documents whose ``lang`` is known, drawn for each language alone.

    A language is learned from at most ``most_rows`` of its documents, in the order of their hashed doc_id and
    only until they hold ``most_chars`` characters, but from one document at least; so rare
    languages are learned as well. Without any, the model knows no language.
    """
    known = docs.where("lang is not null and doc_id is not null and text is not null").select("doc_id", "lang", "text")
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "chars")

    def drawn(rows: DataFrame) -> DataFrame:
        earlier = F.coalesce(F.sum("chars").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        return (rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most_rows)
                .withColumn("earlier", earlier).where(F.col("earlier") < most_chars))

    # Identifiers are drawn first, then their rows, which may be more if identifiers repeat.
    sized = known.withColumn("chars", F.length("text"))
    chosen = drawn(sized.drop("text")).select("doc_id", "lang").distinct()
    sample = drawn(sized.join(F.broadcast(chosen), ["doc_id", "lang"])).select("lang", "text")
    rows = map_arrow(sample, _spans, "lang string, words string").collect()
    return fit_languages([(row.lang, row.words.split()) for row in rows])


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = model.predict([text or "" for text in batch.column("text").to_pylist()])
        columns = [pa.array(column) for column in zip(*found)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``.

    Every word of the whole text gets a probability per language; the text's language is the one
    with the largest share, which is the score. Null texts and texts without a letter are ``und``
    with score 0. Other columns are ignored, and an empty input gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), partial(_predict, model=model),
                     f"doc_id {id_type}, lang_pred string, score double")
