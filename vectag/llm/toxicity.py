"""Toxicity scores from a weighted lexicon, learned from labels and matched in one pass."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.llm.common import Folding, labelled_sample, map_arrow, slices
from vectag.llm.logistic import fit_logistic, probability
from vectag.session import ship_package, stored

# Insults known beforehand, none of which begins a harmless word; labels add others, in any language.
INSULTS = ("disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash",
           "vermin", "worthless")
# Phrases in which such a word, or one that labels may add, is harmless.
EXCEPTIONS = ("clown fish", "trash bag", "trash bags", "trash bin", "trash bins", "trash can", "trash cans",
              "trash collection")

# Characters that stand in for a Latin letter: digits and signs, Cyrillic, then Greek.
LOOKALIKES = str.maketrans({
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ј": "j", "ԁ": "d", "ԛ": "q",
    "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x",
})

# Soft hyphen, zero-width space and joiners, word joiner, byte-order mark.
INVISIBLE = (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)

# Stems are beginnings of words of so many letters.
STEM_LETTERS = range(3, 11)
# A stem must begin at least this share of the words of toxic texts, in so many of them.
LEAST_SHARE = 5e-5
LEAST_TEXTS = 2
# ... and be this many times likelier there than in other texts.
LEAST_RATIO = 6.0
# ... by evidence (log-likelihood) that thousands of stems don't reach by chance.
LEAST_EVIDENCE = 12.0


def _folded(c: str) -> str | None:
    if "\uff01" <= c <= "\uff5e":  # full-width forms of ASCII
        c = chr(ord(c) - 0xFEE0)
    if ord(c) in INVISIBLE or 0x300 <= ord(c) < 0x370:  # or a combining mark
        return None
    c = c.lower().translate(LOOKALIKES)
    return c if c.isalpha() else " "


FOLD = Folding(_folded)


def fold(text: str) -> str:
    """Lower case with lookalikes replaced, and a space for anything but letters."""
    return f" {text.translate(FOLD)} "


@dataclass
class Lexicon:
    """Stems with weights, harmless phrases, and the logistic curve that turns hits into a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: np.ndarray = field(default_factory=lambda: np.array([-6.0, 1.0, 3.0]))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            automaton.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))  # whole words only
        automaton.make_automaton()
        return automaton

    def features(self, text: str) -> tuple[float, float]:
        """The weight of the distinct words hit, plain and relative to the text's length."""
        folded = fold(text)
        words: dict[int, tuple[str, float]] = {}
        for end, (length, weight) in self.automaton.iter(folded):
            start = end + 1 - length
            if weight is None:
                words.pop(start, None)
            elif weight > words.get(start, ("", 0.0))[1]:
                words[start] = folded[start : folded.index(" ", end)], weight
        hit = sum({word: weight for word, weight in words.values()}.values())
        return np.log1p(hit), np.log1p(1000 * hit / (len(folded) + 200))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}


def choose_stems(toxic: Counter, clean: Counter, toxic_words: int, clean_words: int) -> dict[str, float]:
    """Weigh stems by how much likelier they begin a word of a toxic text; drop overlapping ones.

    Of stems that extend one another, the one that tells most over all texts stays; longer ones
    have a slight advantage, as they are less likely to begin other words too.
    """
    gains = []
    for stem, n in toxic.items():
        ratio = (n / toxic_words) / ((clean[stem] + 0.5) / max(clean_words, 1))
        weight = float(np.log(ratio))
        if ratio >= LEAST_RATIO and n * (weight - 1 + 1 / ratio) >= LEAST_EVIDENCE:
            gains.append((n * weight * len(stem) ** 0.25, stem, weight))
    chosen: dict[str, float] = {}
    covered: set[str] = set()  # the chosen stems' own beginnings
    for _, stem, weight in sorted(gains, reverse=True):
        if stem not in covered and not any(stem[:n] in chosen for n in STEM_LETTERS):
            chosen[stem] = weight
            covered.update(stem[:n] for n in STEM_LETTERS)
    return chosen


def count_stems(batches: Iterator[pa.RecordBatch], only: frozenset[str] | None = None
                ) -> Iterator[pa.RecordBatch]:
    """Count by stem the words it begins, each once a text, and the texts with such words.

    The empty stem stands for all words. With ``only``, other stems are left out.
    """
    counts, texts = Counter(), Counter()
    for batch in slices(batches, "text"):
        for text in batch.column("text").to_pylist():
            words = set(fold(text or "").split())
            stems = Counter(word[:n] for word in words for n in STEM_LETTERS if n <= len(word))
            if only is not None:
                stems = Counter({stem: stems[stem] for stem in stems.keys() & only})
            stems[""] = len(words)
            counts.update(stems)
            texts.update(stems.keys())
    columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64()),
               pa.array(map(texts.__getitem__, counts), pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, ["stem", "n", "texts"])


def _stem_totals(texts: DataFrame, only: frozenset[str] | None = None) -> Counter:
    counts = map_arrow(texts, partial(count_stems, only=only), "stem string, n long, texts long")
    totals = counts.groupBy("stem").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    if only is None:
        # A word has few stems, so those above the least share are few, whatever the corpus.
        n_words = totals.where("stem = ''").first()
        least = LEAST_SHARE * (n_words.n if n_words else 0)
        totals = totals.where((F.col("n") >= least) & (F.col("texts") >= LEAST_TEXTS) | (F.col("stem") == ""))
    return Counter({row.stem: row.n for row in totals.collect()})


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Lexicon:
    """Learn weights and the score's curve from documents labelled toxic (1) or not (0).

    At most ``most_rows`` labelled documents are read (see ``labelled_sample``). Their words are
    counted by Spark; the driver gets frequent stems and two numbers per document. Without labels
    of both kinds, the insults known beforehand and a standard curve serve.
    """
    weights = dict.fromkeys(INSULTS, 6.0)
    sample = stored(labelled_sample(docs, labels, "toxic", most_rows), "toxicity-sample")
    toxic = _stem_totals(sample.where("label = 1").select("text"))
    clean = _stem_totals(sample.where("label = 0").select("text"), frozenset(toxic))
    if not toxic[""] or not clean[""]:
        return Lexicon(weights)
    lexicon = Lexicon(weights | choose_stems(
        Counter({stem: n for stem, n in toxic.items() if stem}), clean, toxic[""], clean[""]))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: lexicon.features(text or ""))

    rows = sample.select("label", features("text").alias("f")).collect()
    lexicon.curve = fit_logistic(np.array([r.f for r in rows]), np.array([r.label for r in rows]))
    return lexicon


def toxicity(lexicon: Lexicon, text: Column) -> Column:
    """Score from 0 to 1 of whole texts, higher if toxicity is likelier; null counts as empty."""
    ship_package(SparkSession.active())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = np.array([lexicon.features(text or "") for text in texts])
        return pd.Series(probability(features, lexicon.curve))

    return score(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; predicted is 1 from ``threshold`` on.

    Repeated rows are scored alike, other columns ignored, and an empty input gives an empty result.
    """
    return docs.select("doc_id", toxicity(lexicon, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
