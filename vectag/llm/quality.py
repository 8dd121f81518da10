"""Quality scores from an additive model over how a text is built."""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectag.llm.additive import AdditiveModel, fit_additive
from vectag.llm.common import labelled_sample
from vectag.session import ship_package

FEATURES = ("log_words", "word_length", "word_length_spread", "distinct_words", "commonest_word",
            "repeated_next", "capitals", "digits", "sentence_marks", "other_marks", "commonest_mark",
            "line_words", "distinct_lines", "byte_entropy")

_SENTENCE_MARKS = np.frombuffer(b".,;:?'\"-()", np.uint8)
_OTHER_MARKS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def text_features(text: str) -> list[float]:
    """Numbers on a whole text, as named in FEATURES; all zero if it has no words."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = count[count > 0] / len(data)
    lengths = np.fromiter(map(len, words), np.int64, n)
    uses = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    others = count[_OTHER_MARKS]
    return [
        float(np.log(n)), float(lengths.mean()), float(lengths.std()),
        len(uses) / n**0.8, max(uses.values()) / n, sum(map(eq, words, words[1:])) / n,
        count[65:91].sum() / len(data), count[48:58].sum() / len(data),
        count[_SENTENCE_MARKS].sum() / n, others.sum() / n, others.max() / n,
        float(np.log(n / len(lines))), len(set(lines)) / len(lines), float(-(share * np.log2(share)).sum()),
    ]


def _features(texts: Column) -> Column:
    ship_package(SparkSession.active())

    @F.pandas_udf("array<double>")
    def features(column: pd.Series) -> pd.Series:
        return column.map(lambda text: text_features(text or ""))

    return features(texts)


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to documents labelled good (1) or poor (0).

    At most ``most_rows`` labelled documents are measured on the executors (see
    ``labelled_sample``); the driver fits the model to their numbers. Without labels every text
    scores one half.
    """
    sample = labelled_sample(docs, labels, "quality", most_rows)
    rows = sample.select("doc_id", "label", _features(F.col("text")).alias("f")).collect()
    rows.sort(key=lambda row: row.doc_id)
    return fit_additive(np.array([r.f for r in rows]).reshape(-1, len(FEATURES)), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; predicted is 1 from ``threshold`` on.

    Whole texts are scored; null counts as empty. Repeated rows are scored alike, other columns
    ignored, and an empty input gives an empty result.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(text or "") for text in texts])))

    return docs.select("doc_id", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
