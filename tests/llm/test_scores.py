"""Toxicity, quality and language models: held-out accuracy, odd texts and missing labels."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectag.llm import jobs
from vectag.llm.additive import fit_additive
from vectag.llm.language import UNKNOWN, fit_languages, identify_languages, learn_languages, marginals, words_of
from vectag.llm.quality import learn_quality, score_quality, text_features
from vectag.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity

ODD = [(1, None, None), (2, "", "en"), (3, "1234 !?", "en"), (4, "word " * 40_000, None), (5, "word", "en"), (5, "word", "en")]
ODD_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return f"{data_dir}/sf0.01"


def accuracy(spark, folder, found, table, label, predicted):
    truth = spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", label).where(F.col(label).isNotNull())
    rows = found.where("held_out").join(truth, "doc_id").select(label, predicted).collect()
    assert len(rows) > 50
    return sum(a == b for a, b in rows) / len(rows)


def test_held_out_accuracy(spark, tables):
    assert accuracy(spark, tables, jobs.toxic_documents(spark, tables), "labels", "toxic", "predicted") > 0.9
    assert accuracy(spark, tables, jobs.document_quality(spark, tables), "labels", "quality", "predicted") > 0.95
    assert accuracy(spark, tables, jobs.document_languages(spark, tables), "documents", "lang", "lang_pred") > 0.97


def test_folding():
    # Made-up disguises: digits, a Cyrillic and a full-width letter, an invisible space.
    assert fold("1D10T, ѕtupid ｔrash sc​um café").split() == ["idiot", "stupid", "trash", "scum", "café"]


def test_lexicon_hits_words_and_spares_phrases():
    lexicon = Lexicon({"clown": 6.0, "clo": 2.0})
    assert lexicon.features("A clown!") > lexicon.features("cloth") > lexicon.features("disclown") == (0, 0)
    assert lexicon.features("the clown fish") == (0, 0)
    assert lexicon.features("clown " * 9)[0] == lexicon.features("clown")[0]
    assert lexicon.features("clown " + "word " * 99)[1] < lexicon.features("clown")[1]


def test_harmless_phrases_are_whole_words():
    lexicon = Lexicon({"trash": 3.0})
    assert lexicon.features("the trash can.") == lexicon.features("two trash cans") == (0, 0)
    assert lexicon.features("such trash cannot stay")[0] > 0


def test_scores_without_labels(spark):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    labels = spark.createDataFrame([(1, None, None), (77, 1, 1)], "doc_id long, quality int, toxic int")
    toxic = score_toxicity(docs, learn_lexicon(docs, labels)).collect()
    good = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(toxic) == len(good) == len(ODD)
    assert all(r.predicted == 0 for r in toxic) and all(r.score == 0.5 for r in good)
    assert score_toxicity(docs.limit(0), Lexicon({})).count() == 0
    assert score_quality(docs.limit(0), fit_additive(np.zeros((0, 14)), np.zeros(0))).count() == 0


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = fit_additive(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_features_of_odd_texts():
    assert text_features("") == text_features(" \n") == [0.0] * 14
    assert np.isfinite([text_features(t) for t in ("a", "\n\n|", "é" * 100_000, "a " * 50_000)]).all()


def test_marginals_match_all_paths():
    rng = np.random.default_rng(1)
    lengths, start, change = np.array([3, 0, 1, 4]), rng.random(3) + 0.1, rng.random((3, 3)) + 0.1
    emission = rng.random((8, 3)) + 0.1
    got, first = marginals(emission, lengths, start, change), 0
    for n in lengths:
        want = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            if path:
                weight = start[path[0]] * np.prod([emission[first + i, s] for i, s in enumerate(path)])
                want[np.arange(n), path] += weight * np.prod([change[a, b] for a, b in zip(path, path[1:])])
        assert np.allclose(got[first:first + n], want / want.sum(1, keepdims=True))
        first += n


def test_language_changes_within_a_text():
    german, english = "der hund und die katze sind nicht hier".split(), "the dog and the cat are not here".split()
    model = fit_languages([("de", german), ("en", english)] * 30)
    p = model.label([german + english])
    assert [model.languages[k] for k in p.argmax(1)] == ["de"] * 8 + ["en"] * 8


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert got == {1: (UNKNOWN, False), 2: (UNKNOWN, False), 3: (UNKNOWN, False), 4: ("en", True), 5: ("en", True)}
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {UNKNOWN}
    assert words_of("L'Été 2x\U0001F600y") == ["l", "été", "x", "y"]


def test_a_rare_language_is_learned(spark):
    german, english = "der hund und die katze sind nicht hier", "the dog and the cat are not here"
    docs = spark.range(10_000).selectExpr(
        "id as doc_id", f"if(id = 77, '{german}', '{english}') as text", "if(id = 77, 'de', 'en') as lang", "'x' as chars")
    model = learn_languages(docs, 50)
    assert model.languages == ["de", "en"]
    got = {r.lang_pred: r["count"] for r in identify_languages(docs, model).groupBy("lang_pred").count().collect()}
    assert got == {"de": 1, "en": 9_999}
