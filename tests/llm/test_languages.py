"""Language names on held-out labels and on odd texts."""

import os

import numpy as np
import pytest

from crashlens.llm import languages, tables


def test_languages_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = tables.read_table(spark, root, "documents").select("doc_id", "lang", "n_chars")
    got = languages.document_languages(spark, root).join(truth, "doc_id").toPandas()
    held = got[got.held_out]
    assert (held.lang == held.lang_pred).mean() > 0.995
    assert (held.lang == held.lang_pred)[held.n_chars < 100].mean() > 0.9
    assert got.score.between(0, 1).all()


def test_languages_of_odd_texts(spark):
    # Made-up texts in two languages.
    known = [(i, f"the cat and the dog number {i} went there", "en") for i in range(40)]
    known += [(100 + i, f"le chat et le chien numéro {i} sont là", "fr") for i in range(40)]
    known += [(200, None, "fr"), (201, "no name", None), (None, "the", "en")] + known[:3]
    schema = "doc_id long, text string, lang string"
    table = spark.createDataFrame(known, schema)
    asked = [(1, "the dog there", "fr"), (2, "le chien là " * 50_000, None), (3, None, "en"), (4, "", "en"),
             (5, "12 + 3 = ?", "en"), (None, "the cat", "en"), (1, "the dog there", "fr")]
    docs = spark.createDataFrame([(*row, "x", "x") for row in asked], schema + ", lang_pred string, score string")
    got = [(r.doc_id, r.lang_pred) for r in languages.predict_languages(docs, table).collect()]
    assert got == [(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (1, "en")]
    assert languages.predict_languages(docs.limit(0), table).count() == 0
    unknown = languages.predict_languages(docs, table.limit(0)).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}


def test_penalty_leaves_idle_weights_at_zero():
    leader, rng = languages.Leader(2), np.random.default_rng(0)
    for _ in range(500):  # made-up examples: feature 1 tells the class, feature 2 does not
        label = int(rng.integers(2))
        leader.learn(np.array([1, 2]), np.array([1.0 if label else -1.0, rng.normal() * 0.01]), label)
    weights = leader.weights()
    assert weights[1, 1] > 1 > -1 > weights[1, 0] and not weights[2].any() and not weights[3:-1].any()


def test_temperature_meets_the_error_rate():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 4000)
    right = rng.random(4000) < 0.8
    logits = np.zeros((4000, 2))
    logits[np.arange(4000), np.where(right, labels, 1 - labels)] = 7.0
    sharp = languages.inverse_temperature(logits, labels)
    assert 1 / (1 + np.exp(-7 * sharp)) == pytest.approx(right.mean(), abs=0.01)
