"""Language identification: held-out accuracy and odd rows, on sentences made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from milepost.llm import language_id

STEMS = {
    "en": "the of and to in that with house water light which from they there night would when thing".split(),
    "de": "der die und zu ist nicht mit haus wasser licht welche von sie dort nacht würde wenn schön".split(),
    "fr": "le les et de est pas avec maison eau lumière quelle depuis ils là nuit serait quand être".split(),
}
SCHEMA = "doc_id long, text string, lang string, score string"


def sentences(seed, n):
    draw = random.Random(seed)
    return [(lang, " ".join(draw.choices(words, k=draw.randint(3, 60)))) for _ in range(n) for lang, words in STEMS.items()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, lang, "clash") for i, (lang, text) in enumerate(sentences(1, 100))]
    rows += [(None, "no id", "en", ""), (1, None, "en", ""), (2, "123", "fr", ""), (3, "some words", None, ""), *rows[:9]]
    return language_id.fit(spark.createDataFrame(rows, SCHEMA).repartition(3), max_examples=240)


def test_held_out_accuracy(spark, model):
    given = sentences(2, 60)
    rows = [(i, text.upper() if i % 2 else text, None, "clash") for i, (_, text) in enumerate(given)]
    found = language_id.predict(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert sum(given[r["doc_id"]][0] == r["lang_pred"] for r in found) >= 0.98 * len(given)
    assert all(1 / 3 <= r["score"] <= 1 for r in found)


def test_texts_without_letters(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ½ ___ \n"), (4, "\U0001f600"), (5, "Haus"), (6, "7é7")]
    found = language_id.predict(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, True, True, True, False, False]
    assert [r["score"] for r in found][:4] == [0.0] * 4


def test_empty_tables(spark, model):
    none = spark.createDataFrame([], SCHEMA)
    assert language_id.predict(none, model).collect() == []
    unlearned = language_id.fit(none)
    found = language_id.predict(spark.createDataFrame([(1, "text")], "doc_id long, text string"), unlearned).head()
    assert (found["lang_pred"], found["score"]) == ("und", 0.0)


def test_ngrams_of_a_long_text_equal_those_in_one_piece(monkeypatch):
    text = " ".join(t for _, t in sentences(3, 40))
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "_BLOCK", 100)
    assert all((a == b).all() for a, b in zip(whole, language_id.ngram_counts(text)))


def test_temperature_makes_overconfident_scores_honest():
    draw = np.random.default_rng(1)
    logits = draw.normal(size=(4000, 3))
    labels = np.array([draw.choice(3, p=language_id.softmax(x)) for x in logits])
    assert abs(language_id.best_temperature(logits * 4, labels) - 4) < 0.6
