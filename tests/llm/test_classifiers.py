"""Classifiers on small labelled texts that the tests make up."""

import random

from carelake.llm import quality, toxicity


def test_quality_tells_prose_from_junk(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("aeionrst") for _ in range(draw.randint(2, 8)))
    prose = lambda: " ".join(word() for _ in range(60)).capitalize() + "."
    junk = lambda: " ".join(word().upper() + "###" for _ in range(60))
    texts = [(i, prose() if i % 3 else junk()) for i in range(300)]
    docs = spark.createDataFrame([*texts, (900, None), (901, ""), (902, "x" * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, float(i % 3 > 0)) for i in range(150)], "doc_id long, label double")
    found = {r.doc_id: r.score for r in quality.score(docs, labels).collect()}
    assert len(found) == 303 and all(0 <= s <= 1 for s in found.values()) and found[900] == found[901]
    assert sum((found[i] >= 0.7) == (i % 3 > 0) for i in range(150, 300)) >= 145
    assert {r.score for r in quality.score(docs, labels.limit(0)).collect()} == {1.0}


def test_insults_count_disguised_too_but_not_in_exceptions(spark):
    texts = ["what an 1d10t", "you mоron", "put it in the trash can", "a closer look", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label double")
    found = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert [found[i] >= 0.3 for i in range(6)] == [True, True, False, False, False, False]


def test_exception_phrases_hold_whatever_is_learnt():
    entries = toxicity.automaton({" clown": 1.5, " fis": 2.0, " fish": 1.0, " idiot": 3.0})
    assert toxicity.density("a clown fish", entries) == 0
    assert toxicity.density("Clown-fish, idiot!", entries) == 3.0 / 2  # over the root of one more than the words
    assert toxicity.density("a clown fishing", entries) == (1.5 + 2.0) / 2
    assert toxicity.density("word " * 100_000 + "1d10t", entries) > 0
    assert toxicity.density("", entries) == 0


def test_toxicity_without_labels_and_with_copies(spark):
    """The texts are made up for the test."""
    docs = spark.createDataFrame([(1, "you idiot", "x"), (1, "you idiot", "x"), (2, None, "x"), (None, "fine words", "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([], "doc_id long, label double")
    scores = [(r.doc_id, r.score) for r in toxicity.score(docs, labels).collect()]
    assert sorted(scores, key=str) == sorted([(1, 1.0), (1, 1.0), (2, 0.0), (None, 0.0)], key=str)
    assert toxicity.score(docs.limit(0), labels).count() == 0
