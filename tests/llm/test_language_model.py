import math
import random
from collections import Counter

import numpy as np
import pytest

from carelake.llm import language_model, queries


def brute_force(texts, order, least_count=2):
    """Scores by the definition, on plain counters."""
    words = [(t or "").lower().split() for t in texts]
    counts = Counter(tuple(w[i : i + n]) for w in words for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, words))

    def share(gram):
        if len(gram) == 1:
            return counts[gram] / total
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= least_count else language_model.BACKOFF * share(gram[1:])

    return [
        sum(math.log10(share(tuple(w[max(0, i + 1 - order) : i + 1]))) for i in range(len(w))) / len(w) if w else None for w in words
    ]


@pytest.mark.parametrize("block_bytes, least_count", [(24 << 20, 2), (600, 2), (600, 1)])
def test_scores_equal_brute_force(spark, monkeypatch, block_bytes, least_count):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)  # 600: several blocks that share n-grams
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["a", "the", "Über", "x.", "B", "b"]) for _ in range(draw.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " \n ", texts[0], "\tthe  the\nthe ", "same same same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS score")
    found = {r.doc_id: r for r in language_model.score(docs, order=3, least_count=least_count).collect()}
    expected = brute_force([t.replace("Ü", "\x00") if t else t for t in texts], 3, least_count)
    assert len(found) == len(texts)
    for i, score in enumerate(expected):
        assert found[i].score is None if score is None else found[i].score == pytest.approx(score), texts[i]


def test_no_documents(spark):
    assert language_model.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents_are_scored_by_trigrams(spark, scratch):
    texts = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.score for r in queries.document_likelihood(spark, scratch).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(brute_force(texts, 3))


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 2**64 - 1], np.uint64)
    for some in (numbers, numbers[:1], numbers[:0]):
        assert language_model.unpacked(language_model.packed(some), np.uint64).tolist() == some.tolist()
