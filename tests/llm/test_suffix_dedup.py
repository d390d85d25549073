import random
from collections import Counter

import numpy as np
import pytest

from carelake.llm import suffix_dedup


def brute_force(texts, length):
    """What remains of each text, byte by byte."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = {i + k for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for k in range(length)}
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


@pytest.mark.parametrize("settings", [{}, {"MOST_COMPARED": 2, "BUCKET": 3}, {"MOST_COMPARED": 1, "MOST_SENT": 40, "STRINGS_IN_PART": 500}])
def test_keeps_what_brute_force_keeps(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (5, 8, 12, 30)]
    texts = []
    for _ in range(50):
        parts = [" ".join(word() for _ in range(draw.randint(0, 12))) for _ in range(3)]
        texts.append(draw.choice(passages).join(parts[:2]) + draw.choice(passages) + parts[2])
    texts += [texts[0], texts[1][5:], None, "", "x" * 300, "ab" * 90, "no\0zero\0bytes", "short"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: bytes(r.kept) for r in suffix_dedup.without_repeats(docs, length=24).collect()}
    assert found == dict(enumerate(brute_force(texts, 24)))


def test_repeated_rows_are_one_document_and_no_rows_give_none(spark):
    text = "the same row twice is no repetition of itself"
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [bytes(r.kept).decode() for r in suffix_dedup.without_repeats(docs, length=20).collect()] == [text, text]
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0


def test_groups_of_suffixes_share_exactly_the_asked_prefix():
    draw = np.random.default_rng(2)
    symbols = np.append(draw.integers(2, 4, 400), 0)
    order, parted = suffix_dedup.shared_prefix_groups(symbols, 6)
    text = [tuple(symbols[i : i + 6]) for i in order]
    assert [a != b for a, b in zip(text, text[1:])] == parted[1:].tolist()
