"""Nearest neighbours and benchmark items."""

import numpy as np

from carelake.llm import decontamination, neighbours


def test_neighbours_reach_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 10)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1000, 24)) + 3 * draw.normal(size=(5, 24))[draw.integers(0, 5, 1000)]
    vectors[100:140] = vectors[0]  # equal distances
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [float("inf")] * 24)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    shares = []
    for q in range(0, 1000, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        shares.append(len(set(np.lexsort((np.arange(1000), distance))[:10]) & set(found[q])) / 10)
    assert sorted(found) == list(range(0, 1000, 50)) and np.mean(shares) >= 0.9
    assert found[0] == list(range(100, 110))
    assert neighbours.nearest(df.limit(0), df).count() == 0


ITEM = "Ann buys 3 apples and 5 pears, then Ann gives 3 apples to a friend; how many are left after that?"


def test_items_are_found_with_other_values_only_if_consistent(spark):
    changed = "Intro words first. " + ITEM.replace("3", "7").replace("5", "9") + " And more words follow here."
    mixed = ITEM.replace("3 apples and", "7 apples and")  # 3 is 7 once and 3 once
    texts = ["before " + ITEM + " after", changed, mixed, "Nothing of it is in this text at all, not even five words.", None, "", ITEM[:40]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.find_items(docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 1)]
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0


def test_items_with_repeating_windows_are_found(spark):
    items = ["Continue the series 2, 4, 6, 8, 10, 12, 14", "Ann has 3 apples, Bob has 5 apples, Carl has 7 apples"]
    docs = spark.createDataFrame([(i, f"Some words before it. {t} and some after.") for i, t in enumerate(items)], "doc_id long, text string")
    found = decontamination.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1)]


def test_names_that_start_a_sentence_may_change(spark):
    item = "Ann has 3 apples. Bob has 5 apples. How many apples do they have together?"
    texts = [
        item.replace("Ann", "Mary").replace("Bob", "Tom"),
        item.replace("Ann", "Mary").replace("Bob", "Mary"),  # two people became one
        "as they say: " + item.lower(),
        "Paris is the capital of France.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "What is the capital of France?")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()) == [(0, 1), (2, 1)]


def test_short_items_and_number_tables(spark):
    items = ["What is photosynthesis?", "Next: 2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22, 24", "17 19 23 29 31 37 41", "Why?"]
    texts = [
        "He asked: what is photosynthesis? Nobody knew the answer to that.",
        "Sales by year were 310 455 290 120 118 476 509 611 702 850 913 and 999 units in all.",
        "Some words first. " + items[1] + " and more.",
        "Primes: 17 19 23 29 31 37 41 end",
        "Primes: 17 19 23 29 43 47 53 end",
        "Why should it? " + "long text " * 50_000,
        "why",
        "310 455",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (2, 1), (3, 2), (6, 3)]
