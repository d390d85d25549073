import random

import pytest

from carelake.llm import simhash
from carelake.llm.components import components


def roots(nodes, links):
    """Smallest node reachable from each, by repeated merging."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_pairs(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, 100 + n) for n in range(1, 30)] + [(-5, 300), (300, 300), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({n for link in links for n in link}, links)
    assert found == {n: r for n, r in expected.items() if n != 300 or r != 300}


def test_components_of_nothing(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("compared", [64, 2])
def test_links_connect_exactly_what_brute_force_connects(spark, monkeypatch, compared):
    monkeypatch.setattr(simhash, "MOST_COMPARED", compared)  # 2: nearly all keys take the way for crowded ones
    draw = random.Random(3)
    values = {0, -1}
    for _ in range(60):
        value = draw.getrandbits(64) - (1 << 63)
        for _ in range(draw.randint(1, 6)):
            values.add(value)
            flipped = value & (1 << 64) - 1
            for _ in range(draw.randint(1, 3)):
                flipped ^= 1 << draw.randrange(64)
            value = flipped - (1 << 64) if flipped >> 63 else flipped
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert pairs
    found = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2).collect()
    assert roots(values, [(r.a, r.b) for r in found]) == roots(values, pairs)


def test_copies_and_texts_without_words_share_a_component(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text, 1), (3, text.upper(), 2), (9, None, 3), (8, "", 4), (7, " \n\t", 5), (6, "other words altogether here", 6), (6, "other words altogether here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(3, 3), (5, 3), (6, 6), (6, 6), (7, 7), (8, 7), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
