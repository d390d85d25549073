"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from carelake.llm import embedding_duplicates as duplicates


def near_copies(draw, of, n, noise):
    return of + noise * draw.normal(size=(n, len(of)))


@pytest.mark.parametrize("block", [2048, 40])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = np.concatenate([near_copies(draw, centres[0], 150, 0.05), *(near_copies(draw, c, 8, 0.3) for c in centres[1:])])
    vectors[:20] = vectors[0]
    vectors[20:25] = 3 * vectors[0]
    labels = draw.integers(0, 2, len(vectors))
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [1.0, 2.0], 1), (None, vectors[0].tolist(), 1)]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS copies", "'x' AS content")

    lengths = np.sqrt((vectors**2).sum(axis=1))
    linked = (vectors @ vectors.T / (lengths[:, None] * lengths) >= 0.93) & (labels[:, None] == labels)
    reached = linked
    while (wider := reached @ reached).sum() > reached.sum():
        reached = wider
    expected = {i: (int(linked[i].sum()) - 1, int(np.flatnonzero(reached[i])[0])) for i in range(len(vectors))}
    expected |= {i: (0, i) for i in (900, 901, 902, 903, 904, None)}
    found = duplicates.near_duplicates(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and len(found) == len(expected)
    assert duplicates.near_duplicates(df.limit(0)).count() == 0


def test_more_bits_need_more_tables():
    assert duplicates.tables_needed(6, 0.93) < duplicates.tables_needed(12, 0.93) < duplicates.tables_needed(20, 0.93)
    assert duplicates.tables_needed(12, 1.0) == 1
