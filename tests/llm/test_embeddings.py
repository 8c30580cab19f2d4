"""Embedding near-duplicates against all pairs."""

import numpy as np
import pytest

from logspark.llm import embeddings
from logspark.llm.cover_tree import close_pairs, cover_tree, distance

LEAST = 0.93


def made_up_vectors():
    rng = np.random.default_rng(7)
    rows = []
    for label, n in ((1, 260), (2, 90), (None, 5), (3, 1)):
        base = rng.normal(size=(n, 8))
        for i in range(0, n, 3):  # near copies, chains of them, and exact ones
            base[i] = base[i - 1] * 3 + rng.normal(size=8) * 0.25 * (i % 2)
        base[:40] = base[0] + rng.normal(size=(min(n, 40), 8)) * 0.3
        rows += [(label, v.tolist()) for v in base]
    rows += [(1, rows[0][1])] * 30 + [(1, None), (1, []), (1, [0.0] * 8), (1, [float("nan")] * 8), (1, [float("inf")] + [1.0] * 7),
                                      (1, [None] + [1.0] * 7), (1, [1.0, 2.0]), (1, [2.0, 4.0]), (2, [1e-200] * 8), (2, [1e200] * 8)]
    return [(i * 7 % 9973, v, label, 1) for i, (label, v) in enumerate(rows)]


def slow_classes(rows):
    links, root = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    good = [(i, np.array(v) / np.abs(v).max(), label) for i, v, label, _ in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for k, (i, x, label) in enumerate(good):
        for j, y, other in good[:k]:
            if label == other and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= LEAST:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (links[i], find(i), find(i) == i) for i in root}


@pytest.mark.parametrize("cell", [2048, 20])
def test_links_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embeddings, "CELL_POINTS", cell)
    monkeypatch.setattr(embeddings, "MAX_PIVOTS", 10)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(vectors).collect()}
    assert got == slow_classes(rows)


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_duplicates(vectors).collect() == []


def nodes(node):
    return 1 + sum(nodes(child) for child in node.children)


@pytest.mark.parametrize("spread", [0.0, 0.1])
def test_trees_stay_small_and_find_all_pairs(spread):
    """Points in all directions, or some in groups, don't each become a node of their own."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 32))
    if spread:
        vectors[:900] = vectors[rng.integers(0, 10, 900)] + rng.normal(size=(900, 32)) * spread
    vectors[1200:1300] = vectors[1300:1400] * 2
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = float(distance(np.float64(LEAST)))
    whole, first, second = (cover_tree(vectors, np.arange(*ends), near) for ends in ((0, 1500), (0, 700), (700, 1500)))
    assert nodes(whole) <= 100
    close = {(int(i), int(j)) for i, j in np.argwhere(vectors @ vectors.T >= LEAST)}
    assert sorted(zip(*close_pairs(vectors, whole, whole, LEAST))) == sorted(close)
    assert sorted(zip(*close_pairs(vectors, first, second, LEAST))) == sorted((i, j) for i, j in close if i < 700 <= j)
