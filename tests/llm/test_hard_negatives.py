"""Hard negatives of small random vectors, against all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logspark.llm import hard_negatives as H


def slow_negatives(rows, positives=5, negatives=10):
    """rows: {id: (label, vector)}; anchors are the ids divisible by 4."""
    found = set()
    q = {i: (label, np.floor(256 * np.asarray(v, float))) for i, (label, v) in rows.items()}
    for a, (label, v) in q.items():
        if a % 4:
            continue
        best = sorted((-int(v @ w), i) for i, (other, w) in q.items() if other == label and i != a)[:positives]
        others = sorted((-int(v @ w), i) for i, (other, w) in q.items() if other != label)
        for p, i in best:
            fit = [(n, j) for n, j in others if 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            found |= {(a, i, r, j, -p, -n) for r, (n, j) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("block,part", [(1024, 2048), (7, 16)])
def test_negatives_match_all_scores(spark, monkeypatch, block, part):
    monkeypatch.setattr(H, "BLOCK", block)
    monkeypatch.setattr(H, "ROWS", part)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 10)) / 3
    rows = {i: (int(rng.integers(4)), (centres[i % 6] + rng.normal(size=10) / 12).tolist()) for i in range(160)}
    rows |= {i: (1, rows[3][1]) for i in range(200, 230)}  # copies tie
    rows |= {300: (9, rows[8][1]), 304: (2, [0.0] * 10), 305: (2, [1e4] * 10)}
    odd = [(400, 1, None), (401, None, rows[3][1]), (None, 1, rows[3][1]), (404, 1, [float("nan")] * 10), (405, 1, [float("inf")] * 10),
           (406, 1, [None] * 10), (3, *rows[3])]
    table = spark.createDataFrame([(i, label, v, 1.0) for i, (label, v) in rows.items()] + [(*r, 1.0) for r in odd],
                                  "vec_id long, label int, embedding array<double>, score double")
    assert {tuple(r) for r in H.mine(table, F.col("vec_id") % 4 == 0).collect()} == slow_negatives(rows)


def test_summaries_bound_every_score():
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(40, 10)) * rng.choice([0.01, 1, 100], (40, 1)), rng.normal(size=(30, 10))
    (mx, dx), (my, dy), start = H.summaries(x), H.summaries(y), 0
    for n in H.SEGMENTS:
        level = slice(start, start := start + n)
        middle, spread = mx[:, level] @ my[:, level].T, dx[:, level] @ dy[:, level].T
        assert (np.abs(x @ y.T - middle) <= spread + 1e-6).all()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert H.mine(empty, F.col("vec_id") % 4 == 0).count() == 0
