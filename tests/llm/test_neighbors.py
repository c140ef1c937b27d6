"""Recall against all inner products; odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import neighbors as N


@pytest.mark.parametrize("block", [20_000, 150])
def test_recall_and_exact_scores(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)) + rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)]
    vectors[500:900] = vectors[500]  # many equal vectors, which no split tells apart
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, leaf int")
    got = N.nearest_neighbors(table, table.where("vec_id % 50 = 0"), leaf_rows=50).collect()
    hits = []
    for q in range(0, 3000, 50):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        score = vectors @ vectors[q]
        score[q] = -np.inf
        assert [r.rank for r in mine] == list(range(1, 21))
        assert np.allclose([r.score for r in mine], score[[r.vec_id for r in mine]])
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits.append(np.mean([r.score >= np.sort(score)[-20] - 1e-9 for r in mine]))
    assert np.mean(hits) >= 0.9


def test_odd_vectors_and_small_tables(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0]), (9, [2.0, 0.0]), (None, [1.0, 1.0]), (2, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in N.nearest_neighbors(table, table).collect())
    assert got == [(1, 1, 2, 2.0), (1, 2, 9, 2.0), (2, 1, 9, 4.0), (2, 2, 1, 2.0), (9, 1, 2, 4.0), (9, 2, 1, 2.0)]
    assert N.nearest_neighbors(table.limit(0), table).count() == N.nearest_neighbors(table, table.limit(0)).count() == 0
