"""Targets by hand, copies against a running sum in one place."""

from __future__ import annotations

import pytest

from tessera.llm import mixing as M
from tests.llm.helpers import documents


def test_targets_stop_at_the_limit_and_rest_is_shared(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), ("c", 100), (None, 90), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in M.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # 450 words in all; a, d and c stop at their limits, b and null share the other 230.
    assert got == pytest.approx({"a": 20, "b": 115, "c": 200, "d": 0, None: 115})


@pytest.mark.parametrize("run_rows", [7, 10_000])
def test_taken_words_are_near_targets(spark, monkeypatch, run_rows):
    monkeypatch.setattr(M, "RUN_ROWS", run_rows)
    texts = [None, "", " \n"] + ["word " * (1 + k * k % 97) for k in range(900)] + ["same size"] * 300
    docs = documents(spark, texts, sources=("hot", "hot", "x", "hot", None, "y"))
    rows = M.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    assert sorted(map(str, rows)) == sorted(map(str, M.mix_sources(docs.repartition(5)).collect()))
    for source in ("hot", "x", "y", None):
        mine = [r for r in rows if r.source == source]
        assert sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, abs=200)
        mean = mine[0].target / mine[0].source_size
        assert all(abs(r.copies - mean) < 1 and r.copies <= 2 for r in mine)


def test_empty_table_and_sources_without_words(spark):
    docs = documents(spark, [None, ""], sources=("a", None))
    assert {(r.size, r.target, r.copies) for r in M.mix_sources(docs).collect()} == {(0, 0.0, 0)}
    assert M.mix_sources(docs.limit(0)).count() == 0
