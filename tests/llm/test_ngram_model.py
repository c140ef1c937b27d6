"""Scores against counts kept in dictionaries, and the compact sequences against plain arrays."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import ngram_model as N
from tests.llm.helpers import documents, prose


def plain(texts, trains):
    tokens = [[*("".join(c.lower() if c.isascii() else c for c in t or "").split()), None] for t in texts]
    learned = [t for t, use in zip(tokens, trains) if use]
    count, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(["begin", *t], t))
    total, known = sum(count.values()), len(count)
    before = count.copy()
    before["begin"] = len(learned)

    def room(w):
        frequent = w != "begin" and count[w] > total / N.FREQUENT
        return N.ROOM + N.ROOM_SHARE * count[w] * frequent

    def p(w):
        return (count[w] + 1) / (total + known + 1)
    return [(len(t), sum(w in count for w in t), sum(log10(p(w)) for w in t),
             sum(log10((pairs[a, b] + room(a) * p(b)) / (before[a] + room(a))) for a, b in zip(["begin", *t], t)))
            for t in tokens], total


@pytest.mark.parametrize("frequent, group", [(50_000, 2_000_000), (20, 300)])
def test_scores_match_plain_counts(spark, monkeypatch, frequent, group):
    monkeypatch.setattr(N, "FREQUENT", frequent)
    monkeypatch.setattr(N, "GROUP_TOKENS", group)
    texts = [prose(k, 5 * k, 60) + " THE the" * (k % 4) for k in range(40)] + [None, "", " ", "É é new", prose(3, 15, 60)]
    wanted, total = plain(texts, [k % 5 != 0 for k in range(1, len(texts) + 1)])
    got = sorted(N.score_texts(documents(spark, texts).repartition(3), F.col("doc_id") % 5 != 0).collect())
    for r, (tokens, known, base, score) in zip(got, wanted, strict=True):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, abs=0.001 * tokens)


def test_no_training_texts_and_no_rows(spark):
    docs = documents(spark, ["a b", None])
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in N.score_texts(docs, F.lit(None).cast("boolean")).collect()} == {
        (3, 0, 0), (1, 0, 0)}
    assert N.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_successor_search(tmp_path):
    rng = np.random.default_rng(2)
    for top, n in ((50, 40), (2**40, 1000), (2**45, 3), (10, 0)):
        values = np.sort(rng.integers(0, top, n).astype(np.uint64))
        found = N.Monotone(values, str(tmp_path), f"{top}-{n}")
        wanted = np.concatenate([values, rng.integers(0, top, 500).astype(np.uint64)])
        assert (found.find(wanted) == np.searchsorted(values, wanted)).all()
        assert (found.get(np.arange(n)) == values).all()
