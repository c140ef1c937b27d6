"""Held-out accuracy on made-up languages, gradients against differences, odd rows."""

from __future__ import annotations

import random

import numpy as np

from tessera.llm import language as L
from tests.llm.helpers import documents

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ö", "ung", "er"], "cc": ["что", "да", "не", "ы"]}


def text_in(lang, seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    langs = list(SYLLABLES)
    known = documents(spark, [text_in(langs[i % 3], i, 40) for i in range(90)], langs=langs)
    net = L.fit_languages(known.union(documents(spark, [None, "x"], langs=(None,))), steps=40)
    assert net.languages == langs
    new = [text_in(langs[i % 3], 1000 + i, 1 + i * i) for i in range(60)] + [None, "", "12 !", "ka" * 200_000]
    docs = documents(spark, new).selectExpr("*", "'old' score", "7 lang_id")
    rows = sorted(L.identify_languages(docs, net).collect())
    right = [r.lang_pred == langs[i % 3] for i, r in enumerate(rows[:60])]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in rows)
    assert [r.lang_pred for r in rows[60:]] == ["und", "und", "und", "aa"] and rows[0].lang_id == 7
    assert L.identify_languages(docs.limit(0), net).count() == 0
    nothing = L.fit_languages(known.limit(0))
    assert {r.lang_pred for r in L.identify_languages(docs, nothing).collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    way = L.Direction(*[rng.normal(0, 0.5, s) for s in ((9, 256), (6, 3), (3, 3))])
    pieces, up = rng.integers(0, 256, (5, 4)), rng.normal(size=(5, 3, 4)).astype(np.float32)
    found = L._learn(pieces, way, L._read(pieces, way, True)[1], up)
    for k, at in ((0, (7, pieces[2, 1])), (0, (1, pieces[0, 0])), (1, (4, 2)), (2, (0, 1))):
        both = []
        for step in (1e-2, -1e-2):
            moved = [w.copy() for w in way]
            moved[k][at] += step
            both.append(float((L._read(pieces, L.Direction(*moved))[0].astype(float) * up).sum()))
        assert abs((both[0] - both[1]) / 2e-2 - found[k][at]) < 2e-3
