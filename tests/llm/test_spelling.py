"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random

import pytest

from tessera.llm.scratch import Scratch
from tessera.llm.spelling import group_spellings, letter_runs, near_words
from tests.llm.helpers import documents


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def plain(counts, times=5):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= times * counts[w] else None for w, v in best.items()}
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


@pytest.mark.parametrize("seed, letters, longest, rare", [(1, "ab", 7, 2), (2, "abcé", 12, 1), (3, ["ti", "on", "er", "😀"], 5, 3)])
def test_finds_every_near_word(spark, seed, letters, longest, rare):
    r = random.Random(seed)
    words = {"".join(r.choice(letters) for _ in range(r.randrange(1, longest + 1))) for _ in range(500)}
    words |= {w[:i] + "x" + w[i:] for w in sorted(words)[:60] for i in [r.randrange(len(w) + 1)]}
    counts = {w: r.choice([1, 2, 5, 10, 50, 250, 1250]) for w in sorted(words)}
    given = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 3, ""), ("", 3, "")], "word string, n long, form string")
    got = {x["word"]: (x["n"], x["n_near"], x["form"], x["form_n"], x["root"]) for x in group_spellings(given, rare=rare).collect()}
    assert got == plain(counts)


def test_each_pair_comes_once_in_either_order(spark):
    words = spark.createDataFrame([("nation", 3), ("nations", 1), ("natioon", 2), ("ration", 9)], "word string, n long")
    got = sorted(tuple(x) for x in near_words(words, Scratch(spark, "test")).collect())
    assert [x[::2] for x in got] == [("nation", "nations"), ("nation", "natioon"), ("nation", "ration"),
                                     ("nations", "nation"), ("natioon", "nation"), ("ration", "nation")]


def test_no_table_of_words_goes_through_the_driver(spark, monkeypatch):
    """Small files of words may take a hundred times their size in the driver's memory."""
    plans, save = [], Scratch.save
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(Scratch, "save", lambda self, df: (plans.append(plan(df)), save(self, df))[1])
    words = spark.createDataFrame([("nation", 300), ("natiion", 50), ("natiiion", 5), ("ration", 9)], "word string, n long")
    plans.append(plan(group_spellings(words)))
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_runs_of_letters(spark):
    texts = ["Éa-Bc d3e", None, "", "x" * 300_000, "ß\nABC😀abc"]
    got = letter_runs(documents(spark, texts), 2).collect()
    assert [(x["doc_id"], x["word"]) for x in got] == [(1, "Éa"), (1, "bc"), (4, "x" * 300_000), (5, "abc"), (5, "abc")]


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
