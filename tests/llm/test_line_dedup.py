"""Kept lines against a comparison of each line with all earlier ones."""

from __future__ import annotations

import random

from tessera.llm import line_dedup as L
from tessera.llm.bit_maps import maybe_among, surely_not_among
from tessera.llm.line_dedup import dedup_lines
from tests.llm.helpers import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(texts):
    seen, out = [], []
    for text in texts:
        left = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            if not words or not any(words == s or min(len(words), len(s)) >= 8 and one_edit(words, s) for s in seen):
                left.append(line)
            if words:
                seen.append(words)
        out.append(None if text is None else "\n".join(left))
    return out


def test_matches_comparison_with_all_earlier_lines(spark):
    r = random.Random(3)
    base = [[f"w{r.randrange(30)}" for _ in range(r.choice([1, 3, 7, 8, 9, 12, 40]))] for _ in range(40)]
    texts = [None, "", "\n", " \n\t"]
    for _ in range(60):
        lines = []
        for _ in range(r.randrange(1, 7)):
            words = list(r.choice(base))
            for _ in range(r.choice([0, 0, 1, 1, 2])):
                at = r.randrange(len(words))
                words[at: at + r.choice([0, 1])] = r.choice([[], ["x"], ["y"], ["w1"]])
                words = words or ["z"]
            lines.append(r.choice([" ", "  "]).join(words).replace("w", r.choice("wW")))
        texts.append("\n".join(lines))
    texts.append("a a a a a a a a a b\na a a a a a a a b\na a a a a a a a a a b b")
    got = sorted(dedup_lines(documents(spark, texts)).collect())
    assert [x.text for x in got] == brute(texts)
    assert all(x.n_removed == x.n_lines - len(x.text.split("\n")) for x in got if x.text)


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["one\ntwo", "two\nthree"]).selectExpr("*", "1 gone", "2 n_removed", "3 line_id")
    got = sorted(dedup_lines(docs.union(docs)).select("doc_id", "text", "gone", "line_id", "n_removed").collect())
    assert [tuple(x) for x in got] == [(1, "one\ntwo", 1, 3, 0)] * 2 + [(2, "three", 1, 3, 1)] * 2
    assert dedup_lines(docs.limit(0)).count() == 0


def test_rows_without_id_count_as_earliest(spark):
    line = "a line of more than eight words stands here"
    docs = documents(spark, [line, line + " twice"]).selectExpr("if(doc_id = 2, null, doc_id) doc_id", "text")
    assert {r.doc_id: r.text for r in dedup_lines(docs).collect()} == {None: line + " twice", 1: ""}


def test_only_lines_that_share_half_their_words_are_compared_word_by_word(spark):
    words = [f"w{k}" for k in range(21)]
    edits = {"replaced": [*words[:9], "x", *words[10:]], "left out": words[:12] + words[13:], "inserted": [*words[:10], "x", *words[10:]],
             "same ends": words[:4] + [f"z{k}" for k in range(13)] + words[-4:]}
    rows = [(name, " ".join(w), len(w)) for name, w in [("line", words), *edits.items()]]
    table = spark.createDataFrame(rows, "name string, plain string, n int")
    halves = {r.name: set(r.halves) for r in table.select("name", L._halves("plain", "n").alias("halves")).collect()}
    assert {name for name in edits if halves[name] & halves["line"]} == {"replaced", "left out", "inserted"}


def test_bit_map_splits_rows_in_two(spark):
    rows, chosen = spark.range(1000), spark.range(0, 1000, 50)
    among, others = ({r.id for r in f(rows, chosen, "id").collect()} for f in (maybe_among, surely_not_among))
    assert among >= set(range(0, 1000, 50)) and len(among) < 40
    assert not among & others and among | others == set(range(1000))
