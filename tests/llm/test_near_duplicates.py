"""Similarity groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tessera.llm import near_duplicates as N
from tests.llm.helpers import documents, prose


def brute(texts, size, percent):
    """Component of each document by comparing every pair."""
    def words(t):
        out = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        for c in "\t\n\v\f\r":
            out = out.replace(c, " ")
        return [w for w in out.split(" ") if w]
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    label = list(range(1, len(texts) + 1))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(len(s), c) for s, c in zip(sets, label)]


def texts_of(seed):
    r, out = random.Random(seed), []
    shared = prose(99, 30)
    for k in range(12):
        base = prose(seed * 100 + k, r.choice([3, 8, 60, 150])).split(" ")
        for _ in range(r.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 2, 5])):
                copy[r.randrange(len(copy))] = f"new{r.randrange(50)}"
            out.append(" ".join(copy) + (" " + shared if k % 3 == 0 else ""))
    out += [None, "", " \t\n", "one", "ONE", "one two", "A b C d", "a\tb\nc  d", "É b c d", "é b c d"]
    r.shuffle(out)
    return out


@pytest.mark.parametrize("size, percent, block", [(4, 85, 2000), (5, 80, 2000), (4, 85, 4)])
def test_components_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(N, "BLOCK_SETS", block)
    texts = texts_of(size + block)
    got = sorted(N.near_duplicates(documents(spark, texts), size, percent).collect())
    assert [(r.n_shingles, r.component_id) for r in got] == brute(texts, size, percent)
    kept = [r.component_id for r in got if r.keep]
    assert sorted(kept) == sorted({r.component_id for r in got})


def test_repeated_ids_nulls_and_empty_table(spark):
    docs = documents(spark, [prose(1, 40), prose(2, 40)])
    twice = docs.union(docs).withColumn("set_id", docs.text)
    assert [tuple(r) for r in sorted(N.near_duplicates(twice).drop("text_id").collect())] == [
        (1, 36, 1, True), (1, 36, 1, True), (2, 36, 2, True), (2, 36, 2, True)]
    nameless = documents(spark, [prose(1, 40)]).selectExpr("cast(null as long) doc_id", "text")
    assert [tuple(r) for r in N.near_duplicates(nameless).drop("text_id").collect()] == [(None, 36, None, True)]
    assert N.near_duplicates(docs.limit(0)).count() == 0


def test_texts_under_a_null_id_link_like_others(spark):
    text = prose(1, 200)
    rows = [(None, text), (5, text), (6, text + " end"), (None, text + " last"), (7, prose(2, 50)), (7, "start " + text)]
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (0, 5), (5, 5), (6, 5), (7, 5), (7, 7)]
    assert sorted(r.doc_id for r in got if r.keep) == [5, 7]


def test_texts_are_not_shuffled_to_find_the_chosen_sets(spark):
    docs = documents(spark, [prose(k, 40) for k in range(30)]).selectExpr("doc_id", "xxhash64(text) text_id", "text")
    sets = docs.mapInArrow(N._read_sets(4, 85), "doc_id long, text_id long, n_shingles long, set_id long, first array<long>")
    chosen = sets.where("doc_id % 3 = 0").select("set_id", "doc_id", "text_id").localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole = N._whole_sets(docs, chosen, 4)
        plan = whole._jdf.queryExecution().executedPlan().toString()
        assert {r.set_id for r in whole.collect()} == {r.set_id for r in chosen.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(set_id" in plan and "hashpartitioning(doc_id" not in plan
