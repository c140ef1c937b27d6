"""Document queries and updates, and hierarchy walks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.operators import documents as D
from tessera.operators import hierarchy as H
from tessera.plans import hierarchy as hplans
from tessera.sources.tables import BIOS, CHILD_LISTS, PARENT_LINKS
from tests.oracle import assert_same_rows, reference_sql

DOC_QUERIES = ["find_by_size_or_member", "find_by_value", "people_sharing_contribs", "distinct_nested",
               "repeat_winners", "find_one_by_element", "award_counts", "find_with_field",
               "ids_by_birth_year", "extreme_id_document", "push_element", "set_field", "pull_elements"]
TREE_QUERIES = ["ancestors", "tree_height", "parent_of", "descendants"]


@pytest.mark.parametrize("name", TREE_QUERIES)
def test_walks_match_sql(spark, mid_dir, name):
    assert_same_rows(getattr(hplans, name)(spark, mid_dir), mid_dir, reference_sql(name))


def _doc(i, first="A", last="B", awards=None, contribs=None, comments=None):
    return (i, (first, last), dt.datetime(1950, 1, 1), None, contribs, awards, comments)


def test_size_test_and_push_to_first_match(spark):
    docs = spark.createDataFrame([
        _doc(1, awards=None), _doc(2, awards=[]),
        _doc(3, awards=[("x", 1, "a"), ("y", 2, "b"), ("z", 3, "c")]),
        _doc(4, first="Q", awards=None)], BIOS)
    assert [r._id for r in D.find_by_size_or_member(docs).collect()] == [2]
    pushed = {r._id: r.contribs for r in D.push_element(docs, D.first_match_id(docs)).collect()}
    assert pushed == {1: ["OOP"], 2: None, 3: None, 4: None}


def test_pull_keeps_null_years_and_empty_arrays(spark):
    docs = spark.createDataFrame([_doc(1, awards=[("a", 2011, "x"), ("b", None, "y"), ("c", 2001, "z")]),
                                  _doc(2, awards=[("a", 2011, "x")]), _doc(3, awards=None)], BIOS)
    got = {r._id: r.awards for r in D.pull_elements(docs).collect()}
    assert [a.award for a in got[1]] == ["b", "c"] and got[2] == [] and got[3] is None


def test_insert_skips_existing_ids(spark):
    docs = spark.createDataFrame([_doc(1), _doc(2)], BIOS)
    new = spark.createDataFrame([_doc(2, first="New"), _doc(-1, comments=["inserted"])], BIOS)
    got = {r._id: r.name.first for r in D.insert_documents(docs, new).collect()}
    assert got == {1: "A", 2: "A", -1: "A"}


def _parents(spark, rows):
    return spark.createDataFrame(rows, PARENT_LINKS)


def test_height_is_true_height(spark):
    tree = _parents(spark, [("r", None), ("a", "r"), ("b", "r"), ("a1", "a"), ("b1", "b")])
    assert [(r.root, r.height) for r in H.tree_height(tree).collect()] == [("r", 3)]


def test_loops_end_and_caps_raise(spark):
    loop = _parents(spark, [("a", "b"), ("b", "a"), ("c", "a"), ("s", "s")])
    got = sorted(tuple(r) for r in H.ancestors(loop).collect())
    assert got == [("a", "a", 2), ("a", "b", 1), ("b", "a", 1), ("b", "b", 2),
                   ("c", "a", 1), ("c", "b", 2), ("s", "s", 1)]
    chain = _parents(spark, [(str(i), str(i + 1)) for i in range(12)] + [("12", None)])
    with pytest.raises(H.DepthExceeded):
        H.ancestors(chain, max_depth=5)
    kids = spark.createDataFrame([("a", ["b"]), ("b", ["c"]), ("c", ["a", "zz"])], CHILD_LISTS)
    got = sorted(tuple(r) for r in H.descendants(kids).collect())
    assert got == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b")]
    deep = spark.createDataFrame([(str(i), [str(i + 1)]) for i in range(12)] + [("12", [])], CHILD_LISTS)
    with pytest.raises(H.DepthExceeded):
        H.descendants(deep, max_depth=5)


def test_walks_take_few_rounds_also_with_shared_children(spark, monkeypatch):
    r = random.Random(8)
    children = {i: sorted({i + 1, *(r.randrange(i + 1, 66) for _ in range(i % 3))}) if i < 65 else [] for i in range(66)}
    children[20] = [21, 10]
    below = {}
    for start in children:
        seen, ahead = set(), [start]
        while ahead:
            ahead = [c for n in ahead for c in children[n] if c not in seen and not seen.add(c)]
        below[start] = seen - {start}
    rounds = []
    cut = H._cut
    monkeypatch.setattr(H, "_cut", lambda df: rounds.append(1) or cut(df))
    lists = spark.createDataFrame([(str(i), [str(c) for c in cs]) for i, cs in children.items()], CHILD_LISTS)
    assert {tuple(r) for r in H.descendants(lists).collect()} == {(str(a), str(b)) for a, bs in below.items() for b in bs}
    assert len(rounds) <= 8
    rounds.clear()
    chain = _parents(spark, [("0", None), *[(str(i), str(i - 1)) for i in range(1, 65)], ("x", "y"), ("y", "x"), ("z", "gone"), ("zz", "z")])
    depths = {r.node: (r.top, r.depth) for r in H.depth_below_top(chain).collect()}
    assert depths == {str(i): ("0", i) for i in range(65)} | {"z": ("z", 0), "zz": ("z", 1)}
    assert len(rounds) <= 8


def test_sharing_lists_keep_null_names_first(spark):
    rows = [(1, ("A", "B"), None, None, ["FP", "x"], None, None),
            (2, None, None, None, ["FP"], None, None),
            (3, (None, "Z"), None, None, ["FP", "FP"], None, None),
            (4, ("C", None), None, None, ["x"], None, None)]
    docs = spark.createDataFrame(rows, BIOS)
    got = {r.contrib: [None if p is None else tuple(p) for p in r.people]
           for r in D.people_sharing_contribs(docs).collect()}
    assert got == {"FP": [None, (None, "Z"), (None, "Z"), ("A", "B")], "x": [("A", "B"), ("C", None)]}


def test_walks_for_chosen_starts(spark):
    tree = _parents(spark, [("r", None), ("a", "r"), ("b", "a"), ("s", None)])
    starts = spark.createDataFrame([("b",)], "id string")
    assert sorted(tuple(r) for r in H.ancestors(tree, starts=starts).collect()) == [("b", "a", 1), ("b", "r", 2)]
    roots = spark.createDataFrame([("s",)], "id string")
    assert [tuple(r) for r in H.tree_height(tree, roots=roots).collect()] == [("s", 1)]
    kids = spark.createDataFrame([("r", ["a"]), ("a", ["b"]), ("b", [])], CHILD_LISTS)
    got = sorted(tuple(r) for r in H.descendants(kids, starts=spark.createDataFrame([("a",)], "id string")).collect())
    assert got == [("a", "b")]


def test_find_by_field_on_keys_and_sub_documents(spark):
    docs = spark.createDataFrame([_doc(1), _doc(2, first=None), _doc(3, last="Q")], BIOS)
    assert [r._id for r in D.find_by_field(docs, "name", {"first": "A", "last": "B"}).collect()] == [1]
    assert sorted(r._id for r in D.find_by_field(docs, "name.last", "B").collect()) == [1, 2]
    assert [r._id for r in D.find_by_field(docs, "_id", 3).collect()] == [3]
