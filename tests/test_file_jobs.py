"""Jobs from whole text files, tree audits and table changes, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest

from tessera.operators import documents, hierarchy, reports, spatial
from tessera.plans import files
from tessera.sources import text_files
from tessera.sources.text_files import (edges_of_lines, json_objects_of_files, lines_of_contents, read_json_files,
                                        read_placed_lines, read_whole_files)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_customer_reports_start_from_a_folder(spark, scratch_dir):
    texts = {
        "Customers_1.csv": "1,Ann,15,Male,3,10.00\r\n2,Bo,20, Female,3,1\r\n1,Ann,70,Male,4,10.00\r\n",
        "Customers_2.csv": "3,Cy,71,Male,4,5.5\nx,Di,30,Male,4,5\n4,Ed,30,male,5,1",
        "Transactions_1.csv": "1,1,10.00,1,a\n1,1,10.00,1,a\n2,1,0.01,1,b\n3,9,500,1,c\n4,3,1e3,1,d\n",
        "notes.txt": "5,5,5,5,5\n"}
    for name, text in texts.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as f:
            f.write(text)
    out = f"{scratch_dir}/out"
    got = files.customer_reports_of(read_whole_files(spark, f"{scratch_dir}/*_*"), out)
    ten, cent, mean = Decimal("10.00"), Decimal("0.01"), Decimal("6.67")
    assert rows(got) == sorted([
        ("country", "3", 1, None, None, None), ("country", "4", 2, cent, ten, mean), ("country", "5", 1, None, None, None),
        ("age_gender", "Sixties Male", 1, cent, ten, mean), ("age_gender", "Twenties Female", 1, None, None, None)], key=repr)
    assert rows(spark.read.parquet(f"{out}/quarantine")) == [
        ("Customers_2.csv", 2, "x,Di,30,Male,4,5"), ("Transactions_1.csv", 5, "4,3,1e3,1,d")]
    assert sorted(r.value for r in spark.read.text(f"{out}/customer_totals").collect())[0] == "1\tAnn,3,20.01"


def test_edges_drop_headers_and_incomplete_lines(spark):
    text = "from\tto\r\n1\t2\r\n\r\n1\t2\tx\r\nfrom\tto\tagain\r\n3\t\r\n4\r\n5\t5"
    table = spark.createDataFrame([("a", text), ("b", "h\n6\t7\n"), ("c", "")], "file_name string, content string")
    assert rows(edges_of_lines(lines_of_contents(table))) == [("1", "2"), ("1", "2"), ("5", "5"), ("6", "7")]


def test_cut_off_objects_cost_no_others(spark):
    text = '[{"flags": 1,\n"elevation": 5},\n{"flags": 2, {"elevation": -7, "flags": 1}, "id": 3}\n{"flags": 9} {"flags": 4'
    table = spark.createDataFrame([("a", text)], "file_name string, content string")
    objects, cut_off = json_objects_of_files(table)
    assert objects.count() == 3
    assert {b.strip(" ,\n") for _, b in rows(cut_off)} == {'"id": 3', '{"flags": 2', '{"flags": 4'}
    assert rows(files.airfield_report_of(table)) == [(1, 2, 5, -7), (9, 1, None, None)]


@pytest.fixture()
def small_parts(spark):
    """Files are read in parts of 100 bytes, each by a task of its own."""
    names = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write_files(folder, texts):
    os.makedirs(folder)
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(text)


def test_customer_reports_read_a_large_file_in_parts(spark, scratch_dir, small_parts):
    r = random.Random(4)
    customers = "".join(f"{r.randrange(30)},N{i},{r.randrange(10, 71)},{r.choice(['Male', 'Female', 'x'])},{r.randrange(1, 5)},5{end}"
                        for i in range(200) for end in [r.choice(["\n", "\r\n", ",bad\n"])])
    bought = "".join(f"{i},{r.randrange(40)},{i}.50,1,d\n" for i in range(100))
    write_files(f"{scratch_dir}/in", {"Customers_1.csv": customers, "Customers_2.csv": "3,Z,33,Male,9,1", "Transactions_1.csv": bought})
    assert read_placed_lines(spark, f"{scratch_dir}/in", "Customers_1").select("line_no.start").distinct().count() > 10
    whole = files.customer_reports_of(read_whole_files(spark, f"{scratch_dir}/in"), f"{scratch_dir}/a")
    parts = files.customer_reports_of_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/b")
    assert rows(parts) == rows(whole) and parts.count() > 5
    lines = [rows(spark.read.parquet(f"{scratch_dir}/{x}/quarantine").select("file_name", "line")) for x in "ab"]
    assert lines[0] == lines[1] != []


def test_each_edge_file_has_its_own_header(spark, scratch_dir, small_parts):
    links = "".join(f"{i}\t{i * 7 % 50}\n" + "from\tto\n" * (i % 9 == 0) for i in range(60))
    write_files(f"{scratch_dir}/in", {"a": "from\tto\r\n" + links, "b": "1\t7\n1\t7\tx\n2\t3\n", "c": "h\n5\t5", "d": "", "e": "\n8\t9\n"})
    got = rows(text_files.read_edges(spark, f"{scratch_dir}/in", "\t", header=True))
    assert got == rows(edges_of_lines(lines_of_contents(read_whole_files(spark, f"{scratch_dir}/in"))))
    assert got == sorted([(str(i), str(i * 7 % 50)) for i in range(60)] + [("2", "3"), ("5", "5"), ("8", "9")])


def test_json_objects_cut_by_parts_of_a_file(spark, scratch_dir, small_parts):
    thing = lambda i: f'{{"id": {i},\n "flags": {i % 3},\n "elevation": {i * 10}}}'
    write_files(f"{scratch_dir}/in", {
        "whole": "[" + ",\n".join(map(thing, range(50))) + "]", "begins_late": '"id": 1, "flags": 7}\n' + thing(1) + ' "flags": 8}',
        "ends_early": thing(2) + '\n{"id": 9, "flags": 9', "inner": '{"flags": 5, ' + thing(3) + "}", "empty": "", "no_object": "\n[]\n",
        "only_end": '"flags": 6}', "bare": "".join(map(thing, range(9)))})
    objects, cut_off = read_json_files(spark, f"{scratch_dir}/in")
    wanted, wanted_cut_off = json_objects_of_files(read_whole_files(spark, f"{scratch_dir}/in"))
    assert rows(objects) == rows(wanted) and objects.count() == 62
    strip = lambda df: sorted((name, body.strip(" ,\n")) for name, body in df.collect())
    assert strip(cut_off) == strip(wanted_cut_off) and len(strip(cut_off)) == 5
    report = files.airfield_report_of_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert [r[0] for r in rows(report)] == [0, 1, 2]
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 5


def test_audit_names_every_faulty_link(spark):
    up = spark.createDataFrame([("r", None), ("a", "r"), ("b", "a"), ("x", "y"), ("y", "x"), ("o", "gone"), ("p", "o")],
                               "id string, parent string")
    down = spark.createDataFrame([("r", ["a", "a", None, "b"]), ("x", ["y"]), ("y", ["x"]), ("a", None), ("o", ["p"])],
                                 "id string, children array<string>")
    assert rows(hierarchy.audit_trees(up, down)) == [
        ("no_root", "o", "gone"), ("no_root", "p", "o"), ("no_root", "x", "y"), ("no_root", "y", "x"),
        ("not_in_children", "b", "a"), ("not_in_children", "o", "gone"), ("not_in_parents", "b", "r")]


def test_last_change_tells_the_step(spark):
    def table(*items):
        return spark.createDataFrame(items, "trans_id long, total int")
    versions = [table((1, 1), (2, 2), (3, None)), table((1, 1), (2, 5), (3, None), (4, 4)),
                table((1, 1), (2, 5), (3, None), (4, None))]
    assert rows(reports.last_change(versions)) == [(1, 1, 0), (2, 5, 1), (3, None, 0), (4, None, 2)]


def test_amount_counts_overlap_and_may_be_zero(spark):
    tx = spark.createDataFrame([(1, "200.00"), (1, "599.99"), (1, "600.00"), (2, "199.99"), (3, None), (None, "5.00")],
                               "cust_id long, total string").selectExpr("cust_id", "cast(total as decimal(12,2)) total")
    assert rows(reports.customer_amount_counts(tx)) == [(1, 3, 2), (2, 0, 1), (3, 0, 0)]


def test_contributions_of_a_named_person(spark):
    docs = spark.createDataFrame(
        [(1, ("A", "B"), ["x"]), (2, ("A", "B"), ["y", "y", None]), (3, ("A", "B"), []), (4, ("C", "D"), ["x"]),
         (5, None, ["y", "x"])], "_id long, name struct<first:string,last:string>, contribs array<string>")
    assert rows(documents.people_sharing_contribs_named(docs, "A", "B")) == [("y", [None, ("A", "B"), ("A", "B")])]
    assert rows(documents.people_sharing_contribs_named(docs)) == [("x", [None, ("A", "B"), ("C", "D")])]


def test_copies_of_a_point_are_made_in_steps(spark):
    points = spark.createDataFrame([(1, 1)] * 7 + [(2, 2)], "x long, y long")
    boxes = spark.createDataFrame([("R1", 0, 0, 5, 5)] * 2, "rect_id string, x long, y long, height long, width long")
    for step in (1, 3, 14, 100):
        got = spatial.spatial_join(points, boxes, copy_step=step)
        assert rows(got) == [("R1", 1, 1)] * 14 + [("R1", 2, 2)] * 2
