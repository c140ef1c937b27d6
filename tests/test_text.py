"""Text-file loading, word counts and JSON records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import text as X
from tessera.plans import text as plans
from tessera.sources import sinks
from tessera.sources.delimited import CUSTOMER_LINE, TRANSACTION_LINE, split_valid
from tessera.sources.json_records import parse_records
from tessera.sources.tables import RAW_LINES
from tessera.sources.text_files import read_json_objects, read_lines
from tests.oracle import assert_same_rows, reference_sql

QUERIES = ["read_customer_files", "read_transaction_files", "raw_rejected_lines",
           "raw_customer_totals", "transaction_threshold_workflow", "word_count",
           "count_lines_containing", "read_json_records", "flag_elevation_stats"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, mid_dir, name):
    assert_same_rows(getattr(plans, name)(spark, mid_dir), mid_dir, reference_sql(name))


def _lines(spark, lines, name="Customers_1.csv"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], RAW_LINES)


def test_customer_line_rules(spark):
    lines = ["cust_id,name,age,gender,country_code,salary", "1,Ann,30,Male,3,100.5\r",
             " 2 , Bob ,+40, Female ,4, 20 ", "", "   \t", "3,C,30,Male,3",
             "4,D,NaN,Male,3,1.00", "5,E,30,Male,3,1.234", "6,E,30,Male,3,1e3",
             "7\tE\t30\tMale\t3\t1", "8,F,30,Male,3,-2.5", "9,G,30,Male,3,1.00,extra"]
    rows, rejected = split_valid(_lines(spark, lines), CUSTOMER_LINE)
    got = {r.cust_id: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 8]
    assert str(got[1].salary) == "100.50" and got[2].name == "Bob" and got[2].age == 40
    assert got[2].gender == "Female"
    bad = sorted(r.line_no for r in rejected.collect())
    assert bad == [6, 7, 8, 9, 10, 12]


def test_transaction_lines_and_totals(spark):
    lines = ["trans_id,cust_id,total,num_items,description", "1,5,10.00,2,abc",
             "2,5,-3.5,1,refund", "3,x,1,1,bad"]
    rows, rejected = split_valid(_lines(spark, lines, "Transactions_1.csv"), TRANSACTION_LINE)
    assert sorted(r.trans_id for r in rows.collect()) == [1, 2]
    assert [r.line_no for r in rejected.collect()] == [4]


def test_word_rules(spark):
    df = spark.createDataFrame([("Tha tha,\ttha",), ("  a\x0cb\r\nc  ",), ("",), ("Tha",)], ["line"])
    counts = {r.word: r["count"] for r in X.word_count(df).collect()}
    assert counts == {"Tha": 2, "tha,": 1, "tha": 1, "a": 1, "b": 1, "c": 1}
    needles = {r.needle: r.num_lines for r in X.count_lines_containing(df, ("a", "z")).collect()}
    assert needles == {"a": 3, "z": 0}


def test_approx_distinct_within_five_percent(spark, mid_dir):
    exact = plans.word_count(spark, mid_dir).count()
    est = plans.approx_distinct_words(spark, mid_dir).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_json_records_layouts(spark, scratch_dir):
    # Made-up airfield objects; strings hold ',' and ':' but no braces.
    objs = ['{\n  "id": 1,\n  "flags": 0,\n  "name": "A, b: c",\n  "elevation": -5\n}',
            '{\n  "id": 2,\n  "flags": 64,\n  "elevation": "unknown"\n}',
            '{\n  "id": 3,\n  "flags": 64,\n  "elevation": 120\n}']
    layouts = {"bare": "\n".join(objs), "commas": ",\n".join(objs),
               "array": "[\n" + ",\n".join(objs) + "\n]"}
    results = []
    for name, text in layouts.items():
        path = f"{scratch_dir}/{name}.json"
        with open(path, "w") as fh:
            fh.write(text)
        records, rejected = parse_records(read_json_objects(spark, path))
        assert rejected.count() == 0
        results.append(sorted((r.id, r.flags, r.elevation, r.name) for r in records.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [(1, 0, -5, "A, b: c"), (2, 64, None, None), (3, 64, 120, None)]


def test_truncated_body_rejected(spark):
    df = spark.createDataFrame([("f", 1, '{"id": 1, "flags": 2'), ("f", 16, '{"id": 2, "flags": 2.5}')],
                               "file_name string, line_start long, body string")
    records, rejected = parse_records(df)
    assert [r.line_start for r in rejected.collect()] == [1]
    assert [(r.id, r.flags) for r in records.collect()] == [(2, None)]


def test_key_value_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", None), (2, None, 3)], "k long, a string, b long")
    sinks.write_key_value(df, f"{scratch_dir}/kv", "k", ["a", "b"])
    lines = sorted(r.line for r in read_lines(spark, f"{scratch_dir}/kv").collect())
    assert lines == ["1\ta,", "2\t,3"]
    sinks.write_delimited(df, f"{scratch_dir}/csv")
    back = spark.read.schema("k long, a string, b long").csv(f"{scratch_dir}/csv")
    assert sorted(back.collect()) == sorted(df.collect())
    assert read_lines(spark, f"{scratch_dir}/csv").filter(F.col("line").contains("k")).count() == 0


def test_cut_off_objects_cost_no_other_object(spark, scratch_dir):
    # Made-up file: the second object lacks its end, and the fourth its beginning.
    path = f"{scratch_dir}/cut.json"
    with open(path, "w") as fh:
        fh.write('[{"id": 1,\n"flags": 0},\n{"id": 2,\n"fla\n{"id": 3,\n"flags": 5},\n"id": 4}\n{"id": 5}]')
    records, _ = parse_records(read_json_objects(spark, path))
    assert sorted(r.id for r in records.collect()) == [1, 3, 5]


def test_text_after_an_object_is_rejected(spark):
    # Made-up bodies that hold more than one object.
    bodies = ['{"id": 1} xyz', '{"id": 2}{"id": 3}', '{"id": 4}, {"id": 5}', '{"id": 6} \n', "[]", "", None]
    df = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "file_name string, line_start long, body string")
    records, rejected = parse_records(df)
    assert [r.id for r in records.collect()] == [6] and rejected.count() == 6


def test_inner_carriage_returns_are_rejected(spark):
    lines = ["1,A,30,Male,1,10.50\r", "2,A,30\r,Male,1,10.50", "3,A,30,Male,1,10.50\r\r"]
    df = spark.createDataFrame([("Customers_1.csv", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    rows, rejected = split_valid(df, CUSTOMER_LINE)
    assert [r.cust_id for r in rows.collect()] == [1] and rejected.count() == 2


