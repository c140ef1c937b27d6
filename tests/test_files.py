"""Reading and writing files: delimited lines, mixed folders, edge lists, centers, segments."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import reports as R
from tessera.sources.delimited import (CUSTOMER_LINE, TRANSACTION_LINE, BadLines, read_delimited,
                                       read_mixed_directory)
from tessera.sources.text_files import center_lines, read_centers, read_edges


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_delimited_modes_and_crlf(spark, scratch_dir):
    folder = f"{scratch_dir}/cust"
    _write(folder, "Customers_1.csv", "1,Ann,30,Male,3,10.5\r\n2,Bob,41,Female,4,20\r\n\r\n")
    rows = read_delimited(spark, folder, CUSTOMER_LINE)
    assert sorted((r.cust_id, r.salary) for r in rows.collect()) == [(1, Decimal("10.50")), (2, Decimal("20.00"))]
    _write(folder, "Customers_2.csv", "cust_id,name,age,gender,country_code,salary\n3,C,x,Male,1,1\n")
    with pytest.raises(BadLines):
        read_delimited(spark, folder, CUSTOMER_LINE, on_bad="fail")
    assert read_delimited(spark, folder, CUSTOMER_LINE, on_bad="drop").count() == 2
    read_delimited(spark, folder, CUSTOMER_LINE, on_bad="quarantine", quarantine_dir=f"{scratch_dir}/q")
    assert [r.line for r in spark.read.parquet(f"{scratch_dir}/q").collect()] == ["3,C,x,Male,1,1"]


def test_mixed_folder_routes_by_file_name_only(spark, scratch_dir):
    folder = f"{scratch_dir}/Customers_dir"
    _write(folder, "Customers_a.csv", "1,Ann,30,Male,3,10.5\n")
    _write(folder, "Transactions_a.csv", "7,1,99.99,2,abc\n")
    _write(folder, "notes.txt", "1,Ann,30,Male,3,10.5\n")
    routed = read_mixed_directory(spark, folder, {"Customers_": CUSTOMER_LINE, "Transactions_": TRANSACTION_LINE})
    assert routed["Customers_"][0].count() == 1
    assert [r.trans_id for r in routed["Transactions_"][0].collect()] == [7]


def test_edges_with_header_and_centers_round_trip(spark, scratch_dir):
    _write(f"{scratch_dir}/e", "edges.txt", "FromNodeId\tToNodeId\n1\t2\n2  3\nFromNodeId\tToNodeId\n\n")
    got = sorted(tuple(r) for r in read_edges(spark, f"{scratch_dir}/e", header=True).collect())
    assert got == [("1", "2"), ("2", "3")]
    centers = spark.createDataFrame([(1, 0.1, 2.5), (2, -3.0, 1e-9)], "cluster_id int, x double, y double")
    center_lines(centers).write.text(f"{scratch_dir}/c")
    assert sorted(read_centers(spark, f"{scratch_dir}/c").collect()) == sorted(centers.collect())


def test_named_segments_count_rows_in_every_match(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, None)], "k int, v double")
    got = {r.segment: (r.min_v, r.max_v, r.avg_v) for r in
           R.named_segment_stats(df, {"low": F.col("k") <= 2, "all": F.lit(True), "none": F.col("k") > 5},
                                 "v").collect()}
    assert got == {"low": (10.0, 20.0, 15.0), "all": (10.0, 20.0, 15.0)}


def test_equi_join_many_to_many(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "y"), (None, "z")], "id string, name string")
    b = spark.createDataFrame([("1", "2001", "5"), ("1", "2002", "6"), (None, "0", "0")],
                              "id string, statyear string, num string")
    assert R.equi_join(a, b).count() == 4
