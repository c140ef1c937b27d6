"""Generators: repeatable, partition-free, in range and roughly uniform; quantile sketch."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import reports as R
from tessera.plans import generate as plans
from tessera.sources import generate as gen
from tests.oracle import duckdb_rows


def test_same_rows_whatever_the_partitions(spark):
    a = sorted(gen.generate_customers(spark, 500, seed=3, partitions=1).collect())
    b = sorted(gen.generate_customers(spark, 500, seed=3, partitions=7).collect())
    assert a == b
    c = sorted(gen.generate_customers(spark, 500, seed=4).collect())
    assert a != c


def test_customer_ranges(spark, small_dir):
    df = plans.generate_customers(spark, small_dir, n=3000)
    like = spark.read.parquet(f"{small_dir}/shoppers.parquet").schema
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in like]
    s = df.agg(F.min("age"), F.max("age"), F.min("country_code"), F.max("country_code"),
               F.min("salary"), F.max("salary"), F.min(F.length("name")), F.max(F.length("name")),
               F.count_if(F.col("name").rlike("^[A-Z][a-z]+$")), F.countDistinct("gender"),
               F.count("*")).first()
    assert (s[0], s[1], s[2], s[3]) == (10, 70, 1, 10)
    assert 100 <= s[4] and s[5] <= 10000 and s[6] >= 10 and s[7] <= 20
    assert s[8] == 3000 and s[9] == 2 and s[10] == 3000


def test_transactions_points_rectangles(spark, small_dir):
    tx = plans.generate_transactions(spark, small_dir, n=20000, customers=50)
    t = tx.agg(F.min("cust_id"), F.max("cust_id"), F.min("total"), F.max("total"),
               F.min("num_items"), F.max("num_items"), F.countDistinct("trans_id"),
               F.count_if(~F.col("description").rlike("^[a-z]{20,50}$"))).first()
    assert (t[0], t[1], t[4], t[5], t[6], t[7]) == (1, 50, 1, 10, 20000, 0)
    assert 10 <= t[2] and t[3] <= 1000
    counts = [r["count"] for r in tx.groupBy("num_items").count().collect()]
    expected = 20000 / 10
    chi2 = sum((c - expected) ** 2 / expected for c in counts)
    assert chi2 < 40
    pts = plans.generate_points(spark, small_dir, n=10000)
    p = pts.agg(F.count("*"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    assert p[0] == 10000 and p[1] >= 1 and p[2] <= 10000 and p[3] >= 1 and p[4] <= 10000
    boxes = plans.generate_rectangles(spark, small_dir, n=1000)
    assert boxes.columns == ["rect_id", "x", "y", "height", "width"]
    b = boxes.agg(F.min("height"), F.max("height"), F.min("width"), F.max("width"),
                  F.countDistinct("rect_id")).first()
    assert tuple(b) == (1, 20, 1, 5, 1000)


def test_quantiles_within_one_percent(spark, mid_dir):
    tx = spark.read.parquet(f"{mid_dir}/purchases.parquet")
    got = {r.num_items: (r.p50, r.p90) for r in R.approx_total_quantiles(tx).collect()}
    groups = {}
    for n_items, total in duckdb_rows(mid_dir, "SELECT num_items, total FROM purchases WHERE total IS NOT NULL"):
        groups.setdefault(n_items, []).append(total)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9), got[key]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
