"""Customer and purchase reports against reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.operators import reports as R
from tessera.sources.tables import CUSTOMERS, PURCHASES

QUERIES = [
    "customers_by_age", "customer_totals", "active_customer_totals", "customer_summary",
    "customer_summary_known", "country_summary", "age_gender_stats",
    "segment_stats_age_gender", "least_active_customers", "countries_by_size",
    "label_age_gender", "enrich_transactions", "customer_purchase_pairs",
    "transactions_by_total", "item_count_stats", "transaction_counts",
    "customers_by_count_ratio", "latest_purchases_upsert",
]


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def _purchases(spark, rows):
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([r + (ts,) for r in rows], PURCHASES)


def test_age_bounds_and_labels(spark):
    cust = _customers(spark, [
        (1, "A", 9, "Male", 1, Decimal("1")), (2, "B", 19, "Female", 1, Decimal("1")),
        (3, "C", 20, "Male", 1, Decimal("1")), (4, "D", 70, "Female", 1, Decimal("1")),
        (5, "E", 71, "Male", 1, Decimal("1")), (6, "F", 50, "male", 1, Decimal("1")),
        (7, "G", 51, None, 1, Decimal("1")), (8, "H", None, "Male", 1, Decimal("1"))])
    ages = sorted(r.cust_id for r in R.customers_by_age(cust).collect())
    assert ages == [3, 6]
    labels = dict((r.cust_id, r.age_gender) for r in R.label_age_gender(cust).collect())
    assert labels == {1: None, 2: "Tens Female", 3: "Twenties Male", 4: "Sixties Female",
                      5: None, 6: None, 7: None, 8: None}


def test_summary_zero_fill_and_unknown_customer(spark):
    cust = _customers(spark, [(1, "A", 30, "Male", 1, Decimal("10.00")),
                              (2, "B", 30, "Male", 1, Decimal("20.00"))])
    tx = _purchases(spark, [(10, 1, Decimal("5.00"), 3, "x"), (11, 1, None, 2, "y"),
                            (12, 9, Decimal("7.50"), None, "z"), (13, None, Decimal("1"), 1, "n")])
    rows = {r.cust_id: r for r in R.customer_summary(cust, tx, "full").collect()}
    assert rows[1].num_trans == 2 and rows[1].total_sum == Decimal("5.00") and rows[1].min_items == 2
    assert rows[2].num_trans == 0 and rows[2].total_sum == Decimal("0.00") and rows[2].min_items == 0
    assert rows[9].name is None and rows[9].salary is None and rows[9].min_items is None
    assert set(rows) == {1, 2, 9}
    known = {r.cust_id for r in R.customer_summary(cust, tx, "left").collect()}
    assert known == {1, 2}


def test_threshold_edges_and_ratio(spark):
    tx = _purchases(spark, [(1, 1, Decimal("199.99"), 1, "a"), (2, 1, Decimal("200.00"), 1, "a"),
                            (3, 1, Decimal("599.99"), 1, "a"), (4, 1, Decimal("600.00"), 1, "a")])
    assert sorted(r.trans_id for r in R.transactions_by_total(tx, 200).collect()) == [2, 3, 4]
    assert sorted(r.trans_id for r in R.transactions_by_total(tx, None, 600).collect()) == [1, 2, 3]
    only_big = _purchases(spark, [(i, 5, Decimal("700.00"), 1, "a") for i in range(7)])
    assert R.customers_by_count_ratio(only_big).count() == 0


def test_mean_rounds_half_up(spark):
    cust = _customers(spark, [(1, "A", 30, "Male", 1, Decimal("1"))])
    tx = _purchases(spark, [(1, 1, Decimal("0.01"), 1, "a"), (2, 1, Decimal("0.02"), 1, "a")])
    row = R.age_gender_stats(cust, tx).first()
    assert row.avg_total == Decimal("0.02")
    seg = R.segment_stats(cust, tx).first()
    assert seg.avg_total == Decimal("0.015000")


def test_latest_version_is_order_free(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(1, 1, Decimal("5"), 1, "a", t0), (1, 2, Decimal("6"), 1, "b", t1),
            (1, 2, Decimal("6"), 1, "b", t1), (2, 3, Decimal("1"), 1, "c", t0),
            (2, 3, Decimal("2"), 1, "c", t0)]
    df = spark.createDataFrame(rows, PURCHASES)
    first = sorted(R.latest_purchases(df).collect())
    again = sorted(R.merge_latest(R.latest_purchases(df), df).collect())
    assert first == again
    assert [(r.trans_id, r.total) for r in first] == [(1, Decimal("6.00")), (2, Decimal("2.00"))]
