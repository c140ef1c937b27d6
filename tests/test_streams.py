"""Streaming jobs: final results and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import streams as plans
from tessera.sources.tables import PURCHASES
from tests.oracle import assert_same_rows, reference_sql

QUERIES = ["word_count_stream", "purchase_stream_customer_totals", "hourly_purchase_totals_stream",
           "purchase_stream_dedup", "purchase_stream_current_totals"]


def _split_feed(spark, mid_dir, folder):
    rows = spark.read.parquet(f"{mid_dir}/purchases.parquet")
    first = rows.filter(F.col("trans_id") % 2 == 0)
    second = rows.filter(F.col("trans_id") % 2 == 1)
    first.coalesce(1).write.parquet(f"{folder}/part1")
    second.coalesce(1).write.parquet(f"{folder}/part2")
    return f"{folder}/feed"


def _feed_file(folder, part, feed):
    import glob
    import os
    import shutil
    os.makedirs(feed, exist_ok=True)
    src = glob.glob(f"{folder}/{part}/*.parquet")[0]
    shutil.copy(src, f"{feed}/{part}.parquet")


@pytest.mark.parametrize("name", ["purchase_stream_customer_totals", "hourly_purchase_totals_stream",
                                  "purchase_stream_dedup", "purchase_stream_current_totals"])
def test_restart_neither_loses_nor_repeats(spark, mid_dir, scratch_dir, name):
    feed = _split_feed(spark, mid_dir, scratch_dir)
    job = getattr(plans, name)
    _feed_file(scratch_dir, "part1", feed)
    partial = job(spark, mid_dir, source=feed).count()
    assert partial > 0
    _feed_file(scratch_dir, "part2", feed)
    after = job(spark, mid_dir, source=feed)
    assert_same_rows(after, mid_dir, reference_sql(name))
    again = job(spark, mid_dir, source=feed)
    assert_same_rows(again, mid_dir, reference_sql(name))


def test_corrections_take_back_earlier_versions(spark, scratch_dir):
    day = lambda d: dt.datetime(2026, 1, d)
    arrivals = [  # one file for each step, made up for this test: trans_id, cust_id, total, num_items, description, logged_at
        [(1, 1, 10, 1, "a", day(1)), (2, 1, 20, 1, "a", day(1)), (3, 2, 5, 1, "a", day(9)), (4, 5, 1, 1, "a", day(1))],
        [(1, 2, 11, 1, "a", day(2)), (1, 1, 10, 1, "a", day(1)), (3, 1, 99, 1, "late", day(3)), (4, None, 1, 1, "a", day(2))],
        [(1, 2, 11, 1, "a", day(2)), (2, 1, None, 1, "a", day(2)), (1, 3, 12, 1, "a", day(2)), (None, 7, 3, 1, "a", day(1))],
        [(1, 2, 11, 1, "b", day(2)), (2, 1, 20, 1, "a", day(1))]]
    wanted = [{1: (2, 30), 2: (1, 5), 5: (1, 1)}, {1: (1, 20), 2: (2, 16)}, {1: (1, 0), 2: (1, 5), 3: (1, 12), 7: (1, 3)},
              {1: (1, 0), 2: (1, 5), 3: (1, 12), 7: (1, 3)}]
    for i, (rows, totals) in enumerate(zip(arrivals, wanted)):
        table = spark.createDataFrame([(t, c, None if x is None else Decimal(x), *rest) for t, c, x, *rest in rows], PURCHASES)
        table.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        got = plans.purchase_stream_current_totals(spark, "", source=f"{scratch_dir}/feed")
        assert {r.cust_id: (r.num_trans, r.total_sum) for r in got.collect()} == totals, i


def test_many_small_batches_and_snapshots_give_the_same_totals(spark, mid_dir, scratch_dir):
    feed = f"{scratch_dir}/feed"
    spark.read.parquet(f"{mid_dir}/purchases.parquet").repartition(24).write.parquet(feed)
    got = plans.purchase_stream_current_totals(spark, mid_dir, source=feed, files_per_batch=1)
    assert_same_rows(got, mid_dir, reference_sql("purchase_stream_current_totals"))


def test_snapshot_keeps_the_current_table(spark, mid_dir, scratch_dir):
    from tessera.streaming import feeds

    feed = f"{scratch_dir}/feed"
    rows = spark.read.parquet(f"{mid_dir}/purchases.parquet")
    rows.repartition(6).write.parquet(feed)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    stream = feeds.stream_table(spark, feed, rows.schema, files_per_batch=1)
    feeds.run_changes(feeds.customer_totals(stream), out, ck)
    shape = (["cust_id"], ["num_trans", "total_sum"], "cust_id bigint, num_trans bigint, total_sum decimal(22,2)")
    before = sorted(feeds.current_table(spark, out, *shape).collect())
    feeds.snapshot_if_due(spark, out, *shape, every=2)
    assert feeds._snapshots(spark, out)
    assert sorted(feeds.current_table(spark, out, *shape).collect()) == before


def test_bounded_dedup_matches_exact_within_its_bound(spark, mid_dir, scratch_dir):
    from tessera.streaming import feeds

    feed = f"{scratch_dir}/feed"
    spark.read.parquet(f"{mid_dir}/purchases.parquet").repartition(3).write.parquet(feed)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    feeds.run_distinct(feeds.stream_table(spark, feed, PURCHASES, files_per_batch=1), out, ck,
                       late_bound="3650 days")
    got = spark.read.schema(PURCHASES).parquet(out)
    assert_same_rows(got, mid_dir, reference_sql("purchase_stream_dedup"))
