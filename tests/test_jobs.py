"""Whole jobs that write their results: formats, versions and idempotence."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tessera.plans import clustering, documents, reports, spatial, text
from tessera.sources.text_files import read_centers, read_lines


def _lines(spark, path):
    return [r.line for r in read_lines(spark, path).collect()]


def test_density_report_writes_three_outputs(spark, mid_dir, scratch_dir):
    out = f"{scratch_dir}/density"
    top = spatial.grid_density_report(spark, mid_dir, out_dir=out)
    assert [r["rank"] for r in top.orderBy("rank").collect()] == list(range(1, 51))
    counts = spark.read.schema("cell_id long, count long").csv(f"{out}/cell_counts")
    assert counts.count() == spatial.grid_cell_counts(spark, mid_dir).count()
    assert spark.read.csv(f"{out}/top_cells").count() == 50
    neighbors = spark.read.schema("cell_id long, position int, neighbor_id long, d double") \
        .csv(f"{out}/top_cell_neighbors")
    assert neighbors.count() == spatial.top_cell_neighbor_density(spark, mid_dir).count()


def test_summary_key_value_lines(spark, mid_dir, scratch_dir):
    out = f"{scratch_dir}/summary"
    result = reports.customer_summary(spark, mid_dir, out_dir=out)
    lines = _lines(spark, out)
    assert len(lines) == result.count()
    key, values = lines[0].split("\t")
    assert len(values.split(",")) == 5 and key.lstrip("-").isdigit()


def test_upsert_is_idempotent_and_versioned(spark, mid_dir, scratch_dir):
    table = f"{scratch_dir}/current"
    first = sorted(reports.latest_purchases_upsert(spark, mid_dir, table_dir=table).collect())
    second = sorted(reports.latest_purchases_upsert(spark, mid_dir, table_dir=table).collect())
    assert first == second
    assert sorted(os.path.basename(p) for p in glob.glob(f"{table}/v=*")) == ["v=00000001", "v=00000002"]
    assert len(first) == spark.read.parquet(f"{mid_dir}/purchases.parquet").select("trans_id").distinct().count()


def test_collection_updates_publish_new_versions(spark, mid_dir, scratch_dir):
    table = f"{scratch_dir}/bios"
    pulled = documents.pull_elements(spark, mid_dir, table_dir=table)
    assert pulled.filter(F.exists("awards", lambda a: a["year"] == 2011)).count() == 0
    assert os.path.isdir(f"{table}/v=00000001")
    assert spark.read.parquet(f"{mid_dir}/bios.parquet").count() == pulled.count()


def test_kmeans_saves_every_round(spark, mid_dir, scratch_dir):
    saved = f"{scratch_dir}/centers"
    result = clustering.kmeans(spark, mid_dir, save_dir=saved)
    rounds = result.first().rounds
    folders = sorted(glob.glob(f"{saved}/round=*"))
    assert len(folders) == rounds + 1
    assert all("#" in line and "," in line for line in _lines(spark, folders[-1]))
    last = sorted((r.cluster_id, r.x, r.y) for r in read_centers(spark, folders[-1]).collect())
    assert last == sorted((r.cluster_id, r.x, r.y) for r in result.collect())


def test_workflow_and_quarantine_outputs(spark, mid_dir, scratch_dir):
    ratio = text.transaction_threshold_workflow(spark, mid_dir, out_dir=f"{scratch_dir}/wf")
    assert ratio.columns == ["cust_id"]
    stats = spark.read.parquet(f"{scratch_dir}/wf/item_stats")
    assert stats.columns == ["num_items", "sum_total", "avg_total", "min_total", "max_total"]
    text.read_customer_files(spark, mid_dir, quarantine_dir=f"{scratch_dir}/q")
    assert spark.read.parquet(f"{scratch_dir}/q").columns == ["file_name", "line_no", "line"]


def test_kmeans_starts_from_center_lines(spark, mid_dir, scratch_dir):
    from tessera.sources.text_files import center_lines

    center_lines(clustering._centers_2d(spark, mid_dir)).write.text(f"{scratch_dir}/start")
    from_lines = sorted(clustering.kmeans(spark, mid_dir, centers_path=f"{scratch_dir}/start").collect())
    assert from_lines == sorted(clustering.kmeans(spark, mid_dir).collect())


def test_full_update_job_publishes_one_version(spark, mid_dir, scratch_dir):
    docs = spark.read.parquet(f"{mid_dir}/bios.parquet")
    # New documents made up for the test: negated copies of a few existing ones.
    new = docs.filter(F.col("_id") % 7 == 0).withColumn("_id", -F.col("_id"))
    out = documents.apply_updates(spark, mid_dir, new, table_dir=f"{scratch_dir}/bios")
    assert out.count() == docs.count() + new.count()
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/bios/v=*")) == ["v=00000001"]
    assert spark.read.parquet(f"{mid_dir}/bios.parquet").count() == docs.count()
