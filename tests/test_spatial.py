"""Spatial joins, grid density and outliers against brute-force SQL and hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import grid as G
from tessera.operators import outliers as O
from tessera.operators import spatial as S
from tessera.plans import spatial as plans
from tessera.sources.tables import BOXES, POINTS

QUERIES = ["points_in_window", "rectangles_in_window", "spatial_join", "spatial_join_window",
           "boxes_point_counts", "distance_outliers", "cell_local_outliers", "grid_cell_counts",
           "points_in_cells", "cell_neighbor_counts", "relative_density", "top_dense_cells",
           "top_cell_neighbor_density", "grid_density_report"]


def _pts(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def _boxes(spark, rows):
    return spark.createDataFrame(rows, BOXES)


def test_join_keeps_repeats_and_edges(spark):
    pts = _pts(spark, [(12, 14), (12, 14), (14, 12), (10, 10), (None, 3)])
    boxes = _boxes(spark, [("R1", 10, 10, 4, 2), ("R2", 10, 10, 0, 0), ("R3", 10, 10, -1, 2),
                           ("R4", None, 10, 4, 2)])
    got = sorted(tuple(r) for r in S.spatial_join(pts, boxes).collect())
    assert got == [("R1", 10, 10), ("R1", 12, 14), ("R1", 12, 14), ("R2", 10, 10)]
    window = S.Window.parse("11#10#10#10")
    assert S.spatial_join_window(pts, boxes, window).count() == 0
    counts = {r.rect_id: r.num_points for r in S.boxes_point_counts(pts, boxes).collect()}
    assert counts == {"R1": 3, "R2": 1, "R3": 0, "R4": 0}


@pytest.mark.parametrize("cell", [1, 3, 32, 1000])
def test_join_does_not_depend_on_cell_size(spark, mid_dir, cell):
    pts = plans._points(spark, mid_dir)
    boxes = plans._boxes(spark, mid_dir)
    assert S.spatial_join(pts, boxes, cell).count() == S.spatial_join(pts, boxes).count()


def test_boxes_of_any_size_overlap_few_cells(spark):
    sides = [0, 1, 127, 128, 129, 2047, 2048, 10_000, 10**6, 10**12]
    rows = [(f"R{w}_{h}", -7, 5, h, w) for w in sides for h in sides]
    boxes = S.collapse_boxes(_boxes(spark, rows))
    levels = S.levels_in_use(boxes)
    cells = [r for level in levels for r in S.box_cells(boxes, level).groupBy("rect_id").count().collect()]
    assert len(cells) == len(rows) and max(r["count"] for r in cells) <= 25 and len(levels) <= 16
    pts = _pts(spark, [(x - 7, y + 5) for x in (-1, *sides) for y in (-1, *sides)])
    got = {r.rect_id: r.num_points for r in S.boxes_point_counts(pts, _boxes(spark, rows)).collect()}
    assert got == {r[0]: sum(x <= r[4] for x in sides) * sum(y <= r[3] for y in sides) for r in rows}


def test_copies_of_hot_rows_are_spread_over_tasks(spark):
    pts = _pts(spark, [(1, 1)] * 900 + [(2, 2)])
    boxes = _boxes(spark, [("R1", 0, 0, 5, 5), ("R2", 2, 2, 1, 1)] + [("R3", 2, 2, 0, 0)] * 700)
    made = S.spatial_join(pts, boxes, copy_step=50).withColumn("task", F.spark_partition_id())
    tasks = {r.rect_id: (r.n, r.tasks) for r in made.groupBy("rect_id").agg(
        F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).collect()}
    assert {k: n for k, (n, _) in tasks.items()} == {"R1": 901, "R2": 1, "R3": 700}
    assert tasks["R1"][1] > 3 and tasks["R3"][1] > 3


def test_outlier_edge_cases(spark):
    two = _pts(spark, [(0, 0), (3, 4)])
    assert O.distance_outliers(two, r=5, k=1).count() == 2
    four = _pts(spark, [(1, 1), (9, 1), (11, 1), (50, 50)])
    assert sorted(tuple(r) for r in O.distance_outliers(four, r=5, k=1).collect()) == [(1, 1), (50, 50)]
    assert sorted(tuple(r) for r in O.cell_local_outliers(four, r=5, k=1).collect()) == [(1, 1), (9, 1)]
    twins = _pts(spark, [(5, 5), (5, 5), (100, 100)])
    assert sorted(tuple(r) for r in O.distance_outliers(twins, r=5, k=1).collect()) == [(100, 100)]


def test_outliers_in_crowded_cluster(spark):
    rows = [(x, y) for x in range(100, 120) for y in range(100, 120)] + [(500, 500), (503, 500)]
    pts = _pts(spark, rows)
    got = sorted(tuple(r) for r in O.distance_outliers(pts, r=20, k=3).collect())
    assert got == [(500, 500), (503, 500)]


def test_grid_cells_and_density(spark):
    pts = _pts(spark, [(1, 9999), (1, 1), (10000, 10000), (10000, 1), (-1, 5), (5, 10001)])
    cells = sorted(r.cell_id for r in G.cell_counts(pts).collect())
    assert cells == [1, 500, 249501, 250000]
    six = _pts(spark, [(1, 9999)] * 6 + [(21, 9999)] * 3)
    dens = {r.cell_id: r.density for r in G.relative_density(G.cell_counts(six)).collect()}
    assert dens == {1: 6.0, 2: 2.5}
    lone = _pts(spark, [(5000, 5000)])
    assert G.relative_density(G.cell_counts(lone)).first().density == float("inf")
