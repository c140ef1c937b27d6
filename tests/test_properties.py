"""Random small inputs against pure-Python brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import outliers as O
from tessera.operators import spatial as S
from tessera.sources.tables import BOXES, POINTS

coord = st.one_of(st.none(), st.integers(-30, 60))
points_st = st.lists(st.tuples(coord, coord), max_size=40)
boxes_st = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), coord, coord,
                              st.integers(-2, 25), st.integers(-2, 25)), max_size=6)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _covered(p, b):
    _, bx, by, h, w = b
    x, y = p
    if None in (x, y, bx, by):
        return False
    return bx <= x <= bx + w and by <= y <= by + h


@SETTINGS
@given(points=points_st, boxes=boxes_st)
def test_spatial_join_is_brute_force(spark, points, boxes):
    want = Counter((b[0], p[0], p[1]) for b in boxes for p in points if _covered(p, b))
    got = Counter(tuple(r) for r in S.spatial_join(spark.createDataFrame(points, POINTS),
                                                   spark.createDataFrame(boxes, BOXES), cell_size=7).collect())
    assert got == want


@SETTINGS
@given(points=points_st, r=st.integers(1, 15), k=st.integers(1, 4))
def test_distance_outliers_are_brute_force(spark, points, r, k):
    pts = [p for p in points if None not in p]
    want = Counter()
    for i, (x, y) in enumerate(pts):
        near = sum(1 for j, (a, b) in enumerate(pts) if j != i and (a - x) ** 2 + (b - y) ** 2 < r * r)
        if near < k:
            want[(x, y)] += 1
    got = Counter(tuple(row) for row in O.distance_outliers(spark.createDataFrame(points, POINTS), r, k).collect())
    assert got == want


def test_results_do_not_depend_on_partition_count(spark, mid_dir):
    from tessera.plans import hierarchy, reports, spatial, text
    from tests.oracle import spark_rows

    jobs = [reports.customer_summary, reports.latest_purchases_upsert, text.raw_customer_totals,
            spatial.boxes_point_counts, spatial.relative_density, hierarchy.tree_height]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(spark_rows(job(spark, mid_dir)), key=repr) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
