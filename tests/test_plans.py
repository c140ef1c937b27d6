"""Plan shape: no Python UDFs, no nested-loop or Cartesian joins, filters reach the scan."""

from __future__ import annotations

import pytest

from tessera.plans import documents, reports, spatial, text

LAZY = [
    (reports, "customer_summary"), (reports, "country_summary"), (reports, "age_gender_stats"),
    (reports, "least_active_customers"), (reports, "enrich_transactions"),
    (reports, "latest_purchases_upsert"), (text, "raw_customer_totals"), (text, "word_count"),
    (text, "flag_elevation_stats"), (spatial, "spatial_join"), (spatial, "spatial_join_window"),
    (spatial, "boxes_point_counts"), (spatial, "distance_outliers"), (spatial, "cell_local_outliers"),
    (spatial, "relative_density"), (spatial, "top_cell_neighbor_density"),
    (documents, "people_sharing_contribs"), (documents, "push_element"),
]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY, ids=[n for _, n in LAZY])
def test_no_python_or_pairwise_joins(spark, small_dir, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_window_filters_reach_the_scan(spark, small_dir):
    plan = _plan(spatial.points_in_window(spark, small_dir))
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), GreaterThanOrEqual(x,2000)" in plan


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.country_summary(spark, small_dir))
    assert "ReadSchema: struct<cust_id:bigint,total:decimal(12,2)>" in plan
    assert "ReadSchema: struct<cust_id:bigint,country_code:int>" in plan
