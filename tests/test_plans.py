"""Physical plans: no nested-loop or cartesian join, no Python UDF, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from bomcost import queries
from tests.oracle import data_dir

# Queries that write versions or run multi-step loops are checked through their parts.
PURE = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and not name.startswith("_")
    and not name.endswith("_run")
    and name not in {"y1_cost_update", "incremental_y2_recost"}
    and not name.startswith(("nightly_cost_update", "cost_propagation", "price_request_what_if"))
)
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", PURE)
def test_plan_has_no_nested_loops_or_python(spark, data_root, name):
    plan = getattr(queries, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_mode_filter_is_pushed_to_the_scan(spark, data_root):
    plan = queries.source_prices_y2(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(pri_newcostchk,Y2)" in plan


def test_touched_on_does_not_depend_on_the_session_time_zone(spark, data_root):
    folder = data_dir("sf0.001")
    utc = sorted(tuple(r) for r in queries.touched_on(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
    try:
        taipei = sorted(tuple(r) for r in queries.touched_on(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert taipei == utc
