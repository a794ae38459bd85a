"""Physical plans: no Python evaluation or cartesian products in the marts, and
scans read only the nested fields each query uses."""

from __future__ import annotations

import re

import pytest

from clickstar import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MARTS = [
    "session_metrics",
    "invalid_sessions",
    "total_users",
    "total_new_users",
    "total_page_views",
    "total_sessions_with_search",
    "sessions_average_duration",
    "dim_date",
    "dim_device_category",
    "dim_location",
    "metrics_by_traffic",
    "client_session_metrics",
    "star_rollup",
    "sessionize_by_inactivity",
]


@pytest.mark.parametrize("name", MARTS)
def test_stays_in_the_jvm_without_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, sf0001))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("name", ["session_metrics", "total_users", "total_page_views", "dim_location"])
def test_scans_prune_unused_context(spark, sf0001, name):
    df = getattr(jobs, f"run_{name}")(spark, sf0001)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(r"ReadSchema: (struct<.*>)", formatted)
    assert schemas
    for schema in schemas:
        for unused in ("app_info", "privacy_info", "traffic_source", "mobile_brand_name", "user_ltv"):
            assert unused not in schema


def test_top_pages_limits_each_day_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in _plan(jobs.run_top_pages(spark, sf0001))


def test_clientless_rows_bypass_the_session_key_join(spark, sf0001):
    plan = _plan(jobs.keyed_export(spark, sf0001))
    assert "isnotnull(user_pseudo_id" in plan and "isnull(user_pseudo_id" in plan


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


@pytest.mark.parametrize(
    "name",
    ["session_metrics", "invalid_sessions", "session_metrics_event_level", "total_page_views",
     "total_sessions_with_search", "sessions_average_duration"],
)
def test_joins_never_move_event_parameters(spark, sf0001, name):
    execution = getattr(jobs, f"run_{name}")(spark, sf0001)._jdf.queryExecution()
    joins = [n for n in _nodes(execution.optimizedPlan()) if n.nodeName() == "Join"]
    assert joins
    for join in joins:
        for side in (join.left(), join.right()):
            assert "event_params" not in side.output().mkString(",")
    assert "REPARTITION_BY_NUM" not in execution.executedPlan().toString()
