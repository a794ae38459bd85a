"""Headline metrics, coverage and journeys agree with their reference SQL on the
table with nulls, repeated rows and repeated keys and on the smallest scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import journeys, journeys_sql
from tests.conftest import assert_same_rows, duck_over

NAMES = ["headline_metrics", "session_table_coverage", "revenue_attribution", "page_transitions"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_matches_reference(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    duck = duck_over(path, spark)
    duck.register("dropped_sessions", jobs.run_invalid_sessions(spark, path).toArrow())
    assert_same_rows(getattr(jobs, f"run_{name}")(spark, path), duck, getattr(journeys_sql, f"{name.upper()}_SQL"))


def test_last_touch_over_hours_and_ties(spark):
    """Made-up clients: touches hours before a purchase, at its instant and after it."""
    hour = 3_600_000_000
    touches = spark.createDataFrame(
        [("a", 5, (None, "s1", None)), ("a", hour * 3, ("c", "s2", None)), ("a", hour * 9, (None, "late", None)), ("b", 7, (None, "s3", "m"))],
        "user_pseudo_id string, event_timestamp long, touch struct<campaign:string,source:string,medium:string>")
    purchases = spark.createDataFrame(
        [("a", 4), ("a", 5), ("a", hour * 2), ("a", hour * 8), ("a", hour * 8), ("b", hour * 8), ("c", 1)],
        "user_pseudo_id string, event_timestamp long").withColumn("purchase", F.lit(True))
    got = journeys.last_touches(purchases, touches).select("user_pseudo_id", "event_timestamp", "touch.source").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("a", 4, None), ("a", 5, "s1"), ("a", hour * 2, "s1"), ("a", hour * 8, "s2"), ("a", hour * 8, "s2"), ("b", hour * 8, "s3"), ("c", 1, None)], key=str)


def test_totals_add_up(spark, sf001):
    events = jobs.export(spark, sf001)
    bought = events.where("event_name = 'purchase'").distinct().count()
    assert jobs.run_revenue_attribution(spark, sf001).agg(F.sum("purchases")).first()[0] == bought
    covered = jobs.run_session_table_coverage(spark, sf001).agg(F.sum("events"), F.sum("purchases")).first()
    assert tuple(covered) == (events.distinct().count(), bought)
