"""Stored builds, loads, checks and streams agree with their reference SQL on
the table with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from clickstar import jobs
from clickstar.operators import quality_sql as Q
from clickstar.streaming import streams_sql as S
from tests.conftest import assert_same_rows, duck_over

CASES = {
    "quality_report": Q.QUALITY_REPORT_SQL,
    "check_not_null": Q.CHECK_NOT_NULL_SQL,
    "check_relationships": Q.CHECK_RELATIONSHIPS_SQL,
    "check_expression": Q.CHECK_EXPRESSION_SQL,
    "check_unique": Q.CHECK_UNIQUE_SQL,
    "check_freshness": Q.CHECK_FRESHNESS_SQL,
    "stream_page_views": S.STREAM_PAGE_VIEWS_SQL,
    "stream_hourly_active_clients": S.STREAM_HOURLY_ACTIVE_CLIENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, f"run_{name}")(spark, odd), duck_over(odd, spark), CASES[name])
