"""Staging, dimensions and marts agree with their reference SQL on the test
tables, including the table with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from clickstar import jobs
from clickstar.operators import reference_sql as R
from tests.conftest import assert_same_rows, duck_over

CASES = [
    ("run_explode_event_params", R.EXPLODE_EVENT_PARAMS_SQL),
    ("run_normalize_event_times", R.NORMALIZE_EVENT_TIMES_SQL),
    ("run_flatten_events", R.FLAT_EVENTS_SQL),
    ("run_dim_date", R.DIM_DATE_SQL),
    ("run_dim_device_category", R.DIM_DEVICE_CATEGORY_SQL),
    ("run_dim_location", R.DIM_LOCATION_SQL),
    ("run_total_users", R.TOTAL_USERS_SQL),
    ("run_total_new_users", R.TOTAL_NEW_USERS_SQL),
    ("run_total_page_views", R.TOTAL_PAGE_VIEWS_SQL),
    ("run_total_sessions_with_search", R.TOTAL_SESSIONS_WITH_SEARCH_SQL),
    ("run_sessions_average_duration", R.SESSIONS_AVERAGE_DURATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0][4:] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(getattr(jobs, job)(spark, odd), duck_over(odd, spark), sql)


@pytest.mark.parametrize("job,sql", CASES[3:], ids=[c[0][4:] for c in CASES[3:]])
def test_matches_reference_at_small_scale(spark, sf0001, job, sql):
    assert_same_rows(getattr(jobs, job)(spark, sf0001), duck_over(sf0001, spark), sql)
