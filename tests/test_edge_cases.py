"""A hand-built 14-event export exercising every quirk of the session model,
with results worked out by hand from the model's definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.operators import dimensions, marts, quality, staging
from clickstar.plans import incremental
from clickstar.schema import RAW_EVENT_SCHEMA
from clickstar.sources import TableStore, shared_root

UTC = dt.timezone.utc


def _micros(hh, mm, ss, frac=0, day=2):
    t = dt.datetime(2021, 1, day, hh, mm, ss, tzinfo=UTC)
    return int(t.timestamp()) * 1_000_000 + frac


def _int(key, v):
    return {"key": key, "value": {"string_value": None, "int_value": v, "float_value": None, "double_value": None}}


def _str(key, v="x"):
    return {"key": key, "value": {"string_value": v, "int_value": None, "float_value": None, "double_value": None}}


def _s(i, n):
    return [_int("ga_session_id", i), _int("ga_session_number", n)]


# Made-up events; one location for all, desktop unless stated.
EVENTS = [
    # (time, user, name, params, overrides)
    (_micros(10, 0, 0, 900_000), "a", "page_view", _s(1, 1) + [_str("source"), _str("medium"), _str("campaign")],
     {"first_touch": True}),
    (_micros(10, 0, 30), "a", "view_search_results", _s(1, 1) + [_str("source")], {}),
    (_micros(10, 1, 0, 100_000), "a", "purchase", _s(1, 1) + [_str("source"), _str("medium")], {"usd": 10.0}),
    (_micros(10, 5, 0, 900_000), "a", "scroll", _s(1, 1) + [
        {"key": "ratio", "value": {"string_value": None, "int_value": None, "float_value": 12.5, "double_value": None}}
    ], {}),
    (_micros(11, 0, 0), "b", "page_view", _s(2, 1) + [_str("source")], {"device": "mobile"}),
    (_micros(11, 0, 10), "b", "page_view", _s(2, 1) + [_str("source")], {"device": "tablet"}),
    (_micros(23, 59, 50), "c", "page_view", _s(3, 2) + [_str("source")], {}),
    (_micros(0, 0, 20, day=3), "c", "page_view", _s(3, 2) + [_str("source")], {}),
    (_micros(12, 0, 0), "d", "page_view", [], {"device": "smart tv", "first_touch": True}),
    (_micros(13, 0, 0), None, "scroll", _s(4, 1) + [_str("source")], {}),
    (_micros(14, 0, 0), "e", "session_start", _s(5, 1), {}),
    (_micros(14, 0, 0), "e", "scroll", [_str("source")], {}),
    (_micros(15, 0, 0), "f", "scroll", _s(6, 1) + [_str("source")], {}),
    (_micros(15, 0, 0), "f", "scroll", _s(6, 1) + [_str("source")], {"date": "20210101"}),
]


def _row(ts, user, name, params, o):
    return {
        "event_date": o.get("date", "20210102"),
        "event_timestamp": ts,
        "event_name": name,
        "event_params": params,
        "event_value_in_usd": o.get("usd"),
        "user_pseudo_id": user,
        "user_first_touch_timestamp": ts if o.get("first_touch") else None,
        "device": {"category": o.get("device", "desktop")},
        "geo": {"continent": "K", "country": "C", "region": "R", "city": "Y"},
        "platform": "WEB",
        "stream_id": 1,
    }


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([_row(*e) for e in EVENTS], RAW_EVENT_SCHEMA).cache()


@pytest.fixture(scope="module")
def keyed(raw):
    return staging.attach_session_keys(raw).cache()


def test_flat_view_has_46_rows(raw):
    assert staging.flatten_events(raw).count() == 46


def test_session_table(keyed):
    got = {
        r["ga_session_id"]: (r["total_users"], r["total_events"], r["total_purchases"], r["total_revenue"],
                             r["session_duration_seconds"])
        for r in marts.session_metrics(keyed).collect()
    }
    assert got == {1: (1, 6, 2, 20.0, 59), 3: (1, 2, 0, 0.0, 30), 5: (1, 1, 0, 0.0, 0), 6: (1, 4, 0, 0.0, 0)}
    assert [r["ga_session_id"] for r in marts.invalid_sessions(keyed).collect()] == [2]


def test_mart_sizes(raw, keyed):
    assert marts.total_users(raw).count() == 6
    assert marts.total_new_users(raw).count() == 6
    assert marts.total_page_views(keyed).count() == 15
    assert marts.total_sessions_with_search(keyed).count() == 3
    assert dimensions.dim_date(raw).count() == 2
    assert dimensions.dim_device_category(raw).count() == 4
    assert dimensions.dim_location(raw).count() == 1


def test_average_duration_splits_at_midnight_and_device(keyed):
    got = {
        (str(r["event_date"]), r["device_category"]): r["avg_session_duration_seconds"]
        for r in marts.sessions_average_duration(keyed).collect()
    }
    assert got == {("2021-01-02", "desktop"): 75.0, ("2021-01-02", "mobile"): 0.0,
                   ("2021-01-02", "tablet"): 0.0, ("2021-01-03", "desktop"): 0.0}


def test_calendar_weeks_and_weekdays(raw):
    got = {str(r["date"]): (r["day_of_week"], r["week_of_year"]) for r in dimensions.dim_date(raw).collect()}
    assert got == {"2021-01-01": (6, 0), "2021-01-02": (7, 0)}


def test_exactly_five_declared_checks_fail(raw, keyed):
    tables = {
        "dim_date": dimensions.dim_date(raw),
        "dim_device_category": dimensions.dim_device_category(raw),
        "dim_location": dimensions.dim_location(raw),
        "session_metrics": marts.session_metrics(keyed),
        "total_users": marts.total_users(raw),
        "total_new_users": marts.total_new_users(raw),
        "total_page_views": marts.total_page_views(keyed),
        "total_sessions_with_search": marts.total_sessions_with_search(keyed),
        "sessions_average_duration": marts.sessions_average_duration(keyed),
    }
    failing = {
        (r["table_name"], r["column_name"], r["check_name"]): r["failures"]
        for r in quality.quality_report(tables).where(~F.col("passed")).collect()
    }
    assert failing == {
        ("total_new_users", "traffic_source", "not_null"): 1,
        ("total_page_views", "traffic_source", "not_null"): 1,
        ("total_page_views", "params_key", "not_null"): 1,
        ("total_page_views", "event_date", "relationships"): 3,
        ("sessions_average_duration", "event_date", "relationships"): 1,
    }


@pytest.mark.parametrize("cut,session,expected", [
    (_micros(10, 0, 30), 1, (2, 2, 20.0, 0)),
    (_micros(11, 0, 0), 2, (1, 0, 0.0, 0)),
])
def test_cursor_load_keeps_the_later_fragment(spark, raw, cut, session, expected):
    store = TableStore(spark, shared_root(spark))
    incremental.load_sessions(raw.where(F.col("event_timestamp") <= cut), store)
    after = incremental.load_sessions(raw, store)
    row = after.where(F.col("ga_session_id") == session).first()
    assert (row["total_events"], row["total_purchases"], row["total_revenue"], row["session_duration_seconds"]) \
        == expected
