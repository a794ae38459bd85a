"""Only rows that need other rows are shuffled whole, and results stay exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import deliveries, splitting, staging
from clickstar.plans import build
from clickstar.schema import RAW_EVENT_SCHEMA


def _events(spark, rows):
    """Events made up for the test: (day, instant, client, session id, number)."""
    fields = RAW_EVENT_SCHEMA.fieldNames()

    def event(day, instant, client, session, number):
        params = [(k, (None, v, None, None)) for k, v in (("ga_session_id", session), ("ga_session_number", number)) if v is not None]
        values = {"event_date": day, "event_timestamp": instant, "user_pseudo_id": client, "event_params": params}
        return tuple(values.get(f) for f in fields)

    return spark.createDataFrame([event(*r) for r in rows], RAW_EVENT_SCHEMA)


ROWS = [
    ("20240301", 1, "a", 10, 1), ("20240301", 1, "a", 10, 1),  # agree
    ("20240301", 2, "a", 10, None), ("20240301", 2, "a", None, 3),  # complete each other
    ("20240301", 3, "a", 10, 1), ("20240302", 3, "a", 10, 1),  # two days: both rows twice
    ("20240301", 4, "a", 10, 1), ("20240301", 4, "a", 12, 1), ("20240301", 4, "a", None, None),
    ("20240301", 5, None, 10, 1), ("20240301", 6, "b", None, None), ("20240301", 7, "b", 11, None),
]


def test_wide_events_get_the_keys_that_the_join_gives(spark):
    raw = _events(spark, ROWS)
    columns = ["event_date", "event_timestamp", "user_pseudo_id", "ga_session_id", "ga_session_number"]
    got = staging.attach_session_keys(raw).select(*columns)
    want = staging.attach_session_keys(raw, raw.select(*columns[:3])).select(*columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.count() == len(ROWS) + 2


def test_events_that_agree_are_not_joined(spark):
    raw = _events(spark, ROWS)
    pair = F.xxhash64("event_timestamp", "user_pseudo_id")
    joined, settled = splitting.split_rows(raw, pair, staging._disputed_pairs(raw).select(pair))
    assert {r[0] for r in joined.select("event_timestamp").collect()} == {2, 3, 4}
    assert {r[0] for r in settled.select("event_timestamp").collect()} == {1, 5, 6, 7}


def test_only_repeated_rows_are_compared(spark):
    raw = _events(spark, ROWS)
    assert splitting.distinct_rows(raw).count() == raw.distinct().count() == len(ROWS) - 1
    late = _events(spark, [ROWS[0], ROWS[0], ("20240301", 9, "c", 1, 1), ("20240301", 9, "c", 1, 1)])
    assert [r[0] for r in deliveries.late_rows(raw, late, "20240430").select("event_timestamp").collect()] == [9, 9]
    plan = splitting.distinct_rows(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_build_stores_the_keys_that_events_hold(spark):
    raw = _events(spark, ROWS)
    columns = ["event_timestamp", "user_pseudo_id", "ga_session_id", "ga_session_number"]
    stored = build.store_keyed_events(raw, jobs.new_store(spark))
    want = staging.attach_session_keys(raw)
    assert sorted(map(str, stored.select(*columns).collect())) == sorted(map(str, want.select(*columns).collect()))
    assert stored.schema["event_params"].dataType.elementType.names == ["key"]
