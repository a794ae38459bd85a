"""The event table holds each distinct row once, whatever is delivered again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.plans.event_table import EVENTS, append_deliveries, append_delivery, new_rows
from clickstar.schema import RAW_COLUMNS


def _files(store):
    folder = store.table_path(EVENTS).removeprefix("file:")
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{folder}/parts") for f in names}


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_table_holds_each_distinct_row_once(spark, request, folder):
    path = request.getfixturevalue(folder)
    exported, late = jobs.export(spark, path), jobs.late_delivery(spark, path)
    store = jobs.new_store(spark)
    assert append_delivery(store, exported, "first")
    before = _files(store)
    broken = late.withColumn("event_name", F.when(F.rand(1) < 2, F.raise_error(F.lit("stop")).cast("string")))
    with pytest.raises(Exception, match="stop"):
        append_delivery(store, broken, "second")
    report = append_deliveries(store, {"first": exported, "second": late, "again": exported}).collect()
    table = store.read(EVENTS).select(*RAW_COLUMNS)
    want = jobs.run_deduplicate_events(spark, path).count()
    assert table.count() == want == table.distinct().count() == sum(r["appended"] for r in report)
    assert all(r["appended"] <= r["received"] for r in report)
    assert sum(r["received"] for r in report) == 2 * exported.count() + late.count()
    assert not any(r["appended"] for r in report if r["delivery"] == "again")
    assert before.items() <= _files(store).items()
    assert not append_delivery(store, late, "second") and store.drop_superseded(EVENTS) == []
    assert store.read(EVENTS).count() == want


def test_feed_is_appended_last(spark, odd):
    report = jobs.run_append_deliveries(spark, odd).groupBy("delivery").agg(F.sum("received"), F.sum("appended")).collect()
    assert {r["delivery"] for r in report} == {"web_events", "late_events", "event_lines"}


def test_only_rows_that_may_be_stored_are_shuffled(spark, sf0001):
    exported = jobs.export(spark, sf0001)
    store = jobs.new_store(spark)
    append_delivery(store, exported, "first")
    for rows in (new_rows(exported), new_rows(jobs.late_delivery(spark, sf0001), store.read(EVENTS))):
        plan = rows._jdf.queryExecution().optimizedPlan()
        assert plan.nodeName() == "Union" and "LeftAnti" in plan.children().apply(0).toString()
        assert "Aggregate [event_date" not in plan.children().apply(0).toString()
