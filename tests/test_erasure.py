"""Erased people leave no row behind, in no table and no older version."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.plans.build import TABLES, full_build
from clickstar.plans.erasure import erase_users, left_behind, marked
from clickstar.plans.event_table import EVENTS
from clickstar.schema import RAW_COLUMNS
from clickstar.sources.tables import TableStore


def _rows(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


def _split(events, asked):
    """Kept and erased rows, found on the driver."""
    rows = events.select(*RAW_COLUMNS).collect()
    clients = {r["user_pseudo_id"] for r in rows if r["user_id"] in asked} - {None}
    gone = [r for r in rows if r["user_id"] in asked or r["user_pseudo_id"] in clients]
    return [r for r in rows if not (r["user_id"] in asked or r["user_pseudo_id"] in clients)], gone


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_no_erased_row_is_left(spark, request, folder):
    events = jobs.export(spark, request.getfixturevalue(folder)).where("event_date < '20240312'")
    nobody = F.when(F.col("event_date") == "20240305", F.lit(None)).otherwise(F.col("user_pseudo_id"))
    events = events.withColumn("user_pseudo_id", nobody)
    logins = sorted(r[0] for r in events.where("user_id is not null").select("user_id").distinct().collect())
    asked = set(logins[:3])
    requests = spark.createDataFrame([(a,) for a in [*asked, *asked, None, "unknown"]], "user_id string")
    store = jobs.new_store(spark)
    store.replace_partitions(events, EVENTS, "event_date", None)
    full_build(store.read(EVENTS), store)
    kept, gone = _split(events, asked)
    assert kept and gone

    report = {r["event_date"]: r for r in erase_users(store, requests).collect()}
    assert set(report) == {r["event_date"] for r in kept + gone}
    for day, r in report.items():
        there = [g for g in gone if g["event_date"] == day]
        assert r["events_erased"] == len(there)
        assert r["events_kept"] == sum(k["event_date"] == day for k in kept)
        assert r["clients_erased"] == len({g["user_pseudo_id"] for g in there} - {None})
    assert _rows(store.read(EVENTS), RAW_COLUMNS) == sorted(map(repr, kept))

    clean = jobs.new_store(spark)
    full_build(spark.createDataFrame(kept, events.select(*RAW_COLUMNS).schema), clean)
    for table in TABLES:
        want = clean.read(table)
        assert _rows(store.read(table), want.columns) == _rows(want, want.columns), table

    erased = {g["user_pseudo_id"] for g in gone} - {None}
    for name in (EVENTS, "stg_keyed_events"):
        folder = store.table_path(name).removeprefix("file:")
        files = glob.glob(f"{folder}/**/*.parquet", recursive=True)
        assert files and not erased & {r[0] for r in spark.read.parquet(*files).select("user_pseudo_id").distinct().collect()}
    assert left_behind(store) == []
    assert not any(r["events_erased"] for r in erase_users(store, requests).collect())


def test_versions_of_other_runs_are_listed_not_deleted(spark):
    first = jobs.new_store(spark)
    days = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "day string, n int")
    first.replace_partitions(days, "t", "day", None)
    later = TableStore(spark, first.root)
    later.replace_partitions(days.withColumn("n", F.col("n") + 10), "t", "day", ["a", None])
    assert sorted(r["n"] for r in later.read("t").collect()) == [2, 11, 13]
    assert later.drop_superseded("t") == []
    old = later.superseded("t")
    assert len(old) == 3 and sorted(first.drop_superseded("t")) == sorted(old)
    assert sorted(r["n"] for r in later.read("t").collect()) == [2, 11, 13]


def test_events_of_other_clients_are_not_joined(spark):
    # Clients and logins are made up for the test.
    events = spark.createDataFrame([("u1", "a"), (None, "a"), ("u2", "b"), ("u1", None), (None, None)], "user_id string, user_pseudo_id string")
    found = marked(events, spark.createDataFrame([("u1",)], "user_id string"))
    assert sorted(map(str, found.where("erased").drop("erased").collect())) == sorted(map(str, events.where("user_id = 'u1' or user_pseudo_id = 'a'").collect()))
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
