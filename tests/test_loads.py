"""Stored builds and loads: the quality suite, the exact refresh's laws, the
cursor load, the restartable load and the partitioned table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import marts, quality, staging
from clickstar.plans import build, incremental
from clickstar.sources import TableStore, read_events, shared_root


def _store(spark):
    return TableStore(spark, shared_root(spark))


def _raw(spark, folder, table="web_events"):
    return read_events(spark, os.path.join(folder, f"{table}.parquet"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_declared_suite_has_84_checks():
    kinds = [c.check_name for c in quality.DECLARED_SUITE]
    assert len(kinds) == 84
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("relationships"),
            kinds.count("non_negative")) == (47, 2, 30, 5)


def test_full_build_stores_nine_tables_and_the_report(spark, sf0001):
    store = _store(spark)
    counts = {r["table_name"]: r["row_count"] for r in build.full_build(_raw(spark, sf0001), store).collect()}
    assert set(counts) == set(build.TABLES)
    assert counts["session_metrics"] == jobs.run_session_metrics(spark, sf0001).count()
    report = store.read("quality_report")
    assert report.count() == 84
    assert report.where(F.col("passed") != (F.col("failures") == 0)).count() == 0
    assert spark.catalog.tableExists("flat_events")


@pytest.mark.parametrize("name", build.TABLES)
def test_each_table_job_returns_what_it_stored(spark, sf0001, name):
    stored = getattr(jobs, f"store_{name}")(spark, sf0001)
    (folder,) = {os.path.dirname(os.path.dirname(f)) for f in stored.inputFiles()}
    assert os.path.basename(folder) == name
    _same(stored, getattr(jobs, f"run_{name}")(spark, sf0001))


def test_quality_checks_fail_on_broken_tables(spark, sf0001):
    tables = jobs.lazy_tables(spark, sf0001)
    broken = dict(tables)
    sm = tables["session_metrics"]
    broken["session_metrics"] = sm.unionByName(sm.limit(1)).unionByName(
        sm.limit(1).withColumn("date", F.lit(None).cast("date"))
    )
    broken["total_users"] = tables["total_users"].withColumn("total_user_ct", -F.col("total_user_ct"))
    report = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
              for r in quality.quality_report(broken).collect()}
    assert report[("session_metrics", "ga_session_id", "unique")] >= 1
    assert report[("session_metrics", "date", "not_null")] == 1
    assert report[("total_users", "total_user_ct", "non_negative")] > 0


def test_freshness_boundaries(spark):
    end = dt.datetime(2024, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
    sessions = spark.createDataFrame([(end - dt.timedelta(hours=24),)], "session_end timestamp")
    assert quality.freshness(sessions, end).first()["fresh"] is True
    late = spark.createDataFrame([(end - dt.timedelta(hours=24, microseconds=1),)], "session_end timestamp")
    row = quality.freshness(late, end).first()
    assert row["fresh"] is False and row["age_seconds"] == 86400
    empty = spark.createDataFrame([], "session_end timestamp")
    row = quality.freshness(empty, end).first()
    assert row["newest"] is None and row["age_seconds"] is None and row["fresh"] is False


def test_exact_refresh_equals_rebuild_for_any_split(spark, sf0001):
    web, late = _raw(spark, sf0001), _raw(spark, sf0001, "late_events")
    everything = web.unionByName(late)
    full = marts.session_metrics(staging.attach_session_keys(everything))
    # Three deliveries cut by exported day, in an order unrelated to time.
    parts = [
        everything.where(F.col("event_date") > "20240420"),
        everything.where(F.col("event_date") <= "20240310"),
        everything.where((F.col("event_date") > "20240310") & (F.col("event_date") <= "20240420")),
    ]
    store = _store(spark)
    history = None
    for i, part in enumerate(parts):
        incremental.refresh_sessions(history, part, f"d{i}", store)
        history = part if history is None else history.unionByName(part)
    _same(store.read("session_metrics"), full)
    before = store.read("session_metrics").count()
    incremental.refresh_sessions(history, parts[1], "d1", store)
    assert store.read("session_metrics").count() == before
    _same(store.read("session_metrics"), full)


def test_cursor_load_merges_by_id(spark, sf0001):
    store = _store(spark)
    first = incremental.load_sessions(_raw(spark, sf0001), store)
    mark = incremental.high_water_mark(first)
    both = _raw(spark, sf0001).unionByName(_raw(spark, sf0001, "late_events"))
    after = incremental.load_sessions(both, store)
    assert after.groupBy("ga_session_id").count().where("count > 1").count() == 0
    batch = marts.session_metrics(staging.attach_session_keys(both.where(F.col("event_timestamp") > mark)))
    _same(after, incremental.upsert(first, batch))
    _same(incremental.upsert(after, batch), after)


def test_merge_leaves_files_of_other_dates_in_place(spark, sf0001):
    store = _store(spark)
    sessions = jobs.run_session_metrics(spark, sf0001)
    incremental.store_sessions(sessions, store, "t")
    before = set(store.read("t").inputFiles())
    moved, changed = sessions.orderBy("date").limit(1), sessions.orderBy(F.desc("date")).limit(1)
    last = changed.first()["date"]
    batch = spark.createDataFrame(moved.withColumn("date", F.lit(last)).unionByName(changed.withColumn("total_events", F.lit(-1).cast("long"))).collect(), sessions.schema)
    incremental.merge_sessions(batch, batch.select("ga_session_id"), store, "t")
    _same(store.read("t").select(*sessions.columns), incremental.upsert(sessions, batch))
    after = set(store.read("t").inputFiles())
    gone = {f.rpartition("date=")[2].partition("/")[0] for f in before - after}
    assert gone == {str(moved.first()["date"]), str(last)} and len(before & after) == len(before) - len(before - after) > 0


def test_empty_target_gives_null_mark_and_loads_nothing(spark, sf0001):
    store = _store(spark)
    empty = marts.session_metrics(staging.attach_session_keys(_raw(spark, sf0001))).limit(0)
    store.write(empty, "session_metrics")
    assert incremental.high_water_mark(store.read("session_metrics")) is None
    assert incremental.load_sessions(_raw(spark, sf0001), store).count() == 0


def test_restarted_shard_load_ends_with_the_same_target(spark, sf0001):
    raw = _raw(spark, sf0001).where(F.col("event_date") <= "20240306")
    straight = incremental.restart_session_load(raw, _store(spark))
    store = _store(spark)
    incremental.restart_session_load(raw.where(F.col("event_date") <= "20240302"), store)
    assert store.metadata("session_metrics")["shard"] == "20240302"
    resumed = incremental.restart_session_load(raw, store)
    assert store.metadata("session_metrics")["shard"] == "20240306"
    _same(resumed, straight)


def test_shard_load_equals_a_cursor_load_up_to_each_shard(spark, sf0001):
    raw = _raw(spark, sf0001).where(F.col("event_date") <= "20240303")
    # Made up for the test: a third of the events comes again under the next exported day,
    # and some of their first copies lack the session keys.
    again = F.xxhash64("event_timestamp") % 3 == 0
    bare = F.when(again & (F.xxhash64("user_pseudo_id") % 2 == 0), F.filter("event_params", lambda p: ~p["key"].startswith("ga_session")))
    raw = raw.withColumn("event_params", F.coalesce(bare, "event_params")).unionByName(
        raw.where(again).withColumn("event_date", (F.col("event_date").cast("int") + 1).cast("string")))
    store = _store(spark)
    days = [r[0] for r in raw.select("event_date").distinct().orderBy("event_date").collect()]
    assert len(days) > 2
    incremental.load_sessions(raw.where(F.col("event_date") == days[0]), store)
    for day in days[1:]:
        expected = incremental.load_sessions(raw.where(F.col("event_date") <= day), store)
    _same(incremental.restart_session_load(raw, _store(spark)), expected)


def test_shard_load_reads_the_export_only_before_the_first_merge(spark, sf0001, monkeypatch):
    raw = _raw(spark, sf0001).where(F.col("event_date") <= "20240305")
    read, merge, at_merge = spark.sparkContext.accumulator(0), incremental.merge_sessions, []

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    def noted(*args):
        at_merge.append(read.value)
        return merge(*args)

    monkeypatch.setattr(incremental, "merge_sessions", noted)
    incremental.restart_session_load(raw.where(counted("event_name")), _store(spark))
    assert len(at_merge) > 2
    assert 0 < at_merge[0] == read.value


def test_partitioned_table_prunes_dates(spark, sf0001):
    sessions = jobs.run_session_metrics(spark, sf0001)
    stored = incremental.write_partitioned_sessions(sessions, _store(spark))
    _same(stored, sessions)
    day = sessions.select("date").orderBy("date").first()[0]
    picked = stored.where(F.col("date") == F.lit(day))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(date" in plan
    _same(picked, sessions.where(F.col("date") == F.lit(day)))


def test_failed_write_leaves_previous_version(spark, sf0001):
    store = _store(spark)
    store.write(spark.range(3), "t")
    try:
        store.write(spark.range(3).withColumn("boom", F.raise_error(F.lit("stop"))), "t")
    except Exception:
        pass
    assert store.read("t").count() == 3
    assert store.read("t").columns == ["id"]


def test_partitioned_rewrite_touches_only_changed_dates(spark, sf0001):
    sessions = jobs.run_session_metrics(spark, sf0001).cache()
    store = _store(spark)
    incremental.write_partitioned_sessions(sessions, store)
    days = [r[0] for r in sessions.select("date").distinct().orderBy("date").collect()]
    changed_day, emptied_day = days[1], days[2]
    changed = sessions.where(F.col("date") != F.lit(emptied_day)).withColumn(
        "total_events", F.when(F.col("date") == F.lit(changed_day), F.col("total_events") + 1)
        .otherwise(F.col("total_events"))
    )
    rewritten = store.write_partitions(changed, "session_metrics_by_date", "date")
    assert rewritten == [str(changed_day)]
    stored = store.read("session_metrics_by_date")
    _same(stored.select(*changed.columns), changed)
    assert stored.where(F.col("date") == F.lit(emptied_day)).count() == 0
    assert store.write_partitions(changed, "session_metrics_by_date", "date") == []
    _same(store.read("session_metrics_by_date").select(*changed.columns), changed)
    sessions.unpersist()
