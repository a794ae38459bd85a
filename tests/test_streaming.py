"""Streams give their batch results for any micro-batch split and across a
restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import marts, staging
from clickstar.sources import TableStore, read_events, shared_root
from clickstar.sources.event_lines import flat_good_lines, parse_event_lines
from clickstar.streaming import event_lines, hourly_clients, page_views, sessions
from clickstar.streaming.common import stream_events


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _split(src: str, folder: str, pieces: int, start: int = 0, stop: int | None = None, prefix: str = "part"):
    """Copy rows of ``src`` in stored order into ``pieces`` files; write pieces
    [start, stop) only."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // pieces for i in range(pieces + 1)]
    for i in range(start, pieces if stop is None else stop):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_page_views_stream_matches_batch_across_restart(spark, sf0001):
    folder = _scratch()
    src = os.path.join(sf0001, "web_events.parquet")
    store = TableStore(spark, shared_root(spark))
    ckpt = f"{store.root}/_checkpoints/pv"
    _split(src, folder, 5, 0, 2)
    page_views.maintain_page_views(spark, stream_events(spark, folder, max_files_per_trigger=1), store, ckpt)
    _split(src, folder, 5, 2, 5)
    got = page_views.maintain_page_views(spark, stream_events(spark, folder, max_files_per_trigger=1), store, ckpt)
    _same(got, jobs.run_total_page_views(spark, sf0001))


def test_session_stream_equals_rebuild_over_both_deliveries(spark, sf0001):
    folder = _scratch()
    _split(os.path.join(sf0001, "web_events.parquet"), folder, 3, prefix="a")
    _split(os.path.join(sf0001, "late_events.parquet"), folder, 2, prefix="b")
    store = TableStore(spark, shared_root(spark))
    got = sessions.maintain_sessions(
        spark, stream_events(spark, folder, max_files_per_trigger=2), store, f"{store.root}/_checkpoints/s"
    )
    both = jobs.both_deliveries(spark, sf0001)
    _same(got, marts.session_metrics(staging.attach_session_keys(both)))


def test_hourly_clients_stream_counts_distinct_clients(spark, sf0001):
    folder = _scratch()
    _split(os.path.join(sf0001, "web_events.parquet"), folder, 4)
    store = TableStore(spark, shared_root(spark))
    got = hourly_clients.maintain_hourly_clients(
        spark, stream_events(spark, folder, max_files_per_trigger=1), store, f"{store.root}/_checkpoints/h"
    )
    raw = read_events(spark, os.path.join(sf0001, "web_events.parquet")).where(F.col("user_pseudo_id").isNotNull())
    hour = F.timestamp_micros(F.floor(F.col("event_timestamp") / 3_600_000_000) * 3_600_000_000)
    want = raw.groupBy(hour.alias("window_start")).agg(F.count_distinct("user_pseudo_id").alias("clients"))
    _same(got.select("window_start", "clients"), want)
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_feed_stream_loads_every_line_once_across_restart(spark, odd):
    folder = _scratch()
    src = os.path.join(odd, "event_lines.parquet")
    store = TableStore(spark, shared_root(spark))
    args = (store.table_path("events"), store.table_path("quarantine"), f"{store.root}/_checkpoints/f")
    _split(src, folder, 3, 0, 1)
    event_lines.ingest(spark, event_lines.stream_lines(spark, folder), *args)
    _split(src, folder, 3, 1, 3)
    good, bad = event_lines.ingest(spark, event_lines.stream_lines(spark, folder), *args)
    want_good, want_bad = parse_event_lines(spark.read.parquet(src))
    _same(good, flat_good_lines(want_good))
    _same(bad, want_bad)


def _in_folders(spark, src: str, tables: list[str]) -> str:
    """A copy of the tables in which each is a folder of several files."""
    folder = _scratch()
    for table in tables:
        spark.read.parquet(f"{src}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_hourly_clients_stream_reads_a_table_stored_as_a_folder(spark, sf0001):
    folder = _in_folders(spark, sf0001, ["web_events"])
    _same(jobs.run_stream_hourly_active_clients(spark, folder), jobs.run_stream_hourly_active_clients(spark, sf0001))


def test_feed_stream_reads_a_table_stored_as_a_folder(spark, sf0001):
    folder = _in_folders(spark, sf0001, ["event_lines"])
    _same(jobs.run_stream_ingest_event_lines(spark, folder), jobs.run_ingest_event_lines(spark, sf0001))


def test_page_view_stream_reads_a_table_stored_as_a_folder(spark, sf0001):
    folder = _in_folders(spark, sf0001, ["web_events"])
    _same(jobs.run_stream_page_views(spark, folder), jobs.run_total_page_views(spark, sf0001))


def test_session_stream_reads_tables_stored_as_folders(spark, sf0001):
    folder = _in_folders(spark, sf0001, ["web_events", "late_events"])
    want = marts.session_metrics(jobs.both_deliveries(spark, sf0001))
    _same(jobs.run_stream_session_metrics(spark, folder), want)
