"""Ready-to-run jobs over an export folder.

Each job takes a SparkSession and the folder holding the export tables
(``web_events``, ``late_events`` and ``event_lines`` as Parquet) and returns its
result as a DataFrame. Jobs that store tables write them under a fresh folder
inside the session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as _dt

from clickstar.operators import (
    approx,
    audience,
    deliveries,
    dimensions,
    engagement,
    headline,
    journeys,
    marts,
    propensity,
    quality,
    reports,
    staging,
    traffic,
)
from clickstar.operators import sessions as sessions_ops
from clickstar.plans import build, event_table, incremental
from clickstar.sources import event_lines
from clickstar.sources import events as sources
from clickstar.sources.tables import TableStore, shared_root
from clickstar.streaming import common as stream_common
from clickstar.streaming import event_lines as stream_event_lines
from clickstar.streaming import hourly_clients as stream_hourly
from clickstar.streaming import page_views as stream_page_views
from clickstar.streaming import sessions as stream_sessions

EXPORT_TABLE = "web_events"
NEXT_DELIVERY_TABLE = "late_events"
FEED_TABLE = "event_lines"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def export(spark: SparkSession, root: str) -> DataFrame:
    """The daily export, all shards, with the fixed nested schema."""
    return sources.read_events(spark, table_path(root, EXPORT_TABLE))


def both_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The daily export and the next delivery read together as one export."""
    return sources.read_deliveries(
        spark, [table_path(root, EXPORT_TABLE), table_path(root, NEXT_DELIVERY_TABLE)]
    )


def keyed_export(spark: SparkSession, root: str) -> DataFrame:
    return staging.attach_session_keys(export(spark, root))


# -- staging -------------------------------------------------------------
def run_read_event_shards(spark: SparkSession, root: str) -> DataFrame:
    return sources.flat_event_rows(export(spark, root))


def run_session_key_pivot(spark: SparkSession, root: str) -> DataFrame:
    return staging.session_key_pivot(export(spark, root))


def run_attach_session_keys(spark: SparkSession, root: str) -> DataFrame:
    return sources.flat_event_rows(keyed_export(spark, root), extra=["ga_session_id", "ga_session_number"])


def run_explode_event_params(spark: SparkSession, root: str) -> DataFrame:
    return staging.explode_event_params(export(spark, root))


def run_flatten_event_context(spark: SparkSession, root: str) -> DataFrame:
    return staging.flatten_event_context(export(spark, root))


def run_normalize_event_times(spark: SparkSession, root: str) -> DataFrame:
    return staging.normalize_event_times(export(spark, root))


def run_flatten_events(spark: SparkSession, root: str) -> DataFrame:
    return sources.publish_view(staging.flatten_events(export(spark, root)), "flat_events")


# -- dimensions ----------------------------------------------------------
def run_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_date(export(spark, root))


def run_dim_device_category(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_device_category(export(spark, root))


def run_dim_location(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_location(export(spark, root))


# -- marts ---------------------------------------------------------------
def run_session_metrics(spark: SparkSession, root: str) -> DataFrame:
    return marts.session_metrics(export(spark, root))


def run_invalid_sessions(spark: SparkSession, root: str) -> DataFrame:
    return marts.invalid_sessions(export(spark, root))


def run_total_users(spark: SparkSession, root: str) -> DataFrame:
    return marts.total_users(export(spark, root))


def run_total_new_users(spark: SparkSession, root: str) -> DataFrame:
    return marts.total_new_users(export(spark, root))


def run_total_page_views(spark: SparkSession, root: str) -> DataFrame:
    return marts.total_page_views(export(spark, root))


def run_total_sessions_with_search(spark: SparkSession, root: str) -> DataFrame:
    return marts.total_sessions_with_search(export(spark, root))


def run_sessions_average_duration(spark: SparkSession, root: str) -> DataFrame:
    return marts.sessions_average_duration(export(spark, root))


def run_session_metrics_event_level(spark: SparkSession, root: str) -> DataFrame:
    return marts.session_metrics_event_level(export(spark, root))


# -- stored builds and loads -----------------------------------------------
FRESHNESS_AS_OF = _dt.datetime(2024, 5, 1, 8, 0, tzinfo=_dt.timezone.utc)


def new_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, shared_root(spark))


def late_delivery(spark: SparkSession, root: str) -> DataFrame:
    return sources.read_events(spark, table_path(root, NEXT_DELIVERY_TABLE))


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Replace the stored table ``name`` and return what was stored."""
    store = new_store(spark)
    store.write(table, name)
    return store.read(name)


def store_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_dim_date(spark, root), "dim_date")


def store_dim_device_category(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_dim_device_category(spark, root), "dim_device_category")


def store_dim_location(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_dim_location(spark, root), "dim_location")


def store_session_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_session_metrics(spark, root), "session_metrics")


def store_total_users(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_total_users(spark, root), "total_users")


def store_total_new_users(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_total_new_users(spark, root), "total_new_users")


def store_total_page_views(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_total_page_views(spark, root), "total_page_views")


def store_total_sessions_with_search(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_total_sessions_with_search(spark, root), "total_sessions_with_search")


def store_sessions_average_duration(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, run_sessions_average_duration(spark, root), "sessions_average_duration")


def lazy_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = export(spark, root)
    keyed = staging.attach_session_keys(raw)
    tables = build.build_dimensions_and_marts(raw, keyed)
    tables["session_metrics"] = marts.session_metrics(keyed)
    return tables


def run_full_build(spark: SparkSession, root: str) -> DataFrame:
    return build.full_build(export(spark, root), new_store(spark))


def run_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    build.full_build(export(spark, root), store)
    return build.daily_refresh(both_deliveries(spark, root), store)


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    build.full_build(export(spark, root), store)
    return store.read("quality_report")


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(lazy_tables(spark, root))


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(lazy_tables(spark, root))


def run_check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_relationships(lazy_tables(spark, root))


def run_check_expression(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_expression(lazy_tables(spark, root))


def run_check_freshness(spark: SparkSession, root: str) -> DataFrame:
    return quality.freshness(run_session_metrics(spark, root), FRESHNESS_AS_OF)


def run_high_water_mark_filter(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    target = incremental.load_sessions(export(spark, root), store)
    return incremental.high_water_mark_filter(both_deliveries(spark, root), target)


def run_session_upsert(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    existing = incremental.load_sessions(export(spark, root), store)
    batch = marts.session_metrics(late_delivery(spark, root))
    store.write(incremental.upsert(existing, batch), "session_metrics_merged")
    return store.read("session_metrics_merged")


def run_session_metrics_incremental(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    incremental.load_sessions(export(spark, root), store)
    return incremental.load_sessions(both_deliveries(spark, root), store)


def run_restart_session_load(spark: SparkSession, root: str) -> DataFrame:
    return incremental.restart_session_load(export(spark, root), new_store(spark))


def run_session_refresh_exact(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    web = export(spark, root)
    incremental.refresh_sessions(None, web, EXPORT_TABLE, store)
    return incremental.refresh_sessions(web, late_delivery(spark, root), NEXT_DELIVERY_TABLE, store)


def run_partitioned_session_table(spark: SparkSession, root: str) -> DataFrame:
    return incremental.write_partitioned_sessions(run_session_metrics(spark, root), new_store(spark))


def run_deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    store.write(deliveries.deduplicate_events(export(spark, root), late_delivery(spark, root)), "events_deduplicated")
    return sources.flat_event_rows(store.read("events_deduplicated"))


def run_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.late_arrivals(export(spark, root), late_delivery(spark, root))


# -- feed ingestion ----------------------------------------------------------
def feed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, FEED_TABLE))


def run_ingest_event_lines(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    good, bad = event_lines.parse_event_lines(feed(spark, root))
    store.write(bad, "event_lines_quarantine")
    event_table.append_delivery(store, good, FEED_TABLE)
    return event_lines.flat_good_lines(good)


def run_append_deliveries(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    good, bad = event_lines.parse_event_lines(feed(spark, root))
    store.write(bad, "event_lines_quarantine")
    return event_table.append_deliveries(
        store, {EXPORT_TABLE: export(spark, root), NEXT_DELIVERY_TABLE: late_delivery(spark, root), FEED_TABLE: good})


# -- analyses ----------------------------------------------------------------
def run_total_sessions(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_sessions(run_session_metrics(spark, root))


def run_headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return headline.headline_metrics(export(spark, root), run_session_metrics(spark, root))


def run_session_table_coverage(spark: SparkSession, root: str) -> DataFrame:
    return headline.session_table_coverage(export(spark, root))


def run_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    return journeys.revenue_attribution(export(spark, root))


def run_page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return journeys.page_transitions(export(spark, root))


def run_traffic_attribution(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_attribution(export(spark, root))


def run_metrics_by_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.metrics_by_traffic(keyed_export(spark, root))


def run_duration_by_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.duration_by_traffic(keyed_export(spark, root))


def _star(spark: SparkSession, root: str):
    raw = export(spark, root)
    sessions = marts.session_metrics(raw)
    return sessions, dimensions.dim_date(raw), dimensions.dim_device_category(raw)


def run_star_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.star_rollup(*_star(spark, root))


def run_sessions_by_month_device(spark: SparkSession, root: str) -> DataFrame:
    return reports.sessions_by_month_device(*_star(spark, root))


def run_revenue_by_week_country(spark: SparkSession, root: str) -> DataFrame:
    sessions, dim_date, _ = _star(spark, root)
    return reports.revenue_by_week_country(sessions, dim_date)


def run_client_session_metrics(spark: SparkSession, root: str) -> DataFrame:
    return sessions_ops.client_session_metrics(keyed_export(spark, root))


def run_bounce_rate(spark: SparkSession, root: str) -> DataFrame:
    return sessions_ops.bounce_rate(keyed_export(spark, root))


def run_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return sessions_ops.conversion_rate(keyed_export(spark, root))


def run_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    return sessions_ops.purchase_funnel(keyed_export(spark, root))


def run_landing_pages(spark: SparkSession, root: str) -> DataFrame:
    return sessions_ops.landing_pages(keyed_export(spark, root))


def run_sessionize_by_inactivity(spark: SparkSession, root: str) -> DataFrame:
    return sessions_ops.sessionize_by_inactivity(export(spark, root))


def run_session_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    keyed = keyed_export(spark, root)
    return sessions_ops.session_id_collisions(keyed, marts.session_metrics(keyed))


def run_session_engagement(spark: SparkSession, root: str) -> DataFrame:
    return engagement.session_engagement(keyed_export(spark, root))


def run_channel_grouping(spark: SparkSession, root: str) -> DataFrame:
    return engagement.channel_grouping(keyed_export(spark, root))


def run_scroll_depth(spark: SparkSession, root: str) -> DataFrame:
    return engagement.scroll_depth(keyed_export(spark, root))


def run_exit_pages(spark: SparkSession, root: str) -> DataFrame:
    return engagement.exit_pages(keyed_export(spark, root))


def run_session_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    return engagement.session_gap_histogram(export(spark, root))


def run_engaged_session_definition(spark: SparkSession, root: str) -> DataFrame:
    return engagement.engaged_session_definition(keyed_export(spark, root))


def run_user_ltv_by_first_channel(spark: SparkSession, root: str) -> DataFrame:
    return engagement.user_ltv_by_first_channel(export(spark, root))


def run_page_views_per_session(spark: SparkSession, root: str) -> DataFrame:
    return reports.page_views_per_session(keyed_export(spark, root))


def run_search_session_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_session_share(keyed_export(spark, root))


def run_new_user_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_user_share(export(spark, root))


def run_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_pages(export(spark, root))


def run_duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_transactions(export(spark, root))


def run_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_terms(keyed_export(spark, root))


def run_identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    return audience.identity_stitching(export(spark, root))


def run_stitched_daily_users(spark: SparkSession, root: str) -> DataFrame:
    raw = export(spark, root)
    return audience.stitched_daily_users(raw, audience.identity_stitching(raw))


def run_client_summary(spark: SparkSession, root: str) -> DataFrame:
    return audience.client_summary(keyed_export(spark, root))


def run_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return audience.weekly_retention(export(spark, root))


def run_rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    return audience.rolling_active_users(export(spark, root))


def run_automated_clients(spark: SparkSession, root: str) -> DataFrame:
    return audience.automated_clients(export(spark, root))


def run_approx_total_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_total_users(export(spark, root))


def run_approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_duration_quantiles(run_session_metrics(spark, root))


def run_approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_pages(export(spark, root))


def run_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    return propensity.purchase_propensity(export(spark, root))


# -- streams -----------------------------------------------------------------
def _checkpoint(store: TableStore, name: str) -> str:
    return f"{store.root}/_checkpoints/{name}"


def run_stream_page_views(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    source = stream_common.stream_events(spark, root, f"{EXPORT_TABLE}.parquet")
    return stream_page_views.maintain_page_views(spark, source, store, _checkpoint(store, "page_views"))


def run_stream_session_metrics(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    source = stream_common.stream_events(spark, root, f"{{{EXPORT_TABLE},{NEXT_DELIVERY_TABLE}}}.parquet")
    return stream_sessions.maintain_sessions(spark, source, store, _checkpoint(store, "sessions"))


def run_stream_ingest_event_lines(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    lines = stream_event_lines.stream_lines(spark, root, f"{FEED_TABLE}.parquet")
    good, _ = stream_event_lines.ingest(
        spark, lines, store.table_path("events_intraday"), store.table_path("event_lines_quarantine"),
        _checkpoint(store, "event_lines"),
    )
    return good


def run_stream_hourly_active_clients(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark)
    source = stream_common.stream_events(spark, root, f"{EXPORT_TABLE}.parquet")
    return stream_hourly.maintain_hourly_clients(spark, source, store, _checkpoint(store, "hourly_clients"))
