"""Build and refresh the nine star-schema tables.

The session-key join is the one event-sized shuffle the marts share, so a build
stores its result once (narrowed to the columns the marts read) as an
intermediate table and every mart reads it back; this also cuts the lineage
between the marts and the export scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators import dimensions, marts, quality, staging
from clickstar.plans import incremental
from clickstar.sources.events import publish_view
from clickstar.sources.tables import TableStore

# Raw columns the marts and dimensions read from session-keyed events.
MART_INPUT_COLUMNS = [
    "event_date",
    "event_timestamp",
    "event_name",
    "event_params",
    "event_value_in_usd",
    "user_pseudo_id",
    "user_first_touch_timestamp",
    "device",
    "geo",
    "ga_session_id",
    "ga_session_number",
]

AGGREGATE_MARTS = (
    "total_users",
    "total_new_users",
    "total_page_views",
    "total_sessions_with_search",
    "sessions_average_duration",
)
TABLES = ("dim_date", "dim_device_category", "dim_location", "session_metrics", *AGGREGATE_MARTS)


def store_keyed_events(raw: DataFrame, store: TableStore, name: str = "stg_keyed_events") -> DataFrame:
    """Attach session keys once, store the narrowed result, and read it back. The
    marts read the names of parameters only, so their values are left out. Keys are
    attached to the events as exported: nearly all of those hold their own keys and
    aren't shuffled."""
    names = F.transform("event_params", lambda p: F.struct(p["key"].alias("key"))).alias("event_params")
    keyed = staging.attach_session_keys(raw).select(*[names if c == "event_params" else c for c in MART_INPUT_COLUMNS])
    store.write(keyed, name)
    return store.read(name)


def build_dimensions_and_marts(raw: DataFrame, keyed: DataFrame) -> dict[str, DataFrame]:
    """The three dimensions and the five aggregate marts, each by its own rule."""
    return {
        "dim_date": dimensions.dim_date(raw),
        "dim_device_category": dimensions.dim_device_category(raw),
        "dim_location": dimensions.dim_location(raw),
        "total_users": marts.total_users(keyed),
        "total_new_users": marts.total_new_users(keyed),
        "total_page_views": marts.total_page_views(keyed),
        "total_sessions_with_search": marts.total_sessions_with_search(keyed),
        "sessions_average_duration": marts.sessions_average_duration(keyed),
    }


def row_counts(store: TableStore, tables=TABLES) -> DataFrame:
    """(table_name, row_count) of each stored table, read back from storage."""
    out = None
    for t in tables:
        part = store.read(t).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def run_quality(store: TableStore) -> DataFrame:
    """Run the declared checks over the stored tables and store the report.
    Failing checks are reported, never raised."""
    tables = {t: store.read(t) for t in TABLES}
    store.write(quality.quality_report(tables), "quality_report")
    return store.read("quality_report")


def full_build(raw: DataFrame, store: TableStore) -> DataFrame:
    """First full run over an export: the flat view is published (not stored),
    the nine tables are stored, each replacing any earlier copy, and the declared
    checks run over them. Returns the stored row counts."""
    publish_view(staging.flatten_events(raw), "flat_events")
    keyed = store_keyed_events(raw, store)
    tables = build_dimensions_and_marts(raw, keyed)
    tables["session_metrics"] = marts.session_metrics(keyed)
    store.write_many(tables)
    run_quality(store)
    return row_counts(store)


def daily_refresh(all_raw: DataFrame, store: TableStore, as_of: dt.datetime | None = None) -> DataFrame:
    """Scheduled run after a new delivery: dimensions and aggregate marts are
    rebuilt over every delivered event, the session table is loaded
    incrementally past its high-water mark, then the declared checks and the
    freshness check run. ``all_raw`` is every delivered event read together."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    publish_view(staging.flatten_events(all_raw), "flat_events")
    keyed = store_keyed_events(all_raw, store)
    store.write_many(build_dimensions_and_marts(all_raw, keyed))
    incremental.load_sessions(all_raw, store)
    run_quality(store)
    store.write(quality.freshness(store.read("session_metrics"), as_of), "freshness")
    return row_counts(store)
