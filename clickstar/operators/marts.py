"""The session fact table and the daily audience marts.

Inputs are event rows in the nested export shape: ``raw`` rows, or ``keyed``
rows from :func:`clickstar.operators.staging.attach_session_keys`, which carry
``ga_session_id`` and ``ga_session_number`` and repeat an event once per key
match. Marts that read session keys take either: raw rows are narrowed to the
columns the mart needs and get their keys then, so the join never moves nested
parameters. Each mart reproduces the result of grouping the flat view (one row per
parameter entry), but explodes only the entries it needs, or none:

* measures counted "per flat row" are weighted by the number of matching
  entries instead of multiplying rows;
* distinct counts explode distinct keys only;
* marts that do not read session keys take raw rows and skip the join.

Parameter-name groupings keep the model's meaning: ``traffic_source`` is the
parameter's name (``source``), never its value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions import (
    micros_to_ts,
    param_keys,
    params_with_keys,
    parse_event_date,
    utc_day_from_micros,
    whole_seconds_between,
)
from clickstar.operators.staging import attach_session_keys
from clickstar.schema import PAGE_VIEW, PURCHASE, SEARCH_RESULTS, SESSION_COLUMNS, SLICE, TRAFFIC_KEYS

_SLICE_PATHS = {
    "device_category": "device.category",
    "geo_country": "geo.country",
    "geo_region": "geo.region",
    "geo_city": "geo.city",
}


def slice_columns() -> list:
    """Device category and location, lifted from the nested context."""
    return [F.col(_SLICE_PATHS[c]).alias(c) for c in SLICE]


def _utc_day() -> F.Column:
    return utc_day_from_micros(F.col("event_timestamp"))


def _narrow_keyed(events: DataFrame, columns: list, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``columns`` of the events that ``keep`` leaves, with session keys. Keyed
    events bring theirs; raw ones are joined with them once they are narrow."""
    own = [c for c in ("ga_session_id", "ga_session_number") if c in events.columns]
    rows = keep(events.select(*own, "event_timestamp", "user_pseudo_id", *columns))
    return rows if own else attach_session_keys(events, rows)


def traffic_rows(events: DataFrame, *columns: str, traffic_keys=TRAFFIC_KEYS) -> DataFrame:
    """The events that session figures count, without their parameters: what
    :func:`sessions_of` reads of them, ``columns``, and their weight ``w``, the number
    of traffic entries. Session keys are not attached."""
    weight = F.coalesce(F.size(params_with_keys("event_params", traffic_keys)), F.lit(0))
    wanted = ["event_timestamp", "user_pseudo_id", *columns, *slice_columns(), "event_name", "event_value_in_usd", weight.alias("w")]
    return events.select(*wanted).where(F.col("w") > 0)


def session_groups(events: DataFrame, traffic_keys=TRAFFIC_KEYS) -> DataFrame:
    """Aggregates per (id, number, device, location) over the traffic-parameter
    rows of events with a session id. Every flat row counts, so an event with
    three traffic entries weighs three."""
    own = [c for c in ("ga_session_id", "ga_session_number") if c in events.columns]
    rows = traffic_rows(events, *own, traffic_keys=traffic_keys)
    keyed = rows if own else attach_session_keys(events, rows)
    return _aggregate_sessions(keyed.where(F.col("ga_session_id").isNotNull()))


def _aggregate_sessions(base: DataFrame) -> DataFrame:
    keys = ["ga_session_id", "ga_session_number", *SLICE]
    return base.groupBy(*keys).agg(
        F.count_distinct("user_pseudo_id").alias("total_users"),
        F.sum("w").cast("long").alias("total_events"),
        F.sum(F.when(F.col("event_name") == PURCHASE, F.col("w")).otherwise(0)).cast("long").alias("total_purchases"),
        F.coalesce(F.sum(F.col("event_value_in_usd") * F.col("w")), F.lit(0.0)).alias("total_revenue"),
        F.min("event_timestamp").alias("_start"),
        F.max("event_timestamp").alias("_end"),
    )


def _valid_sessions(groups: DataFrame) -> DataFrame:
    """Drop every id that falls in more than one group; shape the fact row."""
    per_id = Window.partitionBy("ga_session_id")
    start, end = micros_to_ts(F.col("_start")), micros_to_ts(F.col("_end"))
    return (
        groups.withColumn("_groups", F.count(F.lit(1)).over(per_id))
        .where(F.col("_groups") == 1)
        .select(
            "ga_session_id",
            "ga_session_number",
            *SLICE,
            "total_users",
            "total_events",
            "total_purchases",
            "total_revenue",
            start.alias("session_start"),
            end.alias("session_end"),
            whole_seconds_between(start, end).alias("session_duration_seconds"),
            utc_day_from_micros(F.col("_start")).alias("date"),
        )
        .select(*SESSION_COLUMNS)
    )


def sessions_of(rows: DataFrame) -> DataFrame:
    """:func:`session_metrics` of :func:`traffic_rows` that have a session id."""
    return _valid_sessions(_aggregate_sessions(rows))


def session_metrics(events: DataFrame, traffic_keys=TRAFFIC_KEYS) -> DataFrame:
    """One row per valid session over its traffic-parameter rows: distinct
    clients, rows, purchase rows, revenue (0 if none), start, end, whole seconds
    between them and the UTC day of the start. An id whose rows disagree on
    number, device or location is dropped; clients sharing an id and all five
    values merge."""
    return _valid_sessions(session_groups(events, traffic_keys))


def invalid_sessions(events: DataFrame, traffic_keys=TRAFFIC_KEYS) -> DataFrame:
    """Ids falling in more than one session group, with their group count."""
    return (
        session_groups(events, traffic_keys)
        .groupBy("ga_session_id")
        .agg(F.count(F.lit(1)).alias("group_count"))
        .where(F.col("group_count") > 1)
    )


def session_metrics_event_level(events: DataFrame) -> DataFrame:
    """The session table with every event of the session counted once, whatever
    its parameters; grouping and validity as in :func:`session_metrics`."""
    rows = _narrow_keyed(events, [*slice_columns(), "event_name", "event_value_in_usd", F.lit(1).alias("w")])
    return _valid_sessions(_aggregate_sessions(rows.where(F.col("ga_session_id").isNotNull())))


def total_users(events: DataFrame, traffic_keys=TRAFFIC_KEYS) -> DataFrame:
    """Distinct clients per (exported day, device, location, traffic parameter
    name). Reads raw or keyed rows; session keys are not needed."""
    names = F.array_distinct(param_keys(params_with_keys("event_params", traffic_keys)))
    rows = events.select(
        parse_event_date(F.col("event_date")).alias("event_date"),
        *slice_columns(),
        F.explode(names).alias("traffic_source"),
        "user_pseudo_id",
    )
    return rows.groupBy("event_date", *SLICE, "traffic_source").agg(
        F.count_distinct("user_pseudo_id").alias("total_user_ct")
    )


def total_new_users(events: DataFrame) -> DataFrame:
    """Distinct clients with an event at exactly their first-touch instant, per
    (device, location, any parameter name or null, UTC day)."""
    rows = events.where(F.col("event_timestamp") == F.col("user_first_touch_timestamp")).select(
        *slice_columns(),
        F.explode_outer(F.array_distinct(param_keys("event_params"))).alias("traffic_source"),
        _utc_day().alias("event_date"),
        "user_pseudo_id",
    )
    return rows.groupBy(*SLICE, "traffic_source", "event_date").agg(
        F.count_distinct("user_pseudo_id").alias("new_users_ct")
    )


def total_page_views(events: DataFrame) -> DataFrame:
    """Page-view rows of the flat view per (UTC day, device, location, parameter
    name): a view counts once per entry it carries and per key match."""
    columns = [*slice_columns(), "event_name", param_keys("event_params").alias("names")]
    views = _narrow_keyed(events, columns, lambda found: found.where(F.col("event_name") == PAGE_VIEW))
    rows = views.select(_utc_day().alias("event_date"), *SLICE, F.explode_outer("names").alias("params_key"))
    return (
        rows.groupBy("event_date", *SLICE, "params_key")
        .agg(F.count(F.lit(1)).alias("page_views_ct"))
        .select("event_date", *SLICE, F.col("params_key").alias("traffic_source"), "params_key", "page_views_ct")
    )


def total_sessions_with_search(events: DataFrame) -> DataFrame:
    """Distinct sessions with a search-results event per (UTC day, device,
    location, parameter name of the search event). Groups without a search are
    absent."""
    columns = [*slice_columns(), "event_name", F.array_distinct(param_keys("event_params")).alias("names")]
    searches = _narrow_keyed(events, columns, lambda found: found.where(F.col("event_name") == SEARCH_RESULTS))
    rows = searches.where(F.col("ga_session_id").isNotNull()).select(
        _utc_day().alias("event_date"), *SLICE, F.explode_outer("names").alias("traffic_source"), "ga_session_id"
    )
    return rows.groupBy("event_date", *SLICE, "traffic_source").agg(
        F.count_distinct("ga_session_id").alias("total_sessions_with_search_ct")
    )


def session_pieces(events: DataFrame) -> DataFrame:
    """Per (session id, UTC day, device, location): first and last instant and
    the whole seconds between them. A session crossing UTC midnight or changing
    device or location splits into pieces."""
    rows = _narrow_keyed(events, slice_columns()).where(F.col("ga_session_id").isNotNull()).select(
        "ga_session_id", _utc_day().alias("event_date"), *SLICE, "event_timestamp"
    )
    pieces = rows.groupBy("ga_session_id", "event_date", *SLICE).agg(
        F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last")
    )
    return pieces.withColumn(
        "span_seconds",
        whole_seconds_between(micros_to_ts(F.col("_first")), micros_to_ts(F.col("_last"))),
    )


def sessions_average_duration(events: DataFrame) -> DataFrame:
    """Unweighted mean piece length in seconds per (UTC day, device, location).
    Invalid sessions are kept; a one-instant piece counts 0."""
    return (
        session_pieces(events)
        .groupBy("event_date", *SLICE)
        .agg(F.avg("span_seconds").alias("avg_session_duration_seconds"))
    )
