"""Approximate versions of costly exact aggregates.

Distinct counts use HyperLogLog++ sketches and quantiles a bounded-rank-error
summary, and heavy-hitter pages a frequent-items sketch. All are merged map-side
before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions import params_with_keys, param_keys, parse_event_date
from clickstar.operators.marts import slice_columns
from clickstar.operators.reports import page_of_view
from clickstar.schema import PAGE_VIEW, SLICE, TRAFFIC_KEYS


def approx_total_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The total_users groups with HyperLogLog++ distinct-client estimates of
    relative standard deviation ``rsd``."""
    names = F.array_distinct(param_keys(params_with_keys("event_params", TRAFFIC_KEYS)))
    rows = events.select(
        parse_event_date(F.col("event_date")).alias("event_date"),
        *slice_columns(),
        F.explode(names).alias("traffic_source"),
        "user_pseudo_id",
    )
    return rows.groupBy("event_date", *SLICE, "traffic_source").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("approx_user_ct")
    )


def approx_duration_quantiles(sessions: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Exact session counts and approximate 50th, 90th and 99th percentile
    durations per (date, device); each quantile is a duration of the group with
    rank error at most 1 / ``accuracy``."""
    agg = sessions.groupBy("date", "device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("session_duration_seconds", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "date",
        "device_category",
        "sessions",
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_top_pages(raw: DataFrame, min_share: float = 0.01, error_share: float = 0.005) -> DataFrame:
    """Every page with at least ``min_share`` of all page views, and none below
    ``min_share - error_share``, with a view estimate within ``error_share`` of
    the total. One frequent-items sketch, merged map-side, tracks enough pages to
    be off by less than half of ``error_share``."""
    views = raw.where(F.col("event_name") == PAGE_VIEW).select(page_of_view().alias("page"))
    least = min_share - error_share / 2
    most_pages, tracked = math.ceil(2 / least), math.ceil(8 / error_share)
    found = views.where(F.col("page").isNotNull()).agg(
        F.expr(f"approx_top_k(page, {most_pages}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    pages = found.select("total", F.explode("top").alias("one"))
    return pages.where(F.col("one.count") >= least * F.col("total")).select(
        F.col("one.item").alias("page_location"), F.col("one.count").cast("long").alias("est_views"))
