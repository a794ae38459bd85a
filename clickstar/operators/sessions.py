"""Sessions keyed by client and session id, and the rates built on them.

The exported session id is the session's start in epoch seconds, so different
clients can share one. Keying sessions by (client, id) keeps them apart; these
operators read session-keyed events (one row per event and key match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions import (
    first_param,
    micros_to_ts,
    utc_day_from_micros,
    whole_seconds_between,
)
from clickstar.operators.marts import slice_columns
from clickstar.schema import PAGE_VIEW, PURCHASE, RAW_COLUMNS, SESSION_ID_KEY, SLICE

CLIENT_SESSION = ["user_pseudo_id", "ga_session_id"]
ENGAGED_KEY = "session_engaged"
# Shop funnel steps, in order.
FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def _client_rows(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())


def engaged_flag() -> F.Column:
    """The event carries session_engaged as string '1' or integer 1."""
    return F.coalesce(
        F.exists(
            "event_params",
            lambda p: (p["key"] == ENGAGED_KEY)
            & ((p["value"]["string_value"] == "1") | (p["value"]["int_value"] == 1)),
        ),
        F.lit(False),
    )


def client_sessions(keyed: DataFrame) -> DataFrame:
    """One row per (client, session id): start, platform (smallest seen),
    engaged, converted, and funnel-step flags."""
    rows = _client_rows(keyed).select(
        *CLIENT_SESSION,
        "event_timestamp",
        "platform",
        "event_name",
        engaged_flag().alias("_engaged"),
    )
    return rows.groupBy(*CLIENT_SESSION).agg(
        F.min("event_timestamp").alias("_start"),
        F.min("platform").alias("platform"),
        F.max("_engaged").alias("engaged"),
        F.max(F.col("event_name") == PURCHASE).alias("converted"),
        *[F.max(F.col("event_name") == s).alias(f"_has_{s}") for s in FUNNEL_STEPS],
    ).withColumn("start_date", utc_day_from_micros(F.col("_start")))


def bounce_rate(keyed: DataFrame) -> DataFrame:
    """Sessions, never-engaged sessions and their share per (UTC day of session
    start, platform)."""
    s = client_sessions(keyed)
    return (
        s.groupBy("start_date", "platform")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(~F.col("engaged")).cast("long").alias("bounced_sessions"))
        .withColumn("bounce_rate", F.col("bounced_sessions") / F.col("sessions"))
    )


def purchase_revenue(keyed: DataFrame) -> DataFrame:
    """Per (client, session id): revenue of its distinct purchase events, an
    identical repeated row counted once."""
    purchases = _client_rows(keyed).where(F.col("event_name") == PURCHASE).select(*RAW_COLUMNS, "ga_session_id")
    return purchases.distinct().groupBy(*CLIENT_SESSION).agg(F.sum("event_value_in_usd").alias("_revenue"))


def conversion_rate(keyed: DataFrame) -> DataFrame:
    """Sessions, converted sessions, their share and purchase revenue per (UTC
    day of session start, platform)."""
    s = client_sessions(keyed).join(purchase_revenue(keyed), CLIENT_SESSION, "left")
    return (
        s.groupBy("start_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("converted")).cast("long").alias("converted_sessions"),
            F.coalesce(F.sum(F.when(F.col("converted"), F.col("_revenue"))), F.lit(0.0)).alias("revenue"),
        )
        .select(
            "start_date",
            "platform",
            "sessions",
            "converted_sessions",
            (F.col("converted_sessions") / F.col("sessions")).alias("conversion_rate"),
            "revenue",
        )
    )


def purchase_funnel(keyed: DataFrame) -> DataFrame:
    """Sessions reaching each funnel step per UTC day of session start: a
    session reaches step k when it has an event of every step up to k, in any
    order. Every day with a session gets all four steps."""
    s = client_sessions(keyed)
    reached = []
    cond = F.lit(True)
    for step in FUNNEL_STEPS:
        cond = cond & F.col(f"_has_{step}")
        reached.append(F.count_if(cond).cast("long"))
    per_day = s.groupBy("start_date").agg(*[r.alias(f"_s{i + 1}") for i, r in enumerate(reached)])
    stack = ", ".join(f"{i + 1}L, '{name}', _s{i + 1}" for i, name in enumerate(FUNNEL_STEPS))
    return per_day.selectExpr("start_date", f"stack({len(FUNNEL_STEPS)}, {stack}) as (step, step_name, sessions)")


def landing_pages(keyed: DataFrame) -> DataFrame:
    """Sessions, bounces and conversions per landing page: the page_location of
    the session's earliest page view (smallest page text at a tie). Sessions
    without a page view are skipped."""
    views = _client_rows(keyed).where(F.col("event_name") == PAGE_VIEW).select(
        *CLIENT_SESSION,
        "event_timestamp",
        first_param("event_params", "page_location")["value"]["string_value"].alias("page"),
    )
    # Nulls sort first in a struct; a missing page loses a tie to a real one.
    landing = views.groupBy(*CLIENT_SESSION).agg(
        F.min(F.struct("event_timestamp", F.col("page").isNull().alias("_missing"), "page")).alias("_first")
    ).select(*CLIENT_SESSION, F.col("_first.page").alias("landing_page"))
    s = client_sessions(keyed).join(landing, CLIENT_SESSION, "inner")
    return s.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(~F.col("engaged")).cast("long").alias("bounced_sessions"),
        F.count_if(F.col("converted")).cast("long").alias("converted_sessions"),
    )


def client_session_metrics(keyed: DataFrame) -> DataFrame:
    """Sessions keyed by (client, id), so clients sharing an id are neither
    merged nor dropped. Device and location come from the earliest event (ties
    to the smallest values, nulls first); changed_context tells whether number,
    device or location took more than one value, null counting as a value."""
    rows = _client_rows(keyed).select(
        *CLIENT_SESSION, "ga_session_number", *slice_columns(), "event_name", "event_value_in_usd", "event_timestamp"
    )
    context = ["ga_session_number", *SLICE]

    def varies(c: str) -> F.Column:
        has_null = F.count_if(F.col(c).isNull()) > 0
        has_value = F.count(F.col(c)) > 0
        return (F.min(c) != F.max(c)) | (has_null & has_value)

    changed = None
    for c in context:
        changed = varies(c) if changed is None else changed | varies(c)
    agg = rows.groupBy(*CLIENT_SESSION).agg(
        F.max("ga_session_number").alias("ga_session_number"),
        F.min(F.struct("event_timestamp", *SLICE)).alias("_first"),
        F.coalesce(changed, F.lit(False)).alias("changed_context"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_name") == PURCHASE).cast("long").alias("total_purchases"),
        F.coalesce(F.sum("event_value_in_usd"), F.lit(0.0)).alias("total_revenue"),
        F.min("event_timestamp").alias("_start"),
        F.max("event_timestamp").alias("_end"),
    )
    start, end = micros_to_ts(F.col("_start")), micros_to_ts(F.col("_end"))
    return agg.select(
        *CLIENT_SESSION,
        "ga_session_number",
        *[F.col(f"_first.{c}").alias(c) for c in SLICE],
        "changed_context",
        "total_events",
        "total_purchases",
        "total_revenue",
        start.alias("session_start"),
        end.alias("session_end"),
        whole_seconds_between(start, end).alias("session_duration_seconds"),
        utc_day_from_micros(F.col("_start")).alias("date"),
    )


def session_id_collisions(keyed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Session ids carried by events of more than one client, with the events
    carrying them and whether the session table kept the id."""
    rows = keyed.where(F.col("ga_session_id").isNotNull())
    shared = rows.groupBy("ga_session_id").agg(
        F.count_distinct("user_pseudo_id").alias("clients"), F.count(F.lit(1)).alias("events")
    ).where(F.col("clients") > 1)
    kept = sessions.select("ga_session_id").distinct().withColumn("in_session_metrics", F.lit(True))
    return shared.join(kept, "ga_session_id", "left").select(
        "ga_session_id", "clients", "events", F.coalesce(F.col("in_session_metrics"), F.lit(False)).alias(
            "in_session_metrics"
        )
    )


# -- sessions rebuilt from inactivity ----------------------------------------
INACTIVITY_MICROS = 30 * 60 * 1_000_000
_BUCKET_MICROS = 3_600 * 1_000_000


def previous_instants(rows: DataFrame) -> DataFrame:
    """One row per (client, distinct instant) of rows with a client: the events
    at that instant (``_events``), its hour bucket (``_bucket``) and the client's
    previous instant (``_prev``, null for the first).

    A client can hold a large share of all events, so no step orders a whole
    client in one task: instants are reduced per (client, instant) with a
    partial aggregate, each instant's predecessor is found inside its (client,
    hour) bucket, and a bucket's first instant takes the previous bucket's last
    one from a per-bucket summary (one row per client and hour)."""
    instants = (
        rows.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id", "event_timestamp")
        .agg(F.count(F.lit(1)).alias("_events"))
        .withColumn("_bucket", F.floor(F.col("event_timestamp") / _BUCKET_MICROS))
    )
    by_client = Window.partitionBy("user_pseudo_id").orderBy("_bucket")
    buckets = instants.groupBy("user_pseudo_id", "_bucket").agg(
        F.max("event_timestamp").alias("_bmax")
    ).withColumn("_prev_bucket_max", F.lag("_bmax").over(by_client))
    in_bucket = Window.partitionBy("user_pseudo_id", "_bucket").orderBy("event_timestamp")
    return instants.join(
        buckets.select("user_pseudo_id", "_bucket", "_prev_bucket_max"), ["user_pseudo_id", "_bucket"]
    ).withColumn(
        "_prev", F.coalesce(F.lag("event_timestamp").over(in_bucket), F.col("_prev_bucket_max"))
    ).drop("_prev_bucket_max")


def sessionize_by_inactivity(raw: DataFrame, gap_micros: int = INACTIVITY_MICROS) -> DataFrame:
    """Sessions per client from event times alone: a new session starts at the
    first event and after every gap longer than ``gap_micros``; events at one
    instant stay together. Exported ids found inside each rebuilt session are
    counted for comparison.

    A client can hold a large share of all events, so no step orders a whole
    client in one task: instants are first reduced per (client, instant), the
    gap to the previous instant is found inside (client, hour) buckets with the
    hour's predecessor taken from a small per-bucket summary, and session
    numbers come from per-bucket boundary counts plus a running count inside the
    bucket."""
    rows = raw.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "event_timestamp",
        F.transform(
            F.filter("event_params", lambda p: p["key"] == SESSION_ID_KEY), lambda p: p["value"]["int_value"]
        ).alias("_ids"),
    )
    by_client = Window.partitionBy("user_pseudo_id").orderBy("_bucket")
    in_bucket = Window.partitionBy("user_pseudo_id", "_bucket").orderBy("event_timestamp")
    marked = (
        previous_instants(rows)
        .withColumn("_new", (F.col("_prev").isNull() | ((F.col("event_timestamp") - F.col("_prev")) > gap_micros)))
        .withColumn("_new_in_bucket", F.sum(F.col("_new").cast("long")).over(in_bucket))
    )
    bucket_starts = marked.groupBy("user_pseudo_id", "_bucket").agg(
        F.sum(F.col("_new").cast("long")).alias("_starts")
    )
    before = bucket_starts.withColumn(
        "_starts_before",
        F.coalesce(F.sum("_starts").over(by_client.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("user_pseudo_id", "_bucket", "_starts_before")
    numbered = marked.join(before, ["user_pseudo_id", "_bucket"]).select(
        "user_pseudo_id",
        "event_timestamp",
        "_events",
        (F.col("_starts_before") + F.col("_new_in_bucket")).alias("session_seq"),
    )
    ids = rows.select("user_pseudo_id", "event_timestamp", F.explode("_ids").alias("_id")).where(F.col("_id").isNotNull())
    id_seq = ids.join(numbered.select("user_pseudo_id", "event_timestamp", "session_seq"),
                      ["user_pseudo_id", "event_timestamp"])
    exported = id_seq.groupBy("user_pseudo_id", "session_seq").agg(F.count_distinct("_id").alias("exported_ids"))
    sessions = numbered.groupBy("user_pseudo_id", "session_seq").agg(
        F.min("event_timestamp").alias("_start"), F.max("event_timestamp").alias("_end"),
        F.sum("_events").alias("events"),
    )
    return sessions.join(exported, ["user_pseudo_id", "session_seq"], "left").select(
        "user_pseudo_id",
        F.col("session_seq").cast("long"),
        micros_to_ts(F.col("_start")).alias("session_start"),
        micros_to_ts(F.col("_end")).alias("session_end"),
        F.col("events").cast("long"),
        F.coalesce(F.col("exported_ids"), F.lit(0)).cast("long").alias("exported_ids"),
    )
