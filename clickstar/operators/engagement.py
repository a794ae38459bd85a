"""Engagement analyses: engaged time per session, default channel groups,
scroll depth and exits per page, and the distribution of gaps between a
client's events.

Sessions are keyed by (client, session id), as in
:mod:`clickstar.operators.sessions`, and every operator here reads
session-keyed events (one row per event and key match) or the export itself.
Each one is a chain of partial-then-final aggregations, so a client, session or
page that holds a large share of all rows is combined map-side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions import first_param, first_param_text, utc_day_from_micros
from clickstar.operators.sessions import CLIENT_SESSION, engaged_flag, previous_instants
from clickstar.operators.staging import attach_session_keys
from clickstar.schema import PAGE_VIEW, PURCHASE, RAW_COLUMNS

ENGAGEMENT_KEY = "engagement_time_msec"
PERCENT_SCROLLED_KEY = "percent_scrolled"
SCROLL = "scroll"
# The scroll event fires once a page is scrolled this far (percent).
DEEP_SCROLL_PERCENT = 90


def _session_rows(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())


def session_engagement(keyed: DataFrame) -> DataFrame:
    """Engaged time per (UTC day of session start, device category).

    A session's engaged time is the sum of the first ``engagement_time_msec``
    integer of each of its event rows, as stored; its device is the category of
    its earliest event (at a tie a missing category first, then the smallest).
    Per group: sessions, sessions with engaged time above zero, total engaged
    seconds and their mean per session."""
    rows = _session_rows(keyed).select(
        *CLIENT_SESSION,
        "event_timestamp",
        F.col("device.category").alias("_device"),
        first_param("event_params", ENGAGEMENT_KEY)["value"]["int_value"].alias("_msec"),
    )
    per_session = rows.groupBy(*CLIENT_SESSION).agg(
        F.min("event_timestamp").alias("_start"),
        F.min(F.struct("event_timestamp", F.col("_device").isNotNull().alias("_known"), "_device")).alias("_first"),
        F.coalesce(F.sum("_msec"), F.lit(0)).alias("_msec"),
    )
    per_day = per_session.groupBy(
        utc_day_from_micros(F.col("_start")).alias("start_date"), F.col("_first._device").alias("device_category")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_msec") > 0).cast("long").alias("engaged_sessions"),
        (F.sum("_msec") / F.lit(1000.0)).alias("engaged_seconds"),
    )
    return per_day.withColumn("avg_engaged_seconds", F.col("engaged_seconds") / F.col("sessions"))


# Default channel groups from a session's source and medium, matched after
# trimming and lower-casing. The rules follow the public default channel
# definitions of web analytics exports, reduced to what source and medium
# alone can decide (no site lists); the first matching rule wins.
DIRECT_SOURCES = ("(direct)",)
NO_MEDIUMS = ("(none)", "(not set)")
PAID_MEDIUM_PATTERN = r"^(.*cp.*|ppc|retargeting|paid.*)$"
# A name counts only as a whole label of a host or of an underscored tag.
SEARCH_SOURCE_PATTERN = r"(^|[._ ])(search|google|bing|yahoo|baidu|duckduckgo|yandex|ecosia)([._ ]|$)"
SOCIAL_SOURCE_PATTERN = r"(^|[._ ])(social|facebook|instagram|twitter|linkedin|pinterest|reddit|tiktok|youtube)([._ ]|$)"
SOCIAL_MEDIUMS = ("social", "social-network", "social-media", "sm", "social network", "social media")
EMAIL_PATTERN = r"email|e-mail|e_mail|e mail"
DISPLAY_MEDIUMS = ("display", "banner", "expandable", "interstitial", "cpm")


def channel_group(source: F.Column, medium: F.Column) -> F.Column:
    """The default channel group of a (source, medium) pair; a session with
    neither value is Direct."""
    s = F.lower(F.trim(source))
    m = F.lower(F.trim(medium))
    paid = m.rlike(PAID_MEDIUM_PATTERN)
    search = s.rlike(SEARCH_SOURCE_PATTERN)
    social = s.rlike(SOCIAL_SOURCE_PATTERN)
    rules = [
        ((s.isNull() | s.isin(*DIRECT_SOURCES)) & (m.isNull() | m.isin(*NO_MEDIUMS)), "Direct"),
        (paid & search, "Paid Search"),
        (paid & social, "Paid Social"),
        (m.isin(*DISPLAY_MEDIUMS), "Display"),
        (paid, "Paid Other"),
        (m.rlike(EMAIL_PATTERN), "Email"),
        (m == "affiliate", "Affiliates"),
        (m == "referral", "Referral"),
        (social | m.isin(*SOCIAL_MEDIUMS), "Organic Social"),
        ((m == "organic") | search, "Organic Search"),
        (s.rlike(EMAIL_PATTERN), "Email"),
    ]
    out = None
    for cond, name in rules:
        out = (F.when if out is None else out.when)(F.coalesce(cond, F.lit(False)), F.lit(name))
    return out.otherwise(F.lit("Unassigned"))


def channel_grouping(keyed: DataFrame) -> DataFrame:
    """Sessions, engaged sessions, converted sessions and conversion rate per
    (UTC day of session start, default channel group).

    A session's source and medium are the first ``source`` and ``medium``
    entries' values of its earliest event carrying either (at a tie missing
    values first, then the smallest); one aggregation per session finds them
    together with the engaged and converted flags."""
    rows = _session_rows(keyed).select(
        *CLIENT_SESSION,
        "event_timestamp",
        "event_name",
        engaged_flag().alias("_engaged"),
        first_param_text("event_params", "source").alias("_source"),
        first_param_text("event_params", "medium").alias("_medium"),
    )
    tagged = F.struct(
        "event_timestamp",
        F.col("_source").isNotNull().alias("_has_source"),
        "_source",
        F.col("_medium").isNotNull().alias("_has_medium"),
        "_medium",
    )
    carries = F.col("_source").isNotNull() | F.col("_medium").isNotNull()
    per_session = rows.groupBy(*CLIENT_SESSION).agg(
        F.min("event_timestamp").alias("_start"),
        F.min(F.when(carries, tagged)).alias("_first"),
        F.max("_engaged").alias("_engaged"),
        F.max(F.col("event_name") == PURCHASE).alias("_converted"),
    )
    grouped = per_session.groupBy(
        utc_day_from_micros(F.col("_start")).alias("start_date"),
        channel_group(F.col("_first._source"), F.col("_first._medium")).alias("channel_group"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_engaged")).cast("long").alias("engaged_sessions"),
        F.count_if(F.col("_converted")).cast("long").alias("converted_sessions"),
    )
    return grouped.withColumn("conversion_rate", F.col("converted_sessions") / F.col("sessions"))


def scroll_depth(keyed: DataFrame, percent: int = DEEP_SCROLL_PERCENT) -> DataFrame:
    """Per viewed page location: page views, sessions viewing the page, those
    of them that also scrolled it at least ``percent`` (a scroll event on that
    page whose first ``percent_scrolled`` integer reaches it) and their share.

    Pages are grouped per (client, session, page) first, so a page holding a
    large share of the views is combined in many tasks before its final row."""
    page = first_param("event_params", "page_location")["value"]["string_value"]
    scrolled = first_param("event_params", PERCENT_SCROLLED_KEY)["value"]["int_value"]
    rows = _session_rows(keyed).where(F.col("event_name").isin(PAGE_VIEW, SCROLL)).select(
        *CLIENT_SESSION,
        page.alias("page_location"),
        (F.col("event_name") == PAGE_VIEW).alias("_view"),
        F.coalesce((F.col("event_name") == SCROLL) & (scrolled >= percent), F.lit(False)).alias("_deep"),
    ).where(F.col("page_location").isNotNull())
    per_visit = rows.groupBy(*CLIENT_SESSION, "page_location").agg(
        F.count_if("_view").alias("_views"), F.max("_deep").alias("_deep")
    )
    viewed = F.col("_views") > 0
    per_page = per_visit.groupBy("page_location").agg(
        F.sum("_views").cast("long").alias("page_views"),
        F.count_if(viewed).cast("long").alias("viewing_sessions"),
        F.count_if(viewed & F.col("_deep")).cast("long").alias("deep_scroll_sessions"),
    ).where(F.col("viewing_sessions") > 0)
    return per_page.withColumn("deep_scroll_share", F.col("deep_scroll_sessions") / F.col("viewing_sessions"))


def exit_pages(keyed: DataFrame) -> DataFrame:
    """Per viewed page location: page views, sessions that ended on it (their
    latest page view; at a tie a page with a location wins, then the largest
    text) and the exit rate, exits per page view.

    The exit page is one aggregation per (client, session), so no session's
    views are ever ordered or collected; both counts are partial aggregations
    by page."""
    page = first_param("event_params", "page_location")["value"]["string_value"]
    views = _session_rows(keyed).where(F.col("event_name") == PAGE_VIEW).select(
        *CLIENT_SESSION, "event_timestamp", page.alias("page_location")
    )
    last = views.groupBy(*CLIENT_SESSION).agg(
        F.max(F.struct("event_timestamp", F.col("page_location").isNotNull().alias("_known"), "page_location"))
        .alias("_last")
    ).select(F.col("_last.page_location").alias("page_location"))
    exits = last.where(F.col("page_location").isNotNull()).groupBy("page_location").agg(
        F.count(F.lit(1)).alias("exits")
    )
    counts = views.where(F.col("page_location").isNotNull()).groupBy("page_location").agg(
        F.count(F.lit(1)).alias("page_views")
    )
    return counts.join(exits, "page_location", "left").select(
        "page_location",
        "page_views",
        F.coalesce(F.col("exits"), F.lit(0)).cast("long").alias("exits"),
        (F.coalesce(F.col("exits"), F.lit(0)) / F.col("page_views")).alias("exit_rate"),
    )


# Lower bounds, in seconds, of the inactivity-gap bins: one minute, five,
# fifteen and thirty minutes, one, two and four hours, one day and one week.
GAP_BIN_SECONDS = (0, 60, 300, 900, 1800, 3600, 7200, 14400, 86400, 604800)


def session_gap_histogram(raw: DataFrame, bins: tuple[int, ...] = GAP_BIN_SECONDS) -> DataFrame:
    """Distribution of the gaps between a client's consecutive distinct event
    instants, to choose a sessionization timeout from the data.

    One row per non-empty bin: its lower and upper bound in seconds (upper null
    for the last), the number of gaps in it, their share of all gaps, and the
    share of gaps at least as long as the lower bound (the share of gaps an
    inactivity timeout of that length would split into new sessions). The
    gaps come from :func:`clickstar.operators.sessions.previous_instants`; only
    the final histogram, one row per bin, is ordered in one partition."""
    edges = F.array(*[F.lit(b) for b in bins])
    uppers = F.array(*[F.lit(b) for b in bins[1:]], F.lit(None).cast("int"))
    gaps = previous_instants(raw.select("user_pseudo_id", "event_timestamp")).where(F.col("_prev").isNotNull())
    gap = F.col("event_timestamp") - F.col("_prev")
    lower = F.array_max(F.filter(edges, lambda e: e.cast("long") * 1_000_000 <= gap))
    counts = gaps.groupBy(lower.alias("lower_seconds")).agg(F.count(F.lit(1)).alias("gaps"))
    whole = Window.partitionBy()
    longer = Window.orderBy(F.col("lower_seconds").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("gaps").over(whole)
    return counts.select(
        F.col("lower_seconds").cast("long"),
        F.element_at(uppers, F.array_position(edges, F.col("lower_seconds")).cast("int"))
        .cast("long")
        .alias("upper_seconds"),
        "gaps",
        (F.col("gaps") / total).alias("share"),
        (F.sum("gaps").over(longer) / total).alias("share_at_least"),
    )


#: Engaged time, in milliseconds, from which a session counts as engaged by itself.
ENGAGED_MSEC = 10_000
VIEWS = (PAGE_VIEW, "screen_view")


def engaged_session_definition(keyed: DataFrame) -> DataFrame:
    """How far the exported engagement flag agrees with the usual rule.

    Per (UTC day of session start, platform): sessions, and how many of them are
    flagged as engaged, were engaged for 10 seconds, viewed two pages or screens, or
    bought something, and how many did any of these. An event that is repeated in
    all columns counts once."""
    rows = _session_rows(keyed).select(*RAW_COLUMNS, "ga_session_id").distinct()
    sessions = rows.groupBy(*CLIENT_SESSION).agg(
        utc_day_from_micros(F.min("event_timestamp")).alias("start_date"),
        F.min("platform").alias("platform"),
        F.max(engaged_flag()).alias("flagged"),
        (F.coalesce(F.sum(first_param("event_params", ENGAGEMENT_KEY)["value"]["int_value"]), F.lit(0)) >= ENGAGED_MSEC).alias("timed"),
        (F.count_if(F.col("event_name").isin(*VIEWS)) >= 2).alias("viewed"),
        (F.count_if(F.col("event_name") == PURCHASE) > 0).alias("converted"),
    )
    signs = ["flagged", "timed", "viewed", "converted"]
    return sessions.withColumn("engaged", F.greatest(*signs)).groupBy("start_date", "platform").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(s).alias(f"{s}_sessions") for s in [*signs, "engaged"]])


#: Channel of a session by its medium alone.
MEDIUM_CHANNELS = {"organic": "Organic Search", "cpc": "Paid Search", "ppc": "Paid Search", "email": "Email",
                   "referral": "Referral", "social": "Organic Social", "(none)": "Direct"}


def user_ltv_by_first_channel(raw: DataFrame) -> DataFrame:
    """Clients, buyers and lifetime purchase revenue by the channel that brought each
    client's first session.

    Source and medium are each the first that the session has, compared in lower
    case; at one instant the smallest. Clients without a session are Unassigned.
    Purchases repeated in all columns count once."""
    named = raw.where(F.col("user_pseudo_id").isNotNull())
    values = [F.lower(F.trim(first_param_text("event_params", k))).alias(k) for k in ("source", "medium")]
    keyed = attach_session_keys(named, named.select("user_pseudo_id", "event_timestamp", *values))

    def first(value: str) -> F.Column:
        return F.min(F.when(F.col(value).isNotNull(), F.struct("event_timestamp", value)))[value].alias(value)

    # Sessions go first; what a client did outside any of them comes last.
    sessions = keyed.groupBy(*CLIENT_SESSION).agg(F.min("event_timestamp").alias("start"), first("source"), first("medium"))
    order = F.struct(F.col("ga_session_id").isNull().alias("none"), "start", "ga_session_id", "source", "medium")
    clients = sessions.groupBy("user_pseudo_id").agg(F.min(order).alias("first"))
    channel = F.when(F.col("first.none"), "Unassigned")
    for medium, group in MEDIUM_CHANNELS.items():
        channel = channel.when(F.col("first.medium") == medium, group)
    channel = channel.when(F.col("first.source").isin(*DIRECT_SOURCES), "Direct").otherwise("Unassigned")
    bought = named.where(F.col("event_name") == PURCHASE).select(*RAW_COLUMNS).distinct().groupBy("user_pseudo_id").agg(
        F.coalesce(F.sum("event_value_in_usd"), F.lit(0.0)).alias("spent"))
    return clients.join(bought, "user_pseudo_id", "left").groupBy(channel.alias("channel_group")).agg(
        F.count(F.lit(1)).alias("clients"),
        F.count("spent").alias("buyers"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("revenue"),
    ).withColumn("revenue_per_client", F.col("revenue") / F.col("clients"))
