"""Reports over the star schema and daily event reports.

Star-schema reports join the session fact table to the calendar and device
dimensions. The calendar holds one row per observed day, so its size is bounded
by the calendar span and it is broadcast; the device dimension is left to
adaptive execution, which broadcasts it once its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions import first_param, fold_term, param_value_text, parse_event_date, utc_day_from_micros
from clickstar.schema import PAGE_VIEW, PURCHASE, RAW_COLUMNS, SEARCH_RESULTS, SLICE


def total_sessions(sessions: DataFrame) -> DataFrame:
    """Valid sessions per (date, device, location); sums to the table's rows."""
    return sessions.groupBy("date", *SLICE).agg(F.count(F.lit(1)).alias("total_sessions"))


def with_calendar(sessions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sessions with their calendar row; a date the calendar lacks gets nulls."""
    cal = dim_date.select(F.col("date").alias("_cal_date"), "year", "year_month", "week_of_year")
    return sessions.join(F.broadcast(cal), sessions["date"] == cal["_cal_date"], "left")


def with_device(sessions: DataFrame, dim_device: DataFrame) -> DataFrame:
    """Sessions with their device description, null category matching null."""
    dev = dim_device.select(F.col("device_category").alias("_dev_cat"), "device_description")
    return sessions.join(dev, sessions["device_category"].eqNullSafe(dev["_dev_cat"]), "left")


def sessions_by_month_device(sessions: DataFrame, dim_date: DataFrame, dim_device: DataFrame) -> DataFrame:
    """Sessions, revenue and mean duration per (calendar month, device
    description)."""
    s = with_device(with_calendar(sessions, dim_date), dim_device)
    return s.groupBy("year_month", "device_description").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_revenue").alias("revenue"),
        F.avg("session_duration_seconds").alias("avg_duration_seconds"),
    )


def revenue_by_week_country(sessions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sessions, purchases and revenue per (year, Sunday-based week, country)."""
    s = with_calendar(sessions, dim_date)
    return s.groupBy("year", "week_of_year", "geo_country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_purchases").cast("long").alias("purchases"),
        F.sum("total_revenue").alias("revenue"),
    )


# Hierarchy levels, coarse to fine, with the columns each level keeps.
CALENDAR_LEVELS = {"year": ["year"], "year_month": ["year", "year_month"], "date": ["year", "year_month", "date"]}
DEVICE_LEVELS = {"all": [], "device_description": ["device_description"]}
LOCATION_LEVELS = {"all": [], "country": ["geo_country"], "city": ["geo_country", "geo_region", "geo_city"]}


def star_rollup(sessions: DataFrame, dim_date: DataFrame, dim_device: DataFrame) -> DataFrame:
    """Additive session measures at every combination of calendar (year, month,
    date), device (all, description) and location (all, country, city) levels:
    one grouping-sets aggregation, levels named from the grouping id. Sessions are
    summed to the finest level first, so only those groups are copied per level."""
    finest = sessions.groupBy("date", "device_category", "geo_country", "geo_region", "geo_city").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(m).alias(m) for m in ("total_events", "total_purchases", "total_revenue", "session_duration_seconds")],
    )
    cal = dim_date.select(F.col("date").alias("_cal_date"), "year", "year_month", F.col("date").alias("cal_day"))
    s = finest.join(F.broadcast(cal), finest["date"] == cal["_cal_date"], "left").drop("date", "_cal_date")
    s = with_device(s.withColumnRenamed("cal_day", "date"), dim_device)
    dims = ["year", "year_month", "date", "device_description", "geo_country", "geo_region", "geo_city"]
    sets = []
    labels = []
    for cl, ccols in CALENDAR_LEVELS.items():
        for dl, dcols in DEVICE_LEVELS.items():
            for ll, lcols in LOCATION_LEVELS.items():
                cols = ccols + dcols + lcols
                sets.append(cols)
                gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in cols)
                labels.append((gid, cl, dl, ll))
    agg = s.groupingSets(sets, *dims).agg(
        F.grouping_id(*dims).alias("_gid"),
        F.sum("sessions").alias("sessions"),
        F.sum("total_events").alias("total_events"),
        F.sum("total_purchases").alias("total_purchases"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("session_duration_seconds").alias("duration_seconds"),
    )
    level = None
    for gid, cl, dl, ll in labels:
        pick = F.col("_gid") == gid
        level = (F.when if level is None else level.when)(pick, F.array(F.lit(cl), F.lit(dl), F.lit(ll)))
    return agg.withColumn("_lv", level).select(
        F.col("_lv")[0].alias("calendar_level"),
        F.col("_lv")[1].alias("device_level"),
        F.col("_lv")[2].alias("location_level"),
        F.col("year").cast("long"),
        "year_month",
        "date",
        "device_description",
        "geo_country",
        "geo_region",
        "geo_city",
        F.col("sessions").cast("long"),
        F.col("total_events").cast("long"),
        F.col("total_purchases").cast("long"),
        "total_revenue",
        F.col("duration_seconds").cast("long"),
    )


# -- daily event reports -------------------------------------------------------
def _utc_day() -> F.Column:
    return utc_day_from_micros(F.col("event_timestamp"))


def page_views_per_session(keyed: DataFrame) -> DataFrame:
    """Page views, distinct sessions and views per session per (UTC day,
    device); each event row counts once."""
    agg = keyed.groupBy(_utc_day().alias("event_date"), F.col("device.category").alias("device_category")).agg(
        F.count_if(F.col("event_name") == PAGE_VIEW).cast("long").alias("page_views"),
        F.count_distinct("ga_session_id").alias("sessions"),
    )
    return agg.withColumn(
        "views_per_session", F.when(F.col("sessions") > 0, F.col("page_views") / F.col("sessions"))
    )


def search_session_share(keyed: DataFrame) -> DataFrame:
    """Distinct sessions, those with a site search, and their share per (UTC
    day, device)."""
    agg = keyed.groupBy(_utc_day().alias("event_date"), F.col("device.category").alias("device_category")).agg(
        F.count_distinct("ga_session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("event_name") == SEARCH_RESULTS, F.col("ga_session_id"))).alias(
            "search_sessions"
        ),
    )
    return agg.withColumn(
        "search_share", F.when(F.col("sessions") > 0, F.col("search_sessions") / F.col("sessions"))
    )


def new_user_share(raw: DataFrame) -> DataFrame:
    """Per exported day: distinct clients, those seen at their first-touch
    instant, and the share."""
    agg = raw.groupBy(parse_event_date(F.col("event_date")).alias("event_date")).agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct(
            F.when(F.col("event_timestamp") == F.col("user_first_touch_timestamp"), F.col("user_pseudo_id"))
        ).alias("new_users"),
    )
    return agg.withColumn("new_share", F.when(F.col("users") > 0, F.col("new_users") / F.col("users")))


def page_of_view() -> F.Column:
    """String value of a page view's first page_location entry."""
    return first_param("event_params", "page_location")["value"]["string_value"]


def top_pages(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed page locations per UTC day, ties by page text in
    binary order. The rank filter lets Spark keep only each task's top ``k``
    per day before the shuffle."""
    views = raw.where(F.col("event_name") == PAGE_VIEW).select(
        _utc_day().alias("event_date"), page_of_view().alias("page_location")
    ).where(F.col("page_location").isNotNull())
    counts = views.groupBy("event_date", "page_location").agg(F.count(F.lit(1)).alias("page_views"))
    w = Window.partitionBy("event_date").orderBy(F.col("page_views").desc(), F.col("page_location").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("event_date", F.col("rank").cast("long"), "page_location", "page_views")


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Transactions reported on more than one distinct purchase row, with the
    revenue counted beyond the largest single report."""
    tid = first_param("event_params", "transaction_id")["value"]["string_value"]
    purchases = raw.where(F.col("event_name") == PURCHASE).select(*RAW_COLUMNS).distinct()
    rows = purchases.select(
        tid.alias("transaction_id"), "user_pseudo_id", "event_timestamp", "event_value_in_usd"
    ).where(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "(not set)"))
    agg = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("user_pseudo_id").alias("clients"),
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.sum("event_value_in_usd").alias("_sum"),
        F.max("event_value_in_usd").alias("_max"),
    ).where(F.col("reports") > 1)
    return agg.select(
        "transaction_id",
        "reports",
        "clients",
        F.timestamp_micros("_first").alias("first_ts"),
        F.timestamp_micros("_last").alias("last_ts"),
        F.coalesce(F.col("_sum") - F.col("_max"), F.lit(0.0)).alias("excess_usd"),
    )


def search_terms(keyed: DataFrame) -> DataFrame:
    """Site-search terms folded for case, spacing and Unicode form, with their
    searches, distinct sessions and distinct clients. Only search events reach
    the Python folding step."""
    searches = keyed.where(F.col("event_name") == SEARCH_RESULTS).select(
        param_value_text(first_param("event_params", "search_term")["value"]).alias("_raw_term"),
        "ga_session_id",
        "user_pseudo_id",
    ).where(F.col("_raw_term").isNotNull())
    folded = searches.withColumn("term", fold_term(F.col("_raw_term"))).where(F.col("term").isNotNull())
    return folded.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("ga_session_id").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("clients"),
    )
