"""What came before and after: the touch that earned a purchase, and the page that
follows a page.

A client or session can hold a large share of all events, so none is ordered in
one task. Rows are ordered within an hour, and hours are linked through one
summary row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions import first_param, utc_day_from_micros
from clickstar.operators.staging import attach_session_keys
from clickstar.operators.traffic import attribution_columns
from clickstar.schema import PAGE_VIEW, PURCHASE, RAW_COLUMNS, TRAFFIC_KEYS

DIRECT = "(direct)"


def _hour() -> Column:
    return F.expr("event_timestamp div 3600000000").alias("hour")


def traffic_touches(raw: DataFrame) -> DataFrame:
    """``user_pseudo_id, event_timestamp, touch`` for each instant at which a
    client came from a source other than a direct visit. ``touch`` holds the
    smallest campaign, source and medium of that instant."""
    touched = raw.where("user_pseudo_id is not null").select("user_pseudo_id", "event_timestamp", *attribution_columns())
    found = touched.where(F.col("source") != DIRECT).groupBy("user_pseudo_id", "event_timestamp").agg(*[F.min(k).alias(k) for k in TRAFFIC_KEYS])
    return found.select("user_pseudo_id", "event_timestamp", F.struct(*TRAFFIC_KEYS).alias("touch"))


def last_touches(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """``purchases`` with the client's latest ``touch`` up to and including their
    instant, null if there is none."""
    rows = purchases.select("*", _hour()).unionByName(touches.select("*", _hour()), allowMissingColumns=True)
    within = Window.partitionBy("user_pseudo_id", "hour").orderBy("event_timestamp", F.col("touch").isNull())
    bought = rows.withColumn("recent", F.last("touch", ignorenulls=True).over(within)).where("purchase").drop("touch")
    # The last touch of each hour lives on until the next hour with one.
    hours = rows.groupBy("user_pseudo_id", "hour").agg(F.max_by("touch", F.when(F.col("touch").isNotNull(), F.col("event_timestamp"))).alias("last"))
    before = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("earlier", F.last("last", ignorenulls=True).over(before)).drop("last")
    return bought.join(carried, ["user_pseudo_id", "hour"], "left").withColumn("touch", F.coalesce("recent", "earlier")).drop("recent", "earlier", "hour")


def revenue_attribution(raw: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC day and the campaign, source and medium that
    last brought the client, whichever session that was in. Direct visits don't
    count as bringing anyone; purchases without a touch or a client have nulls.
    Identical repeated purchase rows count once."""
    purchases = raw.where(F.col("event_name") == PURCHASE).select(*RAW_COLUMNS).distinct().select(
        "user_pseudo_id", "event_timestamp", "event_value_in_usd", F.lit(True).alias("purchase"))
    buyers = purchases.where("user_pseudo_id is not null")
    touches = traffic_touches(raw).join(buyers.select("user_pseudo_id").distinct(), "user_pseudo_id", "left_semi")
    credited = last_touches(buyers, touches).unionByName(purchases.where("user_pseudo_id is null"), allowMissingColumns=True)
    return credited.groupBy(utc_day_from_micros(F.col("event_timestamp")).alias("purchase_date"), *[F.col(f"touch.{k}").alias(k) for k in TRAFFIC_KEYS]).agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("event_value_in_usd"), F.lit(0.0)).alias("revenue"))


def page_transitions(raw: DataFrame) -> DataFrame:
    """How often one page follows another within a client's session, and in how
    many sessions. Views at one instant are in text order; identical ones count
    once; a reload is a step from a page to itself."""
    session = ["user_pseudo_id", "ga_session_id"]
    views = raw.where((F.col("event_name") == PAGE_VIEW) & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", first_param("event_params", "page_location")["value"]["string_value"].alias("page")).where("page is not null")
    seen = attach_session_keys(raw, views).where("ga_session_id is not null").select(*session, _hour(), "event_timestamp", "page").distinct()
    within = Window.partitionBy(*session, "hour").orderBy("event_timestamp", "page")
    steps = seen.select(*session, "page", F.lead("page").over(within).alias("next_page"))
    place = F.struct("event_timestamp", "page")
    hours = seen.groupBy(*session, "hour").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    between = hours.select(*session, F.col("last.page").alias("page"), F.lead("first.page").over(Window.partitionBy(*session).orderBy("hour")).alias("next_page"))
    per_session = steps.unionByName(between).where("next_page is not null").groupBy("page", "next_page", *session).agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("page", "next_page").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions"))
