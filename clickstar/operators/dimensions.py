"""Dimensions of the star schema, one row per value observed in the events.

Every event appears in the flat view at least once, so the dimensions read the
event rows directly and skip the parameter explode and the session-key join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions import parse_event_date, sunday_week_of_year
from clickstar.schema import DEVICE_DESCRIPTIONS


def dim_date(events: DataFrame) -> DataFrame:
    """Calendar attributes of each exported local day seen; gaps are not filled.
    Weeks start on Sunday and days before the year's first Sunday are week 0."""
    days = events.select(parse_event_date(F.col("event_date")).alias("date")).distinct()
    d = F.col("date")
    return days.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.quarter(d).cast("long").alias("quarter"),
        sunday_week_of_year(d).alias("week_of_year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def device_description(category) -> F.Column:
    """Readable label of a device category; exact match, anything else 'Other'."""
    expr = None
    for value, label in DEVICE_DESCRIPTIONS.items():
        expr = (F.when if expr is None else expr.when)(category == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit("Other"))


def dim_device_category(events: DataFrame) -> DataFrame:
    """Each device category seen (null included) with its description."""
    cats = events.select(F.col("device.category").alias("device_category")).distinct()
    return cats.select("device_category", device_description(F.col("device_category")).alias("device_description"))


def dim_location(events: DataFrame) -> DataFrame:
    """Each distinct (continent, country, region, city) seen. The columns are
    renamed only: they hold names, not codes."""
    return events.select(
        F.col("geo.continent").alias("continent_code"),
        F.col("geo.country").alias("country_code"),
        F.col("geo.region").alias("region_name"),
        F.col("geo.city").alias("city_name"),
    ).distinct()
