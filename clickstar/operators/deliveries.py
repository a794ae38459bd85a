"""Combining deliveries of the export: repeated rows and late rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.splitting import distinct_rows, rows_not_in
from clickstar.schema import RAW_COLUMNS


def deduplicate_events(*deliveries: DataFrame) -> DataFrame:
    """The distinct rows of the deliveries' union. Rows are the same when all 19
    columns are equal, nested values and entry order included, null equal to
    null. Only rows whose hash occurs more than once are shuffled and compared."""
    union = reduce(lambda a, b: a.unionByName(b), [d.select(*RAW_COLUMNS) for d in deliveries])
    return distinct_rows(union)


def late_rows(exported: DataFrame, later: DataFrame, last_exported_day: str) -> DataFrame:
    """Rows of a later delivery dated on or before ``last_exported_day`` that
    equal no row of the daily export in all columns (nulls equal). Repeated late
    rows stay repeated."""
    candidates = later.where(F.col("event_date") <= F.lit(last_exported_day))
    return rows_not_in(candidates, exported.select(*RAW_COLUMNS), F.xxhash64(*RAW_COLUMNS))


def late_arrivals(exported: DataFrame, later: DataFrame, last_exported_day: str = "20240430") -> DataFrame:
    """Per exported day of the daily export: its rows, the late rows dated that
    day, and the late share late / (exported + late)."""
    exp = exported.groupBy("event_date").agg(F.count(F.lit(1)).alias("exported"))
    late = late_rows(exported, later, last_exported_day).groupBy("event_date").agg(F.count(F.lit(1)).alias("late"))
    out = exp.join(late, "event_date", "left").withColumn("late", F.coalesce(F.col("late"), F.lit(0)).cast("long"))
    return out.select(
        "event_date",
        F.col("exported").cast("long"),
        "late",
        (F.col("late") / (F.col("exported") + F.col("late"))).alias("late_share"),
    )
