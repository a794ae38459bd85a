"""Scans of the nested event export.

An export is a set of daily shards, one per ``event_date``. A location may be a
single Parquet (or JSON) file, a directory of shard files selected by a name
pattern, or a directory partitioned as ``event_date=YYYYMMDD``; the fixed schema
is always applied, never inferred. An optional date range becomes a predicate on
``event_date`` that Spark pushes into the scan (partition pruning for a
partitioned layout, row-group skipping for plain files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions import params_json
from clickstar.schema import CONTEXT_LEAVES, RAW_COLUMNS, RAW_EVENT_SCHEMA


def read_events(
    spark: SparkSession,
    location: str,
    pattern: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """All rows of the shards at ``location`` as one table with the nested export
    schema. ``pattern`` (a glob such as ``events_*``) selects shards inside a
    directory, whether files or folders, and fails if there is none; ``start_date``/``end_date`` (``YYYYMMDD``, inclusive) keep only rows
    dated in that range. Nothing else is changed or dropped."""
    path = f"{location.rstrip('/')}/{pattern}" if pattern else location
    df = spark.read.schema(RAW_EVENT_SCHEMA).format(fmt).load(path).select(*RAW_COLUMNS)
    return restrict_dates(df, start_date, end_date)


def restrict_dates(df: DataFrame, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Rows whose exported day lies in the inclusive ``YYYYMMDD`` range."""
    cond: Column | None = None
    if start_date is not None:
        cond = F.col("event_date") >= F.lit(start_date)
    if end_date is not None:
        upper = F.col("event_date") <= F.lit(end_date)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def read_deliveries(spark: SparkSession, locations: Sequence[str], **kwargs) -> DataFrame:
    """Several deliveries read together as one export; repeated rows are kept."""
    frames = [read_events(spark, loc, **kwargs) for loc in locations]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def flat_event_rows(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Events shown flat: scalar columns as stored, the parameter array as
    compact JSON text in stored order, and nested context lifted to named
    columns (a null struct gives null leaves). ``extra`` columns are appended."""
    cols = [
        F.col("event_date"),
        F.col("event_timestamp"),
        F.col("event_name"),
        params_json("event_params").alias("event_params_json"),
        *[
            F.col(c)
            for c in (
                "event_previous_timestamp",
                "event_value_in_usd",
                "event_bundle_sequence_id",
                "event_server_timestamp_offset",
                "user_id",
                "user_pseudo_id",
                "user_first_touch_timestamp",
            )
        ],
        *[F.col(path).alias(name) for path, name in CONTEXT_LEAVES],
        F.col("stream_id"),
        F.col("platform"),
    ]
    return raw.select(*cols, *[F.col(c) for c in extra])
