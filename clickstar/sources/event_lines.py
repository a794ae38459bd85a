"""The intraday JSON feed: one event per text line.

Lines are parsed with the fixed nested export schema; nothing is inferred. A
line is good when it parses as one JSON object with an integer
``event_timestamp``, a non-null ``event_name`` and an ``event_date`` of eight
digits forming a real calendar date. Other fields may be missing (read as null)
and unknown fields are ignored. Bad lines go, unchanged, to a quarantine with
the reason they failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.schema import RAW_COLUMNS, RAW_EVENT_SCHEMA
from clickstar.sources.events import flat_event_rows

# Just the fields that decide validity, plus Spark's corrupt-record slot, which
# is set when the text is not valid JSON or event_timestamp is not an integer.
_GATE_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)
_GATE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}


def rejection_reason(payload: Column) -> Column:
    """Why a line is bad, or null for a good line."""
    gate = F.from_json(payload, _GATE_SCHEMA, _GATE_OPTIONS)
    is_object = payload.rlike(r"^\s*\{")
    # As the only element of an array, an object can't be followed by anything.
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<struct<event_name: string>>",
                         {"allowSingleQuotes": "false"})
    alone = F.coalesce(F.size(listed) == 1, F.lit(False))
    date = gate["event_date"]
    real_date = F.try_to_timestamp(date, F.lit("yyyyMMdd")).isNotNull()
    return (
        F.when(payload.isNull() | (F.trim(payload) == "") | ~is_object, F.lit("not a JSON object"))
        .when(gate.isNull() | ~alone, F.lit("malformed JSON"))
        .when(gate["_corrupt"].isNotNull(), F.lit("malformed JSON or non-integer event_timestamp"))
        .when(gate["event_timestamp"].isNull(), F.lit("missing event_timestamp"))
        .when(gate["event_name"].isNull(), F.lit("missing event_name"))
        .when(date.isNull() | ~date.rlike("^[0-9]{8}$") | ~real_date, F.lit("invalid event_date"))
    )


def parse_event_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into (good nested event rows with ``received_at``,
    quarantined lines with ``received_at``, ``payload`` and ``reason``). Good
    plus quarantined lines are all lines; repeated lines are kept."""
    checked = lines.withColumn("reason", rejection_reason(F.col("payload")))
    good = checked.where(F.col("reason").isNull()).select(
        "received_at", F.from_json("payload", RAW_EVENT_SCHEMA, {"mode": "PERMISSIVE"}).alias("_e")
    ).select("received_at", *[F.col(f"_e.{c}").alias(c) for c in RAW_COLUMNS])
    bad = checked.where(F.col("reason").isNotNull()).select("received_at", "payload", "reason")
    return good, bad


def flat_good_lines(good: DataFrame) -> DataFrame:
    """Good feed rows shown flat as shard reads show them, after ``received_at``."""
    flat = flat_event_rows(good, extra=["received_at"])
    return flat.select("received_at", *[c for c in flat.columns if c != "received_at"])
