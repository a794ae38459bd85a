"""Staging: from nested export rows to flat, session-keyed event rows.

The export carries a session's id and number as parameters of each event. The
staging model pivots them out per (exported day, instant, client) and joins them
back to every event of that client at that instant, before one row per
parameter is produced. Quirks of that model are kept on purpose: the pivot groups
by day but the join ignores it, so the same instant and client under two
exported days doubles rows; simultaneous events of one client share the largest
id and, independently, the largest number; a client-less event gets no session.

Most consumers need only a few parameters, so :func:`attach_session_keys`
returns one row per event (times its key matches) and each mart explodes only
the entries it reads; :func:`flatten_events` gives the full one-row-per-entry
view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions import (
    has_any_key,
    max_int_param,
    micros_to_ts,
    param_value_text,
    parse_event_date,
    utc_day_from_micros,
)
from clickstar.operators.splitting import split_rows
from clickstar.schema import CONTEXT_LEAVES, SESSION_ID_KEY, SESSION_NUMBER_KEY

SESSION_KEYS = (SESSION_ID_KEY, SESSION_NUMBER_KEY)


def session_key_pivot(raw: DataFrame) -> DataFrame:
    """One row per (event_date, event_timestamp, user_pseudo_id), null client
    included, having an entry keyed exactly ga_session_id or ga_session_number:
    the largest int_value of each key, null when it has none."""
    per_row = raw.where(has_any_key("event_params", SESSION_KEYS)).select(
        "event_date",
        "event_timestamp",
        "user_pseudo_id",
        max_int_param("event_params", SESSION_ID_KEY).alias("row_id"),
        max_int_param("event_params", SESSION_NUMBER_KEY).alias("row_number"),
    )
    return per_row.groupBy("event_date", "event_timestamp", "user_pseudo_id").agg(
        F.max("row_id").alias("ga_session_id"), F.max("row_number").alias("ga_session_number")
    )


def attach_session_keys(raw: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Every event with ga_session_id and ga_session_number from the pivot rows
    of equal event_timestamp and equal non-null user_pseudo_id (any exported
    day). No match leaves one row with null keys; k matches give k rows.

    The pivot is read from ``raw``; the keys are attached to ``events`` (by
    default ``raw`` itself), which may be any projection of the export that
    keeps event_timestamp and user_pseudo_id, so a caller can narrow or flatten
    the rows before they reach the join.

    Events that bring their event_params are wide, and nearly all hold the keys
    they are to get. Those stay where they are; the join is left to events whose
    instant and client have rows that disagree."""
    events = raw if events is None else events
    if "event_params" not in events.columns:
        return _join_session_keys(raw, events)
    pair = F.xxhash64("event_timestamp", "user_pseudo_id")
    disputed = _disputed_pairs(raw).select(pair.alias("pair"))
    joined, settled = split_rows(events, pair, disputed)
    named = F.col("user_pseudo_id").isNotNull()
    own = [F.when(named, max_int_param("event_params", k)).alias(k) for k in SESSION_KEYS]
    return settled.select("*", *own).unionByName(_join_session_keys(split_rows(raw, pair, disputed)[0], joined))


def _disputed_pairs(raw: DataFrame) -> DataFrame:
    """(event_timestamp, user_pseudo_id) whose rows don't all hold the same session
    keys, or hold them under several exported days."""
    rows = raw.where(F.col("user_pseudo_id").isNotNull()).select(
        "event_timestamp",
        "user_pseudo_id",
        *[max_int_param("event_params", k).alias(k) for k in SESSION_KEYS],
        # A number in place of the text keeps the aggregation in hash maps.
        F.when(has_any_key("event_params", SESSION_KEYS), F.xxhash64("event_date")).alias("_day"),
    )
    differ = F.min("_day") != F.max("_day")
    for k in SESSION_KEYS:
        differ = differ | (F.min(k) != F.max(k)) | ((F.count(k) > 0) & (F.count(k) < F.count(F.lit(1))))
    pairs = rows.groupBy("event_timestamp", "user_pseudo_id").agg(differ.alias("_differ"))
    return pairs.where("_differ").drop("_differ")


def _join_session_keys(raw: DataFrame, events: DataFrame) -> DataFrame:
    """The pivot joined to ``events``.

    The pivot is narrow (five columns), so it is shuffled once by (instant,
    client), aggregated in place and joined without a second exchange on its
    side. Client-less rows can never match; they bypass the join so that they do
    not all land in the one partition that null keys hash to."""
    pivot = (
        raw.where(F.col("user_pseudo_id").isNotNull() & has_any_key("event_params", SESSION_KEYS))
        .select(
            "event_date",
            "event_timestamp",
            "user_pseudo_id",
            max_int_param("event_params", SESSION_ID_KEY).alias("row_id"),
            max_int_param("event_params", SESSION_NUMBER_KEY).alias("row_number"),
        )
        .repartition("event_timestamp", "user_pseudo_id")
        .groupBy("event_timestamp", "user_pseudo_id", "event_date")
        .agg(F.max("row_id").alias("ga_session_id"), F.max("row_number").alias("ga_session_number"))
        .drop("event_date")
    )
    keyed_rows = events.where(F.col("user_pseudo_id").isNotNull())
    matched = keyed_rows.join(pivot, ["event_timestamp", "user_pseudo_id"], "left")
    unmatched = events.where(F.col("user_pseudo_id").isNull()).select(
        "*",
        F.lit(None).cast("long").alias("ga_session_id"),
        F.lit(None).cast("long").alias("ga_session_number"),
    )
    cols = events.columns + ["ga_session_id", "ga_session_number"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def explode_params(df: DataFrame, params: str = "event_params") -> DataFrame:
    """One row per parameter entry, with ``params_key`` and the value rendered
    as text in ``event_param_value``; a null or empty array gives one row with
    both null."""
    return (
        df.select("*", F.explode_outer(params).alias("_param"))
        .withColumn("params_key", F.col("_param.key"))
        .withColumn("event_param_value", param_value_text(F.col("_param.value")))
        .drop("_param", params)
    )


def explode_event_params(raw: DataFrame) -> DataFrame:
    """Parameter rows identified by the event's day, instant, client and name."""
    return explode_params(
        raw.select("event_date", "event_timestamp", "user_pseudo_id", "event_name", "event_params")
    )


def context_columns() -> list:
    """The 33 nested context leaves under their flat names."""
    return [F.col(path).alias(name) for path, name in CONTEXT_LEAVES]


def flatten_event_context(raw: DataFrame) -> DataFrame:
    """Context leaves lifted to renamed top-level columns, one row per event."""
    return raw.select("event_timestamp", "user_pseudo_id", *context_columns())


def normalize_event_times(raw: DataFrame) -> DataFrame:
    """Typed times: the exported local day as a date, event and first-touch
    instants, and the UTC day of the event next to its exported day."""
    return raw.select(
        "event_timestamp",
        "user_pseudo_id",
        parse_event_date(F.col("event_date")).alias("event_date"),
        micros_to_ts(F.col("event_timestamp")).alias("event_ts"),
        micros_to_ts(F.col("user_first_touch_timestamp")).alias("user_first_touch_ts"),
        "event_previous_timestamp",
        utc_day_from_micros(F.col("event_timestamp")).alias("utc_day"),
    )


FLAT_COLUMNS = [
    "event_date",
    "event_ts",
    "ga_session_id",
    "ga_session_number",
    "event_bundle_sequence_id",
    "user_pseudo_id",
    "user_id",
    "user_first_touch_ts",
    "event_name",
    "event_previous_timestamp",
    "event_value_in_usd",
    "event_server_timestamp_offset",
    "params_key",
    "event_param_value",
    *[name for _, name in CONTEXT_LEAVES],
    "stream_id",
    "platform",
]


def flatten_events(raw: DataFrame) -> DataFrame:
    """The flat event view: session keys attached, one row per parameter entry,
    times typed and context lifted (49 columns).

    Context leaves and typed times are lifted before the join and the explode,
    so the shuffle and the per-entry copies carry flat scalar columns rather
    than whole nested structs."""
    lifted = raw.select(
        parse_event_date(F.col("event_date")).alias("event_date"),
        micros_to_ts(F.col("event_timestamp")).alias("event_ts"),
        "event_timestamp",
        "event_bundle_sequence_id",
        "user_pseudo_id",
        "user_id",
        micros_to_ts(F.col("user_first_touch_timestamp")).alias("user_first_touch_ts"),
        "event_name",
        "event_previous_timestamp",
        "event_value_in_usd",
        "event_server_timestamp_offset",
        "event_params",
        *context_columns(),
        "stream_id",
        "platform",
    )
    return explode_params(attach_session_keys(raw, lifted)).select(*FLAT_COLUMNS)
