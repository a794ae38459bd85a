"""Keeping the session table current across deliveries.

Two strategies are offered:

* :func:`load_sessions` is the cursor load: events strictly newer than the
  stored high-water mark are aggregated on their own and merged by session id.
  It is cheap but, by design, a session spanning two runs keeps only its later
  piece and late events at or before the mark are never read.
* :func:`refresh_sessions` always equals a full rebuild: it finds every session
  id a delivery can change, recomputes exactly those ids over all delivered
  events, and replaces them.

Every step stores a complete new version before it becomes current, so a failed
run leaves the previous target readable and unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators import marts, staging
from clickstar.schema import SESSION_COLUMNS, SLICE, TRAFFIC_KEYS
from clickstar.sources.tables import TableStore

TARGET = "session_metrics"


def high_water_mark(target: DataFrame) -> int | None:
    """Largest session_end of the target in epoch microseconds, or None when it
    has no row. One scalar aggregate; nothing else leaves the cluster."""
    return target.agg(F.max(F.unix_micros("session_end"))).first()[0]


def past_mark(raw: DataFrame, mark: int | None) -> DataFrame:
    """Raw rows strictly newer than the mark. The bound is a literal on the raw
    column so the scan skips older row groups; a null mark keeps nothing."""
    if mark is None:
        return raw.where(F.lit(False))
    return raw.where(F.col("event_timestamp") > F.lit(mark))


def high_water_mark_filter(raw: DataFrame, target: DataFrame, traffic_keys=TRAFFIC_KEYS) -> DataFrame:
    """The flat traffic-parameter rows with a session id and an instant strictly
    after the target's high-water mark. Session keys attach by equal instant, so
    filtering before the join gives the same rows as filtering after it."""
    keyed = staging.attach_session_keys(past_mark(raw, high_water_mark(target)))
    rows = keyed.where(F.col("ga_session_id").isNotNull()).select(
        "ga_session_id",
        "ga_session_number",
        *marts.slice_columns(),
        "user_pseudo_id",
        "event_name",
        "event_value_in_usd",
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        F.explode(F.transform(F.filter("event_params", lambda p: p["key"].isin(list(traffic_keys))),
                              lambda p: p["key"])).alias("params_key"),
    )
    return rows


def upsert(existing: DataFrame, batch: DataFrame, key: str | Sequence[str] = "ga_session_id") -> DataFrame:
    """Batch rows replace whole existing rows with the same key; new keys are
    inserted; nothing is deleted. Applying the same batch twice is a no-op."""
    keys = [key] if isinstance(key, str) else list(key)
    return existing.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def store_sessions(sessions: DataFrame, store: TableStore, target: str, metadata: dict | None = None) -> None:
    """Store a whole session table, in one folder per date."""
    store.replace_partitions(sessions.select(*SESSION_COLUMNS), target, "date", None, metadata=metadata)


def merge_sessions(batch: DataFrame, ids: DataFrame, store: TableStore, target: str, metadata: dict | None = None) -> int | None:
    """Take the sessions ``ids`` out of the target and put ``batch`` in. Only the
    dates that lose or gain a session are read whole and written; the files of all
    other dates stay. ``batch`` and ``ids`` are read twice, so pass stored tables.
    Returns the batch's own high-water mark."""
    existing = store.read(target)
    if not store.is_partitioned(target):
        store_sessions(existing.join(ids, "ga_session_id", "left_anti").unionByName(batch), store, target, metadata)
        return high_water_mark(batch)
    leaving = existing.select("ga_session_id", "date").join(ids, "ga_session_id", "left_semi").select("date", F.lit(None).cast("long"))
    ends = leaving.union(batch.select("date", F.unix_micros("session_end"))).toDF("date", "end")
    marks = {r[0]: r[1] for r in ends.groupBy("date").agg(F.max("end")).collect()}  # days, so few
    merged = existing.join(ids, "ga_session_id", "left_anti").unionByName(batch).select(*SESSION_COLUMNS)
    store.replace_partitions(merged, target, "date", list(marks), metadata=metadata)
    return max((m for m in marks.values() if m is not None), default=None)


def load_sessions(raw: DataFrame, store: TableStore, target: str = TARGET, metadata: dict | None = None) -> DataFrame:
    """The cursor load. Without a stored target, build it from all of ``raw``;
    otherwise aggregate the rows past the stored mark (validity is judged within
    that batch) and merge them by session id."""
    if not store.exists(target):
        store_sessions(marts.session_metrics(raw), store, target, metadata)
        return store.read(target).select(*SESSION_COLUMNS)
    store.write(marts.session_metrics(past_mark(raw, high_water_mark(store.read(target)))), f"{target}_batch")
    batch = store.read(f"{target}_batch")
    merge_sessions(batch, batch.select("ga_session_id"), store, target, metadata)
    return store.read(target).select(*SESSION_COLUMNS)


def dated_session_rows(raw: DataFrame) -> DataFrame:
    """The rows that session figures count, with their session keys, and the
    ``shard`` from which on they count: the later of the event's exported day and
    that of the rows its keys come from."""
    keys = staging.session_key_pivot(raw).where("user_pseudo_id is not null and ga_session_id is not null")
    rows = marts.traffic_rows(raw, "event_date").join(
        keys.withColumnRenamed("event_date", "_keys_date"), ["event_timestamp", "user_pseudo_id"])
    return rows.withColumn("shard", F.greatest("event_date", "_keys_date")).drop("event_date", "_keys_date")


def restart_session_load(raw: DataFrame, store: TableStore, target: str = TARGET) -> DataFrame:
    """Load sessions one daily shard at a time, committing the target after
    each with the shard it covers. A restarted load reads the last committed
    shard and continues with the next one; a shard whose write did not complete
    left no current version and is redone.

    The export is read once: its rows are stored by shard, and each load reads the
    shards that have rows past the mark. The mark never falls, so a restarted load
    stores only rows past the one it finds."""
    shards = [r[0] for r in raw.select("event_date").distinct().orderBy("event_date").collect()]
    begun = store.exists(target)
    done = store.metadata(target).get("shard") if begun else None
    mark = high_water_mark(store.read(target)) if begun else None
    store.replace_partitions(dated_session_rows(past_mark(raw, mark) if begun else raw), f"{target}_rows", "shard", None)
    rows = store.read(f"{target}_rows")
    newest = {r[0]: r[1] for r in rows.groupBy("shard").agg(F.max("event_timestamp")).collect()}  # days, so few
    for shard in shards:
        if done is not None and shard <= done:
            continue
        if not begun:
            store_sessions(marts.sessions_of(rows.where(F.col("shard") == F.lit(shard))), store, target, {"shard": shard})
            mark, begun = high_water_mark(store.read(target)), True
            continue
        read = [s for s, last in newest.items() if mark is not None and s <= shard and last > mark]
        batch = marts.sessions_of(past_mark(rows.where(F.col("shard").isin(read)), mark)).persist()
        newer = merge_sessions(batch, batch.select("ga_session_id"), store, target, {"shard": shard})
        mark = mark if newer is None else newer
        batch.unpersist()
    return store.read(target).select(*SESSION_COLUMNS)


# -- exact refresh ----------------------------------------------------------
def _pairs(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("user_pseudo_id").isNotNull()).select("event_timestamp", "user_pseudo_id").distinct()


def rows_sharing_pairs(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose (instant, client) also occurs in ``batch``. The
    batch's time range is applied first as literal bounds, so scans of a long
    history skip row groups outside it before the semi-join."""
    low, high = batch.agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
    if low is None:
        return rows.where(F.lit(False))
    pruned = rows.where(F.col("event_timestamp").between(F.lit(low), F.lit(high)))
    return pruned.join(_pairs(batch), ["event_timestamp", "user_pseudo_id"], "left_semi")


def affected_session_ids(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Every session id whose rows a delivery can change. Keys attach per
    (instant, client), so only rows sharing an (instant, client) with a new row
    can change id: the ids those rows had before and the ids they (and the new
    rows) have after. Any other id keeps exactly its rows."""
    shared = rows_sharing_pairs(history, batch)
    before = staging.attach_session_keys(shared)
    after = staging.attach_session_keys(shared.unionByName(rows_sharing_pairs(batch, batch)))
    ids = before.select("ga_session_id").unionByName(after.select("ga_session_id"))
    return ids.where(F.col("ga_session_id").isNotNull()).distinct()


def sessions_for_ids(all_raw: DataFrame, ids: DataFrame) -> DataFrame:
    """session_metrics restricted to ``ids``, computed over all their rows.

    A keyed row takes its id from the pivot row of its (instant, client), so
    the keyed rows carrying one of ``ids`` are exactly the events joined to the
    pivot rows holding one of them: the pivot is narrowed to those rows first
    and a single inner join brings in their events."""
    pivot = (
        staging.session_key_pivot(all_raw)
        .where(F.col("user_pseudo_id").isNotNull())
        .join(ids, "ga_session_id", "left_semi")
        .drop("event_date")
    )
    keyed = all_raw.where(F.col("user_pseudo_id").isNotNull()).join(
        pivot, ["event_timestamp", "user_pseudo_id"], "inner"
    )
    return marts.session_metrics(keyed)


def refresh_sessions(history: DataFrame | None, batch: DataFrame, delivery: str, store: TableStore,
                     target: str = TARGET, extra_metadata: dict | None = None) -> DataFrame:
    """Exact incremental refresh: afterwards the target equals session_metrics
    over all delivered events. ``history`` is every event delivered before
    ``batch``; ``delivery`` names the batch, and a delivery already applied is
    skipped, so re-running it changes nothing."""
    applied = store.metadata(target).get("deliveries", []) if store.exists(target) else []
    if delivery in applied:
        return store.read(target).select(*SESSION_COLUMNS)
    meta = {"deliveries": applied + [delivery], **(extra_metadata or {})}
    if history is None or not store.exists(target):
        all_raw = batch if history is None else history.unionByName(batch)
        store_sessions(marts.session_metrics(all_raw), store, target, meta)
        return store.read(target).select(*SESSION_COLUMNS)
    # Both are read more than once; storing them cuts their lineage, which scans
    # both deliveries several times.
    store.write(affected_session_ids(history, batch), f"{target}_affected_ids")
    ids = store.read(f"{target}_affected_ids")
    store.write(sessions_for_ids(history.unionByName(batch), ids), f"{target}_batch")
    merge_sessions(store.read(f"{target}_batch"), ids, store, target, meta)
    return store.read(target).select(*SESSION_COLUMNS)


def write_partitioned_sessions(sessions: DataFrame, store: TableStore, name: str = "session_metrics_by_date") -> DataFrame:
    """Store sessions with one folder per date, rows inside ordered by device and
    location, so date filters read only matching folders. A later write
    rewrites only the dates that gained, lost or changed a row, and a date left
    without rows is no longer part of the table."""
    store.write_partitions(sessions.select(*SESSION_COLUMNS), name, "date", sort_within=list(SLICE))
    return store.read(name).select(*SESSION_COLUMNS)
