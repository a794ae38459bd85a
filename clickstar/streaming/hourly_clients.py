"""Distinct active clients per UTC clock hour of event time, from a stream.

Spark's streaming deduplication keeps one row per (hour, client) with a
watermark of the allowed lateness, so its state is bounded; each micro-batch of
new (hour, client) pairs then adds its counts to the stored hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.sources.tables import TableStore
from clickstar.streaming.common import once_per_batch, run_to_end

TABLE = "hourly_active_clients"
HOUR_MICROS = 3_600_000_000


def _add_counts(store: TableStore, pairs: DataFrame, batch_id: int) -> None:
    counts = pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))
    if store.exists(TABLE):
        old = store.read(TABLE).select("window_start", F.col("clients").alias("o"))
        merged = old.join(counts, "window_start", "full_outer").select(
            "window_start", (F.coalesce("o", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("clients")
        )
    else:
        merged = counts.select("window_start", F.col("n").cast("long").alias("clients"))
    store.write(merged, TABLE, metadata={"batch": batch_id})


def maintain_hourly_clients(spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str,
                            lateness: str = "4 days 1 hour") -> DataFrame:
    """The watermark follows the start of an event's hour, so it waits an hour
    longer than events may be late."""
    events = source.where(F.col("user_pseudo_id").isNotNull()).select(
        F.timestamp_micros(F.floor(F.col("event_timestamp") / HOUR_MICROS) * HOUR_MICROS).alias("window_start"),
        "user_pseudo_id",
    )
    pairs = events.withWatermark("window_start", lateness).dropDuplicates(["window_start", "user_pseudo_id"])
    query = (
        pairs.writeStream.foreachBatch(once_per_batch(store, TABLE, lambda b, i: _add_counts(store, b, i)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return store.read(TABLE).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "clients"
    )
