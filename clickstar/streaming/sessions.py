"""The session table maintained from a stream of export rows, always equal to
a full rebuild over every row delivered so far: each micro-batch is applied as
a delivery by the exact refresh, which recomputes every session id the batch
can change over all delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.plans import incremental
from clickstar.schema import RAW_EVENT_SCHEMA, SESSION_COLUMNS
from clickstar.sources.tables import TableStore
from clickstar.streaming import history
from clickstar.streaming.common import once_per_batch, run_to_end

TARGET = "session_metrics"
HISTORY = "session_event_history"


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    meta = store.metadata(TARGET) if store.exists(TARGET) else {}
    parts = meta.get("history", [])
    past = history.read_parts(store, parts, RAW_EVENT_SCHEMA)
    part = history.write_part(store, HISTORY, batch.select(*RAW_EVENT_SCHEMA.fieldNames()), batch_id)
    rows = store.spark.read.schema(RAW_EVENT_SCHEMA).parquet(part)
    incremental.refresh_sessions(
        past, rows, f"batch-{batch_id}", store, TARGET,
        extra_metadata={"batch": batch_id, "history": parts + [part]},
    )


def maintain_sessions(spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    query = (
        source.writeStream.foreachBatch(once_per_batch(store, TARGET, lambda b, i: apply_batch(store, b, i)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return store.read(TARGET).select(*SESSION_COLUMNS)
