"""The events a stream has delivered so far, stored as one immutable part per
micro-batch. The list of committed parts travels in the metadata of the table
the batch updates, so a part written by a batch that never committed is never
read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from clickstar.sources.tables import TableStore


def write_part(store: TableStore, name: str, batch: DataFrame, batch_id: int) -> str:
    path = f"{store.table_path(name)}/batch-{batch_id:09d}-{uuid.uuid4().hex[:8]}"
    batch.write.mode("errorifexists").parquet(path)
    return path


def read_parts(store: TableStore, parts: list[str], schema) -> DataFrame | None:
    if not parts:
        return None
    return store.spark.read.schema(schema).parquet(*parts)
