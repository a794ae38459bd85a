"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickstar.schema import RAW_EVENT_SCHEMA
from clickstar.sources.tables import TableStore


def stream_files(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files in ``folder`` or, with a ``pattern``, in the
    tables of that name inside it, whether a table is one file or a folder of files."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Braces make any name a glob; a stream takes a single file only from a glob.
    return reader.load(f"{folder.rstrip('/')}/{{{pattern}}}" if pattern else folder)


def stream_events(spark: SparkSession, folder: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Export rows arriving as files, as :func:`stream_files` finds them, with the
    fixed nested schema."""
    return stream_files(spark, folder, RAW_EVENT_SCHEMA, pattern, max_files_per_trigger)


def committed_batch(store: TableStore, table: str) -> int:
    """Id of the last micro-batch committed into ``table``; -1 before the first."""
    return int(store.metadata(table).get("batch", -1)) if store.exists(table) else -1


def once_per_batch(store: TableStore, table: str,
                   apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that applies each micro-batch at most once: a
    batch id at or below the last one committed into ``table`` is a replay after
    a restart and is skipped."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(store, table):
            return
        apply(batch, batch_id)

    return run


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
