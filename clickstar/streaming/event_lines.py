"""The intraday JSON feed parsed as a stream. Parsing is stateless, so good
rows and quarantined lines go to two file sinks, each exactly-once through its
own checkpoint and commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickstar.sources.event_lines import flat_good_lines, parse_event_lines
from clickstar.streaming.common import run_to_end, stream_files

FEED_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("shard", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def stream_lines(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    return stream_files(spark, folder, FEED_SCHEMA, pattern)


def ingest(spark: SparkSession, lines: DataFrame, events_path: str, quarantine_path: str,
           checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Append good rows and bad lines to their tables; return both, read back."""
    good, bad = parse_event_lines(lines)
    queries = [
        good.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/events")
        .trigger(availableNow=True).start(events_path),
        bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True).start(quarantine_path),
    ]
    for q in queries:
        run_to_end(q)
    return flat_good_lines(spark.read.parquet(events_path)), spark.read.parquet(quarantine_path)
