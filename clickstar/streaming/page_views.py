"""The page-view mart maintained from a stream of export rows.

A page view counts once per parameter entry and once per session-key match of
its (instant, client), so a later row at the same instant and client can change
earlier counts. Counts are additive over (instant, client) pairs, though: each
micro-batch recomputes the contribution of the pairs it touches, before and
after adding its rows, and adds the difference to the stored mart. Nothing is
dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators import marts
from clickstar.plans import incremental
from clickstar.schema import RAW_EVENT_SCHEMA, SLICE
from clickstar.sources.tables import TableStore
from clickstar.streaming import history
from clickstar.streaming.common import once_per_batch, run_to_end

MART = "total_page_views"
HISTORY = "page_view_history"
GROUP = ["event_date", *SLICE, "traffic_source", "params_key"]


def _contribution(rows: DataFrame | None) -> DataFrame | None:
    if rows is None:
        return None
    return marts.total_page_views(rows)


def _null_safe_merge(old: DataFrame, delta: DataFrame) -> DataFrame:
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in GROUP], F.col("page_views_ct").alias("o_n"))
    d = delta.select(*[F.col(c).alias(f"d_{c}") for c in GROUP], F.col("page_views_ct").alias("d_n"))
    cond = [F.col(f"o_{c}").eqNullSafe(F.col(f"d_{c}")) for c in GROUP]
    joined = o.join(d, cond, "full_outer")
    bothnull = F.col("o_n").isNull()
    return joined.select(
        *[F.when(bothnull, F.col(f"d_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in GROUP],
        (F.coalesce("o_n", F.lit(0)) + F.coalesce("d_n", F.lit(0))).cast("long").alias("page_views_ct"),
    )


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    meta = store.metadata(MART) if store.exists(MART) else {}
    parts = meta.get("history", [])
    past = history.read_parts(store, parts, RAW_EVENT_SCHEMA)
    batch = batch.select(*RAW_EVENT_SCHEMA.fieldNames())
    part = history.write_part(store, HISTORY, batch, batch_id)
    batch = store.spark.read.schema(RAW_EVENT_SCHEMA).parquet(part)
    before_rows = None if past is None else incremental.rows_sharing_pairs(past, batch)
    after_rows = batch if before_rows is None else before_rows.unionByName(batch)
    after = _contribution(after_rows)
    before = _contribution(before_rows)
    delta = after if before is None else _null_safe_merge(
        after, before.withColumn("page_views_ct", -F.col("page_views_ct"))
    )
    current = delta if not store.exists(MART) else _null_safe_merge(store.read(MART), delta)
    current = current.where(F.col("page_views_ct") != 0).select(*GROUP, "page_views_ct")
    store.write(current, MART, metadata={"batch": batch_id, "history": parts + [part]})


def maintain_page_views(spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Run the stream until the available rows are processed; return the mart."""
    query = (
        source.writeStream.foreachBatch(once_per_batch(store, MART, lambda b, i: apply_batch(store, b, i)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return store.read(MART).select(
        "event_date", *SLICE, "traffic_source", "params_key", "page_views_ct"
    )
