"""One stored event table that grows by each delivery's new rows.

Deliveries overlap: late exports repeat rows that were delivered before. Each
stored row carries a hash of its columns, so a delivery is compared with hashes of
its own days first, and only rows whose hash is already stored, or occurs twice, are
compared whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.splitting import split_rows
from clickstar.schema import RAW_COLUMNS
from clickstar.sources.tables import TableStore

EVENTS = "events"


def new_rows(delivery: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The distinct rows of ``delivery``, with their ``row_hash``, that ``stored`` doesn't
    hold. Rows are the same when all columns are equal, nested values included, null
    equal to null."""
    rows = delivery.select(*RAW_COLUMNS, F.xxhash64(*RAW_COLUMNS).alias("row_hash"))
    hashes = rows.select("row_hash")
    if stored is not None:
        days = [r[0] for r in delivery.select("event_date").distinct().collect()]  # one value a day
        stored = stored.where(F.col("event_date").isin([d for d in days if d is not None]) | F.col("event_date").isNull())
        hashes = hashes.unionByName(stored.select("row_hash"))
    met = hashes.groupBy("row_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("row_hash")
    several, single = split_rows(rows, F.col("row_hash"), met)
    several = several.distinct()
    if stored is not None:
        held = split_rows(stored, F.col("row_hash"), met)[0]
        several = several.join(held, [several[c].eqNullSafe(held[c]) for c in ["row_hash", *RAW_COLUMNS]], "left_anti")
    return single.unionByName(several)


def append_delivery(store: TableStore, delivery: DataFrame, name: str) -> bool:
    """Add what is new in a delivery to the event table. Rows and the record of the
    delivery are committed together, so a delivery counts once however often it is
    applied. Returns whether it was applied now."""
    if name in store.metadata(EVENTS).get("parts", {}):
        return False
    rows = new_rows(delivery, store.read(EVENTS) if store.exists(EVENTS) else None)
    store.append(rows, EVENTS, name, "event_date")
    store.drop_superseded(EVENTS)
    return True


def append_deliveries(store: TableStore, deliveries: dict[str, DataFrame]) -> DataFrame:
    """Apply deliveries in order and report, per delivery and exported day, the rows
    ``received`` and those ``appended``. Run again after a stop, it goes on with the
    first delivery that is missing and gives the same report."""
    for name, delivery in deliveries.items():
        append_delivery(store, delivery, name)

    def report(name: str, delivery: DataFrame) -> DataFrame:
        received = delivery.select("event_date", F.lit(0).alias("new"))
        appended = store.read_part(EVENTS, name).select("event_date", F.lit(1).alias("new"))
        return received.unionByName(appended).groupBy(F.lit(name).alias("delivery"), "event_date").agg(
            F.count_if(F.col("new") == 0).alias("received"), F.count_if(F.col("new") == 1).alias("appended"))

    return reduce(DataFrame.unionByName, [report(*d) for d in deliveries.items()])
