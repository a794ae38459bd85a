"""Erasing people from the stored events and from every table built from them.

A request names a login. Erased are all events of that login and all events of
each client that it ever used, signed in or not. It goes no further: another login
on such a client keeps its events on its other clients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.splitting import split_rows
from clickstar.plans.build import TABLES, full_build
from clickstar.plans.event_table import EVENTS
from clickstar.sources.tables import TableStore

#: What is built from events, with the intermediate tables of the build.
DERIVED = (*TABLES, "stg_keyed_events", "quality_report")
REPORT = "erasure_report"


def marked(events: DataFrame, requests: DataFrame) -> DataFrame:
    """``events`` with ``erased``: whether a login in ``requests`` (``user_id``)
    makes the row go. Rows join by their client, or by their login where they have no
    client; rows with neither join nothing, so nulls don't meet in one task. Nor do rows
    whose client surely has no such login: most events stay where they are."""
    asked = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    client, login = F.col("user_pseudo_id"), F.col("user_id")
    named = events.where(client.isNotNull())
    used = named.select("user_id", "user_pseudo_id").join(asked, "user_id", "left_semi").select("user_pseudo_id").distinct()
    maybe, others = split_rows(named, F.xxhash64(client), used.select(F.xxhash64(client)))
    yes, no = F.lit(True).alias("found"), F.lit(False).alias("found")
    by_client = maybe.join(used.select("*", yes), "user_pseudo_id", "left")
    by_login = events.where(client.isNull() & login.isNotNull()).join(asked.select("*", yes), "user_id", "left")
    neither = others.unionByName(events.where(client.isNull() & login.isNull())).select("*", no)
    columns = [*events.columns, F.coalesce("found", F.lit(False)).alias("erased")]
    return by_client.select(*columns).unionByName(by_login.select(*columns)).unionByName(neither.select(*columns))


def erase_users(store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase the logins in ``requests`` (``user_id``) from the event table, build the
    nine tables again, and delete every older version. Returns, per exported day that
    had events, ``events_kept``, ``events_erased`` and ``clients_erased``.

    Only days that lose events are written again. The tables are built even when no
    event has to go, so a run that was stopped is finished by running it again.
    Versions that another run wrote are not deleted here; :func:`left_behind` lists
    them for whoever manages the storage."""
    events = store.read(EVENTS)
    days = marked(events.select("event_date", "user_id", "user_pseudo_id"), requests).groupBy("event_date").agg(
        F.count_if(~F.col("erased")).alias("events_kept"),
        F.count_if("erased").alias("events_erased"),
        F.count_distinct(F.when(F.col("erased"), F.col("user_pseudo_id"))).alias("clients_erased"))
    store.write(days, REPORT)
    report = store.read(REPORT)
    touched = [r[0] for r in report.where("events_erased > 0").select("event_date").collect()]  # one value a day
    if touched:
        store.replace_partitions(marked(events, requests).where("not erased").drop("erased"), EVENTS, "event_date", touched, in_place=True)
    full_build(store.read(EVENTS), store)
    for name in (EVENTS, *DERIVED):
        store.drop_superseded(name)
    return report


def left_behind(store: TableStore) -> list[str]:
    """Paths of older versions that earlier runs wrote and that may hold erased rows."""
    return [path for name in (EVENTS, *DERIVED) for path in store.superseded(name)]
