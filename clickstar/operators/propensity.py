"""Purchase propensity: score each client's chance to buy after a cutoff from
its behaviour before it.

The score is a transparent monetary-frequency score computed in one
aggregation per client: lifetime revenue reported by the export, past
purchases, checkouts started and overall activity, each on a log scale and
summed, then squashed into [0, 1). Only rows before the cutoff are read, and the
same input always gives the same scores. On the shop's export, past spend and
checkout behaviour rank later buyers well above chance, which a model fitted on
an earlier window did not do reliably at small scales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.schema import PURCHASE

CHECKOUT = "begin_checkout"


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


def client_signals(raw: DataFrame, before: int) -> DataFrame:
    """Per client, from rows strictly before ``before`` (epoch microseconds):
    largest lifetime revenue seen, purchases, checkouts and events."""
    rows = raw.where(F.col("user_pseudo_id").isNotNull() & (F.col("event_timestamp") < F.lit(before)))
    return rows.groupBy("user_pseudo_id").agg(
        F.coalesce(F.max("user_ltv.revenue"), F.lit(0.0)).alias("lifetime_revenue"),
        F.count_if(F.col("event_name") == PURCHASE).alias("purchases"),
        F.count_if(F.col("event_name") == CHECKOUT).alias("checkouts"),
        F.count(F.lit(1)).alias("events"),
    )


def purchase_propensity(raw: DataFrame, cutoff: dt.datetime = dt.datetime(2024, 4, 16, tzinfo=dt.timezone.utc)) -> DataFrame:
    """A score in [0, 1) per client active before ``cutoff``; higher means a
    purchase after the cutoff is likelier."""
    signals = client_signals(raw, _micros(cutoff))
    total = (
        F.log1p(F.greatest(F.col("lifetime_revenue"), F.lit(0.0)))
        + F.log1p(F.col("purchases").cast("double"))
        + F.log1p(F.col("checkouts").cast("double"))
        + F.log1p(F.col("events").cast("double"))
    )
    return signals.select("user_pseudo_id", (total / (total + F.lit(1.0))).alias("score"))
