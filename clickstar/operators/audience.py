"""Audience operators: client profiles, identity stitching, retention and
activity windows, and automated-client detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions import micros_to_ts, parse_event_date, utc_day_from_micros, week_start_sunday
from clickstar.schema import PAGE_VIEW, PURCHASE, SESSION_ID_KEY


def client_summary(keyed: DataFrame) -> DataFrame:
    """One profile row per client: first and last activity, rows, distinct
    sessions, purchases, purchase revenue and first-touch instant."""
    rows = keyed.where(F.col("user_pseudo_id").isNotNull())
    is_purchase = F.col("event_name") == PURCHASE
    agg = rows.groupBy("user_pseudo_id").agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("ga_session_id").alias("sessions"),
        F.count_if(is_purchase).cast("long").alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("event_value_in_usd"))), F.lit(0.0)).alias("revenue"),
        F.min("user_first_touch_timestamp").alias("_touch"),
    )
    return agg.select(
        "user_pseudo_id",
        micros_to_ts(F.col("_first")).alias("first_event_ts"),
        micros_to_ts(F.col("_last")).alias("last_event_ts"),
        "events",
        "sessions",
        "purchases",
        "revenue",
        micros_to_ts(F.col("_touch")).alias("first_touch_ts"),
    )


def identity_stitching(raw: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Connected components of the client-login graph, labelled by the smallest
    client id of each component, with the component's client and login counts.

    Labels propagate by minimum over the distinct (client, login) edges, two
    hops per round (client to login to client), and each client then takes its
    label's own label (pointer jumping), until no label changes; the label
    table is checkpointed to the shared checkpoint folder every round, so
    lineage stays short however long the chains are. Clients never seen with a
    login are their own person.
    """
    spark = raw.sparkSession
    clients = raw.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id").distinct()
    edges = (
        raw.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
        .select("user_pseudo_id", "user_id")
        .distinct()
    )
    if spark.sparkContext.getCheckpointDir() is None:
        from clickstar.sources.tables import shared_root

        shared_root(spark)
    edges = edges.checkpoint()
    labels = edges.select("user_pseudo_id").distinct().withColumn("label", F.col("user_pseudo_id")).checkpoint()
    for _ in range(max_rounds):
        login_label = edges.join(labels, "user_pseudo_id").groupBy("user_id").agg(F.min("label").alias("label"))
        proposed = edges.join(login_label, "user_id").groupBy("user_pseudo_id").agg(F.min("label").alias("_new"))
        hooked = labels.join(proposed, "user_pseudo_id", "left").select(
            "user_pseudo_id",
            F.least("label", F.coalesce("_new", "label")).alias("label"),
            F.col("label").alias("_old"),
        )
        # Pointer jumping: a label is a client of the same component with a
        # label of its own that is no larger, so taking it halves the distance
        # to the component's smallest client; long chains settle in a
        # logarithmic number of rounds.
        parent = hooked.select(F.col("user_pseudo_id").alias("_parent"), F.col("label").alias("_parent_label"))
        jumped = F.least("label", F.coalesce("_parent_label", "label"))
        updated = hooked.join(parent, hooked["label"] == parent["_parent"], "left").select(
            "user_pseudo_id", jumped.alias("label"), (jumped < F.col("_old")).alias("_changed")
        ).checkpoint()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"identities have not settled after {max_rounds} rounds")
    login_of = edges.join(labels, "user_pseudo_id").select("label", "user_id").distinct()
    login_counts = login_of.groupBy("label").agg(F.count(F.lit(1)).alias("logins"))
    all_labels = clients.join(labels, "user_pseudo_id", "left").select(
        "user_pseudo_id", F.coalesce("label", "user_pseudo_id").alias("person_key")
    )
    client_counts = all_labels.groupBy("person_key").agg(F.count(F.lit(1)).alias("clients"))
    return (
        all_labels.join(client_counts, "person_key")
        .join(login_counts.withColumnRenamed("label", "person_key"), "person_key", "left")
        .select("user_pseudo_id", "person_key", "clients", F.coalesce("logins", F.lit(0)).cast("long").alias("logins"))
    )


def stitched_daily_users(raw: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct clients and distinct stitched people per exported day, 0 on days
    whose events have no client. Each (day, client) pair is reduced before the join
    to the person labels."""
    daily = raw.select(parse_event_date(F.col("event_date")).alias("event_date"), "user_pseudo_id").distinct()
    joined = daily.join(people.select("user_pseudo_id", "person_key"), "user_pseudo_id", "left")
    return joined.groupBy("event_date").agg(
        F.count("user_pseudo_id").alias("clients"), F.count_distinct("person_key").alias("people")
    )


def weekly_retention(raw: DataFrame) -> DataFrame:
    """For clients first seen in a (Sunday-started, UTC) week, how many are
    active in each later week up to the last week with any event."""
    week = week_start_sunday(utc_day_from_micros(F.col("event_timestamp")))
    active = raw.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", week.alias("week")).distinct()
    cohorts = active.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"))
    activity = active.join(cohorts, "user_pseudo_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("long").alias("week_offset")
    )
    counts = activity.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_clients"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = active.agg(F.max("week")).first()[0]
    if last_week is None:
        last_week = "1970-01-04"
    grid = sizes.select(
        "cohort_week",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))).alias(
            "week_offset"
        ),
    ).withColumn("week_offset", F.col("week_offset").cast("long"))
    return grid.join(counts, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", "week_offset", "cohort_size", F.coalesce("active_clients", F.lit(0)).cast("long").alias(
            "active_clients"
        )
    )


def rolling_active_users(raw: DataFrame) -> DataFrame:
    """Clients active on the exported day, in the 7 days and in the 28 days
    ending on it, for every exported day with a client.

    Each (client, active day) covers the days from itself up to the day before
    the client's next active day, capped at 27 days later; the covered ranges of
    one client never overlap, so every window is a plain count without a
    distinct. The per-client window orders only that client's active days."""
    days = raw.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", parse_event_date(F.col("event_date")).alias("day")
    ).distinct()
    nxt = F.lead("day").over(Window.partitionBy("user_pseudo_id").orderBy("day"))
    covered_to = F.least(F.date_add("day", 27), F.coalesce(F.date_sub(nxt, 1), F.date_add("day", 27)))
    spans = days.select("day", covered_to.alias("_to"))
    covered = spans.select("day", F.explode(F.sequence("day", "_to")).alias("event_date"))
    lag_days = F.datediff("event_date", "day")
    counts = covered.groupBy("event_date").agg(
        F.count_if(lag_days == 0).cast("long").alias("active_1d"),
        F.count_if(lag_days <= 6).cast("long").alias("active_7d"),
        F.count(F.lit(1)).alias("active_28d"),
    )
    observed = days.select(F.col("day").alias("event_date")).distinct()
    return observed.join(counts, "event_date", "left").select(
        "event_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active_1d", "active_7d", "active_28d")]
    )


def automated_clients(raw: DataFrame, min_rows: int = 100, share: float = 0.05) -> DataFrame:
    """Clients whose rows on an exported day are at least ``min_rows`` and more
    than ``share`` of that day's rows, with their page views and distinct
    exported session ids that day."""
    day = parse_event_date(F.col("event_date")).alias("event_date")
    totals = raw.groupBy(day).agg(F.count(F.lit(1)).alias("_day_rows"))
    per_client = raw.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", day).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == PAGE_VIEW).cast("long").alias("page_views")
    )
    flagged = per_client.join(F.broadcast(totals), "event_date").where(
        (F.col("events") >= min_rows) & (F.col("events") > F.lit(share) * F.col("_day_rows"))
    )
    ids = raw.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        day,
        F.explode(
            F.transform(F.filter("event_params", lambda p: p["key"] == SESSION_ID_KEY), lambda p: p["value"]["int_value"])
        ).alias("_id"),
    )
    sessions = ids.join(flagged.select("user_pseudo_id", "event_date"), ["user_pseudo_id", "event_date"], "left_semi")
    session_counts = sessions.groupBy("user_pseudo_id", "event_date").agg(F.count_distinct("_id").alias("sessions"))
    return flagged.join(session_counts, ["user_pseudo_id", "event_date"], "left").select(
        "user_pseudo_id",
        "event_date",
        "events",
        (F.col("events") / F.col("_day_rows")).alias("day_share"),
        "page_views",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
    )
