"""Data-quality checks over stored tables.

Each check returns its violations, and a check passes when there are none. The
declared suite (:data:`DECLARED_SUITE`) is the project's 84 checks: not-null,
unique, relationships to the dimensions, and non-negative measures. The report
computes every not-null and non-negative count of a table in one aggregation
pass. For relationships, it reduces a mart's foreign keys to their values in one
pass before they meet the dimensions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARTS = (
    "session_metrics",
    "total_users",
    "total_new_users",
    "total_page_views",
    "total_sessions_with_search",
    "sessions_average_duration",
)
DIMENSIONS = ("dim_date", "dim_device_category", "dim_location")

# Date column of each mart.
MART_DATE = {
    "session_metrics": "date",
    "total_users": "event_date",
    "total_new_users": "event_date",
    "total_page_views": "event_date",
    "total_sessions_with_search": "event_date",
    "sessions_average_duration": "event_date",
}

# Columns of each mart, in stored order.
MART_COLUMNS = {
    "session_metrics": [
        "ga_session_id", "ga_session_number", "device_category", "geo_country", "geo_region", "geo_city",
        "total_users", "total_events", "total_purchases", "total_revenue", "session_start", "session_end",
        "session_duration_seconds", "date",
    ],
    "total_users": ["event_date", "device_category", "geo_country", "geo_region", "geo_city", "traffic_source",
                    "total_user_ct"],
    "total_new_users": ["device_category", "geo_country", "geo_region", "geo_city", "traffic_source", "event_date",
                        "new_users_ct"],
    "total_page_views": ["event_date", "device_category", "geo_country", "geo_region", "geo_city", "traffic_source",
                         "params_key", "page_views_ct"],
    "total_sessions_with_search": ["event_date", "device_category", "geo_country", "geo_region", "geo_city",
                                   "traffic_source", "total_sessions_with_search_ct"],
    "sessions_average_duration": ["event_date", "device_category", "geo_country", "geo_region", "geo_city",
                                  "avg_session_duration_seconds"],
}

# The one measure of each aggregate mart, declared non-negative.
MART_MEASURE = {
    "total_users": "total_user_ct",
    "total_new_users": "new_users_ct",
    "total_page_views": "page_views_ct",
    "total_sessions_with_search": "total_sessions_with_search_ct",
    "sessions_average_duration": "avg_session_duration_seconds",
}

# Foreign keys of every mart: (mart column, dimension table, dimension column).
def mart_relationships(mart: str) -> list[tuple[str, str, str]]:
    return [
        (MART_DATE[mart], "dim_date", "date"),
        ("device_category", "dim_device_category", "device_category"),
        ("geo_country", "dim_location", "country_code"),
        ("geo_region", "dim_location", "region_name"),
        ("geo_city", "dim_location", "city_name"),
    ]


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str  # not_null, unique, relationships or non_negative
    parent: tuple[str, str] | None = None


def _declared_suite() -> list[Check]:
    checks: list[Check] = []
    for mart in MARTS:
        for c in MART_COLUMNS[mart]:
            if c == "geo_region" or (mart == "session_metrics" and c == "total_revenue"):
                continue
            checks.append(Check(mart, c, "not_null"))
    checks += [
        Check("dim_date", "date", "not_null"),
        Check("dim_device_category", "device_category", "not_null"),
        Check("dim_location", "continent_code", "not_null"),
        Check("dim_location", "country_code", "not_null"),
        Check("dim_location", "city_name", "not_null"),
        Check("dim_date", "date", "unique"),
        Check("session_metrics", "ga_session_id", "unique"),
    ]
    for mart in MARTS:
        for col, dim, dcol in mart_relationships(mart):
            checks.append(Check(mart, col, "relationships", (dim, dcol)))
    for mart, measure in MART_MEASURE.items():
        checks.append(Check(mart, measure, "non_negative"))
    return checks


DECLARED_SUITE: list[Check] = _declared_suite()


# -- single checks ---------------------------------------------------------
def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` seen more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` equals no ``field`` value of ``parent``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def expression_is_true(df: DataFrame, predicate: F.Column) -> DataFrame:
    """Rows where ``predicate`` is false; a null result passes."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


# -- counts in one pass per table -------------------------------------------
def _count_rows(table: str, df: DataFrame, counts: Mapping[tuple[str, str], F.Column]) -> DataFrame:
    """One aggregation over ``df`` giving (table, column, check, failures) rows."""
    if not counts:
        return None
    aliases = [f"c{i}" for i in range(len(counts))]
    agg = df.agg(*[expr.cast("long").alias(a) for expr, a in zip(counts.values(), aliases)])
    stack = ", ".join(
        f"'{col}', '{check}', {a}" for (col, check), a in zip(counts.keys(), aliases)
    )
    return agg.selectExpr(
        f"stack({len(aliases)}, {stack}) as (column_name, check_name, failures)"
    ).select(F.lit(table).alias("table_name"), "column_name", "check_name", "failures")


def not_null_counts(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: the number of null rows (0 when it passes)."""
    return _count_rows(
        table, df, {(c, "not_null"): F.count_if(F.col(c).isNull()) for c in columns}
    ).select("column_name", "failures")


def relationship_counts(table: str, df: DataFrame, dims: Mapping[str, DataFrame],
                        rels: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per foreign key: rows whose non-null value has no parent row. All keys are
    reduced to their values and row counts in one pass, and those meet the parents'
    values in one join, so no row of the table is moved."""
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("child"), F.lit(f"{dim}.{dcol}").alias("parent"), F.col(c).cast("string").alias("value"))
        for c, dim, dcol in rels])).alias("key")).select("key.*")
    counted = values.where(F.col("value").isNotNull()).groupBy("child", "parent", "value").agg(F.count(F.lit(1)).alias("rows"))
    parents = reduce(DataFrame.union, [
        dims[dim].select(F.lit(f"{dim}.{dcol}").alias("parent"), F.col(dcol).cast("string").alias("value"))
        for dim, dcol in sorted({(dim, dcol) for _, dim, dcol in rels})])
    orphans = counted.join(parents, ["parent", "value"], "left_anti")
    return _count_rows(table, orphans, {
        (c, "relationships"): F.coalesce(F.sum(F.when(F.col("child") == c, F.col("rows"))), F.lit(0)) for c, _, _ in rels})


def check_not_null(tables: Mapping[str, DataFrame], table: str = "session_metrics",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Null counts for every declared not-null column of ``table``."""
    if columns is None:
        columns = [c.column_name for c in DECLARED_SUITE if c.table_name == table and c.check_name == "not_null"]
    return not_null_counts(table, tables[table], columns)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated non-null values of the declared unique columns, as text."""
    parts = []
    for c in DECLARED_SUITE:
        if c.check_name != "unique":
            continue
        dups = unique(tables[c.table_name], c.column_name)
        parts.append(
            dups.select(
                F.lit(c.table_name).alias("table_name"),
                F.lit(c.column_name).alias("column_name"),
                F.col(c.column_name).cast("string").alias("value"),
                F.col("occurrences").cast("long").alias("occurrences"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan counts for the 30 declared foreign keys of the six marts."""
    out = None
    for mart in MARTS:
        part = relationship_counts(mart, tables[mart], tables, mart_relationships(mart)).drop("check_name")
        out = part if out is None else out.unionByName(part)
    return out


def check_expression(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Negative-value counts for the one measure of each aggregate mart."""
    out = None
    for mart, measure in MART_MEASURE.items():
        part = _count_rows(mart, tables[mart], {(measure, "non_negative"): F.count_if(F.col(measure) < 0)}).drop(
            "check_name"
        )
        out = part if out is None else out.unionByName(part)
    return out


def quality_report(tables: Mapping[str, DataFrame], suite: Sequence[Check] = DECLARED_SUITE) -> DataFrame:
    """One row per declared check: table, column, check, failures and passed.
    Not-null and non-negative counts of a table share one pass; relationship
    counts of a mart share another; unique counts group the one column."""
    parts = []
    by_table: dict[str, dict] = {}
    for c in suite:
        if c.check_name == "not_null":
            by_table.setdefault(c.table_name, {})[(c.column_name, "not_null")] = F.count_if(
                F.col(c.column_name).isNull()
            )
        elif c.check_name == "non_negative":
            by_table.setdefault(c.table_name, {})[(c.column_name, "non_negative")] = F.count_if(
                F.col(c.column_name) < 0
            )
    for table, counts in by_table.items():
        parts.append(_count_rows(table, tables[table], counts))
    rels: dict[str, list] = {}
    for c in suite:
        if c.check_name == "relationships":
            rels.setdefault(c.table_name, []).append((c.column_name, c.parent[0], c.parent[1]))
    for table, rs in rels.items():
        parts.append(relationship_counts(table, tables[table], tables, rs))
    for c in suite:
        if c.check_name == "unique":
            dup_values = unique(tables[c.table_name], c.column_name).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(
                dup_values.select(
                    F.lit(c.table_name).alias("table_name"),
                    F.lit(c.column_name).alias("column_name"),
                    F.lit("unique").alias("check_name"),
                    F.col("failures").cast("long"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def freshness(sessions: DataFrame, as_of: dt.datetime, max_age: dt.timedelta = dt.timedelta(hours=24),
              column: str = "session_end") -> DataFrame:
    """Whether the newest ``column`` value is within ``max_age`` of ``as_of``:
    newest, as_of, whole seconds between them (truncated toward zero) and the
    verdict, measured in microseconds. No value at all is not fresh."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    as_of_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    max_age_micros = (max_age.days * 86_400 + max_age.seconds) * 1_000_000 + max_age.microseconds
    newest = F.max(F.unix_micros(F.col(column)))
    gap = F.lit(as_of_micros) - F.col("_newest")
    whole = F.floor(F.abs(gap) / F.lit(1_000_000))
    return sessions.agg(newest.alias("_newest")).select(
        F.timestamp_micros(F.col("_newest")).alias("newest"),
        F.timestamp_micros(F.lit(as_of_micros)).alias("as_of"),
        F.when(gap < 0, -whole).otherwise(whole).cast("long").alias("age_seconds"),
        F.coalesce(gap <= F.lit(max_age_micros), F.lit(False)).alias("fresh"),
    )
