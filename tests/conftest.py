"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB
connection holding the export tables as views."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pytest

from clickstar import jobs
from clickstar.session import local_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_over(folder: str, spark=None):
    """A connection with the export tables as views; with a session, also with the
    session-key pivot and the session table, which other statements build on."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("web_events", "late_events", "event_lines"):
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    if spark is not None:
        con.register("session_keys", jobs.run_session_key_pivot(spark, folder).toArrow())
        con.register("stored_sessions", jobs.run_session_metrics(spark, folder).toArrow())
        con.execute("""CREATE VIEW session_table AS SELECT * REPLACE (
            session_start AT TIME ZONE 'UTC' AS session_start, session_end AT TIME ZONE 'UTC' AS session_end)
            FROM stored_sessions""")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def canonical_rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm_value(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_con, sql: str):
    """The Spark result and the DuckDB statement give the same multiset of rows."""
    cols = spark_df.columns
    got = canonical_rows([r.asDict() for r in spark_df.collect()], cols)
    res = duck_con.execute(sql)
    names = [d[0] for d in res.description]
    want = canonical_rows([dict(zip(names, row)) for row in res.fetchall()], cols)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
