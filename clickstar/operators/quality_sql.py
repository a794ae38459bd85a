"""Reference SQL (DuckDB dialect) for the data-quality checks over the nine
tables, each table written as its own reference statement over
``web_events``."""

from clickstar.operators import quality
from clickstar.operators import reference_sql as R

_TABLE_SQL = {
    "dim_date": R.DIM_DATE_SQL,
    "dim_device_category": R.DIM_DEVICE_CATEGORY_SQL,
    "dim_location": R.DIM_LOCATION_SQL,
    "session_metrics": "SELECT * FROM session_table",
    "total_users": R.TOTAL_USERS_SQL,
    "total_new_users": R.TOTAL_NEW_USERS_SQL,
    "total_page_views": R.TOTAL_PAGE_VIEWS_SQL,
    "total_sessions_with_search": R.TOTAL_SESSIONS_WITH_SEARCH_SQL,
    "sessions_average_duration": R.SESSIONS_AVERAGE_DURATION_SQL,
}


def _with_tables(body: str) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _TABLE_SQL.items())
    return f"WITH {ctes}\n{body}"


def _check_sql(c: quality.Check) -> str:
    t, col = c.table_name, c.column_name
    if c.check_name == "not_null":
        count = f"SELECT COUNT(*) FROM {t} WHERE {col} IS NULL"
    elif c.check_name == "non_negative":
        count = f"SELECT COUNT(*) FROM {t} WHERE {col} < 0"
    elif c.check_name == "unique":
        count = f"SELECT COUNT(*) FROM (SELECT {col} FROM {t} WHERE {col} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)"
    else:
        parent, field = c.parent
        count = (f"SELECT COUNT(*) FROM {t} WHERE {col} IS NOT NULL "
                 f"AND {col} NOT IN (SELECT {field} FROM {parent} WHERE {field} IS NOT NULL)")
    return f"SELECT '{t}' AS table_name, '{col}' AS column_name, '{c.check_name}' AS check_name, ({count}) AS failures"


QUALITY_REPORT_SQL = _with_tables(
    "SELECT *, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_check_sql(c) for c in quality.DECLARED_SUITE)
    + "\n)"
)

CHECK_NOT_NULL_SQL = _with_tables(
    "SELECT column_name, failures FROM (\n"
    + "\nUNION ALL\n".join(
        _check_sql(c) for c in quality.DECLARED_SUITE if c.table_name == "session_metrics" and c.check_name == "not_null"
    )
    + "\n)"
)

CHECK_RELATIONSHIPS_SQL = _with_tables(
    "SELECT table_name, column_name, failures FROM (\n"
    + "\nUNION ALL\n".join(_check_sql(c) for c in quality.DECLARED_SUITE if c.check_name == "relationships")
    + "\n)"
)

CHECK_EXPRESSION_SQL = _with_tables(
    "SELECT table_name, column_name, failures FROM (\n"
    + "\nUNION ALL\n".join(_check_sql(c) for c in quality.DECLARED_SUITE if c.check_name == "non_negative")
    + "\n)"
)

CHECK_UNIQUE_SQL = _with_tables("""
SELECT 'session_metrics' AS table_name, 'ga_session_id' AS column_name, CAST(ga_session_id AS VARCHAR) AS value,
       COUNT(*) AS occurrences
FROM session_metrics WHERE ga_session_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_date', 'date', strftime(date, '%Y-%m-%d'), COUNT(*)
FROM dim_date WHERE date IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
""")

CHECK_FRESHNESS_SQL = f"""
WITH s AS ({"SELECT * FROM session_table"}),
n AS (SELECT MAX(session_end) AS newest, TIMESTAMP '2024-05-01 08:00:00' AS as_of FROM s)
SELECT newest, as_of,
       CASE WHEN newest IS NULL THEN NULL
            ELSE CAST(trunc((epoch_us(as_of) - epoch_us(newest)) / 1000000) AS BIGINT) END AS age_seconds,
       COALESCE(epoch_us(as_of) - epoch_us(newest) <= 86400000000, false) AS fresh
FROM n
"""
