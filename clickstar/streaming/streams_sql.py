"""Reference SQL (DuckDB dialect) for the streams: each must end equal to its
batch counterpart over the tables it reads."""

from clickstar.operators import reference_sql as R

STREAM_PAGE_VIEWS_SQL = R.TOTAL_PAGE_VIEWS_SQL

STREAM_HOURLY_ACTIVE_CLIENTS_SQL = """
SELECT make_timestamp((event_timestamp // 3600000000) * 3600000000) AS window_start,
       make_timestamp((event_timestamp // 3600000000) * 3600000000 + 3600000000) AS window_end,
       COUNT(DISTINCT user_pseudo_id) AS clients
FROM web_events WHERE user_pseudo_id IS NOT NULL
GROUP BY 1, 2
"""
