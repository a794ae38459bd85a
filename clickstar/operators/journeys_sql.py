"""The headline metrics, coverage and journey reports as plain SQL, for comparison.

Besides ``web_events`` they read ``session_keys`` (session keys by day, instant and
client), ``session_table`` and ``dropped_sessions`` (ids the session table leaves out).
"""

KEYED = """keyed AS (
    SELECT e.*, k.ga_session_id AS id, make_timestamp(e.event_timestamp)::DATE AS day
    FROM web_events e LEFT JOIN session_keys k
      ON k.event_timestamp = e.event_timestamp AND k.user_pseudo_id = e.user_pseudo_id)"""

HEADLINE_METRICS_SQL = f"""
WITH {KEYED},
periods AS (
    SELECT DISTINCT level, CASE level WHEN 'day' THEN day WHEN 'month' THEN date_trunc('month', day)::DATE END AS period_start, day
    FROM keyed, (VALUES ('day'), ('month'), ('all')) AS l(level)),
spans AS (
    SELECT level, period_start, id, (max(event_timestamp) - min(event_timestamp)) // 1000000 AS seconds
    FROM periods JOIN keyed USING (day) WHERE id IS NOT NULL GROUP BY ALL),
users AS (
    SELECT level, period_start, count(DISTINCT user_pseudo_id) AS total_users,
           count(DISTINCT user_pseudo_id) FILTER (event_timestamp = user_first_touch_timestamp) AS total_new_users,
           count(DISTINCT id) FILTER (event_name = 'view_search_results') AS total_sessions_with_search
    FROM periods JOIN keyed USING (day) GROUP BY ALL),
views AS (
    SELECT level, period_start, count(*) FILTER (event_name = 'page_view') AS total_page_views
    FROM periods JOIN web_events ON make_timestamp(event_timestamp)::DATE = day GROUP BY ALL)
SELECT u.*, v.total_page_views,
       (SELECT count(*) FROM session_table s JOIN periods p ON p.day = s.date
        WHERE p.level = u.level AND p.period_start IS NOT DISTINCT FROM u.period_start) AS total_sessions,
       (SELECT avg(seconds) FROM spans s
        WHERE s.level = u.level AND s.period_start IS NOT DISTINCT FROM u.period_start) AS avg_session_duration_seconds
FROM users u JOIN views v ON v.level = u.level AND v.period_start IS NOT DISTINCT FROM u.period_start
"""

SESSION_TABLE_COVERAGE_SQL = """
WITH events AS (SELECT DISTINCT * FROM web_events),
fates AS (
    SELECT *, len(list_filter(event_params, lambda p: p.key IN ('campaign', 'source', 'medium'))) > 0 AS traffic,
           (SELECT count(ga_session_id) FROM session_keys k
            WHERE k.event_timestamp = e.event_timestamp AND k.user_pseudo_id = e.user_pseudo_id) AS ids,
           (SELECT count(ga_session_id) FROM session_keys k
            WHERE k.event_timestamp = e.event_timestamp AND k.user_pseudo_id = e.user_pseudo_id
              AND k.ga_session_id NOT IN (SELECT ga_session_id FROM dropped_sessions)) AS valid_ids
    FROM events e)
SELECT make_timestamp(event_timestamp)::DATE AS event_date,
       CASE WHEN ids = 0 THEN 'no_session' WHEN traffic IS NOT TRUE THEN 'no_traffic'
            WHEN valid_ids = 0 THEN 'invalid_session' ELSE 'kept' END AS outcome,
       count(*) AS events, count(*) FILTER (event_name = 'purchase') AS purchases,
       coalesce(sum(event_value_in_usd) FILTER (event_name = 'purchase'), 0) AS revenue
FROM fates GROUP BY ALL
"""

_VALUE = "list_filter(event_params, lambda p: p.key = '{}')[1].value"
_TEXT = f"coalesce({_VALUE}.string_value, {_VALUE}.int_value::VARCHAR)"

REVENUE_ATTRIBUTION_SQL = f"""
WITH touches AS (
    SELECT user_pseudo_id, event_timestamp AS touched, min({_TEXT.format('campaign', 'campaign')}) AS campaign,
           min({_TEXT.format('source', 'source')}) AS source, min({_TEXT.format('medium', 'medium')}) AS medium
    FROM web_events WHERE {_TEXT.format('source', 'source')} <> '(direct)' GROUP BY ALL),
purchases AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'purchase')
SELECT make_timestamp(event_timestamp)::DATE AS purchase_date, campaign, source, medium,
       count(*) AS purchases, coalesce(sum(event_value_in_usd), 0) AS revenue
FROM purchases p ASOF LEFT JOIN touches t
  ON p.user_pseudo_id = t.user_pseudo_id AND p.event_timestamp >= t.touched
GROUP BY ALL
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {KEYED},
views AS (
    SELECT DISTINCT user_pseudo_id, id, event_timestamp, {_VALUE.format('page_location')}.string_value AS page
    FROM keyed WHERE event_name = 'page_view' AND id IS NOT NULL AND page IS NOT NULL),
steps AS (
    SELECT *, lead(page) OVER (PARTITION BY user_pseudo_id, id ORDER BY event_timestamp, page) AS next_page FROM views)
SELECT page, next_page, count(*) AS transitions, count(DISTINCT (user_pseudo_id, id)) AS sessions
FROM steps WHERE next_page IS NOT NULL GROUP BY ALL
"""
