"""Reference SQL (DuckDB dialect) for the analysis queries, written from their
definitions over the export tables ``web_events`` and ``late_events``. Tests
compare each Spark query with its statement. ``keyed`` is one row per event and
session-key match, as :func:`clickstar.operators.staging.attach_session_keys`
defines it. The views ``session_keys`` and ``session_table`` hold the session-key
pivot and the session table; the caller provides them."""

_VALUE = (
    "COALESCE({e}.value.string_value, CAST({e}.value.int_value AS VARCHAR), "
    "regexp_replace(CAST({e}.value.float_value AS VARCHAR), '\\.0$', ''), "
    "regexp_replace(CAST({e}.value.double_value AS VARCHAR), '\\.0$', ''))"
)


def _first(key: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1]"


def _first_text(key: str) -> str:
    return _VALUE.format(e=_first(key))


KEYED_SQL = f"""
SELECT e.*, k.ga_session_id, k.ga_session_number,
       make_timestamp(e.event_timestamp)::DATE AS utc_day
FROM web_events e
LEFT JOIN session_keys k ON k.event_timestamp = e.event_timestamp AND k.user_pseudo_id = e.user_pseudo_id
"""


def over_keyed(body: str) -> str:
    return f"WITH keyed AS ({KEYED_SQL})\n{body}"


def over_sessions(body: str) -> str:
    return f"WITH sessions AS (SELECT * FROM session_table)\n{body}"


TOTAL_SESSIONS_SQL = over_sessions("""
SELECT date, device_category, geo_country, geo_region, geo_city, COUNT(*) AS total_sessions
FROM sessions GROUP BY ALL
""")

TRAFFIC_ATTRIBUTION_SQL = f"""
SELECT event_timestamp, user_pseudo_id, event_name,
       {_first_text('campaign')} AS campaign, {_first_text('source')} AS source, {_first_text('medium')} AS medium
FROM web_events
"""

_ATTRIBUTED = f"""
attributed AS (
  SELECT *, {_first_text('campaign')} AS campaign, {_first_text('source')} AS source,
         {_first_text('medium')} AS medium
  FROM keyed
)"""

METRICS_BY_TRAFFIC_SQL = over_keyed(f"""
, {_ATTRIBUTED}
SELECT utc_day AS event_date, device.category AS device_category, geo.country AS geo_country,
       geo.region AS geo_region, geo.city AS geo_city, campaign, source, medium,
       COUNT(DISTINCT user_pseudo_id) AS users,
       COUNT(DISTINCT user_pseudo_id) FILTER (WHERE event_timestamp = user_first_touch_timestamp) AS new_users,
       COUNT(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       COUNT(DISTINCT ga_session_id) FILTER (WHERE event_name = 'view_search_results') AS sessions_with_search
FROM attributed GROUP BY ALL
""").replace(")\n\n, ", "), ", 1)

DURATION_BY_TRAFFIC_SQL = over_keyed(f"""
, {_ATTRIBUTED},
first_touch AS (
  SELECT ga_session_id, campaign, source, medium FROM (
    SELECT *, row_number() OVER (PARTITION BY ga_session_id ORDER BY event_timestamp,
             campaign NULLS FIRST, source NULLS FIRST, medium NULLS FIRST) AS rn
    FROM attributed
    WHERE ga_session_id IS NOT NULL AND COALESCE(campaign, source, medium) IS NOT NULL
  ) WHERE rn = 1
),
pieces AS (
  SELECT ga_session_id, utc_day AS event_date, device.category AS device_category, geo.country AS geo_country,
         geo.region AS geo_region, geo.city AS geo_city,
         (MAX(event_timestamp) - MIN(event_timestamp)) // 1000000 AS span
  FROM keyed WHERE ga_session_id IS NOT NULL GROUP BY ALL
)
SELECT p.event_date, p.device_category, p.geo_country, p.geo_region, p.geo_city, f.campaign, f.source, f.medium,
       AVG(p.span) AS avg_session_duration_seconds
FROM pieces p LEFT JOIN first_touch f USING (ga_session_id)
GROUP BY ALL
""").replace(")\n\n, ", "), ", 1)

_CLIENT_SESSIONS = """
client_sessions AS (
  SELECT user_pseudo_id, ga_session_id, make_timestamp(MIN(event_timestamp))::DATE AS start_date,
         MIN(platform) AS platform,
         bool_or(COALESCE(len(list_filter(event_params, lambda p: p.key = 'session_engaged'
                 AND (p.value.string_value = '1' OR p.value.int_value = 1))) > 0, false)) AS engaged,
         bool_or(event_name = 'purchase') AS converted,
         bool_or(event_name = 'view_item') AS s1, bool_or(event_name = 'add_to_cart') AS s2,
         bool_or(event_name = 'begin_checkout') AS s3, bool_or(event_name = 'purchase') AS s4
  FROM keyed WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  GROUP BY 1, 2
)"""

BOUNCE_RATE_SQL = over_keyed(f"""
, {_CLIENT_SESSIONS}
SELECT start_date, platform, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE NOT engaged) AS bounced_sessions,
       (COUNT(*) FILTER (WHERE NOT engaged)) / COUNT(*) AS bounce_rate
FROM client_sessions GROUP BY ALL
""").replace(")\n\n, ", "), ", 1)

CONVERSION_RATE_SQL = over_keyed(f"""
, {_CLIENT_SESSIONS},
revenue AS (
  SELECT user_pseudo_id, ga_session_id, SUM(event_value_in_usd) AS rev
  FROM (SELECT DISTINCT * EXCLUDE (ga_session_number, utc_day) FROM keyed
        WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL)
  GROUP BY 1, 2
)
SELECT start_date, platform, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS converted_sessions,
       (COUNT(*) FILTER (WHERE converted)) / COUNT(*) AS conversion_rate,
       COALESCE(SUM(rev) FILTER (WHERE converted), 0) AS revenue
FROM client_sessions LEFT JOIN revenue USING (user_pseudo_id, ga_session_id)
GROUP BY ALL
""").replace(")\n\n, ", "), ", 1)

PURCHASE_FUNNEL_SQL = over_keyed(f"""
, {_CLIENT_SESSIONS}
SELECT start_date, step, step_name, sessions FROM (
  SELECT start_date, 1::BIGINT AS step, 'view_item' AS step_name, COUNT(*) FILTER (WHERE s1) AS sessions
  FROM client_sessions GROUP BY 1
  UNION ALL SELECT start_date, 2, 'add_to_cart', COUNT(*) FILTER (WHERE s1 AND s2) FROM client_sessions GROUP BY 1
  UNION ALL SELECT start_date, 3, 'begin_checkout', COUNT(*) FILTER (WHERE s1 AND s2 AND s3)
  FROM client_sessions GROUP BY 1
  UNION ALL SELECT start_date, 4, 'purchase', COUNT(*) FILTER (WHERE s1 AND s2 AND s3 AND s4)
  FROM client_sessions GROUP BY 1
)
""").replace(")\n\n, ", "), ", 1)

LANDING_PAGES_SQL = over_keyed(f"""
, {_CLIENT_SESSIONS},
landing AS (
  SELECT user_pseudo_id, ga_session_id, page AS landing_page FROM (
    SELECT user_pseudo_id, ga_session_id, {_first('page_location')}.value.string_value AS page,
           row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
                              ORDER BY event_timestamp, page NULLS LAST) AS rn
    FROM keyed
    WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE NOT engaged) AS bounced_sessions,
       COUNT(*) FILTER (WHERE converted) AS converted_sessions
FROM client_sessions JOIN landing USING (user_pseudo_id, ga_session_id)
GROUP BY ALL
""").replace(")\n\n, ", "), ", 1)

CLIENT_SESSION_METRICS_SQL = over_keyed("""
, rows AS (
  SELECT user_pseudo_id, ga_session_id, ga_session_number, device.category AS device_category,
         geo.country AS geo_country, geo.region AS geo_region, geo.city AS geo_city,
         event_name, event_value_in_usd, event_timestamp
  FROM keyed WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
),
firsts AS (
  SELECT * FROM (
    SELECT user_pseudo_id, ga_session_id, device_category, geo_country, geo_region, geo_city,
           row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp,
             device_category NULLS FIRST, geo_country NULLS FIRST, geo_region NULLS FIRST, geo_city NULLS FIRST) AS rn
    FROM rows) WHERE rn = 1
),
agg AS (
  SELECT user_pseudo_id, ga_session_id, MAX(ga_session_number) AS ga_session_number,
         (COUNT(DISTINCT ga_session_number) + MAX(CASE WHEN ga_session_number IS NULL THEN 1 ELSE 0 END) > 1
          OR COUNT(DISTINCT device_category) + MAX(CASE WHEN device_category IS NULL THEN 1 ELSE 0 END) > 1
          OR COUNT(DISTINCT geo_country) + MAX(CASE WHEN geo_country IS NULL THEN 1 ELSE 0 END) > 1
          OR COUNT(DISTINCT geo_region) + MAX(CASE WHEN geo_region IS NULL THEN 1 ELSE 0 END) > 1
          OR COUNT(DISTINCT geo_city) + MAX(CASE WHEN geo_city IS NULL THEN 1 ELSE 0 END) > 1) AS changed_context,
         COUNT(*) AS total_events, COUNT(*) FILTER (WHERE event_name = 'purchase') AS total_purchases,
         COALESCE(SUM(event_value_in_usd), 0) AS total_revenue,
         make_timestamp(MIN(event_timestamp)) AS session_start, make_timestamp(MAX(event_timestamp)) AS session_end
  FROM rows GROUP BY 1, 2
)
SELECT a.user_pseudo_id, a.ga_session_id, a.ga_session_number, f.device_category, f.geo_country, f.geo_region,
       f.geo_city, a.changed_context, a.total_events, a.total_purchases, a.total_revenue, a.session_start,
       a.session_end, (epoch_us(a.session_end) - epoch_us(a.session_start)) // 1000000 AS session_duration_seconds,
       a.session_start::DATE AS date
FROM agg a JOIN firsts f USING (user_pseudo_id, ga_session_id)
""").replace(")\n\n, ", "), ", 1)

_DIM_DATE = """
dim_date AS (
  SELECT date, year(date)::BIGINT AS year, strftime(date, '%Y-%m') AS year_month,
         CAST(floor((dayofyear(date) + 7 - (dayofweek(date) + 1)) / 7) AS BIGINT) AS week_of_year
  FROM (SELECT DISTINCT strptime(event_date, '%Y%m%d')::DATE AS date FROM web_events)
)"""

_DIM_DEVICE = """
dim_device AS (
  SELECT device_category,
         CASE device_category WHEN 'mobile' THEN 'Mobile Phone' WHEN 'tablet' THEN 'Tablet'
              WHEN 'desktop' THEN 'Desktop Computer' ELSE 'Other' END AS device_description
  FROM (SELECT DISTINCT device.category AS device_category FROM web_events)
)"""

SESSIONS_BY_MONTH_DEVICE_SQL = over_sessions(f"""
, {_DIM_DATE}, {_DIM_DEVICE}
SELECT d.year_month, v.device_description, COUNT(*) AS sessions, SUM(s.total_revenue) AS revenue,
       AVG(s.session_duration_seconds) AS avg_duration_seconds
FROM sessions s LEFT JOIN dim_date d ON d.date = s.date
LEFT JOIN dim_device v ON v.device_category IS NOT DISTINCT FROM s.device_category
GROUP BY ALL
""").replace(")\n\n, ", "), ", 1)

REVENUE_BY_WEEK_COUNTRY_SQL = over_sessions(f"""
, {_DIM_DATE}
SELECT d.year, d.week_of_year, s.geo_country, COUNT(*) AS sessions, SUM(s.total_purchases) AS purchases,
       SUM(s.total_revenue) AS revenue
FROM sessions s LEFT JOIN dim_date d ON d.date = s.date
GROUP BY ALL
""").replace(")\n\n, ", "), ", 1)

STAR_ROLLUP_SQL = over_sessions(f"""
, {_DIM_DATE}, {_DIM_DEVICE},
joined AS (
  SELECT d.year, d.year_month, d.date, v.device_description, s.geo_country, s.geo_region, s.geo_city,
         s.total_events, s.total_purchases, s.total_revenue, s.session_duration_seconds
  FROM sessions s LEFT JOIN dim_date d ON d.date = s.date
  LEFT JOIN dim_device v ON v.device_category IS NOT DISTINCT FROM s.device_category
)
SELECT CASE WHEN grouping(date) = 0 THEN 'date' WHEN grouping(year_month) = 0 THEN 'year_month' ELSE 'year' END
         AS calendar_level,
       CASE WHEN grouping(device_description) = 0 THEN 'device_description' ELSE 'all' END AS device_level,
       CASE WHEN grouping(geo_city) = 0 THEN 'city' WHEN grouping(geo_country) = 0 THEN 'country' ELSE 'all' END
         AS location_level,
       year, year_month, date, device_description, geo_country, geo_region, geo_city,
       COUNT(*) AS sessions, SUM(total_events)::BIGINT AS total_events,
       SUM(total_purchases)::BIGINT AS total_purchases, SUM(total_revenue) AS total_revenue,
       SUM(session_duration_seconds)::BIGINT AS duration_seconds
FROM joined
GROUP BY GROUPING SETS (
  {", ".join(f"({', '.join(c + d + l)})" for c in (['year'], ['year', 'year_month'], ['year', 'year_month', 'date'])
             for d in ([], ['device_description'])
             for l in ([], ['geo_country'], ['geo_country', 'geo_region', 'geo_city']))}
)
""").replace(")\n\n, ", "), ", 1)

PAGE_VIEWS_PER_SESSION_SQL = over_keyed("""
SELECT utc_day AS event_date, device.category AS device_category,
       COUNT(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       COUNT(DISTINCT ga_session_id) AS sessions,
       CASE WHEN COUNT(DISTINCT ga_session_id) > 0
            THEN (COUNT(*) FILTER (WHERE event_name = 'page_view')) / COUNT(DISTINCT ga_session_id) END
         AS views_per_session
FROM keyed GROUP BY ALL
""")

SEARCH_SESSION_SHARE_SQL = over_keyed("""
SELECT utc_day AS event_date, device.category AS device_category,
       COUNT(DISTINCT ga_session_id) AS sessions,
       COUNT(DISTINCT ga_session_id) FILTER (WHERE event_name = 'view_search_results') AS search_sessions,
       CASE WHEN COUNT(DISTINCT ga_session_id) > 0 THEN
         (COUNT(DISTINCT ga_session_id) FILTER (WHERE event_name = 'view_search_results'))
           / COUNT(DISTINCT ga_session_id) END AS search_share
FROM keyed GROUP BY ALL
""")

NEW_USER_SHARE_SQL = """
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, COUNT(DISTINCT user_pseudo_id) AS users,
       COUNT(DISTINCT user_pseudo_id) FILTER (WHERE event_timestamp = user_first_touch_timestamp) AS new_users,
       CASE WHEN COUNT(DISTINCT user_pseudo_id) > 0 THEN
         (COUNT(DISTINCT user_pseudo_id) FILTER (WHERE event_timestamp = user_first_touch_timestamp))
           / COUNT(DISTINCT user_pseudo_id) END AS new_share
FROM web_events GROUP BY 1
"""

TOP_PAGES_SQL = f"""
SELECT event_date, rank, page_location, page_views FROM (
  SELECT event_date, page_location, page_views,
         row_number() OVER (PARTITION BY event_date ORDER BY page_views DESC, page_location::BLOB) AS rank
  FROM (
    SELECT make_timestamp(event_timestamp)::DATE AS event_date,
           {_first('page_location')}.value.string_value AS page_location, COUNT(*) AS page_views
    FROM web_events WHERE event_name = 'page_view'
    GROUP BY ALL
  ) WHERE page_location IS NOT NULL
) WHERE rank <= 10
"""

DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, COUNT(*) AS reports, COUNT(DISTINCT user_pseudo_id) AS clients,
       make_timestamp(MIN(event_timestamp)) AS first_ts, make_timestamp(MAX(event_timestamp)) AS last_ts,
       COALESCE(SUM(event_value_in_usd) - MAX(event_value_in_usd), 0) AS excess_usd
FROM (
  SELECT DISTINCT *, {_first('transaction_id')}.value.string_value AS transaction_id
  FROM web_events WHERE event_name = 'purchase'
)
WHERE transaction_id IS NOT NULL AND transaction_id <> '(not set)'
GROUP BY 1 HAVING COUNT(*) > 1
"""

SESSION_ID_COLLISIONS_SQL = over_keyed(f"""
, sessions AS (SELECT * FROM session_table)
SELECT ga_session_id, COUNT(DISTINCT user_pseudo_id) AS clients, COUNT(*) AS events,
       ga_session_id IN (SELECT ga_session_id FROM sessions) AS in_session_metrics
FROM keyed WHERE ga_session_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT user_pseudo_id) > 1
""").replace(")\n\n, ", "), ", 1)

CLIENT_SUMMARY_SQL = over_keyed("""
SELECT user_pseudo_id, make_timestamp(MIN(event_timestamp)) AS first_event_ts,
       make_timestamp(MAX(event_timestamp)) AS last_event_ts, COUNT(*) AS events,
       COUNT(DISTINCT ga_session_id) AS sessions, COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       COALESCE(SUM(event_value_in_usd) FILTER (WHERE event_name = 'purchase'), 0) AS revenue,
       make_timestamp(MIN(user_first_touch_timestamp)) AS first_touch_ts
FROM keyed WHERE user_pseudo_id IS NOT NULL GROUP BY 1
""")

WEEKLY_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_pseudo_id,
         (make_timestamp(event_timestamp)::DATE - CAST(dayofweek(make_timestamp(event_timestamp)::DATE) AS INTEGER))
           AS week
  FROM web_events WHERE user_pseudo_id IS NOT NULL
),
cohorts AS (SELECT user_pseudo_id, MIN(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1),
grid AS (
  SELECT cohort_week, cohort_size, UNNEST(range(0, ((SELECT MAX(week) FROM active) - cohort_week) // 7 + 1))
         AS week_offset
  FROM sizes
),
counts AS (
  SELECT c.cohort_week, (a.week - c.cohort_week) // 7 AS week_offset, COUNT(*) AS active_clients
  FROM active a JOIN cohorts c USING (user_pseudo_id) GROUP BY 1, 2
)
SELECT g.cohort_week, g.week_offset::BIGINT AS week_offset, g.cohort_size,
       COALESCE(n.active_clients, 0) AS active_clients
FROM grid g LEFT JOIN counts n ON n.cohort_week = g.cohort_week AND n.week_offset = g.week_offset
"""

ROLLING_ACTIVE_USERS_SQL = """
WITH days AS (
  SELECT DISTINCT user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS day
  FROM web_events WHERE user_pseudo_id IS NOT NULL
),
dates AS (SELECT DISTINCT strptime(event_date, '%Y%m%d')::DATE AS event_date FROM web_events)
SELECT d.event_date,
       COUNT(DISTINCT a.user_pseudo_id) FILTER (WHERE a.day = d.event_date) AS active_1d,
       COUNT(DISTINCT a.user_pseudo_id) FILTER (WHERE a.day >= d.event_date - 6) AS active_7d,
       COUNT(DISTINCT a.user_pseudo_id) AS active_28d
FROM dates d LEFT JOIN days a ON a.day BETWEEN d.event_date - 27 AND d.event_date
GROUP BY 1
"""

AUTOMATED_CLIENTS_SQL = """
WITH totals AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, COUNT(*) AS day_rows FROM web_events GROUP BY 1
),
per_client AS (
  SELECT user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS event_date, COUNT(*) AS events,
         COUNT(*) FILTER (WHERE event_name = 'page_view') AS page_views
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2
),
ids AS (
  SELECT user_pseudo_id, event_date, COUNT(DISTINCT id) AS sessions FROM (
    SELECT user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS event_date,
           UNNEST(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'), lambda p: p.value.int_value)) AS id
    FROM web_events WHERE user_pseudo_id IS NOT NULL
  ) GROUP BY 1, 2
)
SELECT p.user_pseudo_id, p.event_date, p.events, p.events / t.day_rows AS day_share, p.page_views,
       COALESCE(i.sessions, 0) AS sessions
FROM per_client p JOIN totals t USING (event_date)
LEFT JOIN ids i USING (user_pseudo_id, event_date)
WHERE p.events >= 100 AND p.events > 0.05 * t.day_rows
"""

LATE_ARRIVALS_SQL = """
WITH late AS (
  SELECT event_date, COUNT(*) AS late FROM late_events l
  WHERE event_date <= '20240430'
    AND NOT EXISTS (SELECT 1 FROM web_events w WHERE
      w.event_date IS NOT DISTINCT FROM l.event_date AND w.event_timestamp IS NOT DISTINCT FROM l.event_timestamp
      AND w.event_name IS NOT DISTINCT FROM l.event_name AND w.event_params IS NOT DISTINCT FROM l.event_params
      AND w.event_previous_timestamp IS NOT DISTINCT FROM l.event_previous_timestamp
      AND w.event_value_in_usd IS NOT DISTINCT FROM l.event_value_in_usd
      AND w.event_bundle_sequence_id IS NOT DISTINCT FROM l.event_bundle_sequence_id
      AND w.event_server_timestamp_offset IS NOT DISTINCT FROM l.event_server_timestamp_offset
      AND w.user_id IS NOT DISTINCT FROM l.user_id AND w.user_pseudo_id IS NOT DISTINCT FROM l.user_pseudo_id
      AND w.user_first_touch_timestamp IS NOT DISTINCT FROM l.user_first_touch_timestamp
      AND w.privacy_info IS NOT DISTINCT FROM l.privacy_info AND w.user_ltv IS NOT DISTINCT FROM l.user_ltv
      AND w.device IS NOT DISTINCT FROM l.device AND w.geo IS NOT DISTINCT FROM l.geo
      AND w.app_info IS NOT DISTINCT FROM l.app_info AND w.traffic_source IS NOT DISTINCT FROM l.traffic_source
      AND w.stream_id IS NOT DISTINCT FROM l.stream_id AND w.platform IS NOT DISTINCT FROM l.platform)
  GROUP BY 1
),
exported AS (SELECT event_date, COUNT(*) AS exported FROM web_events GROUP BY 1)
SELECT e.event_date, e.exported, COALESCE(l.late, 0) AS late,
       COALESCE(l.late, 0) / (e.exported + COALESCE(l.late, 0)) AS late_share
FROM exported e LEFT JOIN late l USING (event_date)
"""

SESSIONIZE_BY_INACTIVITY_SQL = """
WITH rows AS (
  SELECT user_pseudo_id, event_timestamp, event_params FROM web_events WHERE user_pseudo_id IS NOT NULL
),
instants AS (SELECT DISTINCT user_pseudo_id, event_timestamp FROM rows),
marked AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR event_timestamp - prev > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS session_seq
  FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS prev
        FROM instants)
),
numbered AS (SELECT r.*, m.session_seq FROM rows r JOIN marked m USING (user_pseudo_id, event_timestamp)),
ids AS (
  SELECT user_pseudo_id, session_seq, COUNT(DISTINCT id) AS exported_ids FROM (
    SELECT user_pseudo_id, session_seq,
           UNNEST(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'),
                                 lambda p: p.value.int_value)) AS id
    FROM numbered
  ) GROUP BY 1, 2
),
agg AS (
  SELECT user_pseudo_id, session_seq::BIGINT AS session_seq, make_timestamp(MIN(event_timestamp)) AS session_start,
         make_timestamp(MAX(event_timestamp)) AS session_end, COUNT(*) AS events
  FROM numbered GROUP BY 1, 2
)
SELECT a.*, COALESCE(i.exported_ids, 0) AS exported_ids
FROM agg a LEFT JOIN ids i USING (user_pseudo_id, session_seq)
"""
