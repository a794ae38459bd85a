"""Reference SQL (DuckDB dialect) for the engagement analyses, written from
their definitions over the export table ``web_events``; tests compare each
Spark query with its statement."""

from clickstar.operators.analysis_sql import _first, _first_text, over_keyed
from clickstar.operators.journeys_sql import KEYED

SESSION_ENGAGEMENT_SQL = over_keyed(f"""
, per_session AS (
  SELECT user_pseudo_id, ga_session_id, make_timestamp(MIN(event_timestamp))::DATE AS start_date,
         (MIN({{'t': event_timestamp, 'k': device.category IS NOT NULL, 'c': device.category}})).c AS device_category,
         COALESCE(SUM({_first('engagement_time_msec')}.value.int_value), 0) AS msec
  FROM keyed WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT start_date, device_category, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE msec > 0) AS engaged_sessions,
       SUM(msec) / 1000.0 AS engaged_seconds, SUM(msec) / 1000.0 / COUNT(*) AS avg_engaged_seconds
FROM per_session GROUP BY ALL
""").replace(")\n\n, ", "), ", 1)

SCROLL_DEPTH_SQL = over_keyed(f"""
, per_visit AS (
  SELECT user_pseudo_id, ga_session_id, {_first('page_location')}.value.string_value AS page_location,
         COUNT(*) FILTER (WHERE event_name = 'page_view') AS views,
         bool_or(COALESCE(event_name = 'scroll' AND {_first('percent_scrolled')}.value.int_value >= 90, false))
           AS deep
  FROM keyed
  WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_name IN ('page_view', 'scroll')
    AND {_first('page_location')}.value.string_value IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT page_location, SUM(views)::BIGINT AS page_views, COUNT(*) FILTER (WHERE views > 0) AS viewing_sessions,
       COUNT(*) FILTER (WHERE views > 0 AND deep) AS deep_scroll_sessions,
       (COUNT(*) FILTER (WHERE views > 0 AND deep)) / (COUNT(*) FILTER (WHERE views > 0)) AS deep_scroll_share
FROM per_visit GROUP BY 1 HAVING COUNT(*) FILTER (WHERE views > 0) > 0
""").replace(")\n\n, ", "), ", 1)

EXIT_PAGES_SQL = over_keyed(f"""
, views AS (
  SELECT user_pseudo_id, ga_session_id, event_timestamp,
         {_first('page_location')}.value.string_value AS page_location
  FROM keyed WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_name = 'page_view'
),
last AS (
  SELECT (MAX({{'t': event_timestamp, 'k': page_location IS NOT NULL, 'p': page_location}})).p AS page_location
  FROM views GROUP BY user_pseudo_id, ga_session_id
),
exits AS (SELECT page_location, COUNT(*) AS exits FROM last WHERE page_location IS NOT NULL GROUP BY 1),
counts AS (SELECT page_location, COUNT(*) AS page_views FROM views WHERE page_location IS NOT NULL GROUP BY 1)
SELECT page_location, page_views, COALESCE(exits, 0) AS exits, COALESCE(exits, 0) / page_views AS exit_rate
FROM counts LEFT JOIN exits USING (page_location)
""").replace(")\n\n, ", "), ", 1)

SESSION_GAP_HISTOGRAM_SQL = """
WITH instants AS (
  SELECT DISTINCT user_pseudo_id, event_timestamp FROM web_events WHERE user_pseudo_id IS NOT NULL
),
gaps AS (
  SELECT event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS g
  FROM instants
),
binned AS (
  SELECT list_max(list_filter([0, 60, 300, 900, 1800, 3600, 7200, 14400, 86400, 604800],
                              lambda e: e::BIGINT * 1000000 <= g)) AS lower_seconds
  FROM gaps WHERE g IS NOT NULL
),
counts AS (SELECT lower_seconds, COUNT(*) AS gaps FROM binned GROUP BY 1)
SELECT lower_seconds::BIGINT AS lower_seconds,
       CASE lower_seconds WHEN 0 THEN 60 WHEN 60 THEN 300 WHEN 300 THEN 900 WHEN 900 THEN 1800
         WHEN 1800 THEN 3600 WHEN 3600 THEN 7200 WHEN 7200 THEN 14400 WHEN 14400 THEN 86400
         WHEN 86400 THEN 604800 END::BIGINT AS upper_seconds,
       gaps, gaps / SUM(gaps) OVER () AS share,
       SUM(gaps) OVER (ORDER BY lower_seconds DESC) / SUM(gaps) OVER () AS share_at_least
FROM counts
"""

ENGAGED_SESSION_DEFINITION_SQL = f"""
WITH {KEYED},
events AS (SELECT DISTINCT * FROM keyed WHERE user_pseudo_id IS NOT NULL AND id IS NOT NULL),
sessions AS (
  SELECT make_timestamp(min(event_timestamp))::DATE AS start_date, min(platform) AS platform,
         bool_or(len(list_filter(event_params, lambda p: p.key = 'session_engaged'
                 AND (p.value.string_value IS NOT DISTINCT FROM '1' OR p.value.int_value IS NOT DISTINCT FROM 1))) > 0) AS flagged,
         coalesce(sum({_first('engagement_time_msec')}.value.int_value), 0) >= 10000 AS timed,
         count(*) FILTER (event_name IN ('page_view', 'screen_view')) >= 2 AS viewed,
         count(*) FILTER (event_name = 'purchase') > 0 AS converted
  FROM events GROUP BY user_pseudo_id, id)
SELECT start_date, platform, count(*) AS sessions, count(*) FILTER (flagged) AS flagged_sessions, count(*) FILTER (timed) AS timed_sessions,
       count(*) FILTER (viewed) AS viewed_sessions, count(*) FILTER (converted) AS converted_sessions,
       count(*) FILTER (flagged OR timed OR viewed OR converted) AS engaged_sessions
FROM sessions GROUP BY ALL
"""

USER_LTV_BY_FIRST_CHANNEL_SQL = f"""
WITH {KEYED},
named AS (
  SELECT user_pseudo_id AS client, event_timestamp AS t, id,
         lower(trim({_first_text('source')})) AS source, lower(trim({_first_text('medium')})) AS medium
  FROM keyed WHERE user_pseudo_id IS NOT NULL),
firsts AS (SELECT DISTINCT ON (client) client, id FROM named WHERE id IS NOT NULL ORDER BY client, t, id),
sources AS (SELECT DISTINCT ON (client) client, source FROM named JOIN firsts USING (client, id) WHERE source IS NOT NULL ORDER BY client, t, source),
mediums AS (SELECT DISTINCT ON (client) client, medium FROM named JOIN firsts USING (client, id) WHERE medium IS NOT NULL ORDER BY client, t, medium),
bought AS (
  SELECT user_pseudo_id AS client, coalesce(sum(event_value_in_usd), 0) AS spent
  FROM (SELECT DISTINCT * FROM web_events WHERE event_name = 'purchase') GROUP BY 1),
clients AS (
  SELECT CASE WHEN medium = 'organic' THEN 'Organic Search' WHEN medium IN ('cpc', 'ppc') THEN 'Paid Search' WHEN medium = 'email' THEN 'Email'
              WHEN medium = 'referral' THEN 'Referral' WHEN medium = 'social' THEN 'Organic Social'
              WHEN medium = '(none)' OR source = '(direct)' THEN 'Direct' ELSE 'Unassigned' END AS channel_group, spent
  FROM (SELECT DISTINCT client FROM named) LEFT JOIN sources USING (client) LEFT JOIN mediums USING (client) LEFT JOIN bought USING (client))
SELECT channel_group, count(*) AS clients, count(spent) AS buyers, coalesce(sum(spent), 0) AS revenue, coalesce(sum(spent), 0) / count(*) AS revenue_per_client
FROM clients GROUP BY 1
"""
