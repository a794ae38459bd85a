"""Reference SQL (DuckDB dialect) stating what the staging model, dimensions and
marts return, written directly from their definitions over the nested export
table ``web_events``. Tests run each statement in DuckDB and compare it with the
Spark operator's result. ``flat`` below is the one-row-per-parameter view with
session keys attached. Its keys come from the view ``session_keys``, which the
caller provides: the session-key pivot, tested on rows worked out by hand."""

# Value text: first non-null slot; doubles in shortest form without a trailing '.0'.
_VALUE_TEXT = (
    "COALESCE(p.value.string_value, CAST(p.value.int_value AS VARCHAR), "
    "regexp_replace(CAST(p.value.float_value AS VARCHAR), '\\.0$', ''), "
    "regexp_replace(CAST(p.value.double_value AS VARCHAR), '\\.0$', ''))"
)

EXPLODE_EVENT_PARAMS_SQL = f"""
SELECT event_date, event_timestamp, user_pseudo_id, event_name,
       p.key AS params_key, {_VALUE_TEXT} AS event_param_value
FROM (SELECT *, UNNEST(CASE WHEN event_params IS NULL OR len(event_params) = 0
                            THEN [NULL] ELSE event_params END) AS p
      FROM web_events)
"""

NORMALIZE_EVENT_TIMES_SQL = """
SELECT event_timestamp, user_pseudo_id,
       strptime(event_date, '%Y%m%d')::DATE AS event_date,
       make_timestamp(event_timestamp) AS event_ts,
       make_timestamp(user_first_touch_timestamp) AS user_first_touch_ts,
       event_previous_timestamp,
       make_timestamp(event_timestamp)::DATE AS utc_day
FROM web_events
"""

FLAT_EVENTS_SQL = f"""
WITH
exploded AS (
  SELECT *, UNNEST(CASE WHEN event_params IS NULL OR len(event_params) = 0
                        THEN [NULL] ELSE event_params END) AS p
  FROM web_events
)
SELECT strptime(e.event_date, '%Y%m%d')::DATE AS event_date,
       make_timestamp(e.event_timestamp) AS event_ts,
       k.ga_session_id, k.ga_session_number,
       e.event_bundle_sequence_id, e.user_pseudo_id, e.user_id,
       make_timestamp(e.user_first_touch_timestamp) AS user_first_touch_ts,
       e.event_name, e.event_previous_timestamp, e.event_value_in_usd, e.event_server_timestamp_offset,
       p.key AS params_key, {_VALUE_TEXT} AS event_param_value,
       e.privacy_info.analytics_storage AS privacy_analytics_storage,
       e.privacy_info.ads_storage AS privacy_ads_storage,
       e.privacy_info.uses_transient_token AS privacy_uses_transient_token,
       e.user_ltv.revenue AS user_ltv_revenue, e.user_ltv.currency AS user_ltv_currency,
       e.device.category AS device_category, e.device.mobile_brand_name AS device_mobile_brand,
       e.device.mobile_model_name AS device_mobile_model, e.device.mobile_marketing_name AS device_mobile_marketing,
       e.device.mobile_os_hardware_model AS device_mobile_os_hardware_model,
       e.device.operating_system AS device_operating_system, e.device.operating_system_version AS device_os_version,
       e.device.vendor_id AS device_vendor_id, e.device.advertising_id AS device_advertising_id,
       e.device.language AS device_language, e.device.is_limited_ad_tracking AS device_limited_ad_tracking,
       e.device.time_zone_offset_seconds AS device_time_zone_offset_seconds,
       e.device.web_info.browser AS device_web_browser, e.device.web_info.browser_version AS device_web_browser_version,
       e.geo.continent AS geo_continent, e.geo.sub_continent AS geo_sub_continent, e.geo.country AS geo_country,
       e.geo.region AS geo_region, e.geo.city AS geo_city, e.geo.metro AS geo_metro,
       e.app_info.id AS app_id, e.app_info.version AS app_version, e.app_info.install_store AS app_install_store,
       e.app_info.firebase_app_id AS app_firebase_id, e.app_info.install_source AS app_install_source,
       e.traffic_source.medium AS traffic_medium, e.traffic_source.name AS traffic_name,
       e.traffic_source.source AS traffic_channel,
       e.stream_id, e.platform
FROM exploded e
LEFT JOIN session_keys k ON k.event_timestamp = e.event_timestamp AND k.user_pseudo_id = e.user_pseudo_id
"""


def over_flat(body: str) -> str:
    """A statement over the flat view named ``flat``."""
    return f"WITH flat AS ({FLAT_EVENTS_SQL})\n{body}"


DIM_DATE_SQL = over_flat("""
SELECT date, year(date)::BIGINT AS year, month(date)::BIGINT AS month, day(date)::BIGINT AS day,
       dayofweek(date)::BIGINT + 1 AS day_of_week, quarter(date)::BIGINT AS quarter,
       CAST(floor((dayofyear(date) + 7 - (dayofweek(date) + 1)) / 7) AS BIGINT) AS week_of_year,
       strftime(date, '%Y-%m') AS year_month
FROM (SELECT DISTINCT event_date AS date FROM flat)
""")

DIM_DEVICE_CATEGORY_SQL = over_flat("""
SELECT device_category,
       CASE WHEN device_category = 'mobile' THEN 'Mobile Phone'
            WHEN device_category = 'tablet' THEN 'Tablet'
            WHEN device_category = 'desktop' THEN 'Desktop Computer'
            ELSE 'Other' END AS device_description
FROM (SELECT DISTINCT device_category FROM flat)
""")

DIM_LOCATION_SQL = over_flat("""
SELECT DISTINCT geo_continent AS continent_code, geo_country AS country_code,
       geo_region AS region_name, geo_city AS city_name
FROM flat
""")

TOTAL_USERS_SQL = over_flat("""
SELECT event_date, device_category, geo_country, geo_region, geo_city, params_key AS traffic_source,
       COUNT(DISTINCT user_pseudo_id) AS total_user_ct
FROM flat WHERE params_key IN ('campaign', 'source', 'medium')
GROUP BY ALL
""")

TOTAL_NEW_USERS_SQL = over_flat("""
SELECT device_category, geo_country, geo_region, geo_city, params_key AS traffic_source,
       event_ts::DATE AS event_date, COUNT(DISTINCT user_pseudo_id) AS new_users_ct
FROM flat WHERE user_first_touch_ts = event_ts
GROUP BY ALL
""")

TOTAL_PAGE_VIEWS_SQL = over_flat("""
SELECT event_ts::DATE AS event_date, device_category, geo_country, geo_region, geo_city,
       params_key AS traffic_source, params_key, COUNT(*) AS page_views_ct
FROM flat WHERE event_name = 'page_view'
GROUP BY event_ts::DATE, device_category, geo_country, geo_region, geo_city, params_key
""")

TOTAL_SESSIONS_WITH_SEARCH_SQL = over_flat("""
SELECT event_ts::DATE AS event_date, device_category, geo_country, geo_region, geo_city,
       params_key AS traffic_source, COUNT(DISTINCT ga_session_id) AS total_sessions_with_search_ct
FROM flat WHERE ga_session_id IS NOT NULL AND event_name = 'view_search_results'
GROUP BY ALL
""")

SESSIONS_AVERAGE_DURATION_SQL = over_flat("""
SELECT event_date, device_category, geo_country, geo_region, geo_city,
       AVG(span) AS avg_session_duration_seconds
FROM (
  SELECT ga_session_id, event_ts::DATE AS event_date, device_category, geo_country, geo_region, geo_city,
         (epoch_us(MAX(event_ts)) - epoch_us(MIN(event_ts))) // 1000000 AS span
  FROM flat WHERE ga_session_id IS NOT NULL
  GROUP BY ALL
)
GROUP BY ALL
""")
