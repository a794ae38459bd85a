"""Fixed schemas and the names shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
)


def _struct(*names: str, types: dict | None = None) -> T.StructType:
    types = types or {}
    return T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])


# The nested export schema: 19 top-level fields, every one nullable. Reads always
# apply it, so a shard with a missing or extra column never changes the plan.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("event_previous_timestamp", T.LongType()),
        T.StructField("event_value_in_usd", T.DoubleType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("event_server_timestamp_offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField(
            "privacy_info", _struct("analytics_storage", "ads_storage", "uses_transient_token")
        ),
        T.StructField("user_ltv", _struct("revenue", "currency", types={"revenue": T.DoubleType()})),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField(n, T.StringType())
                    for n in (
                        "category",
                        "mobile_brand_name",
                        "mobile_model_name",
                        "mobile_marketing_name",
                        "mobile_os_hardware_model",
                        "operating_system",
                        "operating_system_version",
                        "vendor_id",
                        "advertising_id",
                        "language",
                        "is_limited_ad_tracking",
                    )
                ]
                + [
                    T.StructField("time_zone_offset_seconds", T.LongType()),
                    T.StructField("web_info", _struct("browser", "browser_version")),
                ]
            ),
        ),
        T.StructField("geo", _struct("continent", "sub_continent", "country", "region", "city", "metro")),
        T.StructField(
            "app_info", _struct("id", "version", "install_store", "firebase_app_id", "install_source")
        ),
        T.StructField("traffic_source", _struct("name", "medium", "source")),
        T.StructField("stream_id", T.LongType()),
        T.StructField("platform", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]

# Nested leaves lifted to top-level columns, as (source path, flat name), in output order.
CONTEXT_LEAVES = [
    ("privacy_info.analytics_storage", "privacy_analytics_storage"),
    ("privacy_info.ads_storage", "privacy_ads_storage"),
    ("privacy_info.uses_transient_token", "privacy_uses_transient_token"),
    ("user_ltv.revenue", "user_ltv_revenue"),
    ("user_ltv.currency", "user_ltv_currency"),
    ("device.category", "device_category"),
    ("device.mobile_brand_name", "device_mobile_brand"),
    ("device.mobile_model_name", "device_mobile_model"),
    ("device.mobile_marketing_name", "device_mobile_marketing"),
    ("device.mobile_os_hardware_model", "device_mobile_os_hardware_model"),
    ("device.operating_system", "device_operating_system"),
    ("device.operating_system_version", "device_os_version"),
    ("device.vendor_id", "device_vendor_id"),
    ("device.advertising_id", "device_advertising_id"),
    ("device.language", "device_language"),
    ("device.is_limited_ad_tracking", "device_limited_ad_tracking"),
    ("device.time_zone_offset_seconds", "device_time_zone_offset_seconds"),
    ("device.web_info.browser", "device_web_browser"),
    ("device.web_info.browser_version", "device_web_browser_version"),
    ("geo.continent", "geo_continent"),
    ("geo.sub_continent", "geo_sub_continent"),
    ("geo.country", "geo_country"),
    ("geo.region", "geo_region"),
    ("geo.city", "geo_city"),
    ("geo.metro", "geo_metro"),
    ("app_info.id", "app_id"),
    ("app_info.version", "app_version"),
    ("app_info.install_store", "app_install_store"),
    ("app_info.firebase_app_id", "app_firebase_id"),
    ("app_info.install_source", "app_install_source"),
    ("traffic_source.medium", "traffic_medium"),
    ("traffic_source.name", "traffic_name"),
    ("traffic_source.source", "traffic_channel"),
]

# Parameter keys that carry a session's acquisition channel.
TRAFFIC_KEYS = ("campaign", "source", "medium")
# Parameter keys that carry the session identity, read from int_value.
SESSION_ID_KEY = "ga_session_id"
SESSION_NUMBER_KEY = "ga_session_number"

# Device and location columns every mart slices by.
SLICE = ("device_category", "geo_country", "geo_region", "geo_city")

# Readable labels of the device dimension; any other category is "Other".
DEVICE_DESCRIPTIONS = {"mobile": "Mobile Phone", "tablet": "Tablet", "desktop": "Desktop Computer"}

# Event names with a fixed meaning.
PAGE_VIEW = "page_view"
PURCHASE = "purchase"
SEARCH_RESULTS = "view_search_results"

# The session table's columns, in order.
SESSION_COLUMNS = [
    "ga_session_id",
    "ga_session_number",
    *SLICE,
    "total_users",
    "total_events",
    "total_purchases",
    "total_revenue",
    "session_start",
    "session_end",
    "session_duration_seconds",
    "date",
]
