"""Clickstream session analytics on Spark.

Turns nested web and app analytics exports (one row per event, parameters as an
array of key/value structs) into a star schema for session analysis: a flattened
event view, date/device/location dimensions, a session fact table and daily
audience marts, with incremental loading, streaming maintenance and data-quality
checks. Every transformation is a DataFrame-to-DataFrame function built from
Spark's own operators.
"""

__all__ = ["schema"]
