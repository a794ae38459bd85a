"""Reading the event parameter array without exploding it.

Parameters are an array of ``struct<key, value struct<string_value, int_value,
float_value, double_value>>``. Keys may repeat and appear in any order, so these
helpers use array higher-order functions (filter, transform, exists) rather than
a map, which would reject a repeated key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.functions.text import double_text


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def params_with_keys(params: Column | str, keys: Iterable[str]) -> Column:
    """The entries whose key is exactly one of ``keys``, in stored order."""
    keys = list(keys)
    return F.filter(_as_col(params), lambda p: p["key"].isin(keys))


def has_any_key(params: Column | str, keys: Iterable[str]) -> Column:
    """True when some entry is keyed exactly by one of ``keys``; false for a null
    or empty array."""
    keys = list(keys)
    return F.coalesce(F.exists(_as_col(params), lambda p: p["key"].isin(keys)), F.lit(False))


def max_int_param(params: Column | str, key: str) -> Column:
    """Largest non-null int_value among entries keyed ``key``; null if none."""
    return F.array_max(
        F.transform(F.filter(_as_col(params), lambda p: p["key"] == key), lambda p: p["value"]["int_value"])
    )


def first_param(params: Column | str, key: str) -> Column:
    """The first entry keyed ``key`` in stored order, or null."""
    return F.get(F.filter(_as_col(params), lambda p: p["key"] == key), 0)


def param_value_text(value: Column) -> Column:
    """First non-null value slot as text: the string unchanged, integers in plain
    decimal, floating values as the shortest decimal reading back to the same
    double with a trailing '.0' removed."""
    return F.coalesce(
        value["string_value"],
        value["int_value"].cast("string"),
        double_text(value["float_value"]),
        double_text(value["double_value"]),
    )


def first_param_text(params: Column | str, key: str) -> Column:
    """Value text of the first entry keyed ``key``."""
    return param_value_text(first_param(params, key)["value"])


def param_keys(params: Column | str) -> Column:
    """The keys of all entries, in stored order."""
    return F.transform(_as_col(params), lambda p: p["key"])
