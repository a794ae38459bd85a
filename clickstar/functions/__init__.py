"""Column expressions shared by the operators; all are built-in Spark expressions
except term folding, which needs Unicode normalization and runs as a vectorized
pandas UDF."""

from clickstar.functions.params import (
    first_param,
    first_param_text,
    has_any_key,
    max_int_param,
    param_keys,
    param_value_text,
    params_with_keys,
)
from clickstar.functions.text import double_text, fold_term, json_string, params_json
from clickstar.functions.times import (
    micros_to_ts,
    parse_event_date,
    sunday_week_of_year,
    utc_day_from_micros,
    week_start_sunday,
    whole_seconds_between,
)

__all__ = [
    "double_text",
    "first_param",
    "first_param_text",
    "fold_term",
    "has_any_key",
    "json_string",
    "max_int_param",
    "micros_to_ts",
    "param_keys",
    "param_value_text",
    "params_json",
    "params_with_keys",
    "parse_event_date",
    "sunday_week_of_year",
    "utc_day_from_micros",
    "week_start_sunday",
    "whole_seconds_between",
]
