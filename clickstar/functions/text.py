"""Text rendering: numbers without exponents, JSON for the parameter array, and
folding of free-text search terms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Spark renders a double like Java does: "12.5", "1.0", and "1.0E7" or "1.0E-4"
# outside [1e-3, 1e7). These pieces take the exponent form apart.
_EXP_FORM = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def double_text(x: Column) -> Column:
    """A double as the shortest decimal that reads back to it, in plain notation
    (no exponent) and without a trailing '.0'. NaN and infinities keep Spark's
    spelling; null stays null."""
    s = x.cast("string")
    # Some Java versions print a few doubles with 16 or 17 digits where fewer do.
    best = s
    for digits in (16, 15):
        fewer = F.regexp_replace(F.format_string(f"%.{digits - 1}e", x.cast("double")), r"e\+?", "E")
        best = F.when(fewer.try_cast("double") == x, fewer).otherwise(best)
    return F.when(F.length(s) > 16, _plain(best)).otherwise(_plain(s))


def _plain(s: Column) -> Column:
    """A printed double without exponent and trailing '.0'."""
    sign = F.regexp_extract(s, _EXP_FORM, 1)
    lead = F.regexp_extract(s, _EXP_FORM, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _EXP_FORM, 3), "0+$", "")
    exp = F.regexp_extract(s, _EXP_FORM, 4).cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    # Positive exponent: the point moves right, padding with zeros when needed.
    int_len = exp + 1
    positive = F.when(
        n <= int_len, F.rpad(digits, int_len, "0")
    ).otherwise(F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + 1)))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.concat(sign, F.when(exp >= 0, positive).otherwise(negative))
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(s.rlike(_EXP_FORM), expanded).otherwise(plain)


_CONTROL_ESCAPES = [(chr(i), "\\u%04x" % i) for i in range(0x20)]


def json_string(s: Column) -> Column:
    """A JSON string literal: quotes and backslashes escaped with a backslash,
    characters below U+0020 as \\u00xx, everything else kept; null gives the
    literal null."""
    escaped = F.replace(F.replace(s, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    controlled = escaped
    for ch, esc in _CONTROL_ESCAPES:
        controlled = F.replace(controlled, F.lit(ch), F.lit(esc))
    body = F.when(s.rlike("[\\x00-\\x1f]"), controlled).otherwise(escaped)
    return F.when(s.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def _json_number(x: Column, text: Column) -> Column:
    return F.when(x.isNull(), F.lit("null")).otherwise(text)


def params_json(params: Column | str) -> Column:
    """The parameter array as compact JSON text in stored order; a null array
    gives null and an empty one ``[]``."""
    arr = F.col(params) if isinstance(params, str) else params

    def entry(p: Column) -> Column:
        v = p["value"]
        value = F.when(
            v.isNull(), F.lit("null")
        ).otherwise(
            F.concat(
                F.lit('{"string_value":'),
                json_string(v["string_value"]),
                F.lit(',"int_value":'),
                _json_number(v["int_value"], v["int_value"].cast("string")),
                F.lit(',"float_value":'),
                _json_number(v["float_value"], double_text(v["float_value"])),
                F.lit(',"double_value":'),
                _json_number(v["double_value"], double_text(v["double_value"])),
                F.lit("}"),
            )
        )
        return F.when(p.isNull(), F.lit("null")).otherwise(
            F.concat(F.lit('{"key":'), json_string(p["key"]), F.lit(',"value":'), value, F.lit("}"))
        )

    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(arr, entry), ","), F.lit("]"))
    )


@pandas_udf(T.StringType())
def _fold(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        folded = " ".join(unicodedata.normalize("NFKC", v).lower().split())
        return folded or None

    return s.map(one)


def fold_term(s: Column) -> Column:
    """Free text folded for grouping: Unicode NFKC, lower case, runs of white
    space collapsed to one space and trimmed; empty results become null."""
    return _fold(s)
