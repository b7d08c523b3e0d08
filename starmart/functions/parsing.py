"""Lenient parsers for exported strings: malformed values become null instead of failing the job.

Spark's casts accept values that are invalid in an export (tabs, non-ASCII digits, `NaN`, partial dates), so
each cast is guarded by a regex. Only leading and trailing plain spaces are ignored. Each parser takes the name
of a string column in SQL syntax.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
    year,
)

from starmart.schema import MONEY


def _anchor_pattern(pattern: str) -> str:
    return rf"\A *+(?:{pattern}) *+\z"


_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
# Limit exponents to four digits, since casting `1e-999999999` would stall a task for hours.
_SCIENTIFIC = rf"{_MANTISSA}(?:[eE][+-]?+0*\d{{1,4}})?"
_ZERO = r"[+-]?+(?:0++\.?+0*+|\.0++)(?:[eE][+-]?+\d++)?"
_UNDERFLOW = rf"{_MANTISSA}[eE]-0*+\d{{5,}}"
_OVER_19_DIGITS = r"[+\-0.]*+[1-9](?:\.?\d){18}[0.]*+[1-9]"
_YEAR_FROM_1753 = r"(?:[2-9]\d{3}|1[89]\d\d|17[6-9]\d|175[3-9])"

NUMBER_PATTERN = _anchor_pattern(_SCIENTIFIC)
NEAR_ZERO_PATTERN = _anchor_pattern(f"{_ZERO}|{_UNDERFLOW}")
PLAIN_INTEGER_PATTERN = _anchor_pattern(r"[+-]?+\d++(?:\.0*+)?+")
ZERO_INTEGER_PATTERN = _anchor_pattern(_ZERO)
SCIENTIFIC_INTEGER_PATTERN = _anchor_pattern(f"(?!{_OVER_19_DIGITS}){_SCIENTIFIC}")
TIMESTAMP_PATTERN = _anchor_pattern(
    rf"{_YEAR_FROM_1753}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?+"
)


def lenient_number(text: str, dtype: str = MONEY) -> Column:
    """Parse a number with optional sign, decimal point and exponent. Decimals are rounded half away from zero."""
    return expr(f"""coalesce(
        if({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS {dtype}), NULL),
        if({text} RLIKE r'{NEAR_ZERO_PATTERN}', CAST(0 AS {dtype}), NULL)
    )""")


def lenient_integer(text: str, dtype: str = "bigint") -> Column:
    """Parse an integer in plain, decimal or scientific notation, such as `12`, `12.0`, `0012` or `1.2e1`."""
    decimal_string_sql = f"string(try_cast({text} AS decimal(38,19)))"
    return expr(f"""try_cast(CASE
        WHEN {text} RLIKE r'{PLAIN_INTEGER_PATTERN}' THEN substring_index({text}, '.', 1)
        WHEN {text} RLIKE r'{ZERO_INTEGER_PATTERN}' THEN '0'
        WHEN {text} RLIKE r'{SCIENTIFIC_INTEGER_PATTERN}' THEN regexp_extract({decimal_string_sql}, '^(-?[1-9][0-9]*)[.]0+$')
    END AS {dtype})""")


def lenient_timestamp(text: str, formats: Sequence[str] = ()) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`, falling back to `formats`. Accepts years 1753 to 9999."""
    timestamp = expr(
        f"if({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
    )
    for fmt in map(lit, formats):
        trimmed = expr(f"trim({text})")
        matches_format = try_to_timestamp(trimmed, fmt).isNotNull()
        fallback = when(matches_format, to_timestamp_ntz(trimmed, fmt))
        timestamp = coalesce(
            timestamp, when(year(fallback).between(1753, 9999), fallback)
        )
    return timestamp


def fill_default(value: Column | str, default: object) -> Column:
    return coalesce(value, lit(default))
