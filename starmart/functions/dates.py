"""Calendar attributes of a date or timestamp."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, year

MONTH_NAMES = "January February March April May June July August September October November December"

# SQL template for each attribute of a date. Labels avoid `date_format`, which is several times slower.
CALENDAR_ATTRIBUTES = {
    "calendar_date": "{day}",
    "year": "year({day})",
    "month": "month({day})",
    "month_name": f"element_at(split('{MONTH_NAMES}', ' '), month({{day}}))",
    "month_year": "concat(lpad(month({day}), 2, '0'), '/', year({day}))",
    "year_start": "trunc({day}, 'year')",
    "quarter_start": "trunc({day}, 'quarter')",
    "month_start": "trunc({day}, 'month')",
    "day_of_year": "dayofyear({day})",
    "day_of_quarter": "datediff({day}, trunc({day}, 'quarter')) + 1",
    "day_of_month": "dayofmonth({day})",
    "month_of_year": "month({day})",
    "month_of_quarter": "(month({day}) - 1) % 3 + 1",
    "quarter_of_year": "quarter({day})",
}


def date_parts(
    timestamp: str,
    attributes: Iterable[str] = ("year", "month", "month_name", "month_year"),
) -> dict[str, Column]:
    """Return the named calendar attributes of `timestamp`, ignoring the time of day."""
    return {
        name: expr(CALENDAR_ATTRIBUTES[name].format(day=f"date({timestamp})"))
        for name in attributes
    }


def month_number(date: Column | str) -> Column:
    """Return the number of months since January of year 0, for computing calendar month differences."""
    return year(date) * 12 + month(date) - 1
