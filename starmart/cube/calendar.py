"""The date dimension and its year, quarter, month and day hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_format, lit, when

from starmart.functions.dates import date_parts
from starmart.operators.conform import union_all
from starmart.plans.views import Star
from starmart.schema import FACTS

DIM_DATE = "dim_date"

# Hierarchy level -> period start date column, from coarsest to finest.
HIERARCHY = {
    "year": "year_start",
    "quarter": "quarter_start",
    "month": "month_start",
    "date": "calendar_date",
}

_PERIOD_FORMATS = {
    "year": "yyyy",
    "quarter": "yyyy-'Q'Q",
    "month": "yyyy-MM",
    "date": "yyyy-MM-dd",
}
_COLUMNS = (
    "calendar_date year_start quarter_start month_start day_of_year day_of_quarter day_of_month "
    "month_of_year month_of_quarter quarter_of_year"
).split()


def dim_date(dates: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest date in the single-column DataFrame `dates`."""
    date_expr = f"CAST({dates.columns[0]} AS date)"
    date_range = dates.selectExpr(
        f"min({date_expr}) AS first_day", f"max({date_expr}) AS last_day"
    )
    calendar = date_range.selectExpr("explode(sequence(first_day, last_day)) AS day")
    return calendar.withColumns(date_parts("day", _COLUMNS)).drop("day")


def get_fact_dates(star: Star) -> DataFrame:
    """Return the dates that occur in either fact table, including duplicates."""
    return union_all(
        star.view(fact).contributions(["calendar_date"], {}) for fact in FACTS
    )


def period_columns(*levels: str) -> dict[str, Column]:
    """Build the label columns for a rollup over `levels`, given from coarsest to finest.

    Returns `period` (such as `2024-Q1` or `All`), its `level` and its start date, `period_start`.
    """
    period_starts = {level: col(HIERARCHY[level]) for level in reversed(levels)}
    labels = (
        date_format(start, _PERIOD_FORMATS[level])
        for level, start in period_starts.items()
    )
    level_names = (
        when(start.isNotNull(), level) for level, start in period_starts.items()
    )
    return {
        "period": coalesce(*labels, lit("All")),
        "level": coalesce(*level_names, lit("all")),
        "period_start": coalesce(*period_starts.values()),
    }
