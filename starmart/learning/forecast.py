"""Forecast monthly revenue per category using a linear trend with multiplicative seasonality.

All categories are fitted at once, in closed form, using window functions over their monthly totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, greatest, lag, lit

from starmart.functions.aggregates import ratio, safe_ratio
from starmart.functions.dates import month_number

HORIZON_MONTHS = 12


def backtest_forecast(monthly_revenue: DataFrame) -> DataFrame:
    """Forecast the last twelve months from all earlier months, alongside actual and prior-year revenue.

    `monthly_revenue` must have `revenue` and `line_count` for every `category` and `month_start`, without gaps.
    Categories with no sales lines before the last twelve months are excluded.
    """
    category_window, season_window = _category_and_season_windows()
    month = month_number("month_start")
    indexed = monthly_revenue.withColumns(
        {
            "time": month - F.max(month).over(category_window) + HORIZON_MONTHS - 1,
            "revenue_year_before": lag("revenue", 12, 0).over(
                category_window.orderBy("month_start")
            ),
        }
    )
    first_sale = F.min(expr("if(line_count > 0, time, NULL)")).over(category_window)
    fitted = _with_trend(
        indexed.withColumn("first_sale", first_sale).where(
            "first_sale < 0 AND time >= first_sale"
        )
    )

    seasonal_factor = ratio(
        F.sum(_mask_forecast_period("revenue")).over(season_window),
        F.sum(_mask_forecast_period("trend")).over(season_window),
    )
    return (
        fitted.withColumn(
            "forecast_revenue", col("trend") * coalesce(seasonal_factor, lit(1.0))
        )
        .where("time >= 0")
        .selectExpr(
            "category",
            "month_start",
            "revenue AS actual_revenue",
            "revenue_year_before",
            "forecast_revenue",
        )
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add the fitted linear `trend`, clamped to be non-negative.

    The slope is estimated within each calendar month across years, so seasonality does not bias it.
    """
    category_window, season_window = _category_and_season_windows()
    time = _mask_forecast_period("time")
    revenue = _mask_forecast_period("revenue")
    offset = col("offset")
    slope = safe_ratio(
        F.sum(offset * revenue).over(category_window),
        F.sum(offset * offset).over(category_window),
    )
    trend = avg(revenue).over(category_window) + slope * (
        col("time") - avg(time).over(category_window)
    )
    centred = series.withColumn("offset", time - avg(time).over(season_window))
    return centred.withColumn("trend", greatest(trend, lit(0.0)))


def _mask_forecast_period(col_name: str) -> Column:
    """Return the column as a double, null in the forecast period (`time` >= 0) to prevent data leakage."""
    return expr(f"if(time < 0, double({col_name}), NULL)")


def _category_and_season_windows() -> tuple[WindowSpec, WindowSpec]:
    return Window.partitionBy("category"), Window.partitionBy(
        "category", F.month("month_start")
    )
