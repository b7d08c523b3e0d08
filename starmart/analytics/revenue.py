"""Revenue analytics: quarterly reports, year-over-year comparisons, realised revenue and order-level freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lag, lit, sequence, year

from starmart.functions.aggregates import ratio, safe_ratio, total
from starmart.functions.money import freight_tax
from starmart.plans.feed_view import FeedView
from starmart.plans.measures import LINES, REVENUE, build_sum_exprs
from starmart.plans.views import FactView
from starmart.schema import MONEY_TOTAL, TAX_TOTAL
from starmart.scratch import checkpoint

STANDARD_REPORTS = {
    "category": "category",
    "country": "customer_country",
    "customer": "customer_company",
    "employee": "employee_name",
    "product": "product_name",
}


def quarterly_sales_reports(sales: FactView) -> DataFrame:
    """Compute quarterly and annual revenue per standard `report`, `member` and year."""
    period_cols = ["year", "quarter_of_year"]
    per_key = sales.condense_each(
        STANDARD_REPORTS.values(), period_cols, {"revenue": REVENUE}
    )
    quarter_totals = (
        total(expr(f"if(quarter_of_year = {n}, revenue, NULL)")).alias(f"q{n}")
        for n in (1, 2, 3, 4)
    )
    return (
        per_key.by_each(STANDARD_REPORTS, [*period_cols, "revenue"])
        .groupBy(col("grouping").alias("report"), "member", "year")
        .agg(*quarter_totals, total("revenue").alias("revenue"))
    )


def ordered_and_realised_revenue(sales: FactView) -> DataFrame:
    """Compute ordered, delivered and open revenue and the oldest open order date per customer company and year."""
    revenue_cols = ["realised_revenue", "open_revenue"]
    agg_exprs = [
        *(total(name).alias(name) for name in revenue_cols),
        F.min("oldest_open_day").alias("oldest_open_day"),
    ]
    orders = sales.contributions(
        ["customer_key", "year", "calendar_date", "is_delivered"], {"revenue": REVENUE}
    )
    revenue_by_status = orders.selectExpr(
        "customer_key",
        "year",
        "if(is_delivered = 1, revenue, NULL) AS realised_revenue",
        "if(is_delivered = 0, revenue, NULL) AS open_revenue",
        "if(is_delivered = 0, calendar_date, NULL) AS oldest_open_day",
    )
    per_company = (
        sales.over(revenue_by_status.groupBy("customer_key", "year").agg(*agg_exprs))
        .with_attributes("customer_company")
        .where("customer_company IS NOT NULL")
        .groupBy(col("customer_company").alias("customer"), "year")
        .agg(*agg_exprs)
    )
    ordered_revenue = expr("realised_revenue + open_revenue").cast(MONEY_TOTAL)
    realised_pct = safe_ratio(col("realised_revenue"), ordered_revenue, 100).alias(
        "realised_pct"
    )
    return per_company.select(
        "customer",
        "year",
        ordered_revenue.alias("ordered_revenue"),
        *revenue_cols,
        realised_pct,
        "oldest_open_day",
    )


def monthly_category_revenue(sales: FactView) -> DataFrame:
    """Compute `revenue` and `line_count` per non-null category for every month from the first sale to the last."""
    measures = {"revenue": REVENUE, "line_count": LINES}
    monthly = checkpoint(sales.totals(["category", "month_start"], measures))
    min_month, max_month = monthly.agg(
        F.min("month_start"), F.max("month_start")
    ).collect()[0]
    calendar = sequence(
        lit(min_month).cast("date"),
        lit(max_month).cast("date"),
        expr("INTERVAL 1 MONTH"),
    )
    categorised = monthly.where("category IS NOT NULL")
    month_spine = (
        categorised.select("category")
        .distinct()
        .withColumn("month_start", explode(calendar))
    )
    gap_filled = categorised.unionByName(
        month_spine, allowMissingColumns=True
    ).repartition("category")
    return gap_filled.groupBy("category", "month_start").agg(*build_sum_exprs(measures))


def revenue_period_comparison(sales: FactView) -> DataFrame:
    """Return monthly category revenue with year-to-date and trailing 12-month totals and year-over-year growth."""
    category_window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", year("month_start")).orderBy(
        "month_start"
    )
    revenue = col("revenue")
    prior_year_revenue = col("revenue_year_before")
    comparison = monthly_category_revenue(sales).select(
        "category",
        "month_start",
        revenue,
        F.sum(revenue).over(ytd_window).cast(MONEY_TOTAL).alias("year_to_date"),
        F.sum(revenue)
        .over(category_window.rowsBetween(-11, 0))
        .cast(MONEY_TOTAL)
        .alias("trailing_12_months"),
        lag(revenue, 12).over(category_window).alias("revenue_year_before"),
    )
    return comparison.withColumn(
        "growth_pct", ratio(revenue - prior_year_revenue, prior_year_revenue, 100)
    )


def freight_per_order_and_line(sales: FeedView) -> DataFrame:
    """Compare counts, freight and tax at line grain (as in the reports) and order grain, per source system and year."""
    freight = col("freight_cost")
    tax = freight_tax("freight_cost")
    orders = sales.totals(
        ["source_system", "order_id", "year", "freight_cost"],
        {"lines": LINES, "revenue": REVENUE},
    )
    return orders.groupBy("source_system", "year").agg(
        total("lines", "bigint").alias("line_count"),
        count("*").alias("order_count"),
        total(freight * col("lines")).alias("freight_by_line"),
        total(freight).alias("freight_by_order"),
        total(tax * col("lines"), TAX_TOTAL).alias("tax_by_line"),
        total(tax, TAX_TOTAL).alias("tax_by_order"),
        safe_ratio(F.sum("revenue"), count("*")).alias("revenue_per_order"),
    )
