"""Customer analytics: ABC classification, cohort retention and the year-over-year revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, when

from starmart.functions.aggregates import safe_ratio, total
from starmart.functions.dates import month_number
from starmart.operators.numbering import with_running_total
from starmart.plans.measures import REVENUE
from starmart.plans.views import FactView

# A customer gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked customers.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# A customer's contribution to each bridge component, from its current-year (`now`) and prior-year (`was`) revenue.
_REVENUE_BRIDGE_EXPRS = {
    "revenue_year_before": "was",
    "won": "if(was IS NULL, now, NULL)",
    "grown": "if(now > was, now - was, NULL)",
    "shrunk": "if(now < was, now - was, NULL)",
    "lost": "if(now IS NULL, -was, NULL)",
    "revenue": "now",
}


def customer_abc_classes(sales: FactView) -> DataFrame:
    """Rank customers with positive revenue and add their cumulative revenue and ABC class."""
    totals = sales.totals(["customer_key"], {"revenue": REVENUE})
    customers = totals.where("revenue > 0").withColumnRenamed(
        "customer_key", "customer_id"
    )
    ranked = with_running_total(customers, "revenue", [desc("revenue"), "customer_id"])
    running_total = col("running_total")
    grand_total = col("grand_total")
    preceding_total = running_total - col("revenue")
    classes = (
        when(preceding_total * 100 < grand_total * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "customer_id",
        "revenue",
        "rank",
        running_total.alias("cumulative_revenue"),
        safe_ratio(running_total, grand_total, 100).alias("cumulative_pct"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def customer_cohort_retention(sales: FactView) -> DataFrame:
    """Compute cohort size, active customers and revenue by month of first sale and `months_since`.

    Lines are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    monthly = sales.totals(["customer_key", "month_start"], {"revenue": REVENUE})
    activity = monthly.withColumn(
        "cohort_month", F.min("month_start").over(Window.partitionBy("customer_key"))
    )
    months_since = (month_number("month_start") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = (
        activity.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = safe_ratio(col("active_customers"), col("cohort_size"), 100).alias(
        "retention_pct"
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )


def customer_revenue_bridge(sales: FactView) -> DataFrame:
    """Break down the change from `revenue_year_before` to `revenue` for each year with sales.

    Customers with no prior-year lines are `won` and those with no current-year lines are `lost`. Changes for the
    rest count as `grown` or `shrunk`. Decreases are negative, so the components sum to the total change.
    """
    yearly_revenue = sales.totals(["customer_key", "year"], {"revenue": REVENUE})
    stack_expr = (
        "stack(2, year, NULL, revenue, year + 1, revenue, NULL) AS (year, was, now)"
    )
    customers = (
        yearly_revenue.selectExpr("customer_key", stack_expr)
        .groupBy("customer_key", "year")
        .agg(F.max("was").alias("was"), F.max("now").alias("now"))
    )
    agg_exprs = (
        total(expr(amount)).alias(name)
        for name, amount in _REVENUE_BRIDGE_EXPRS.items()
    )
    return (
        customers.groupBy("year")
        .agg(*agg_exprs, count("now").alias("buyers"))
        .where("buyers > 0")
        .drop("buyers")
    )
