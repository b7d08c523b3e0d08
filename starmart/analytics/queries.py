"""Analytics queries that read directly from a directory of landing tables and cover all years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import (
    customers,
    duplicates,
    estimates,
    margins,
    products,
    restatement,
    revenue,
    suppliers,
    teams,
)
from starmart.operators.conform import shift_keys
from starmart.plans.dimensions import read_b_members, build_dimension
from starmart.plans.star import StarPlan, build_landing_sales_view, build_landing_star
from starmart.schema import DIM_CUSTOMER, DIM_EMPLOYEE, FACT_PURCHASES, FACT_SALES
from starmart.sources.layouts import A_CUSTOMERS
from starmart.sources.snapshots import open_snapshot_sources
from starmart.sources.store import open_store


def quarterly_sales_reports(spark: SparkSession, landing: str) -> DataFrame:
    """Report quarterly revenue by category, country, customer, employee and product."""
    return revenue.quarterly_sales_reports(build_landing_sales_view(spark, landing))


def ordered_and_realised_revenue(spark: SparkSession, landing: str) -> DataFrame:
    """Compare ordered and delivered revenue per customer and year, with the date of the oldest open line."""
    return revenue.ordered_and_realised_revenue(
        build_landing_sales_view(spark, landing)
    )


def revenue_restatement(spark: SparkSession, landing: str) -> DataFrame:
    """Reconcile monthly category revenue with the later snapshot: sales added, removed, moved and corrected."""
    return restatement.revenue_restatement(
        build_landing_star(spark, landing),
        StarPlan(open_snapshot_sources(spark, landing)),
    )


def revenue_period_comparison(spark: SparkSession, landing: str) -> DataFrame:
    """Compare each category's monthly revenue year over year, with year-to-date and trailing totals."""
    return revenue.revenue_period_comparison(build_landing_sales_view(spark, landing))


def freight_per_order_and_line(spark: SparkSession, landing: str) -> DataFrame:
    """Show how much aggregating at line grain overstates order counts, freight and freight tax."""
    return revenue.freight_per_order_and_line(build_landing_sales_view(spark, landing))


def customer_abc_classes(spark: SparkSession, landing: str) -> DataFrame:
    """Rank customers by revenue and assign ABC classes by cumulative share."""
    return customers.customer_abc_classes(build_landing_sales_view(spark, landing))


def customer_cohort_retention(spark: SparkSession, landing: str) -> DataFrame:
    """Report monthly customer retention and revenue for cohorts defined by month of first sale."""
    return customers.customer_cohort_retention(build_landing_sales_view(spark, landing))


def customer_revenue_bridge(spark: SparkSession, landing: str) -> DataFrame:
    """Break down each year's revenue change into new customers, expansion, contraction and churn."""
    return customers.customer_revenue_bridge(build_landing_sales_view(spark, landing))


def supplier_scorecard(spark: SparkSession, landing: str) -> DataFrame:
    """Report spend, price variance from standard cost, lead time and on-time rate per supplier and year."""
    return suppliers.supplier_scorecard(
        build_landing_star(spark, landing).view(FACT_PURCHASES)
    )


def top_products_per_category(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top five products by revenue per category and year."""
    return products.top_products_per_category(build_landing_sales_view(spark, landing))


def product_margin_at_last_cost(spark: SparkSession, landing: str) -> DataFrame:
    """Compute gross margin per product and year, with each sale costed at the latest purchase price."""
    return margins.product_margin_at_last_cost(build_landing_star(spark, landing))


def stock_balance_by_month(spark: SparkSession, landing: str) -> DataFrame:
    """Compare each product's running balance of purchased minus sold units with its reorder level."""
    return products.stock_balance_by_month(build_landing_star(spark, landing))


def products_bought_together(spark: SparkSession, landing: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift, for cross-selling."""
    return products.products_bought_together(build_landing_sales_view(spark, landing))


def cross_source_customer_matches(spark: SparkSession, landing: str) -> DataFrame:
    """Match customers across the two systems by city and exact or fuzzy company name."""
    plan = build_landing_star(spark, landing)
    columns = ["customer_id", "company", "city"]
    customers_b = read_b_members(plan.sources, DIM_CUSTOMER, columns)
    shifted = shift_keys(customers_b, {"customer_id": plan.keys.offsets[DIM_CUSTOMER]})
    return duplicates.match_customers_across_sources(
        plan.sources.read(A_CUSTOMERS, *columns), shifted
    )


def duplicate_customer_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Group duplicate customers that are linked, directly or transitively, by name and city or by phone."""
    plan = build_landing_star(spark, landing)
    columns = ["customer_id", "company", "city", "phone"]
    dim_customer = build_dimension(
        plan.sources, DIM_CUSTOMER, plan.keys.offsets[DIM_CUSTOMER], columns
    )
    return duplicates.find_duplicate_groups(dim_customer)


def employee_hierarchy_revenue(spark: SparkSession, landing: str) -> DataFrame:
    """Roll up revenue through B's employee hierarchy, including each manager's direct and indirect reports."""
    plan = build_landing_star(spark, landing)
    columns = ["employee_id", "manager_id"]
    employees = read_b_members(plan.sources, DIM_EMPLOYEE, columns)
    shifted = shift_keys(
        employees, dict.fromkeys(columns, plan.keys.offsets[DIM_EMPLOYEE])
    )
    return teams.employee_hierarchy_revenue(shifted, plan.view(FACT_SALES))


def approx_distinct_customers(
    spark: SparkSession, landing: str, location: str | None = None
) -> DataFrame:
    """Store monthly customer sketches per category and estimate distinct customers for every period."""
    sketches = estimates.customer_sketches(build_landing_sales_view(spark, landing))
    return estimates.estimate_distinct_customers(
        open_store(spark, location).replace(estimates.CUSTOMER_SKETCHES, sketches)
    )


def approx_freight_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate freight percentiles per customer country, for comparison with the tax threshold."""
    return estimates.estimate_freight_quantiles(
        build_landing_sales_view(spark, landing)
    )


def approx_frequent_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate the ten most frequent customers, employees and products in sales to check for key skew."""
    return estimates.estimate_frequent_keys(
        build_landing_sales_view(spark, landing).rows
    )


def approx_revenue_preview(
    spark: SparkSession, landing: str, location: str | None = None
) -> DataFrame:
    """Store a deterministic 10% sample of the sales lines for previews and estimate yearly revenue from it."""
    return estimates.estimate_revenue_from_sample(
        build_landing_star(spark, landing), open_store(spark, location)
    )
