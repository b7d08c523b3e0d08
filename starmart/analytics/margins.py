"""Gross margin, with each sale costed at the product's latest purchase price as of the time of sale.

The as-of join runs in two steps so that a hot product never creates one large window partition: first within each
month, then across a product's months for sales that precede the month's first purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    last,
    max_by,
    trunc,
    when,
    year,
)

from starmart.functions.aggregates import total
from starmart.operators.conform import union_all
from starmart.plans.views import Star, TableView
from starmart.schema import FACT_PURCHASES, FACT_SALES, MONEY_TOTAL

_COST_BASIS_SQL = """CASE
    WHEN last_cost IS NOT NULL THEN 'purchase_costed'
    WHEN standard_cost > 0 THEN 'standard_costed'
    ELSE 'uncosted'
END"""


def product_margin_at_last_cost(star: Star) -> DataFrame:
    """Compute revenue, cost and margin per product and year for the sales lines that can be costed.

    A line with no prior purchase falls back to the product's standard cost if that is positive, and is
    otherwise uncosted. The result includes a line count for each cost basis.
    """
    product_window = Window.partitionBy("product_key").orderBy(
        "month", desc("is_early")
    )
    segments = _split_months_at_first_purchase(
        _aggregate_product_events(star)
    ).withColumn("last_cost", last("last_cost", ignorenulls=True).over(product_window))
    sales = TableView(star, segments.where("lines > 0"), "month").with_attributes(
        "standard_cost"
    )
    cost = expr("if(is_early, coalesce(last_cost, standard_cost) * quantity, cost)")
    basis = col("basis")
    line_counts = (
        total(when(basis == basis_name, col("lines")), "bigint").alias(
            f"{basis_name}_lines"
        )
        for basis_name in ("purchase_costed", "standard_costed", "uncosted")
    )
    return (
        sales.withColumn("basis", expr(_COST_BASIS_SQL))
        .groupBy(col("product_key").alias("product_id"), year("month").alias("year"))
        .agg(
            *line_counts,
            total(when(basis != "uncosted", col("revenue"))).alias("revenue"),
            total(when(basis != "uncosted", cost)).alias("cost"),
        )
        .withColumn("margin", expr("revenue - cost").cast(MONEY_TOTAL))
    )


def _aggregate_product_events(star: Star) -> DataFrame:
    """Compute sales totals and the maximum purchase `unit_cost` per product and timestamp."""
    sales = star.fact(FACT_SALES).selectExpr(
        "product_key",
        "order_date AS moment",
        "if(total_revenue IS NULL, NULL, quantity) AS quantity",
        "total_revenue",
    )
    purchases = star.fact(FACT_PURCHASES).selectExpr(
        "product_key", "creation_date AS moment", "unit_cost"
    )
    return (
        union_all([sales, purchases])
        .groupBy("product_key", "moment")
        .agg(
            count("total_revenue").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_revenue").alias("revenue"),
            F.max("unit_cost").alias("unit_cost"),
        )
    )


def _split_months_at_first_purchase(events: DataFrame) -> DataFrame:
    """Aggregate each product-month into two segments: sales before its first purchase (`is_early`), and the rest.

    The second segment has its `cost` and the month's `last_cost`. Window partition size is bounded by the number
    of seconds in a month.
    """
    month_window = (
        Window.partitionBy("product_key", "month")
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn("month", trunc("moment", "month"))
        .withColumn("last_cost", last("unit_cost", ignorenulls=True).over(month_window))
        .groupBy("product_key", "month", isnull("last_cost").alias("is_early"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("quantity").alias("quantity"),
            total("revenue").alias("revenue"),
            total(expr("last_cost * quantity")).alias("cost"),
            max_by("last_cost", "moment").alias("last_cost"),
        )
    )
