"""Supplier analytics: spend, price variance and on-time delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from starmart.functions.aggregates import ratio, total
from starmart.plans.feed_view import FeedView


def supplier_scorecard(purchases: FeedView) -> DataFrame:
    """Compute line count, spend, price variance, lead time and on-time rate per supplier and year.

    `price_variance` is the amount paid above standard cost, for products that have one. Lead time runs from
    order creation to receipt of a line. `on_time_pct` is null if no received line has an expected date.
    """
    lines = purchases.with_attributes("year", "standard_cost").selectExpr(
        "supplier_key",
        "year",
        "total_purchase_cost",
        "if(standard_cost > 0, total_purchase_cost - standard_cost * quantity, NULL) AS above_standard",
        "datediff(date_received, creation_date) AS lead_days",
        "datediff(date_received, expected_date) <= 0 AS on_time",
    )
    metrics = lines.groupBy("supplier_key", "year").agg(
        count("*").alias("line_count"),
        total("total_purchase_cost").alias("spend"),
        total("above_standard").alias("price_variance"),
        count("lead_days").alias("received_lines"),
        ratio(F.sum("lead_days"), count("lead_days")).alias("avg_lead_days"),
        ratio(count_if("on_time"), count("on_time"), 100).alias("on_time_pct"),
    )
    enriched = purchases.over(metrics).with_attributes("supplier_company")
    return enriched.selectExpr(
        "supplier_key AS supplier_id",
        "supplier_company AS company",
        *metrics.columns[1:],
    )
