"""Queries that train and apply models directly on a directory of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.analytics.revenue import monthly_category_revenue
from starmart.learning import segments
from starmart.learning.categories import predict_categories
from starmart.learning.delivery import predict_delivery_probabilities
from starmart.learning.forecast import backtest_forecast
from starmart.plans.feeds import SALES_A, read_order_headers
from starmart.plans.star import build_landing_sales_view
from starmart.sources.landing import open_landing_sources
from starmart.sources.layouts import A_PRODUCTS

# Hold out every fifth id from training so predictions can be evaluated against ground truth.
HOLDOUT_MODULUS = 5


def customer_segments(spark: SparkSession, landing: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    return segments.customer_segments(build_landing_sales_view(spark, landing))


def category_revenue_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Backtest each category's revenue forecast against actuals for the latest twelve months."""
    return backtest_forecast(
        monthly_category_revenue(build_landing_sales_view(spark, landing))
    )


def delivery_prediction(spark: SparkSession, landing: str) -> DataFrame:
    """Return the predicted delivery probability and actual outcome for source A's held-out orders."""
    orders = read_order_headers(open_landing_sources(spark, landing), SALES_A)
    return predict_delivery_probabilities(
        orders, held_out=col("order_id") % HOLDOUT_MODULUS == 0
    )


def product_category_prediction(spark: SparkSession, landing: str) -> DataFrame:
    """Predict a category for each of source A's uncategorised and held-out products."""
    products = open_landing_sources(spark, landing).read(
        A_PRODUCTS, "product_id", "category", "product_name"
    )
    is_training = col("category").isNotNull() & (
        col("product_id") % HOLDOUT_MODULUS != 0
    )
    return predict_categories(
        products.where(is_training), products.where(~is_training)
    ).drop("product_name")
