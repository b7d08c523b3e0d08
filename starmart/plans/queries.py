"""Conformed order lines and analysis views, built directly from a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from starmart.plans.feeds import PURCHASES, SALES_A, SALES_B
from starmart.plans.star import build_landing_star


def sales_lines_a(spark: SparkSession, landing: str) -> DataFrame:
    """Return system A's unrepaired order lines with header columns, status name, revenue and freight tax rate."""
    return build_landing_star(spark, landing).lines(SALES_A)


def sales_lines_b(spark: SparkSession, landing: str) -> DataFrame:
    """Return system B's order lines in system A's schema, with keys offset to match B's dimension members."""
    return build_landing_star(spark, landing).lines(SALES_B)


def purchase_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Return the unrepaired purchase lines with header columns and total cost."""
    return (
        build_landing_star(spark, landing)
        .lines(PURCHASES)
        .withColumnRenamed("order_id", "purchase_order_id")
    )
