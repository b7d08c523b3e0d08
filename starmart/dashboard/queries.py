"""Dashboard reports computed directly from a directory of landing tables.

Unless noted otherwise, each uses the default filters: the latest three years with sales, and all categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.dashboard import filters
from starmart.dashboard.filters import ALL_CATEGORIES, SalesSelection
from starmart.plans.star import build_landing_sales_view, build_landing_star
from starmart.schema import FACT_PURCHASES, FACT_SALES
from starmart.warehouse.refresh import SALES_STAR, get_or_create_warehouse

SAMPLE_SELECTIONS = {
    "none": ((), ALL_CATEGORIES),
    "years": ((2022, 2024), ALL_CATEGORIES),
    "years_and_category": ((2022, 2024), "Cordials"),
}


def filter_options(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return all years and categories that have sales, with the defaults flagged."""
    return filters.filter_options(build_landing_sales_view(spark, landing_dir))


def _default_selection(spark: SparkSession, landing_dir: str) -> SalesSelection:
    return SalesSelection(build_landing_sales_view(spark, landing_dir))
