"""Detect labels that distort reports: inconsistent spellings and statuses misclassified as delivered."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, first, lit

from starmart.functions.text import (
    DELIVERED_PATTERN,
    is_delivered,
    normalize_company_name,
)
from starmart.operators.conform import union_all
from starmart.plans.measures import LINES, REVENUE
from starmart.plans.views import FactView, Star
from starmart.schema import DIM_CUSTOMER, DIM_EMPLOYEE, DIM_PRODUCT, Dimension

# Columns that reports group by without normalizing their values.
GROUPED_COLUMNS = {
    DIM_PRODUCT: ("category", "product_name"),
    DIM_CUSTOMER: ("company", "country_region"),
    DIM_EMPLOYEE: ("job_title",),
}
# Prefixes that negate or qualify a delivery keyword when they immediately precede it.
QUALIFIERS = "not |un|in|partly |partially "


def find_spelling_variants(
    star: Star, columns: Mapping[Dimension, Sequence[str]] = GROUPED_COLUMNS
) -> DataFrame:
    """Return each `spelling` that differs from `usual_spelling` only in case or spacing, with its member count.

    `usual_spelling` is the most frequent spelling, with ties broken in ascending sort order.
    """
    unpivoted_df = union_all(
        star.members(dimension)
        .withColumn("dimension", lit(dimension.name))
        .unpivot("dimension", list(names), "attribute", "spelling")
        for dimension, names in columns.items()
    )
    spelling_counts = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("members")
    )
    frequency_window = Window.partitionBy("dimension", "attribute", "name").orderBy(
        desc("members"), "spelling"
    )
    return (
        spelling_counts.withColumn("name", normalize_company_name("spelling"))
        .where("name IS NOT NULL")
        .select(
            *spelling_counts.columns,
            first("spelling").over(frequency_window).alias("usual_spelling"),
        )
        .where("spelling <> usual_spelling")
    )


def audit_order_statuses(sales: FactView) -> DataFrame:
    """Return the line count and revenue per `order_status`, and whether reports classify it as delivered.

    `is_doubtful` flags statuses classified as delivered despite a negation or qualifier, such as `Not Shipped`.
    """
    status_totals = sales.totals(
        ["order_status"], {"line_count": LINES, "revenue": REVENUE}
    )
    has_qualifier = is_delivered("order_status", f"({QUALIFIERS})({DELIVERED_PATTERN})")
    return status_totals.withColumns(
        {
            "is_delivered": is_delivered("order_status"),
            "is_doubtful": has_qualifier == 1,
        }
    )
