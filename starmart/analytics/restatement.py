"""Reconcile previously reported revenue with a later export of the order systems.

The comparison grain is an item: all lines of one product in one order. An item's report cell is its month and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from starmart.concurrency import map_concurrently
from starmart.functions.aggregates import total
from starmart.plans.measures import REVENUE
from starmart.plans.star import StarPlan
from starmart.schema import DIM_PRODUCT, FACT_SALES


def revenue_restatement(before: StarPlan, after: StarPlan) -> DataFrame:
    """Break down the change from `revenue_before` to `revenue_after` per `month_start` and `category`.

    Items in only one snapshot are `added` or `removed`. If an item changes cell, its original revenue is reported as
    `moved_out` of the old cell and `moved_in` to the new one. For items in both snapshots, the revenue difference is
    reported as `corrected` in the new cell. Null is treated as its own category.
    """
    snapshots = map_concurrently(
        before.spark, _lines_by_source_product_id, [before, after]
    )
    lines = (
        snapshots[before]
        .selectExpr("*", "false AS later")
        .union(snapshots[after].selectExpr("*", "true"))
    )
    cell = struct("month_start", "category")
    is_after = col("later")
    items = lines.groupBy("source_system", "order_id", "product_id").agg(
        F.max(when(~is_after, cell)).alias("old_cell"),
        F.max(when(is_after, cell)).alias("new_cell"),
        total(when(~is_after, col("revenue"))).alias("old"),
        total(when(is_after, col("revenue"))).alias("new"),
    )
    unpivoted = items.selectExpr(
        "*", "stack(2, old_cell, false, new_cell, true) AS (cell, later)"
    ).dropna(subset="cell")

    old_revenue = col("old")
    new_revenue = col("new")
    in_both_snapshots = isnotnull("old_cell") & isnotnull("new_cell")
    cell_changed = col("old_cell") != col("new_cell")
    bridge_exprs = {
        "revenue_before": when(~is_after, old_revenue),
        "added": when(is_after & ~in_both_snapshots, new_revenue),
        "removed": when(~is_after & ~in_both_snapshots, old_revenue),
        "moved_in": when(is_after & cell_changed, old_revenue),
        "moved_out": when(~is_after & cell_changed, old_revenue),
        "corrected": when(is_after & in_both_snapshots, new_revenue - old_revenue),
        "revenue_after": when(is_after, new_revenue),
    }
    by_cell = unpivoted.groupBy("cell.month_start", "cell.category")
    return by_cell.agg(
        *(total(amount).alias(name) for name, amount in bridge_exprs.items())
    )


def _lines_by_source_product_id(plan: StarPlan) -> DataFrame:
    """Return sales lines with the source system's product ID, which unlike `product_key` is stable across exports."""
    grain = ["source_system", "order_id", "product_key", "month_start", "category"]
    lines = plan.view(FACT_SALES).contributions(grain, {"revenue": REVENUE})
    key_offset = when(
        col("source_system") == "B", plan.keys.offsets[DIM_PRODUCT]
    ).otherwise(0)
    return lines.withColumn("product_id", col("product_key") - key_offset)
