"""Global row numbers and running totals, computed without moving the table into a single partition.

Rows are checkpointed first, so their partitioning is stable even if executors are lost. Each partition is
then offset by the total of the preceding partitions. Only per-partition aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.operators.hot_keys import constant_array
from starmart.operators.ranking import Ordering
from starmart.scratch import checkpoint

# `monotonically_increasing_id` stores the partition ID in the upper bits and the row offset in the lower 33 bits.
MONOTONIC_ID_COLUMN = "_place"
PARTITION_ID_EXPR = f"int(shiftright({MONOTONIC_ID_COLUMN}, 33))"
_ROW_OFFSET_EXPR = f"{MONOTONIC_ID_COLUMN} & {(1 << 33) - 1}"


def assign_surrogate_keys(
    frame: DataFrame, key_col: str, order_by: Ordering = (), after: int = 0
) -> DataFrame:
    """Prepend a column `key_col` of consecutive surrogate keys starting at `after + 1`.

    Without `order_by`, there is no shuffle and keys are assigned in an unspecified order.
    """
    indexed_df = with_places(frame, order_by)
    return assign_keys_from_counts(
        indexed_df,
        key_col,
        dict(indexed_df.groupBy(expr(PARTITION_ID_EXPR)).count().collect()),
        after,
    )


def with_places(frame: DataFrame, order_by: Ordering = ()) -> DataFrame:
    """Checkpoint the rows and add `MONOTONIC_ID_COLUMN`. This is the first step of `assign_surrogate_keys`."""
    checkpointed_df = checkpoint(sort_evenly(frame, order_by) if order_by else frame)
    return checkpointed_df.withColumn(
        MONOTONIC_ID_COLUMN, monotonically_increasing_id()
    )


def assign_keys_from_counts(
    indexed_df: DataFrame,
    key_col: str,
    partition_counts: Mapping[int, int],
    after: int = 0,
) -> DataFrame:
    """Assign surrogate keys to the output of `with_places`, using precomputed row counts per `PARTITION_ID_EXPR`."""
    return indexed_df.select(
        (_row_number(partition_counts) + after).alias(key_col), "*"
    ).drop(MONOTONIC_ID_COLUMN)


def with_running_total(
    frame: DataFrame, value_col: str, order_by: Ordering
) -> DataFrame:
    """Add a 1-based `rank`, the inclusive `running_total` of `value_col`, and its `grand_total`."""
    indexed_df = with_places(frame, order_by)
    dtype = dict(frame.dtypes)[value_col]
    amount = coalesce(value_col, lit(0))
    partition_stats = (
        indexed_df.groupBy(expr(PARTITION_ID_EXPR))
        .agg(count("*"), F.sum(amount))
        .collect()
    )
    counts, sums = (
        {row[0]: row[stat_index] for row in partition_stats} for stat_index in (1, 2)
    )
    running_window = (
        Window.partitionBy(expr(PARTITION_ID_EXPR))
        .orderBy(MONOTONIC_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return indexed_df.withColumns(
        {
            "rank": _row_number(counts),
            "running_total": (
                _partition_prefix_sum(sums, dtype) + F.sum(amount).over(running_window)
            ).cast(dtype),
            "grand_total": lit(sum(sums.values())).cast(dtype),
        }
    ).drop(MONOTONIC_ID_COLUMN)


def sort_evenly(frame: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort with the input partition ID as a tiebreaker, so a skewed sort key can span several partitions."""
    return (
        frame.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def _row_number(partition_counts: Mapping[int, int]) -> Column:
    return (
        _partition_prefix_sum(partition_counts, "bigint") + expr(_ROW_OFFSET_EXPR) + 1
    )


def _partition_prefix_sum(partition_totals: Mapping[int, int], dtype: str) -> Column:
    offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return get(constant_array(list(offsets), dtype), expr(PARTITION_ID_EXPR))
