"""Select the top N rows of a table or of each group.

Spark applies the limit within each task before shuffling, so the top-N operators never sort a full table
or shuffle an entire skewed group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import monotonically_increasing_id, row_number

Ordering = Sequence[Column | str]


def sort_single_partition(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort in one partition. Use only if a limit or the calendar bounds the row count; otherwise see `numbering`."""
    return df.coalesce(1).sortWithinPartitions(*order_by)


def add_row_number_single_partition(
    df: DataFrame, output_col: str, order_by: Ordering
) -> DataFrame:
    """Sort with `sort_single_partition` and add a 1-based row number in `output_col`."""
    return sort_single_partition(df, order_by).withColumn(
        output_col, monotonically_increasing_id().cast("int") + 1
    )


def top_n(df: DataFrame, n: int, order_by: Ordering) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank`."""
    return add_row_number_single_partition(
        df.orderBy(*order_by).limit(n), "rank", order_by
    )


def top_n_per_group(
    df: DataFrame, n: int, group_by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `rank`."""
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {n:d}")


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Ordering) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in the given order."""
    return top_n_per_group(df, 1, key, order_by).drop("rank")
