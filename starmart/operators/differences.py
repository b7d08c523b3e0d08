"""Diff a stored table against its expected contents. Duplicates are allowed, and only stored rows have keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    row_number,
    shiftright,
    struct,
)

from starmart.operators.conform import union_all
from starmart.operators.hot_keys import salted_join
from starmart.scratch import stage
from starmart.session import estimate_task_count

# Duplicates are ranked within blocks of 2 ** BLOCK_BITS keys, which bounds window size for any duplicate count.
BLOCK_BITS = 16


def compare_copies(
    stored: DataFrame, wanted: DataFrame, key: str, runs: Sequence[str] = ()
) -> DataFrame:
    """Compare how often each distinct row occurs in the two tables, using null-safe equality on `wanted`'s columns.

    Returns each distinct row with its `wanted`, `missing` and `surplus` counts and `last_key`, its highest stored
    key. Counts are partially aggregated before a single shuffle.

    `runs` optionally names non-skewed columns whose values are shared by adjacent rows. Repartitioning on them keeps
    those rows together, so the shuffle data compresses much better. Rows are then counted after the shuffle.
    """
    combined_df = union_all([stored.select(key, *wanted.columns), wanted])
    if runs:
        n_partitions = estimate_task_count(stored.sparkSession, 2 * stored.count())
        combined_df = (
            combined_df.repartition(n_partitions, *runs)
            if n_partitions
            else combined_df.repartition(*runs)
        )
    counts_df = combined_df.groupBy(*wanted.columns).agg(
        count_if(isnull(key)).alias("wanted"),
        count(key).alias("stored"),
        F.max(key).alias("last_key"),
    )
    diff_exprs = {
        "missing": "greatest(wanted - stored, 0)",
        "surplus": "greatest(stored - wanted, 0)",
    }
    return counts_df.withColumns(
        {name: F.expr(expr) for name, expr in diff_exprs.items()}
    ).drop("stored")


def find_surplus_keys(stored: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Return the `key` of each surplus row found by `compare_copies`, choosing the highest keys among duplicates.

    Usually the surplus is one row, whose key is already known. The table is only rescanned for larger surpluses.
    """
    single_surplus_df = diff.where("surplus = 1").select(col("last_key").alias(key))
    row_struct = struct(
        *(name for name in diff.columns if name in stored.columns)
    ).alias("content")
    multi_surplus_df = stage(
        diff.where("surplus > 1").select(row_struct, "last_key", "surplus")
    )
    if multi_surplus_df.isEmpty():
        return single_surplus_df
    matched_df = salted_join(
        stored.select(key, row_struct), multi_surplus_df, ["content"], key
    )
    duplicates_df = stage(
        matched_df.select(
            key, "last_key", "surplus", shiftright(key, BLOCK_BITS).alias("block")
        )
    )

    rows_in_later_blocks = F.sum("count").over(
        Window.partitionBy("last_key").orderBy(desc("block"))
    ) - col("count")
    block_counts_df = duplicates_df.groupBy("last_key", "surplus", "block").count()
    quotas_df = block_counts_df.select(
        "last_key", "block", (col("surplus") - rows_in_later_blocks).alias("quota")
    )
    rank_desc = row_number().over(
        Window.partitionBy("last_key", "block").orderBy(desc(key))
    )
    ranked_df = duplicates_df.join(
        quotas_df.where("quota > 0"), ["last_key", "block"]
    ).withColumn("from_end", rank_desc)
    return single_surplus_df.union(ranked_df.where("from_end <= quota").select(key))
