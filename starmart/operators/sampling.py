"""Deterministic sampling that depends only on the input and seed, not on the cluster, partitioning or task retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

COPIES_PER_TASK = 100_000
_HASH_RANGE = 1 << 30


def sample_at_scan(
    scan_df: DataFrame, key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample each row of a direct Parquet scan independently with probability `fraction`, without a shuffle.

    Rows are selected by a hash of `key` and their row index in the file, which distinguishes duplicates.
    """
    row_index = scan_df.metadataColumn("_metadata")["row_index"]
    return scan_df.where(
        pmod(xxhash64(lit(seed), key, row_index), _HASH_RANGE) < fraction * _HASH_RANGE
    )


def repeatable_sample(
    df: DataFrame, fraction: float, seed: int, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Sample each row, including each duplicate, independently with probability `fraction`.

    `DataFrame.sample` depends on row order, which is nondeterministic after a shuffle. This function instead
    hashes each row's values and its index among its duplicates. Heavily duplicated rows are split across tasks.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    batches = row_counts.withColumn(
        "_first", expr(f"explode(sequence(1L, _copies, {copies_per_task:d}))")
    )

    def is_sampled(copy_index_col: str):
        return (
            pmod(xxhash64(lit(seed), copy_index_col, *df.columns), _HASH_RANGE)
            < fraction * _HASH_RANGE
        )

    candidates = batches.where((col("_copies") > 1) | is_sampled("_first"))
    copy_indices = expr(
        f"explode(sequence(_first, least(_first + {copies_per_task - 1:d}, _copies)))"
    )
    repartitioned = candidates.repartition("_first", *df.columns)
    return (
        repartitioned.withColumn("_copy_no", copy_indices)
        .where(is_sampled("_copy_no"))
        .select(*df.columns)
    )
