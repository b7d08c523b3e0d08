"""Salted joins for skewed data, where a single key may account for a large fraction of the rows.

Spark splits skewed partitions based on compressed size, and rows with the same key compress well. This module
detects skew by row count instead. Keys are hashed into a fixed number of buckets, so one small aggregation finds
any number of hot keys. Rows in a hot bucket are salted, and the other side of the join is replicated once per
salt value. Each bucket holds only a small fraction of the other side's keys, so replication adds few rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from starmart.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    estimate_task_count,
)

BUCKETS_PER_PARTITION = 16
MAX_BUCKETS = 1 << 16
# Salted groups are hash-partitioned, so they must be much smaller than a partition to distribute evenly.
SALTS_PER_HOT_THRESHOLD = 4
# Keys at or below these row counts are never hot. Counting duplicates costs a scan, so its threshold is higher.
MIN_HOT_ROWS = 100
MIN_COUNTED_HOT_ROWS = 10_000
COPIES_AT_A_TIME = 100_000

# The number of salt values for each key, or None if no key is hot.
SaltFactors = Column | None


def hash_bucket(spark: SparkSession, keys: Sequence[Column | str]) -> Column:
    return pmod(xxhash64(*keys), lit(_get_bucket_count(spark))).cast("int")


def derive_salt_factors(
    spark: SparkSession,
    keys: Sequence[str],
    bucket_counts: Mapping[int, int],
    min_crowd: int,
) -> SaltFactors:
    """Derive salt factors from row counts per `hash_bucket`. A bucket is hot if it fills half a partition."""
    total_rows = sum(bucket_counts.values())
    num_buckets = _get_bucket_count(spark)
    hot_threshold = max(
        total_rows / (2 * get_shuffle_partitions(spark)),
        4 * total_rows / num_buckets,
        MIN_HOT_ROWS,
    )
    hot_buckets = (
        bucket
        for bucket, count in bucket_counts.items()
        if count > max(hot_threshold, min_crowd)
    )
    factors = {
        bucket: ceil(SALTS_PER_HOT_THRESHOLD * bucket_counts[bucket] / hot_threshold)
        for bucket in hot_buckets
    }
    if not factors:
        return None
    return get(
        constant_array(
            [factors.get(bucket, 1) for bucket in range(num_buckets)], "int"
        ),
        hash_bucket(spark, keys),
    )


def measure_salt_factors(
    df: DataFrame, keys: Sequence[str], min_crowd: int = MIN_HOT_ROWS
) -> SaltFactors:
    """Count the rows in each hash bucket and return the salt factors for `keys`."""
    spark = df.sparkSession
    return derive_salt_factors(
        spark,
        keys,
        dict(df.groupBy(hash_bucket(spark, keys)).count().collect()),
        min_crowd,
    )


def salted_join(
    skewed_df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join `skewed_df` to `table`, salting hot keys. Key columns must have the same names and types on both sides.

    `salt_by` distinguishes rows with the same key and must be deterministic across task retries. `how` must be an
    inner join or any kind of left join. `counted` optionally supplies the keys of `skewed_df` from a cheaper source.
    Salting is skipped if Spark will broadcast `table`.
    """
    salt_factors = (
        None
        if _is_broadcastable(table)
        else measure_salt_factors(skewed_df if counted is None else counted, keys)
    )
    if salt_factors is None:
        return skewed_df.join(table, list(keys), how)
    salt_col = make_unique_column_name("_share", skewed_df, table)
    salted_df = skewed_df.withColumn(
        salt_col, pmod(xxhash64(salt_by), salt_factors).cast("int")
    )
    return salted_df.join(
        _replicate_across_salts(table, salt_factors, salt_col), [*keys, salt_col], how
    ).drop(salt_col)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_factors: tuple[SaltFactors, SaltFactors],
    how: str = "inner",
    size: int = 0,
) -> DataFrame:
    """Sort-merge join two tables, either of which may contain hot keys and any number of exact duplicates.

    Exact duplicates have no column to salt by, so those of a hot key are collapsed into a count. The count is split
    across the key's salt values and expanded back into rows after the join. Left joins may salt only the left side.
    `size` is the combined row count of both tables, if known, and is used to choose the number of partitions.
    """
    sides = [left, right]
    factors_by_side = {
        side: factors
        for side, factors in enumerate(salt_factors)
        if factors is not None
    }
    join_keys = [key, *(f"_share{side}" for side in factors_by_side)]
    for side, factors in factors_by_side.items():
        sides[side] = _salt_by_copy_count(
            sides[side], factors, f"_share{side}", f"_copies{side}"
        )
    for side, factors in factors_by_side.items():
        sides[1 - side] = _replicate_across_salts(
            sides[1 - side], factors, f"_share{side}"
        )
    num_partitions = estimate_task_count(left.sparkSession, size)
    if factors_by_side:
        # Collapsed duplicates take very few bytes, so Spark would coalesce their partitions without an explicit count.
        num_partitions = max(
            num_partitions or 0, get_shuffle_partitions(left.sparkSession)
        )
    if num_partitions:
        sides = [df.repartition(num_partitions, *join_keys) for df in sides]
    joined = sides[0].join(sides[1].hint("merge"), join_keys, how)
    for side in factors_by_side:
        joined = _explode_copies(
            _split_copy_counts(joined.drop(f"_share{side}"), f"_copies{side}"),
            f"_copies{side}",
        )
    return joined


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Large counts are split across tasks."""
    small_counts = df.where(col(count_col).between(1, COPIES_AT_A_TIME))
    large_counts = _split_copy_counts(
        df.where(col(count_col) > COPIES_AT_A_TIME), count_col
    )
    return _explode_copies(
        small_counts.union(
            large_counts.repartition(
                get_shuffle_partitions(df.sparkSession), *df.columns
            )
        ),
        count_col,
    )


def constant_array(values: Sequence[int], dtype: str) -> Column:
    """Build an array literal that is sent to the JVM in one call and stays a single plan node at any length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{dtype}>")


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _is_broadcastable(table: DataFrame) -> bool:
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= get_broadcast_threshold(table.sparkSession)


def _get_bucket_count(spark: SparkSession) -> int:
    return min(BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), MAX_BUCKETS)


def _replicate_across_salts(
    table: DataFrame, salt_factors: Column, salt_col: str
) -> DataFrame:
    return table.withColumn(salt_col, explode(sequence(lit(0), salt_factors - 1)))


def _salt_by_copy_count(
    df: DataFrame, salt_factors: Column, salt_col: str, count_col: str
) -> DataFrame:
    """Add a salt value in `salt_col` and the number of duplicates each row represents in `count_col`."""
    non_hot_rows = df.where(salt_factors == 1).withColumns(
        {salt_col: lit(0), count_col: lit(1).cast("bigint")}
    )
    hot_counts = (
        df.where(salt_factors > 1)
        .groupBy(*df.columns)
        .agg(F.count("*").alias(count_col))
    )
    num_splits = least(count_col, salt_factors)
    split_index = col(salt_col)
    salted_rows = hot_counts.withColumn(
        salt_col, explode(sequence(lit(0), num_splits - 1))
    ).withColumns(
        {
            salt_col: (
                (pmod(xxhash64(*df.columns), salt_factors) + split_index) % salt_factors
            ).cast("int"),
            count_col: call_function("div", col(count_col) + split_index, num_splits),
        }
    )
    return non_hot_rows.unionByName(salted_rows)


def _split_copy_counts(df: DataFrame, count_col: str) -> DataFrame:
    remaining_copies = explode(sequence(col(count_col), lit(1), lit(-COPIES_AT_A_TIME)))
    return df.withColumn(count_col, remaining_copies)


def _explode_copies(batches: DataFrame, count_col: str) -> DataFrame:
    repeat_array = array_repeat(
        lit(True), least(count_col, lit(COPIES_AT_A_TIME)).cast("int")
    )
    return batches.withColumn(count_col, explode(repeat_array)).drop(count_col)
