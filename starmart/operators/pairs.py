"""Compute exact item co-occurrence counts without generating every pair in the largest baskets.

Baskets with at most `block_size` items are paired within a single row, which bounds the pairs per item, and
counts are partially aggregated before the shuffle. Larger baskets use prefix filtering: a pair that occurs in
`min_baskets` baskets is still generated if each item is excluded from its `min_baskets - 1` largest ones. Excluded
occurrences are counted afterwards, for candidate pairs only. A single outsized basket therefore generates no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, desc, expr, sort_array

from starmart.operators.ranking import top_n_per_group
from starmart.scratch import stage

BLOCK_SIZE = 512

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that occur in at least `min_baskets` baskets, with the count in `baskets`.

    `basket_items` must have one row per distinct `basket` and `item`. It is read several times, so materialize it first.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = stage(basket_sizes.where(col("size") > block_size))
    if large_baskets.isEmpty():
        pair_counts = _counted(
            _generate_within_block_pairs(_group_into_blocks(basket_items))
        )
    else:
        pair_counts = _count_pairs_with_large_baskets(
            basket_items, large_baskets, min_baskets, block_size
        )
    return pair_counts.where(col("baskets") >= min_baskets)


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    large_basket_items = stage(basket_items.join(large_baskets, "basket"))
    largest_first = [desc("size"), "basket"]
    excluded_items = stage(
        top_n_per_group(
            large_basket_items, min_baskets - 1, ["item"], largest_first
        ).select("basket", "item")
    )
    prefix_items = large_basket_items.join(
        excluded_items, ["basket", "item"], "left_anti"
    )
    with_block_count = prefix_items.withColumn("blocks", ceil(col("size") / block_size))
    blocks = stage(
        _group_into_blocks(
            with_block_count.withColumn("block", expr("pmod(xxhash64(item), blocks)")),
            "block",
            "blocks",
        )
    )
    small_baskets = _group_into_blocks(
        basket_items.join(large_baskets, "basket", "left_anti")
    )
    candidate_counts = stage(
        _counted(
            _generate_within_block_pairs(small_baskets)
            .union(_generate_within_block_pairs(blocks))
            .union(_generate_cross_block_pairs(blocks))
        )
    )

    def find_excluded_occurrences(excluded_col: str, other_col: str) -> DataFrame:
        candidates = candidate_counts.join(
            excluded_items.toDF("basket", excluded_col), excluded_col
        )
        other_items = large_basket_items.selectExpr("basket", f"item AS {other_col}")
        return candidates.join(other_items, ["basket", other_col], "left_semi").select(
            *_PAIR_COLUMNS, "basket"
        )

    excluded_occurrences = (
        find_excluded_occurrences(*_PAIR_COLUMNS)
        .union(find_excluded_occurrences(*reversed(_PAIR_COLUMNS)))
        .distinct()
    )
    return (
        candidate_counts.union(_counted(excluded_occurrences))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _group_into_blocks(basket_items: DataFrame, *block_cols: str) -> DataFrame:
    return basket_items.groupBy("basket", *block_cols).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _generate_within_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("items", "posexplode(items) AS (place, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _generate_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    """Generate item pairs across different blocks of a basket. Each pair of blocks has its own join key."""
    block_pairs = blocks.withColumn("other", expr("explode(sequence(0, blocks - 1))"))
    low_blocks = block_pairs.where("block < other").selectExpr(
        "basket", "block low", "other high", "items lows"
    )
    high_blocks = block_pairs.where("block > other").selectExpr(
        "basket", "other low", "block high", "items highs"
    )
    return (
        low_blocks.join(high_blocks, ["basket", "low", "high"])
        .selectExpr("explode(lows) AS one", "highs")
        .selectExpr("one", "explode(highs) AS another")
        .selectExpr("least(one, another) AS item_a", "greatest(one, another) AS item_b")
    )


def _counted(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("baskets"))
