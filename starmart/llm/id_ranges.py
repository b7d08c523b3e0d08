"""Range partitioning for processing rows in `doc_id` order without moving the table to a single partition.

Spark's built-in range partitioning evaluates the entire input an extra time to sample it. This module derives the
range boundaries from the id column alone, so expensive columns are computed only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count, get, lit, pmod, when, xxhash64

from starmart.operators.hot_keys import constant_array
from starmart.session import get_shuffle_partitions

# Ranges vary in size, so assign several to each partition to reduce skew.
RANGES_PER_PARTITION = 8
MAX_RANGES = 1 << 18
MIN_RANGE_ROWS = 16


def compute_range_starts(docs: DataFrame) -> list[int]:
    """Return sorted range boundaries sampled from the table's ids, starting with the minimum id."""
    ids = docs.select("doc_id").dropna()
    num_rows, min_id = ids.agg(count("*"), F.min("doc_id")).first()
    num_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession), MAX_RANGES
    )
    sampled = ids.where(
        pmod(xxhash64("doc_id"), lit(max(num_rows // num_ranges, MIN_RANGE_ROWS))) == 0
    ).distinct()
    return sorted({min_id or 0, *(row.doc_id for row in sampled.collect())})


def find_range_index(starts: list[int], doc_id: Column) -> Column:
    """Find the index of the range containing `doc_id` by binary search. Null ids map to the first range."""
    bounds = constant_array(starts, "bigint")
    steps = constant_array(
        [1 << power for power in reversed(range(len(starts).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(get(bounds, idx + step) <= doc_id, idx + step).otherwise(
            idx
        ),
    )
