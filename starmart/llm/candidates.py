"""Size-aware inverted index for a Jaccard similarity join (based on Deng, Tao and Li, 2018).

All sets sort their shingles in the same global order, rarest first, so the first common shingles of two
sufficiently similar sets must fall in both prefixes. A heavy (large) set is added to the posting list of each
shingle in its prefix and finds candidates by scanning those lists. A light (small) set enumerates the
two-shingle subsets of its prefix instead, which produces more entries but much shorter posting lists. A light
set is also added to the single-shingle lists if it could match a heavy set.

An entry's `reach` is the size of the largest set it could match, assuming no overlap on earlier shingles.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

# Approximate cost of creating and shuffling an index entry, relative to scanning one.
ENTRY_COST = 16
# From this size on, enumerating subsets is never cheaper than a leader-based scan of the posting lists.
MAX_LIGHT_SIZE = 512
# Maximum ratio of total subset entries to total prefix entries.
MAX_INDEX_GROWTH = 3


def choose_heavy_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the minimum size of a heavy set, chosen to minimise the total estimated cost.

    Scan cost is the total frequency of the prefix shingles. Subset posting list lengths are estimated assuming
    the two shingles occur independently. That does not hold for near-duplicates, and the larger their group, the
    more the estimate favours subsets. Boundaries that would exceed `MAX_INDEX_GROWTH` are therefore skipped.
    """
    prefix_length = _prefix_length(threshold)
    frequency = col("prefix_frequency")
    n_sets, prefix_entries = sets.agg(count("*"), F.sum(prefix_length)).first()
    scan_cost = ENTRY_COST * prefix_length + frequency
    subset_candidates = (frequency * frequency - col("prefix_squares")) / (
        2 * max(n_sets, 1)
    )
    n_subsets = prefix_length * (prefix_length + 1) / 2
    agg_exprs = F.sum(ENTRY_COST * n_subsets + subset_candidates - scan_cost), F.sum(
        n_subsets
    )
    stats_by_size = sorted(
        sets.where(col("size") < MAX_LIGHT_SIZE)
        .groupBy("size")
        .agg(*agg_exprs)
        .collect()
    )
    cumulative_entries = accumulate(n_entries for _, _, n_entries in stats_by_size)
    eligible = [
        row
        for row, n_entries in zip(stats_by_size, cumulative_entries)
        if n_entries <= MAX_INDEX_GROWTH * prefix_entries
    ]
    extra_costs = accumulate((cost_delta for _, cost_delta, _ in eligible), initial=0.0)
    return min(zip(extra_costs, [0, *(size + 1 for size, _, _ in eligible)]))[1]


def build_inverted_index(
    sets: DataFrame, threshold: Fraction, min_heavy_size: int
) -> DataFrame:
    """Return index entries with the columns `key`, `node`, `size`, `reach` and `probes`.

    Every pair of similar sets satisfies `is_candidate_pair` in at least one posting list.
    """
    prefix_length = _prefix_length(threshold)
    should_probe = (col("size") >= min_heavy_size) | (_min_overlap(threshold) < 2)
    prefixes = sets.select(
        "node",
        "size",
        F.size("shared").alias("left"),
        F.slice("shared", 1, prefix_length + 1).alias("prefix"),
    )
    shingles = prefixes.select("*", posexplode("prefix").alias("position", "shingle"))
    max_overlap = col("left") - col("position")

    shingle_entries = shingles.select(
        col("shingle").alias("key"),
        "node",
        "size",
        _max_partner_size(max_overlap, threshold),
        should_probe.alias("probes"),
    ).where(
        col("reach")
        >= when(col("probes"), _min_overlap(threshold)).otherwise(min_heavy_size)
    )
    earlier_shingle = explode(F.slice("prefix", 1, col("position")))
    subsets = shingles.where(col("size") < min_heavy_size).withColumn(
        "earlier", earlier_shingle
    )
    subset_key = xxhash64("earlier", "shingle")
    return shingle_entries.union(
        subsets.select(
            subset_key,
            "node",
            "size",
            _max_partner_size(max_overlap + 1, threshold),
            lit(True),
        )
    )


def is_candidate_pair() -> Column:
    """Return whether two entries in a posting list are candidates. The second's columns are prefixed `other_`."""
    return expr(
        "size <= other_reach AND other_size <= reach AND (probes OR other_probes)"
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles shared with any matching set, which is also that set's minimum size."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _prefix_length(threshold: Fraction) -> Column:
    return (F.size("shared") - _min_overlap(threshold) + 1).cast("int")


def _max_partner_size(overlap: Column, threshold: Fraction) -> Column:
    scaled = overlap.cast("bigint") * (threshold.numerator + threshold.denominator)
    return (call_function("div", scaled, lit(threshold.numerator)) - col("size")).alias(
        "reach"
    )
