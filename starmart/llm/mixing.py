"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each source's target size is split into full passes over the source and a remainder. Every document has a
deterministic sampling hash (`draw`), and the remainder is filled by documents whose hash is below a threshold. To
find the threshold, sizes are aggregated by source and hash prefix. Only the bucket where the cumulative size
crosses the remainder is refined with a longer prefix, until it contains one document. Targets and thresholds
increase with the budget, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starmart.llm.columns import word_count
from starmart.operators.hot_keys import salted_join, make_unique_column_name
from starmart.operators.numbering import assign_surrogate_keys
from starmart.scratch import stage

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12

# Takes a DataFrame with one row per `source`, including its `source_size`, and adds a `weight` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None applies to documents with a null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = assign_surrogate_keys(
            sources, "place", [col("source").asc_nulls_last()], after=-1
        )
        weight_idx = (col("place") % len(pattern)).cast("int")
        return numbered.withColumn(
            "weight", get(lit([float(weight) for weight in pattern]), weight_idx)
        )

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `cuts` has one row per source, with its target, passes and threshold for each budget."""

    cuts: DataFrame
    size: Column
    seed: int

    def annotate(self, docs: DataFrame, budget: int = 0) -> DataFrame:
        """Add `size`, `source_size`, the source's `target`, `copies` and `taken` (`copies * size`) for a budget.

        `budget` is an index into the planned budgets. Sources missing from the plan get zero copies.
        Existing columns with the output names are overwritten.
        """
        joined, cut_col = self._with_cut(docs, budget)
        copies = self._copies(col(cut_col))
        stats = {name: col(cut_col)[name] for name in ("source_size", "target")}
        output_cols = {
            "size": self.size,
            **stats,
            "copies": copies,
            "taken": copies * self.size,
        }
        return joined.withColumns(output_cols).drop(cut_col)

    def apply(self, docs: DataFrame, budget: int = 0) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy and the input columns unchanged."""
        joined, cut_col = self._with_cut(docs, budget)
        return joined.withColumn(
            cut_col, explode(array_repeat(lit(0), self._copies(col(cut_col))))
        ).drop(cut_col)

    def _with_cut(self, docs: DataFrame, budget: int) -> tuple[DataFrame, str]:
        key_col = make_unique_column_name("_source", docs)
        cut_col = make_unique_column_name("_cut", docs)
        cuts = self.cuts.select(
            col("key").alias(key_col), col("cuts")[budget].alias(cut_col)
        )
        return (
            salted_join(
                docs.withColumn(key_col, _source_key()),
                cuts,
                [key_col],
                "doc_id",
                "left",
            ).drop(key_col),
            cut_col,
        )

    def _copies(self, cut: Column) -> Column:
        return coalesce(
            cut["passes"] + (_sample_hash(self.seed) < cut["threshold"]).cast("int"),
            lit(0),
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan nested mixes of documents, stratified by `source`. Budgets are fractions of the total corpus size.

    Each budget is allocated to sources by weight. Targets are capped at `max_passes` times the source size, and
    the excess is redistributed to the other sources up to their own caps. Each source's sampled size is within half
    a document of its target. Sizes are word counts unless `size` provides another integer measure, such as tokens.

    Null is treated as a regular source. Null or negative sizes and weights count as 0, and sources with zero size
    or weight are excluded. Null or empty text has no words. Long documents are never split; if including and
    excluding one are equally close to the target, it is included. Rows with the same `doc_id` share a hash and are
    sampled together, as are rows with a null id. Empty input gives an empty mix. The result depends on the seed but
    not on row order or partitioning.
    """
    if not budgets or min(budgets) < 0 or max_passes <= 0:
        raise ValueError(
            "A mix needs budgets that are not negative, and a positive max_passes"
        )
    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    source = col("source").cast("string")
    hashed = stage(
        docs.select(
            source,
            _source_key().alias("key"),
            _sample_hash(seed).alias("draw"),
            size.alias("size"),
        )
    )
    sources = stage(
        hashed.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
    )
    weighted = weighting(sources).select(
        "key", "source_size", greatest("weight", lit(0.0)).alias("weight")
    )
    targets = stage(_compute_targets(stage(weighted), budgets, max_passes))

    cut = struct(
        "budget",
        "source_size",
        "target",
        "passes",
        coalesce("threshold", lit(0)).alias("threshold"),
    )
    by_source = targets.join(
        _compute_sampling_thresholds(hashed, targets), ["key", "budget"], "left"
    ).groupBy("key")
    return MixPlan(
        stage(by_source.agg(sort_array(collect_list(cut)).alias("cuts"))), size, seed
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - SAMPLE_HASH_BITS)


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute the `target` size per source and budget, split into full `passes` and a `remainder`."""
    size_cap = col("source_size") * float(max_passes)
    sizes_per_weight = [
        _solve_size_per_weight(sources, size_cap, budget) for budget in budgets
    ]
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    return (
        sources.select("*", posexplode(lit(sizes_per_weight)).alias("budget", "level"))
        .withColumn("target", least(col("level") * col("weight"), size_cap))
        .withColumn("passes", passes)
        .withColumn("remainder", col("target") - col("passes") * col("source_size"))
    )


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Find the size per unit of weight by water-filling: increase it until sources below their cap absorb the excess."""
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= size_cap
        remaining = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, size_cap).otherwise(0.0)
        )
        next_estimate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _compute_sampling_thresholds(hashed: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash `threshold` whose sampled size is closest to each nonzero remainder, per source and budget."""
    searches = targets.where("remainder > 0").selectExpr(
        "key", "budget", "0L AS prefix", "remainder"
    )
    candidates = hashed.select("key", "draw", "size")
    thresholds = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = shiftright("draw", shift)
        boundaries = stage(_find_boundary_buckets(candidates, bucket, searches))
        threshold_expr = "lowest + bigint(2 * remainder >= size) AS threshold"
        thresholds.append(
            boundaries.where("lowest = highest").selectExpr(
                "key", "budget", threshold_expr
            )
        )
        searches = boundaries.where("lowest < highest").selectExpr(
            "key", "budget", "bucket AS prefix", "remainder"
        )
        if searches.isEmpty():
            break
        boundary_docs = candidates.withColumn("prefix", bucket).join(
            searches, ["key", "prefix"], "left_semi"
        )
        candidates = stage(boundary_docs.drop("prefix"))
    return reduce(DataFrame.union, thresholds)


def _find_boundary_buckets(
    candidates: DataFrame, bucket: Column, searches: DataFrame
) -> DataFrame:
    """Find the bucket where cumulative size crosses each search's remainder, and the remainder left within it."""
    histogram = candidates.groupBy("key", bucket.alias("bucket")).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    joined = histogram.withColumn("prefix", shiftright("bucket", BUCKET_BITS)).join(
        searches, ["key", "prefix"]
    )
    # Each window partition has at most 2 ** BUCKET_BITS buckets, regardless of source size.
    prior_size = F.sum("size").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    ) - col("size")
    return joined.withColumn("remainder", col("remainder") - prior_size).where(
        "0 <= remainder AND remainder < size"
    )
