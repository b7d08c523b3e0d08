"""Approximate aggregates from sketches and samples, whose size does not grow with customer or key cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    year,
)

from starmart.cube.calendar import period_columns
from starmart.cube.requests import rollup_levels
from starmart.functions.aggregates import total
from starmart.operators.conform import join_lines_to_headers, union_all
from starmart.operators.keysets import build_key_set
from starmart.operators.ranking import top_n_per_group
from starmart.operators.sampling import repeatable_sample, sample_at_scan
from starmart.plans.feeds import Feed, get_feeds
from starmart.plans.star import StarPlan
from starmart.plans.views import FactView
from starmart.schema import FACT_SALES, MONEY_TOTAL
from starmart.scratch import stage
from starmart.session import create_local_dataframe
from starmart.sources.store import TableStore

CUSTOMER_SKETCHES = "customer_sketches"
SALES_SAMPLE = "sales_sample"

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a key's count is below 0.05% of the total line count.
MAX_TRACKED_KEYS = 10_000
SALES_KEYS = ("customer_key", "employee_key", "product_key")


def customer_sketches(sales: FactView) -> DataFrame:
    """Compute the `line_count` and a mergeable HyperLogLog `sketch` of customers per non-null category and month."""
    return (
        sales.with_attributes("category", "month_start")
        .where("category IS NOT NULL")
        .groupBy("category", "month_start")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_key", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `customers` per category by month, by year and for all time, using only the sketches."""
    group_cols = ["category", "year_start", "month_start"]
    periods = (
        sketches.withColumn("year_start", trunc("month_start", "year"))
        .groupingSets(rollup_levels(group_cols[1:], within=group_cols[:1]), *group_cols)
        .agg(
            total("line_count", "bigint").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )
    period = period_columns("year", "month")["period"].alias("period")
    return periods.select("category", period, "line_count", "customers")


def estimate_freight_quantiles(
    sales: FactView, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate line-level freight cost percentiles per customer country."""
    lines = sales.select("customer_country", "freight_cost").dropna()
    fractions = [percentile / 100 for percentile in percentiles]
    country_stats = lines.groupBy("customer_country").agg(
        count("*").alias("line_count"),
        percentile_approx("freight_cost", fractions, QUANTILE_ACCURACY).alias(
            "freight_cost"
        ),
    )
    quantiles = inline(
        arrays_zip(lit(list(percentiles)).alias("percentile"), "freight_cost")
    )
    return country_stats.select("customer_country", "line_count", quantiles).select(
        "customer_country", "percentile", "line_count", "freight_cost"
    )


def estimate_frequent_keys(
    lines: DataFrame,
    key_columns: Sequence[str] = SALES_KEYS,
    n: int = 10,
    tracked: int = MAX_TRACKED_KEYS,
) -> DataFrame:
    """Return the `n` most frequent values of each key column, ranked, with their `estimated_lines`.

    One sketch per column avoids shuffling all keys. A sketch only reports keys whose counts exceed its error
    bound, so columns with fewer than `n` results fall back to exact counts.
    """

    def unpivot_keys(columns: Sequence[str]) -> DataFrame:
        return lines.unpivot([], list(columns), "key_column", "key_value").dropna()

    top_k = expr(f"approx_top_k(key_value, {n:d}, {tracked:d}) AS top")
    sketches = unpivot_keys(key_columns).groupBy("key_column").agg(top_k)
    top_by_column = {
        row.key_column: row.top for row in sketches.collect() if len(row.top) == n
    }
    estimates = [
        (column, *estimate) for column, top in top_by_column.items() for estimate in top
    ]
    counts = create_local_dataframe(
        lines.sparkSession,
        estimates,
        "key_column string, key_value bigint, estimated_lines bigint",
    )
    fallback_columns = [column for column in key_columns if column not in top_by_column]
    if fallback_columns:
        counts = counts.union(
            unpivot_keys(fallback_columns).groupBy("key_column", "key_value").count()
        )
    ranked = top_n_per_group(
        counts, n, ["key_column"], [desc("estimated_lines"), "key_value"]
    )
    return ranked.select("key_column", "rank", "key_value", "estimated_lines")


def estimate_revenue_from_sample(
    plan: StarPlan, store: TableStore, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Store a deterministic 1-in-`scale_factor` sample of the sales lines and estimate yearly revenue from it.

    Years with sales but no sampled lines are included. The extra scan for their lines only runs if the order
    headers contain a year that is missing from the sample.
    """
    feeds = get_feeds(FACT_SALES)
    sample = store.replace(
        SALES_SAMPLE,
        union_all(
            _sample_sales_lines(plan, feed, 1 / scale_factor, seed) for feed in feeds
        ),
    )
    sample_and_headers = union_all(
        [sample.withColumn("is_sampled", lit(True)), *map(plan.headers, feeds)]
    )
    estimate = (
        (total("total_revenue") * scale_factor)
        .cast(MONEY_TOTAL)
        .alias("estimated_revenue")
    )
    line_count = count("is_sampled").alias("sample_lines")
    per_year = sample_and_headers.groupBy(year("order_date").alias("year")).agg(
        line_count, estimate
    )
    year_rows = per_year.collect()

    sales_years = {row.year for row in year_rows if row.sample_lines}
    if unsampled_years := {row.year for row in year_rows} - sales_years - {None}:
        unsampled_sales = plan.view(FACT_SALES).where(
            "year", col("year").isin(unsampled_years), few=True
        )
        sales_years |= {
            row.year
            for row in unsampled_sales.contributions(["year"], {}).distinct().collect()
        }
    return create_local_dataframe(
        plan.spark,
        [row for row in year_rows if row.year in sales_years],
        per_year.schema,
    )


def _sample_sales_lines(
    plan: StarPlan, feed: Feed, fraction: float, seed: int
) -> DataFrame:
    """Sample details before the header join. Orders with duplicate headers fan out, so they are sampled after it."""
    repaired = plan.repaired(feed)
    details = repaired.details.rows
    headers = repaired.headers.rows
    join = partial(join_lines_to_headers, key="order_id", hot=repaired.hot_orders())
    sampled = sample_at_scan(details, "order_id", fraction, seed)
    if not feed.repeats_headers:
        return join(sampled, headers)
    header_counts = (
        plan.sources.read(feed.headers, "order_id").groupBy("order_id").count()
    )
    duplicate_ids = build_key_set(stage(header_counts.where("count > 1")))
    fanned_out = join(
        duplicate_ids.keep(details, "order_id"), duplicate_ids.keep(headers, "order_id")
    )
    return join(sampled, duplicate_ids.drop(headers, "order_id")).unionByName(
        repeatable_sample(fanned_out, fraction, seed)
    )
