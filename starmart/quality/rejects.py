"""Reconcile raw order lines: each one is either loaded into a fact table or quarantined with a reject reason."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, count_if, expr, isnull, lit

from starmart.functions.aggregates import total
from starmart.operators.conform import Field, join_lines_to_headers, quoted, union_all
from starmart.operators.hot_keys import two_sided_salted_join
from starmart.operators.integrity import flag_orphans
from starmart.plans.feeds import FEEDS, Feed, read_order_details
from starmart.plans.measures import LINES, Measure
from starmart.plans.star import StarPlan
from starmart.schema import DIM_PRODUCT
from starmart.sources.layouts import TEXT
from starmart.sources.store import TableStore

QUARANTINE_TABLE = "rejected_lines"

_REJECT_REASON_EXPR = """CASE
    WHEN usable_headers IS NULL THEN 'no_header'
    WHEN unknown_party THEN 'unknown_party'
    WHEN unknown_product THEN 'unknown_product'
    WHEN undated THEN 'no_date'
    WHEN usable_headers = 0 THEN 'no_party'
    WHEN product_key IS NULL THEN 'no_product'
END"""


def flag_rejected_lines(plan: StarPlan, feed: Feed) -> DataFrame:
    """Return one row per raw line, with the first matching reject `reason`, or null if the line is valid."""
    party = feed.fact.party
    date_column = feed.fact.date_column
    is_valid_header = f"{date_column} IS NOT NULL AND {party.foreign_key} IS NOT NULL AND NOT unknown_party"
    orders_df = (
        flag_orphans(
            plan.headers(feed), party.foreign_key, plan.keys.of(party), "unknown_party"
        )
        .groupBy("order_id")
        .agg(
            count_if(expr(is_valid_header)).alias("usable_headers"),
            bool_and("unknown_party").alias("unknown_party"),
            bool_and(isnull(date_column)).alias("undated"),
        )
    )
    details_df = plan.with_warehouse_keys(
        read_order_details(plan.sources, feed, _get_raw_fields(feed)), feed
    )
    lines_df = flag_orphans(
        details_df,
        DIM_PRODUCT.foreign_key,
        plan.keys.of(DIM_PRODUCT),
        "unknown_product",
    )
    joined_df = two_sided_salted_join(
        lines_df, orders_df, "order_id", (plan.hot_orders(feed)[0], None), "left"
    )
    return joined_df.withColumn("reason", expr(_REJECT_REASON_EXPR))


def _get_raw_fields(feed: Feed) -> list[Field]:
    """Return the fields holding the original source values needed to correct a rejected line."""
    fields = {field.name: field for field in feed.details.fields}
    price_field = fields.get("unit_price") or fields["unit_cost"]
    return [
        replace(fields["product_key"], name="product_id"),
        replace(
            fields["quantity"], name="quantity_text", reading=TEXT, landed="quantity"
        ),
        replace(
            price_field,
            name="price_text",
            reading=TEXT,
            landed=price_field.landed_name,
            default=None,
        ),
    ]


def rejected_lines(plan: StarPlan) -> DataFrame:
    """Return the raw lines excluded from the fact tables, each with its `feed` and `reason`."""
    columns = ("order_id", "product_id", "quantity_text", "price_text", "reason")
    return union_all(
        flag_rejected_lines(plan, feed)
        .where("reason IS NOT NULL")
        .selectExpr(f"'{feed.name}' AS feed", *columns)
        for feed in FEEDS
    )


def quarantine_rejected_lines(plan: StarPlan, store: TableStore) -> DataFrame:
    """Overwrite the quarantine table with the currently rejected lines and return it."""
    return store.replace(QUARANTINE_TABLE, rejected_lines(plan))


def reconcile_load(plan: StarPlan) -> DataFrame:
    """Return one reconciliation row per feed, where `source_lines` - `rejected` + `extra_rows` = `fact_rows`.

    `extra_rows` is the join fan-out from duplicate headers. `repeated_lines` are exact duplicates, which the load keeps.
    """
    metrics_df = union_all(
        count_fn(plan, feed).withColumn("feed", lit(feed.name))
        for feed in FEEDS
        for count_fn in (_count_source_lines, _count_loaded_lines)
    )
    agg_exprs = (
        F.max(name).alias(name) for name in metrics_df.columns if name != "feed"
    )
    return (
        metrics_df.groupBy("feed")
        .agg(*agg_exprs)
        .selectExpr(
            "feed",
            "source_lines",
            "source_lines - distinct_lines AS repeated_lines",
            "source_lines - kept_lines AS rejected",
            "fact_rows - kept_lines AS extra_rows",
            "fact_rows",
            "amount",
        )
    )


def _count_source_lines(plan: StarPlan, feed: Feed) -> DataFrame:
    raw_df = plan.sources.raw(feed.details)
    counts_df = raw_df.groupBy(*map(quoted, raw_df.columns)).agg(
        count("*").alias("_copies")
    )
    return counts_df.agg(
        total("_copies", "bigint").alias("source_lines"),
        count("*").alias("distinct_lines"),
    )


def _count_loaded_lines(plan: StarPlan, feed: Feed) -> DataFrame:
    repaired = plan.repaired(feed)
    lines_df = repaired.details.totals(
        ["order_id"], {"lines": LINES, "amount": Measure(feed.fact.amount)}
    )
    headers_df = repaired.headers.totals(["order_id"], {"headers": LINES})
    return join_lines_to_headers(lines_df, headers_df, "order_id").agg(
        total("lines", "bigint").alias("kept_lines"),
        total(expr("lines * headers"), "bigint").alias("fact_rows"),
        total(expr("amount * headers")).alias("amount"),
    )
