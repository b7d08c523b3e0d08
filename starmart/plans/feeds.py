"""The three order line feeds, each consisting of a header table and a detail table.

Order-level columns are computed on the headers, before the join fans them out to one row per line.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from starmart.functions.money import freight_tax_rate, line_revenue, purchase_cost
from starmart.functions.parsing import fill_default
from starmart.operators.conform import Field, lookup_label
from starmart.schema import FACT_PURCHASES, FACT_SALES, Fact
from starmart.sources import layouts
from starmart.sources.exports import Sources
from starmart.sources.layouts import Export

# Default employee key for purchase orders with no creator.
UNKNOWN_CREATOR_KEY = 0


@dataclass(frozen=True)
class Feed:
    """A header and detail export pair. `repeats_headers` means duplicate headers may occur and fan out the lines."""

    name: str
    fact: Fact
    headers: Export
    details: Export
    repeats_headers: bool = False

    @property
    def system(self) -> str:
        return self.headers.system

    @property
    def exports(self) -> tuple[Export, Export]:
        return self.headers, self.details


SALES_A = Feed("sales_a", FACT_SALES, layouts.A_ORDERS, layouts.A_ORDER_DETAILS)
SALES_B = Feed(
    "sales_b",
    FACT_SALES,
    layouts.B_ORDERS,
    layouts.B_ORDER_DETAILS,
    repeats_headers=True,
)
PURCHASES = Feed(
    "purchases", FACT_PURCHASES, layouts.A_PURCHASE_ORDERS, layouts.A_PURCHASE_DETAILS
)
FEEDS = (SALES_A, SALES_B, PURCHASES)


def get_feeds(fact: Fact) -> list[Feed]:
    return [feed for feed in FEEDS if feed.fact is fact]


def read_order_headers(sources: Sources, feed: Feed) -> DataFrame:
    """Read a feed's typed headers with their source system keys.

    Sales orders are enriched with their status name and freight tax rate. Any tax rate in the source is
    ignored.
    """
    headers = sources.read(feed.headers)
    if feed.fact is FACT_PURCHASES:
        return headers.withColumn(
            "employee_key", fill_default("employee_key", UNKNOWN_CREATOR_KEY)
        )
    if feed is SALES_A:
        headers = lookup_order_status(headers, sources)
    return headers.withColumn("tax_rate", freight_tax_rate("freight_cost"))


def count_header_copies(feed: Feed, headers: DataFrame) -> DataFrame:
    """Deduplicate headers and count them in `header_copies`, so that duplicates cannot create a hot key."""
    if not feed.repeats_headers:
        return headers.withColumn("header_copies", lit(1))
    return headers.groupBy(*headers.columns).agg(count("*").alias("header_copies"))


def lookup_order_status(headers: DataFrame, sources: Sources) -> DataFrame:
    """Replace `status_id` in system A's orders with its name, `order_status`, or null if there is no match."""
    return lookup_label(headers, sources.read(layouts.A_ORDER_STATUSES), "status_id")


def read_order_details(
    sources: Sources, feed: Feed, extra_fields: Iterable[Field] = ()
) -> DataFrame:
    """Read a feed's typed details with their source system keys, and add the line amount."""
    return with_amount(sources.read(feed.details, extra=extra_fields), feed.fact)


def with_amount(details: DataFrame, fact: Fact) -> DataFrame:
    """Add or replace the line amount. For sales, also cast the discount to double and fill nulls with 0."""
    if fact is FACT_PURCHASES:
        return details.withColumn(
            "total_purchase_cost", purchase_cost("unit_cost", "quantity")
        )
    revenue = line_revenue("unit_price", "quantity", "discount")
    return details.withColumns(
        {"total_revenue": revenue, "discount": expr("coalesce(double(discount), 0)")}
    )
