"""Streaming jobs for sales orders and their lines. Each public function starts and returns a streaming query."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from starmart.concurrency import map_concurrently
from starmart.dashboard.measures import measures
from starmart.functions.aggregates import total
from starmart.functions.money import freight_tax, is_high_freight
from starmart.operators.conform import resolve_columns, union_all
from starmart.operators.keysets import build_key_set, prefilter_for_join
from starmart.operators.skew import deduplicate_stream
from starmart.plans.dimensions import build_member_keys
from starmart.plans.feeds import SALES_A, get_feeds
from starmart.plans.measures import add_up
from starmart.plans.star import StarPlan
from starmart.schema import DIM_EMPLOYEE, DIM_PRODUCT, FACT_SALES, TAX_TOTAL
from starmart.sources.exports import Sources
from starmart.sources.layouts import Export
from starmart.sources.ranges import RangePartitionedTable
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.batches import Inbox, start_export_stream, start_batch_stream
from starmart.warehouse.incremental import append_lines, read_stored_keys

MONTHLY_KPIS = "monthly_kpis"
DAILY_FREIGHT_TAX = "daily_freight_tax"
UNIQUE_ORDER_LINES = "unique_order_lines"

_DETAILS_BY_HEADER_EXPORT = {
    feed.headers: feed.details for feed in get_feeds(FACT_SALES)
}
_HEADERS = _DETAILS_BY_HEADER_EXPORT.keys()
_DETAILS = _DETAILS_BY_HEADER_EXPORT.values()


def keep_sales_fact_current(
    inbox: Inbox, store: TableStore, sources: Sources
) -> StreamingQuery:
    """Conform, repair and append incoming order lines to the sales fact table, adding placeholder employees.

    `sources` provides the order headers. The store must contain the customer, employee and product dimensions.
    """
    header_lookup = _HeaderLookup(sources)
    get_initial_keys = cache(
        lambda: read_stored_keys(store.snapshot(), FACT_SALES.dimensions).staged()
    )

    def append_sales(transaction: Transaction, batch_sources: Sources) -> None:
        keys = get_initial_keys().with_set(
            DIM_EMPLOYEE, build_key_set(transaction.read(DIM_EMPLOYEE.name))
        )
        append_lines(
            transaction,
            StarPlan(header_lookup.completing(batch_sources), keys),
            FACT_SALES,
        )

    return start_export_stream(
        inbox, _DETAILS, sources, store, FACT_SALES.name, append_sales
    )


def keep_monthly_kpis_current(
    inbox: Inbox, store: TableStore, sources: Sources
) -> StreamingQuery:
    """Incrementally aggregate incoming order lines into revenue, delivery and freight tax KPIs by month and category.

    `sources` provides the order headers and dimension members.
    """
    header_lookup = _HeaderLookup(sources)
    keys = build_member_keys(sources).staged()
    get_products = cache(
        lambda: RangePartitionedTable.staged(
            StarPlan(sources, keys).members(DIM_PRODUCT), DIM_PRODUCT.key
        )
    )
    group_cols = ["month_start", "category"]
    measure_names = ["revenue", "orders", "delivered_orders", "freight_tax"]

    def update_kpis(transaction: Transaction, batch_sources: Sources) -> None:
        details_df = union_all(
            map(StarPlan(batch_sources, keys).details, get_feeds(FACT_SALES))
        )
        products_df = get_products().near(
            details_df.withColumnRenamed(DIM_PRODUCT.foreign_key, DIM_PRODUCT.key)
        )
        sales_view = StarPlan(
            header_lookup.completing(batch_sources), keys, {DIM_PRODUCT: products_df}
        ).view(FACT_SALES)
        totals_df = sales_view.totals(group_cols, measures(*measure_names))
        if transaction.has(MONTHLY_KPIS):
            totals_df = add_up(
                totals_df.unionByName(transaction.read(MONTHLY_KPIS)),
                group_cols,
                measure_names,
            )
        transaction.replace(MONTHLY_KPIS, totals_df)

    return start_export_stream(
        inbox, _DETAILS, sources, store, MONTHLY_KPIS, update_kpis
    )


class _HeaderLookup:
    """A lookup of the sales headers in `sources`, parsed on first use. Each batch reads only its orders' partitions."""

    def __init__(self, sources: Sources) -> None:
        self._sources = sources
        self._parsed: dict[Export, RangePartitionedTable] = {}

    def completing(self, batch_sources: Sources) -> Sources:
        """Return `batch_sources` with the headers of its order lines. A few unrelated headers may be included."""
        return batch_sources.replacing(
            map_concurrently(
                batch_sources.spark, partial(self._headers_for, batch_sources), _HEADERS
            )
        )

    def _headers_for(self, batch_sources: Sources, export: Export) -> DataFrame:
        if export not in self._parsed:
            typed_df = self._sources.read(export).toDF(
                *(field.landed_name for field in export.fields)
            )
            self._parsed[export] = RangePartitionedTable.staged(typed_df, "order_id")
        order_ids_df = batch_sources.read(_DETAILS_BY_HEADER_EXPORT[export], "order_id")
        return prefilter_for_join(
            self._parsed[export].near(order_ids_df), "order_id", order_ids_df
        )


def keep_daily_freight_tax_current(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Aggregate order counts, freight and freight tax by source system and order day, counting each order once.

    There is no watermark, because orders are back-dated by more than a year. The state holds one key per order
    and one row per day.
    """

    def read_order_stream(export: Export) -> DataFrame:
        fields = map(export.field, ("order_id", "order_date", "freight_cost"))
        return resolve_columns(inbox.stream(export.landing_table), fields).selectExpr(
            f"'{export.system}' AS source_system",
            "order_id",
            "date(order_date) AS order_day",
            "freight_cost",
        )

    def overwrite_totals(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.replace(DAILY_FREIGHT_TAX, batch_df)

    orders_df = union_all(map(read_order_stream, _HEADERS)).where(
        "order_day IS NOT NULL"
    )
    daily_df = (
        deduplicate_stream(orders_df, ["source_system", "order_id"])
        .groupBy("source_system", "order_day")
        .agg(
            count("*").alias("order_count"),
            count_if(is_high_freight("freight_cost")).alias("taxed_orders"),
            total("freight_cost").alias("freight_cost"),
            total(freight_tax("freight_cost"), TAX_TOTAL).alias("freight_tax"),
        )
    )
    return start_batch_stream(
        daily_df,
        store,
        DAILY_FREIGHT_TAX,
        overwrite_totals,
        inbox.every,
        output_mode="complete",
    )


def drop_repeated_lines(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Deduplicate system A's order lines by id, appending each first occurrence to the stored table unmodified."""

    def append_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(UNIQUE_ORDER_LINES, batch_df)

    lines_df = deduplicate_stream(inbox.stream(SALES_A.details.landing_table), ["id"])
    return start_batch_stream(
        lines_df, store, UNIQUE_ORDER_LINES, append_batch, inbox.every
    )
