"""The star schema as lazy DataFrames over the raw exports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, max_by, when

from starmart.concurrency import run_concurrently
from starmart.operators.conform import (
    drop_incomplete,
    add_pushdown_barrier,
    shift_keys,
    union_all,
)
from starmart.operators.hot_keys import SaltFactors
from starmart.operators.integrity import (
    drop_orphans,
    find_orphans,
    build_placeholder_members,
)
from starmart.operators.keysets import BitmapKeySet
from starmart.plans.dimensions import (
    MemberKeys,
    map_a_id_to_key,
    build_member_keys,
    build_dimension,
    placeholder_employee,
    build_dimension_with_lineage,
)
from starmart.plans.feed_view import FeedTables, FeedView
from starmart.plans.feeds import (
    FEEDS,
    Feed,
    get_feeds,
    read_order_details,
    read_order_headers,
    with_amount,
)
from starmart.plans.views import TableView
from starmart.schema import DIM_EMPLOYEE, DIM_PRODUCT, FACT_SALES, Dimension, Fact
from starmart.sources.exports import ExportStats, Sources
from starmart.sources.landing import open_landing_sources
from starmart.sources.layouts import Export


class StarPlan:
    """The warehouse tables derived from `sources`, and their intermediate stages.

    Lines are conformed against `keys` and enriched from `members`. Both are built from `sources` by default.
    """

    def __init__(
        self,
        sources: Sources,
        keys: MemberKeys | None = None,
        members: Mapping[Dimension, DataFrame] | None = None,
    ) -> None:
        self.sources = sources
        self.spark = sources.spark
        self._given_keys = keys
        self._members = dict(members or {})
        self._headers: dict[Feed, DataFrame] = {}

    @cached_property
    def keys(self) -> MemberKeys:
        return self._given_keys or build_member_keys(self.sources)

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the dimension members from both source systems."""
        if dimension not in self._members:
            self._members[dimension] = build_dimension(
                self.sources, dimension, self.keys.offsets[dimension]
            )
        return self._members[dimension]

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the members, plus a placeholder for each orphan employee key, even those on rejected lines."""
        return self.traced(dimension).select(*dimension.column_names)

    def traced(self, dimension: Dimension) -> DataFrame:
        """Return the dimension with the lineage columns `source_system`, `source_id` and `is_placeholder`."""
        members_df = build_dimension_with_lineage(
            self.sources, dimension, self.keys.offsets[dimension]
        )
        members_df = members_df.withColumn("is_placeholder", lit(False))
        return (
            members_df.unionByName(self.placeholders(FEEDS))
            if dimension is DIM_EMPLOYEE
            else members_df
        )

    def placeholders(self, feeds: Iterable[Feed]) -> DataFrame:
        """Build a placeholder member, with lineage columns, for each orphan employee key in the feeds' orders.

        Orders without lines are ignored. A key referenced by both systems is attributed to system A.
        """
        key = DIM_EMPLOYEE.foreign_key

        def find_orphan_employees(feed: Feed) -> DataFrame:
            headers = read_order_headers(self.sources, feed).selectExpr("order_id", key)
            orders = self.with_warehouse_keys(
                add_pushdown_barrier(headers, key).withColumn("source_id", col(key)),
                feed,
            )
            detail_order_ids = BitmapKeySet(self.sources.read(feed.details, "order_id"))
            orphans = detail_order_ids.keep(
                find_orphans(orders, key, self.keys.of(DIM_EMPLOYEE)), "order_id"
            )
            return orphans.withColumn("is_of_a", lit(feed.system == "A"))

        lineage_exprs = (
            when(bool_or("is_of_a"), "A").otherwise("B").alias("source_system"),
            max_by("source_id", "is_of_a").alias("source_id"),
            lit(True).alias("is_placeholder"),
        )
        return build_placeholder_members(
            union_all(map(find_orphan_employees, feeds)),
            key,
            DIM_EMPLOYEE.key,
            placeholder_employee,
            lineage_exprs,
        )

    def with_warehouse_keys(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Map a feed's source IDs to warehouse keys, using the same mapping as its system's dimension members."""
        offsets = {dim: self.keys.offsets[dim] for dim in feed.fact.dimensions}
        if feed.system == "B":
            return shift_keys(
                df, {dim.foreign_key: offset for dim, offset in offsets.items()}
            )
        for dim in offsets.keys() & self.keys.outgrown:
            if dim.foreign_key in df.columns:
                df = df.withColumn(
                    dim.foreign_key, map_a_id_to_key(dim.foreign_key, offsets[dim])
                )
        return df

    def headers(self, feed: Feed) -> DataFrame:
        if feed not in self._headers:
            self._headers[feed] = self.with_warehouse_keys(
                read_order_headers(self.sources, feed), feed
            )
        return self._headers[feed]

    def details(self, feed: Feed, priced: bool = True) -> DataFrame:
        """Return a feed's details with warehouse keys, including the line amount only if `priced` is true."""
        details = (
            read_order_details(self.sources, feed)
            if priced
            else self.sources.read(feed.details)
        )
        return self.with_warehouse_keys(details, feed)

    def hot_orders(self, feed: Feed) -> tuple[SaltFactors, SaltFactors]:
        """Return the salt factors for orders skewed by line count, and for orders skewed by duplicate headers."""
        stats = self._census(feed.fact)
        return stats[feed.details].hot_orders, stats[feed.headers].hot_orders

    def lines(self, feed: Feed) -> DataFrame:
        """Return `order_id` and the fact columns for every line with a matching header, before any repair."""
        joined_df = self._tables(
            feed, self.details(feed), self.headers(feed)
        ).with_attributes()
        return joined_df.selectExpr("order_id", *feed.fact.value_names)

    def unrepaired(self, fact: Fact) -> FeedView:
        """Return a view of the lines from all of the fact's feeds, before any repair."""
        return FeedView(
            self._tables(feed, self.details(feed), self.headers(feed))
            for feed in get_feeds(fact)
        )

    def view(self, fact: Fact) -> FeedView:
        """Return a view of the lines loaded into the fact table, not yet joined to their headers."""
        return FeedView(map(self.repaired, get_feeds(fact)))

    def fact(self, fact: Fact) -> DataFrame:
        """Return the fact rows without surrogate keys, keeping duplicate lines and null or orphan employee keys."""
        run_concurrently(self.spark, lambda: self._census(fact), lambda: self.keys)
        # Compute the amount after the shuffle, since its input columns are shuffled anyway.
        unpriced_view = FeedView(
            self.repaired(feed, priced=False) for feed in get_feeds(fact)
        )
        return with_amount(unpriced_view.rows, fact).select(*fact.value_names)

    def repaired(self, feed: Feed, priced: bool = True) -> FeedTables:
        """Filter a feed to details with a known product, and headers with a date and a known customer or supplier."""
        date_column = feed.fact.date_column
        party = feed.fact.party
        parsed_headers = add_pushdown_barrier(
            self.headers(feed), date_column, party.foreign_key
        )
        valid_headers = self._with_known(
            party, drop_incomplete(parsed_headers, [date_column])
        )
        return self._tables(
            feed,
            self._with_known(DIM_PRODUCT, self.details(feed, priced)),
            valid_headers,
        )

    def _census(self, fact: Fact) -> dict[Export, ExportStats]:
        return self.sources.census(
            [export for feed in get_feeds(fact) for export in feed.exports]
        )

    def _tables(self, feed: Feed, details: DataFrame, headers: DataFrame) -> FeedTables:
        date_column = feed.fact.date_column
        return FeedTables(
            feed,
            details=TableView(self, details, date_column),
            headers=TableView(
                self, headers.withColumn("source_system", lit(feed.system)), date_column
            ),
            hot_orders=partial(self.hot_orders, feed),
            size=lambda: sum(
                self._census(feed.fact)[export].rows for export in feed.exports
            ),
        )

    def _with_known(self, dimension: Dimension, df: DataFrame) -> DataFrame:
        return drop_orphans(
            df, dimension.foreign_key, self.keys.of(dimension), keep_null=False
        )


def build_landing_star(spark: SparkSession, landing_folder: str) -> StarPlan:
    """Build a star schema plan over the Parquet landing tables in a folder."""
    return StarPlan(open_landing_sources(spark, landing_folder))


def build_landing_sales_view(spark: SparkSession, landing_folder: str) -> FeedView:
    """Build the sales fact view from the landing tables in a folder."""
    return build_landing_star(spark, landing_folder).view(FACT_SALES)
