"""A fact view that defers the join between order lines and their headers.

That join is the only unavoidable shuffle for a report on raw exports, so all other work is pushed below it.
Filters and lookups run on the relevant side, and lines are pre-aggregated by order unless products are requested.
This reduces an order of any size to a single row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from starmart.operators.conform import join_lines_to_headers, union_all
from starmart.operators.hot_keys import SaltFactors
from starmart.operators.keysets import prefilter_for_join
from starmart.plans.feeds import Feed, count_header_copies
from starmart.plans.measures import Measures, build_sum_exprs
from starmart.plans.views import FactView, TableView
from starmart.scratch import checkpoint


@dataclass(frozen=True)
class FeedTables:
    """The `details` and `headers` tables of one feed, whose only common column is `order_id`.

    `hot_orders` returns the salt factors for skewed orders in each table, and `size` returns their combined row
    count. Both are called only for line-level joins.
    """

    feed: Feed
    details: TableView
    headers: TableView
    hot_orders: Callable[[], tuple[SaltFactors, SaltFactors]]
    size: Callable[[], int]

    def with_attributes(self, *names: str) -> DataFrame:
        line_attributes, order_attributes = self._by_side(names)
        details = self.details.with_attributes(*line_attributes)
        headers = self.headers.with_attributes(*order_attributes)
        return self._line_by_line(details, headers)

    def contributions(self, grain: Sequence[str], measures: Measures) -> DataFrame:
        line_grain, order_grain = self._by_side(grain)
        line_measures = {
            name: measure
            for name, measure in measures.items()
            if measure.column in self.details.columns
        }
        order_measures = {
            name: measure
            for name, measure in measures.items()
            if name not in line_measures
        }
        details = self.details.contributions(["order_id", *line_grain], line_measures)
        headers = self.headers.contributions(["order_id", *order_grain], order_measures)
        if line_grain:
            return self._line_by_line(details, headers).selectExpr(*grain, *measures)

        order_totals = details.groupBy("order_id").agg(
            count("*").alias("_lines"), *build_sum_exprs(line_measures)
        )
        joined = join_lines_to_headers(
            order_totals, count_header_copies(self.feed, headers), "order_id"
        )
        multipliers = {
            name: (
                "header_copies" if name in line_measures else "(_lines * header_copies)"
            )
            for name in measures
        }
        return joined.selectExpr(
            *grain, *(f"{name} * {multipliers[name]} AS {name}" for name in measures)
        )

    def where(self, attribute: str, condition: Column, few: bool) -> FeedTables:
        if not self.headers.knows(attribute):
            return replace(self, details=self.details.where(attribute, condition))
        headers = self.headers.where(attribute, condition)
        if not few:
            return replace(self, headers=headers)
        orders = checkpoint(headers.rows)
        prefiltered_lines = prefilter_for_join(
            self.details.rows, "order_id", orders.select("order_id")
        )
        return replace(
            self,
            details=self.details.over(prefiltered_lines),
            headers=headers.over(orders),
        )

    def _line_by_line(self, details: DataFrame, headers: DataFrame) -> DataFrame:
        return join_lines_to_headers(
            details, headers, "order_id", hot=self.hot_orders(), size=self.size()
        )

    def _by_side(self, attributes: Sequence[str]) -> tuple[list[str], list[str]]:
        """Split `attributes` into line-level and order-level lists, excluding the join key."""
        non_key_attributes = [name for name in attributes if name != "order_id"]
        order_attributes = [
            name for name in non_key_attributes if self.headers.knows(name)
        ]
        return [
            name for name in non_key_attributes if name not in order_attributes
        ], order_attributes


class FeedView(FactView):
    """The union of several feeds' lines, exposing `source_system` and `order_id` alongside the fact's attributes."""

    def __init__(self, feeds: Iterable[FeedTables]) -> None:
        self._feeds = list(feeds)
        self.star = self._feeds[0].headers.star
        self.date_column = self._feeds[0].headers.date_column

    @cached_property
    def rows(self) -> DataFrame:
        return self.with_attributes()

    @property
    def columns(self) -> set[str]:
        return self._feeds[0].details.columns | self._feeds[0].headers.columns

    def with_attributes(self, *names: str) -> DataFrame:
        return union_all(feed.with_attributes(*names) for feed in self._feeds)

    def contributions(self, grain: Sequence[str], measures: Measures) -> DataFrame:
        return union_all(feed.contributions(grain, measures) for feed in self._feeds)

    def where(self, attribute: str, condition: Column, few: bool = False) -> FeedView:
        return FeedView(feed.where(attribute, condition, few) for feed in self._feeds)

    def each_table(self, transform: Callable[[TableView], TableView]) -> FeedView:
        return FeedView(
            replace(
                feed, details=transform(feed.details), headers=transform(feed.headers)
            )
            for feed in self._feeds
        )
