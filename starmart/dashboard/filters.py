"""Dashboard filters: a list of years and a single category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import nlargest
from itertools import chain
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, when

from starmart.dashboard.measures import measures
from starmart.functions.dates import CALENDAR_ATTRIBUTES
from starmart.functions.money import FREIGHT_TAX_THRESHOLD, is_high_freight
from starmart.operators.conform import union_all
from starmart.operators.numbering import assign_surrogate_keys
from starmart.operators.ranking import add_row_number_single_partition
from starmart.plans.measures import add_up, build_sum_exprs
from starmart.plans.views import FactView, TableView
from starmart.scratch import checkpoint, stage
from starmart.session import create_local_dataframe

View = TypeVar("View", bound=FactView)

ALL_CATEGORIES = "All"
DEFAULT_YEAR_COUNT = 3


def filter_years(view: View, years: Sequence[int]) -> View:
    """Filter to the given years; an empty list disables the filter. Prunes partitions on a stored fact table."""
    return view.slice("year", years) if years else view


def filter_category(view: FactView, category: str) -> FactView:
    """Filter to products whose category matches exactly; `All` disables the filter."""
    return view if category == ALL_CATEGORIES else view.slice("category", [category])


def filter_high_freight(
    view: FactView, threshold: float = FREIGHT_TAX_THRESHOLD
) -> FactView:
    """Filter to lines whose freight cost is at or above the threshold."""
    return view.where("freight_cost", is_high_freight("freight_cost", threshold))


def get_default_years(view: FactView, count: int = DEFAULT_YEAR_COUNT) -> list[int]:
    """Return the latest `count` years with data, in ascending order. They need not be consecutive."""
    if view.years:
        return sorted(nlargest(count, view.years))
    latest_years_df = (
        view.contributions(["year"], {}).distinct().orderBy(desc("year")).limit(count)
    )
    return sorted(row.year for row in latest_years_df.collect())


class SalesSelection:
    """Sales lines filtered by year and category.

    `years=None` selects the default: the latest three years with sales in any category.
    """

    def __init__(
        self,
        sales: FactView,
        years: Sequence[int] | None = None,
        category: str = ALL_CATEGORIES,
    ) -> None:
        if years is None and category != ALL_CATEGORIES:
            years = get_default_years(sales)
        self._in_any_year = filter_category(sales, category)
        self._years = years
        self._prepared: list[TableView] = []

    @property
    def years(self) -> Sequence[int]:
        """The selected years; an empty sequence means all years."""
        if self._years is None:
            self._years = get_default_years(self._in_any_year)
        return self._years

    @property
    def lines(self) -> FactView:
        return filter_years(self._in_any_year, self.years)

    def prepare(
        self, group_cols: Sequence[str], measure_names: Sequence[str]
    ) -> TableView:
        """Materialize an aggregate that later `totals` calls can roll up without rescanning the sales lines.

        If the default years are not resolved yet, they are derived from this aggregate, which saves a scan.
        """
        if cached_view := self._prepared_for(group_cols, measure_names):
            return cached_view
        aggregated_view = self._candidates().condense(
            ["year", *group_cols], measures(*measure_names)
        )
        return self._keep(checkpoint(aggregated_view.rows))

    def prepare_each(self, measures_by_attr: Mapping[str, Sequence[str]]) -> None:
        """Like `prepare`, but materialize one aggregate per attribute in `measures_by_attr` from a single scan."""
        all_measures = measures(*chain(*measures_by_attr.values()))
        grain = col("grain")
        grains_by_col = {
            name: [
                attr
                for attr in measures_by_attr
                if name in (attr, *measures_by_attr[attr])
            ]
            for name in (*measures_by_attr, *all_measures)
        }
        lines_df = self._candidates().contributions(
            ["year", *measures_by_attr], all_measures
        )
        exploded_df = lines_df.withColumn(
            "grain", explode(lit(list(measures_by_attr)))
        ).withColumns(
            {
                name: when(grain.isin(grains), col(name))
                for name, grains in grains_by_col.items()
            }
        )
        totals_df = stage(
            exploded_df.groupBy("year", *measures_by_attr, "grain").agg(
                *build_sum_exprs(all_measures)
            ),
            partition_by="grain",
        )
        for attr, measure_names in measures_by_attr.items():
            grain_df = totals_df.where(grain == attr).select(
                "year", attr, *measure_names
            )
            # Calendar attributes have bounded cardinality, so use one partition to aggregate without a shuffle.
            self._keep(
                grain_df.coalesce(1) if attr in CALENDAR_ATTRIBUTES else grain_df
            )

    def totals(
        self, group_cols: Sequence[str], measure_names: Sequence[str]
    ) -> DataFrame:
        """Aggregate the named measures over the selected lines, grouped by `group_cols`."""
        if self._years is None or self._prepared_for(group_cols, measure_names):
            return self.prepare(group_cols, measure_names).roll_up(
                group_cols, measure_names
            )
        return self.lines.totals(group_cols, measures(*measure_names))

    def totals_by_each(
        self, groupings: Mapping[str, str], measure_names: Sequence[str]
    ) -> DataFrame:
        """Aggregate by `grouping` and `member` for several groupings in one scan; see `TableView.by_each`."""
        yearly_view = self._candidates().condense_each(
            groupings.values(), ["year"], measures(*measure_names)
        )
        return add_up(
            self._chosen_years_of(yearly_view).by_each(groupings, measure_names),
            ["grouping", "member"],
            measure_names,
        )

    def _prepared_for(
        self, group_cols: Sequence[str], measure_names: Sequence[str]
    ) -> TableView | None:
        covering_views = (
            view
            for view in self._prepared
            if all(map(view.knows, group_cols))
            and view.columns.issuperset(measure_names)
        )
        return next(covering_views, None)

    def _keep(self, totals_df: DataFrame) -> TableView:
        view = self._chosen_years_of(
            TableView(self._in_any_year.star, totals_df, "calendar_date")
        )
        self._prepared.append(view)
        return view

    def _candidates(self) -> FactView:
        """Return the selected lines, skipping the year filter if the default years are not resolved yet."""
        return filter_years(self._in_any_year, self._years or ())

    def _chosen_years_of(self, view: View) -> View:
        if self._years is None:
            self._years = get_default_years(view)
        return filter_years(view, self._years)


def filter_options(sales: FactView) -> DataFrame:
    """Return the year and category options, numbered from 1 within each filter, with the defaults flagged."""
    year_category_df = checkpoint(
        sales.totals(["year", "category"], measures("orders"))
    )
    year_options_df = add_row_number_single_partition(
        year_category_df.select("year").distinct(), "option_no", ["year"]
    ).select(
        lit("year").alias("filter_name"),
        "option_no",
        col("year").cast("string").alias("option_text"),
        col("year")
        .isin(get_default_years(sales.over(year_category_df)))
        .alias("is_default"),
    )
    all_option_df = create_local_dataframe(
        year_category_df.sparkSession,
        [("category", 1, ALL_CATEGORIES, True)],
        year_options_df.schema,
    )
    categories_df = (
        year_category_df.where("category IS NOT NULL").select("category").distinct()
    )
    category_options_df = assign_surrogate_keys(
        categories_df, "option_no", ["category"], after=1
    ).selectExpr(
        "'category' AS filter_name",
        "CAST(option_no AS int) AS option_no",
        "category AS option_text",
        "false AS is_default",
    )
    return union_all([year_options_df, all_option_df, category_options_df])
