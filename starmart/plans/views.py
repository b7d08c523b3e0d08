"""Fact views that expose dimension and calendar attributes, joining only what a query needs.

Spark cannot know that dimension keys are unique, so it would run every join of a fully joined view for
every report. A `FactView` joins a dimension only when one of its attributes is requested and, where worthwhile,
pre-aggregates the fact by key first. This reduces a hot customer or product to a few rows and avoids a skewed join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, isnull, lit, when

from starmart.functions.dates import CALENDAR_ATTRIBUTES, date_parts
from starmart.functions.money import freight_tax_amounts
from starmart.functions.text import delivery_status
from starmart.operators.conform import union_all
from starmart.operators.keysets import build_key_set
from starmart.plans.attributes import (
    DIMENSION_BY_ATTRIBUTE,
    get_required_dimensions,
    look_up,
    select_member_attributes,
)
from starmart.plans.measures import Measures, add_up, build_sum_exprs
from starmart.schema import DIM_EMPLOYEE, Dimension, Fact
from starmart.scratch import checkpoint

# Maps each derived attribute to its source fact column and the function that derives it.
_DERIVED_ATTRIBUTES = {
    "is_delivered": ("order_status", delivery_status),
    "delivery_status": ("order_status", delivery_status),
    "freight_tax": ("freight_cost", freight_tax_amounts),
    "freight_with_tax": ("freight_cost", freight_tax_amounts),
}


class Star(Protocol):
    """The star schema interface used by reports, backed by either a plan over exports or stored tables."""

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the full dimension table."""

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the dimension for key lookups. Placeholders may be omitted, as they are derived from their key."""

    def fact(self, fact: Fact) -> DataFrame:
        """Return the fact rows, possibly without the surrogate key."""

    def view(self, fact: Fact) -> FactView:
        """Return a view of the fact that can be sliced and aggregated by any attribute."""


class FactView(ABC):
    """Fact `rows` with foreign keys into `star`, dated by `date_column`. `years` lists the years covered, if known."""

    star: Star
    rows: DataFrame
    date_column: str
    years: Collection[int] | None = None

    @property
    @abstractmethod
    def columns(self) -> set[str]:
        """The columns available without an additional lookup."""

    @abstractmethod
    def with_attributes(self, *names: str) -> DataFrame:
        """Return the rows with at least the named dimension, calendar, delivery and freight tax attributes."""

    @abstractmethod
    def contributions(self, grain: Sequence[str], measures: Measures) -> DataFrame:
        """Return the `grain` attributes and one column per measure, whose values sum to that measure's total."""

    @abstractmethod
    def where(self, attribute: str, condition: Column, few: bool = False) -> FactView:
        """Filter rows by a condition on one attribute. `few` hints that very few rows will match."""

    @abstractmethod
    def each_table(self, transform: Callable[[TableView], TableView]) -> FactView:
        """Apply a row-level transformation to each of the view's underlying tables."""

    def over(self, df: DataFrame) -> TableView:
        """Return a view of `df` with the same dimensions and date column."""
        return TableView(self.star, df, self.date_column)

    def select(self, *names: str) -> DataFrame:
        return self.with_attributes(*names).selectExpr(*names)

    def slice(self, attribute: str, values: Iterable[object]) -> FactView:
        """Filter to rows whose attribute is in `values`, where None matches null.

        When only non-placeholder members can match, filter by their key set instead of joining the dimension.
        """
        allowed_values = list(values)
        dimension = DIMENSION_BY_ATTRIBUTE.get(attribute)
        condition = col(attribute).isin(
            [value for value in allowed_values if value is not None]
        )
        if None in allowed_values:
            return self.where(attribute, condition | isnull(attribute))
        if dimension in (None, DIM_EMPLOYEE) or attribute in self.columns:
            return self.where(attribute, condition)
        key = dimension.foreign_key
        matching_keys = build_key_set(
            select_member_attributes(dimension, self.star.members(dimension)).where(
                condition
            )
        )
        return self.each_table(
            lambda table: (
                table.over(matching_keys.keep(table.rows, key))
                if table.knows(key)
                else table
            )
        )

    def totals(self, group_by: Sequence[str], measures: Measures) -> DataFrame:
        """Aggregate the measures for each combination of the `group_by` attributes present in the data."""
        return self.condense(group_by, measures).roll_up(group_by, list(measures))

    def condense(self, group_by: Sequence[str], measures: Measures) -> TableView:
        """Pre-aggregate as far as possible before the remaining joins. This is the first stage of `totals`.

        Foreign keys replace their dimension's attributes if they are already grouping columns, or if only one
        dimension is involved. The cardinality of several keys combined is close to the line count, so
        pre-aggregating by them would only add a shuffle.
        """
        key_by_attribute = {
            name: DIMENSION_BY_ATTRIBUTE[name].foreign_key
            for name in group_by
            if name in DIMENSION_BY_ATTRIBUTE.keys() - self.columns
        }
        keys = {
            *key_by_attribute.values(),
            *(name for name in group_by if name.endswith("_key")),
        }
        substitutions = {
            name: key
            for name, key in key_by_attribute.items()
            if len(keys) == 1 or key in group_by
        }
        grain = list(dict.fromkeys(substitutions.get(name, name) for name in group_by))
        return self.over(
            self.contributions(grain, measures)
            .groupBy(*grain)
            .agg(*build_sum_exprs(measures))
        )

    def condense_each(
        self, attributes: Collection[str], periods: Sequence[str], measures: Measures
    ) -> TableView:
        """Pre-aggregate by each attribute separately within calendar `periods`, in one pass, and checkpoint eagerly.

        Each attribute must be in `periods` or belong to a dimension, in which case its foreign key is used instead.
        """
        keys = [
            dimension.foreign_key for dimension in get_required_dimensions(attributes)
        ]
        grouping_sets = [[*periods, key] for key in keys] + (
            [periods] if set(periods) & set(attributes) else []
        )
        grouped = self.contributions([*periods, *keys], measures).groupingSets(
            grouping_sets, *periods, *keys
        )
        grouping_key = coalesce(
            *(when(grouping(key) == 0, key) for key in keys), lit("none")
        )
        return self.over(
            checkpoint(
                grouped.agg(grouping_key.alias("_kept_key"), *build_sum_exprs(measures))
            )
        )


@dataclass(frozen=True)
class TableView(FactView):
    """A view of a single table: a stored fact table, or aggregates that retain their foreign keys."""

    star: Star
    rows: DataFrame
    date_column: str
    years: Collection[int] | None = None

    @property
    def columns(self) -> set[str]:
        return set(self.rows.columns)

    def knows(self, attribute: str) -> bool:
        """Return whether the table contains the attribute or the column it is derived from."""
        if attribute in DIMENSION_BY_ATTRIBUTE:
            source_column = DIMENSION_BY_ATTRIBUTE[attribute].foreign_key
        elif attribute in _DERIVED_ATTRIBUTES:
            source_column = _DERIVED_ATTRIBUTES[attribute][0]
        else:
            source_column = (
                self.date_column if attribute in CALENDAR_ATTRIBUTES else attribute
            )
        return attribute in self.columns or source_column in self.columns

    def with_attributes(self, *names: str) -> DataFrame:
        df = self.rows
        missing = [name for name in names if name not in df.columns]
        for dimension in get_required_dimensions(missing):
            df = look_up(df, dimension, self.star.members(dimension))
        derived_columns = date_parts(
            self.date_column, [name for name in missing if name in CALENDAR_ATTRIBUTES]
        )
        for source_column, derive in dict.fromkeys(
            _DERIVED_ATTRIBUTES[name] for name in missing if name in _DERIVED_ATTRIBUTES
        ):
            derived_columns |= derive(source_column)
        return df.withColumns(derived_columns) if derived_columns else df

    def contributions(self, grain: Sequence[str], measures: Measures) -> DataFrame:
        measure_exprs = (
            measure.worth(measure.column).alias(name)
            for name, measure in measures.items()
        )
        return self.with_attributes(*grain).select(*grain, *measure_exprs)

    def where(self, attribute: str, condition: Column, few: bool = False) -> TableView:
        return self.over(self.with_attributes(attribute).where(condition))

    def each_table(self, transform: Callable[[TableView], TableView]) -> TableView:
        return transform(self)

    def roll_up(
        self, group_by: Sequence[str], measure_names: Sequence[str]
    ) -> DataFrame:
        """Roll up pre-aggregated rows by the `group_by` attributes. This is the second stage of `totals`."""
        if self.columns <= {*group_by, *measure_names}:
            return self.select(*group_by, *measure_names)
        return add_up(self.with_attributes(*group_by), group_by, measure_names)

    def by_each(
        self, groupings: Mapping[str, str], columns: Sequence[str]
    ) -> DataFrame:
        """Return `columns` from the output of `condense_each`, labeled for aggregation by `grouping` and `member`.

        `groupings` maps each label to a pre-aggregated attribute. The label becomes `grouping`, and the
        attribute's value, cast to string, becomes `member`. Rows with a null `member` are dropped.
        """

        def select_grouping(label: str, attribute: str) -> DataFrame:
            key = (
                DIMENSION_BY_ATTRIBUTE[attribute].foreign_key
                if attribute in DIMENSION_BY_ATTRIBUTE
                else "none"
            )
            enriched_df = self.over(
                self.rows.where(f"_kept_key = '{key}'")
            ).with_attributes(attribute)
            member = col(attribute).cast("string").alias("member")
            return enriched_df.select(lit(label).alias("grouping"), member, *columns)

        combined_df = union_all(
            select_grouping(label, attribute) for label, attribute in groupings.items()
        )
        return combined_df.where("member IS NOT NULL")
