"""Execute cube requests: aggregate measures by attributes, with optional slices and subtotals.

Each measure group is aggregated separately to the finest requested grain. Only those aggregates are combined
and expanded into grouping sets, which avoids fan-out of fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping_id, lit

from starmart.cube.calendar import HIERARCHY, period_columns
from starmart.cube.members import StarWithUnknowns
from starmart.cube.model import (
    CALCULATED_MEASURES,
    MEASURE_GROUPS,
    SALES_LINE_ATTRIBUTES,
    MeasureGroup,
)
from starmart.errors import StarmartError
from starmart.functions.aggregates import exact_sum
from starmart.operators.conform import union_all
from starmart.plans.measures import infer_measures
from starmart.plans.views import FactView, Star, TableView

Levels = Sequence[Sequence[str]]
Slices = Mapping[str, Sequence[object]]


class CubeRequestError(StarmartError):
    """Raised when a request references measures or attributes that are unknown or unrelated in the model."""


@dataclass(frozen=True)
class CubeRequest:
    """A request for `measures`, grouped by the attributes in `by` and filtered by `where`.

    `levels` lists the grouping sets (subsets of `by`) for subtotals. Rolled-up attributes are null, and `all_mask`
    distinguishes them from null members: it has one bit per attribute, with the first as the most significant.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Slices = field(default_factory=dict)
    levels: Levels | None = None


def rollup_levels(hierarchy: Sequence[str], within: Sequence[str] = ()) -> Levels:
    """Return the ROLLUP grouping sets of a hierarchy, from leaf level to All. Every set includes `within`."""
    return [[*within, *hierarchy[:depth]] for depth in range(len(hierarchy), -1, -1)]


def all_levels(attributes: Sequence[str]) -> Levels:
    """Return the CUBE grouping sets: every subset of `attributes`."""
    return [
        subset
        for size in range(len(attributes) + 1)
        for subset in combinations(attributes, size)
    ]


class Cube:
    """A cube computed directly from the fact tables of a star schema."""

    def __init__(self, star: Star) -> None:
        self.star = StarWithUnknowns(star)

    def answer(self, request: CubeRequest) -> DataFrame:
        """Execute the request and return one row per non-empty cell.

        Measures from both groups can be combined on shared attributes. A group's measures are null in cells
        where it has no fact rows.
        """
        measures_by_group = _measures_by_group(request)
        by = list(request.by)
        cells = union_all(
            self._filled_cells(group, names, request)
            for group, names in measures_by_group.items()
        )
        dtypes = dict(cells.dtypes)
        sums = [
            exact_sum(name, dtypes[name]).alias(name)
            for names in measures_by_group.values()
            for name in names
        ]
        if request.levels is not None:
            mask = grouping_id().cast("int").alias("all_mask")
            cells = cells.groupingSets(request.levels, *by).agg(mask, *sums)
            by.insert(0, "all_mask")
        elif len(measures_by_group) > 1:
            cells = cells.groupBy(*by or [lit(True)]).agg(*sums)
        return cells.select(*by, *map(_resolve_measure_column, request.measures))

    def group_measures(
        self, group: MeasureGroup, by: Sequence[str], where: Slices | None = None
    ) -> DataFrame:
        """Return the line count and column sums of one measure group."""
        return self.answer(CubeRequest(group.plain_measures, by, where or {}))

    def cells(self, group: MeasureGroup, attributes: Sequence[str]) -> DataFrame:
        """Return a group's line count and column sums for every grouping set of `attributes`."""
        return self.answer(
            CubeRequest(group.plain_measures, attributes, levels=all_levels(attributes))
        )

    def drill_across(self, by: Sequence[str], where: Slices | None = None) -> DataFrame:
        """Return line count, quantity and amount for both sales and purchases, grouped by shared attributes."""
        measures = [
            name
            for group in MEASURE_GROUPS
            for name in (group.line_count, group.quantity, group.fact.amount)
        ]
        return self.answer(CubeRequest(measures, by, where or {}))

    def calendar_rollup(
        self,
        measures: Sequence[str],
        levels: Sequence[str] = tuple(HIERARCHY),
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Roll up the measures to the given calendar levels and an all-time total, labeled by `period_columns`."""
        period_starts = [HIERARCHY[level] for level in levels]
        cells = self.answer(
            CubeRequest(
                measures,
                [*within, *period_starts],
                levels=rollup_levels(period_starts, within),
            )
        )
        label_columns = period_columns(*levels)
        return cells.withColumns(label_columns).select(
            *within, *label_columns, *measures
        )

    def _filled_cells(
        self, group: MeasureGroup, measure_names: Sequence[str], request: CubeRequest
    ) -> DataFrame:
        """Return the group's non-empty cells.

        Spark returns a row for a global aggregate even on empty input, so that case is filtered by line count.
        """
        if request.by:
            return self._totals(group, measure_names, request)
        grand_total = self._totals(
            group, list(dict.fromkeys([*measure_names, group.line_count])), request
        )
        return grand_total.where(col(group.line_count) > 0).select(*measure_names)

    def _totals(
        self, group: MeasureGroup, measure_names: Sequence[str], request: CubeRequest
    ) -> DataFrame:
        view = _apply_slices(self.star.view(group.fact), request.where, request.by)
        measures = {name: group.measures[name] for name in measure_names}
        if group.fact.key not in request.by:
            return view.totals(request.by, measures)
        # Grouping by the fact key yields one cell per row, so skip the aggregation and its shuffle.
        columns = {
            name: coalesce(name, lit(0)).cast(measure.dtype)
            for name, measure in measures.items()
        }
        return view.contributions(request.by, measures).withColumns(columns)


class ProcessedCube(Cube):
    """A cube backed by materialized cells. Returns the same results as `Cube` without reading the fact tables.

    `tables_by_group` lists each group's tables from the smallest aggregation to the leaf cells. A request reads
    the first table that covers its attributes.
    """

    def __init__(
        self,
        dimensions: Star,
        tables_by_group: Mapping[MeasureGroup, Sequence[DataFrame]],
    ) -> None:
        super().__init__(dimensions)
        self._cells = tables_by_group

    def _totals(
        self, group: MeasureGroup, measure_names: Sequence[str], request: CubeRequest
    ) -> DataFrame:
        tables = [
            TableView(self.star, cells, HIERARCHY["date"])
            for cells in self._cells[group]
        ]
        table = next(
            (
                table
                for table in tables
                if all(map(table.knows, [*request.by, *request.where]))
            ),
            tables[-1],
        )
        return _apply_slices(table, request.where, request.by).totals(
            request.by, infer_measures(table.rows, measure_names)
        )


def drill_through(
    star: Star, group: MeasureGroup, where: Slices, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the fact rows for a cell or slice, with extra `attributes`. Stored rows include their surrogate key."""
    _validate_related_attributes(group, [*where, *attributes])
    view = _apply_slices(StarWithUnknowns(star).view(group.fact), where, attributes)
    return view.select(
        *(name for name in group.fact.column_names if name in view.columns), *attributes
    )


def _apply_slices(
    view: FactView, where: Slices, output_attributes: Sequence[str]
) -> FactView:
    if missing := sorted(
        SALES_LINE_ATTRIBUTES.keys() & {*where, *output_attributes} - view.columns
    ):
        raise CubeRequestError(
            f"Only the lines of a stored warehouse can be addressed by {', '.join(missing)}."
        )
    for attribute, values in where.items():
        view = view.slice(attribute, values)
    return view


def _resolve_measure_column(measure: str) -> Column | str:
    calculation = CALCULATED_MEASURES.get(measure)
    return (
        calculation.formula(calculation.base).alias(measure) if calculation else measure
    )


def _measures_by_group(request: CubeRequest) -> dict[MeasureGroup, list[str]]:
    """Validate the request against the model and return the additive measures required from each group."""
    base_measures = dict.fromkeys(
        CALCULATED_MEASURES[m].base if m in CALCULATED_MEASURES else m
        for m in request.measures
    )
    valid_measures = {
        *CALCULATED_MEASURES,
        *(name for group in MEASURE_GROUPS for name in group.measures),
    }
    if not base_measures or not valid_measures.issuperset(base_measures):
        raise CubeRequestError(
            f"Choose measures from {sorted(valid_measures)}, not {sorted(base_measures.keys() - valid_measures)}."
        )
    if request.levels is not None and not all(
        set(level) <= set(request.by) for level in request.levels
    ):
        raise CubeRequestError(
            "Subtotal levels may only name attributes that the request groups by."
        )

    measures_by_group = {
        group: [name for name in base_measures if name in group.measures]
        for group in MEASURE_GROUPS
    }
    measures_by_group = {
        group: names for group, names in measures_by_group.items() if names
    }
    for group in measures_by_group:
        _validate_related_attributes(group, [*request.by, *request.where])
    return measures_by_group


def _validate_related_attributes(
    group: MeasureGroup, attributes: Sequence[str]
) -> None:
    related = group.attributes.union(group.line_attributes)
    unrelated = sorted(set(attributes) - related)
    if unrelated:
        raise CubeRequestError(
            f"The {group.name} measures are not related to {', '.join(unrelated)}. "
            f"Their attributes are {', '.join(sorted(related))}."
        )
