"""Additive measures that can be aggregated in stages: per order, per key, then at any coarser grain."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.aggregates import total
from starmart.schema import MONEY_TOTAL


@dataclass(frozen=True)
class Measure:
    """A sum over lines. `worth` derives each line's value from `column` alone and defaults to the column itself."""

    column: str | None
    dtype: str = MONEY_TOTAL
    worth: Callable[[str], Column] = col


Measures = Mapping[str, Measure]

LINES = Measure(None, "bigint", lambda _: lit(1))
QUANTITY = Measure("quantity", "bigint")
REVENUE = Measure("total_revenue")


def count_lines_where(column: str, condition: Callable[[str], Column]) -> Measure:
    """Return a measure that counts the lines whose `column` satisfies `condition`."""
    return Measure(column, "bigint", lambda name: condition(name).cast("int"))


def build_sum_exprs(measures: Measures) -> list[Column]:
    """Build a sum expression for each measure, over the column of the same name."""
    return [
        total(name, measure.dtype).alias(name) for name, measure in measures.items()
    ]


def infer_measures(
    totals_df: DataFrame, measure_names: Sequence[str]
) -> dict[str, Measure]:
    """Return measures that re-aggregate the named columns of `totals_df`, preserving their types."""
    dtypes = dict(totals_df.dtypes)
    return {name: Measure(name, dtypes[name]) for name in measure_names}


def add_up(
    totals_df: DataFrame, group_by: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    """Roll up pre-aggregated totals to a coarser grain."""
    return totals_df.groupBy(*group_by).agg(
        *build_sum_exprs(infer_measures(totals_df, measure_names))
    )
