"""Cube dimension members, including the reserved Unknown member."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count

from starmart.cube.model import SALES_LINE_ATTRIBUTES
from starmart.functions.parsing import fill_default
from starmart.operators.conform import union_all
from starmart.operators.numbering import assign_surrogate_keys
from starmart.plans.dimensions import UNKNOWN
from starmart.plans.views import FactView, Star, TableView
from starmart.schema import DIMENSIONS, FACT_SALES, Dimension, Fact
from starmart.scratch import checkpoint
from starmart.session import create_local_dataframe

# Key 0 is already reserved for purchases without a creator.
UNKNOWN_KEY = -1


def with_unknown_member(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the Unknown member, replacing any row with the same key. Its string columns are set to `Unknown`."""
    defaults = (
        UNKNOWN if column.dtype == "string" else None
        for column in dimension.columns[1:]
    )
    unknown_member = create_local_dataframe(
        members.sparkSession, [(UNKNOWN_KEY, *defaults)], dimension.ddl
    )
    return members.where(f"{dimension.key} <> {UNKNOWN_KEY}").unionByName(
        unknown_member
    )


class StarWithUnknowns:
    """Star wrapper that maps null foreign keys to the Unknown member, so member totals sum to the grand total."""

    def __init__(self, star: Star) -> None:
        self._star = star

    def dimension(self, dimension: Dimension) -> DataFrame:
        return with_unknown_member(self._star.dimension(dimension), dimension)

    def members(self, dimension: Dimension) -> DataFrame:
        return with_unknown_member(self._star.members(dimension), dimension)

    def fact(self, fact: Fact) -> DataFrame:
        return _fill_null_keys(self._star.fact(fact))

    def view(self, fact: Fact) -> FactView:
        def prepare_table(table: TableView) -> TableView:
            df = table.rows
            if FACT_SALES.key in table.columns:
                df = df.withColumns(
                    {
                        name: col(column)
                        for name, column in SALES_LINE_ATTRIBUTES.items()
                    }
                )
            return TableView(self, _fill_null_keys(df), table.date_column)

        return self._star.view(fact).each_table(prepare_table)


def _fill_null_keys(df: DataFrame) -> DataFrame:
    foreign_keys = (dimension.foreign_key for dimension in DIMENSIONS)
    return df.withColumns(
        {
            key: fill_default(key, UNKNOWN_KEY)
            for key in foreign_keys
            if key in df.columns
        }
    )


def dimension_members(
    star: Star, dimensions: Iterable[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return each distinct value of each column as a string `member`, with its row count in `dimension_rows`.

    Members of a key column also include their `caption`. Null counts as a distinct member.
    """

    def unpivot_dimension(dimension: Dimension) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', CAST({name} AS string), {dimension.caption if name == dimension.key else 'NULL'}"
            for name in dimension.column_names
        )
        return star.dimension(dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"stack({len(dimension.columns)}, {stack_args}) AS (attribute, member, caption)",
        )

    unpivoted = union_all(map(unpivot_dimension, dimensions))
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("dimension_rows"))


def sales_line_members(sales: DataFrame) -> DataFrame:
    """Build the sales line dimension: a deterministic `sales_key` and the three foreign keys of each line.

    Keys are assigned in date, customer, employee and product order. Lines are checkpointed before the sort,
    which would otherwise compute them a second time to sample range partition boundaries.
    """
    foreign_keys = ["customer_key", "employee_key", "product_key"]
    sort_order = ["order_date", *map(asc_nulls_last, foreign_keys)]
    lines = checkpoint(sales.select("order_date", *foreign_keys))
    return assign_surrogate_keys(lines, FACT_SALES.key, sort_order).drop("order_date")
