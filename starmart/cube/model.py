"""The cube's measure groups, their measures, and the attributes available for grouping and slicing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull

from starmart.functions.dates import CALENDAR_ATTRIBUTES
from starmart.functions.money import freight_tax_amounts
from starmart.plans.attributes import DIMENSION_ATTRIBUTES
from starmart.plans.measures import (
    LINES,
    QUANTITY,
    REVENUE,
    Measure,
    Measures,
    count_lines_where,
)
from starmart.schema import FACT_PURCHASES, FACT_SALES, TAX_TOTAL, Fact

# Sales line attribute -> source column. These are the fact row's original keys, so nulls are not mapped to Unknown.
SALES_LINE_ATTRIBUTES = {
    "sales_key": "sales_key",
    "line_customer_key": "customer_key",
    "line_employee_key": "employee_key",
    "line_product_key": "product_key",
}


@dataclass(frozen=True, eq=False)
class MeasureGroup:
    """The additive measures of one fact table.

    `line_count`, `quantity` and `unit_value` hold the group's names for the measures common to all groups.
    `line_attributes` lists the attributes of its degenerate dimension, if any. Stored cells do not include them.
    """

    fact: Fact
    measures: Measures
    line_count: str
    quantity: str
    unit_value: str
    line_attributes: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.fact.role

    @property
    def plain_measures(self) -> list[str]:
        """Names of the line count and column sum measures, excluding `order_count`."""
        return [name for name in self.measures if name != "order_count"]

    @property
    def keys(self) -> list[str]:
        return [dimension.foreign_key for dimension in self.fact.dimensions]

    @property
    def attributes(self) -> set[str]:
        dimension_attributes = (
            name
            for dimension in self.fact.dimensions
            for name in DIMENSION_ATTRIBUTES[dimension]
        )
        return {*self.keys, *dimension_attributes, *CALENDAR_ATTRIBUTES}


@dataclass(frozen=True)
class CalculatedMeasure:
    """A measure derived from an additive base measure after aggregation."""

    base: str
    formula: Callable[[str], Column]


SALES = MeasureGroup(
    FACT_SALES,
    {
        "sales_lines": LINES,
        "sold_quantity": QUANTITY,
        "sum_unit_price": Measure("unit_price"),
        "sum_discount": Measure("discount", "double"),
        "sum_tax_rate": Measure("tax_rate", "double"),
        "total_revenue": REVENUE,
        "freight_cost": Measure("freight_cost"),
        "order_count": count_lines_where("total_revenue", isnotnull),
    },
    line_count="sales_lines",
    quantity="sold_quantity",
    unit_value="sum_unit_price",
    line_attributes=tuple(SALES_LINE_ATTRIBUTES),
)
PURCHASES = MeasureGroup(
    FACT_PURCHASES,
    {
        "purchase_lines": LINES,
        "purchased_quantity": QUANTITY,
        "sum_unit_cost": Measure("unit_cost"),
        "total_purchase_cost": Measure("total_purchase_cost"),
    },
    line_count="purchase_lines",
    quantity="purchased_quantity",
    unit_value="sum_unit_cost",
)
MEASURE_GROUPS = (SALES, PURCHASES)

# `freight_with_tax` applies the tax threshold to the cell total, whereas the reports apply it per line.
# It is non-additive (two lines of 300 give 660), so it must never be re-aggregated.
CALCULATED_MEASURES = {
    "freight_with_tax": CalculatedMeasure(
        "freight_cost",
        lambda freight: freight_tax_amounts(freight, TAX_TOTAL)["freight_with_tax"],
    ),
}
