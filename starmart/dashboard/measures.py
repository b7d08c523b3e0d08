"""Measures that the dashboard aggregates over sales lines.

The fact table has no order id, so `orders` counts lines and an order's freight is counted once per line.
"""

from __future__ import annotations

from pyspark.sql.functions import col, when

from starmart.functions.money import freight_tax, is_high_freight
from starmart.functions.text import is_delivered
from starmart.plans.measures import LINES, QUANTITY, REVENUE, Measure, count_lines_where
from starmart.schema import TAX_TOTAL

_MEASURES = {
    "revenue": REVENUE,
    "quantity_sold": QUANTITY,
    "orders": LINES,
    "delivered_orders": Measure("order_status", "bigint", is_delivered),
    "high_freight_orders": count_lines_where("freight_cost", is_high_freight),
    "freight_without_tax": Measure(
        "freight_cost", worth=lambda cost: when(is_high_freight(cost), col(cost))
    ),
    "freight_tax": Measure("freight_cost", TAX_TOTAL, freight_tax),
}


def measures(*names: str) -> dict[str, Measure]:
    """Return the named measures in the order given."""
    return {name: _MEASURES[name] for name in names}
