"""Revenue, cost and freight tax, in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starmart.schema import MONEY, TAX

# Freight at or above the threshold is taxed at this rate.
FREIGHT_TAX_THRESHOLD = 500
FREIGHT_TAX_RATE = Decimal("0.10")


def line_revenue(price: str, quantity: str, discount: str) -> Column:
    """Return price * quantity * (1 - discount), rounded once to `MONEY`, or null on overflow.

    A null discount is treated as 0. The net price is cast to a narrower decimal before multiplying by quantity,
    because Spark would otherwise reduce the scale to fit precision 38 and round the result twice. A net price
    too large for that cast would overflow with any non-zero quantity.
    """
    net_price = f"try_cast({price} * (1 - {discount}) AS decimal(22,8))"
    return expr(
        f"try_cast(if({discount} <> 0 AND {quantity} <> 0, {net_price}, {price}) * {quantity} AS {MONEY})"
    )


def purchase_cost(unit_cost: str, quantity: str) -> Column:
    """Return unit_cost * quantity, or null on overflow."""
    return expr(f"try_cast({unit_cost} * {quantity} AS {MONEY})")


def is_high_freight(
    freight: str, threshold: Decimal | int = FREIGHT_TAX_THRESHOLD
) -> Column:
    return expr(f"{freight} >= {threshold}")


def freight_tax_rate(
    freight: str,
    threshold: Decimal | int = FREIGHT_TAX_THRESHOLD,
    rate: Decimal = FREIGHT_TAX_RATE,
) -> Column:
    """Return the freight tax rate, or 0 if the freight is null or below the threshold."""
    return expr(f"if({freight} >= {threshold}, double({rate}), 0D)")


def freight_tax(
    freight: str,
    threshold: Decimal | int = FREIGHT_TAX_THRESHOLD,
    rate: Decimal = FREIGHT_TAX_RATE,
    dtype: str = TAX,
) -> Column:
    """Return the freight tax amount, or 0 if the freight is null or below the threshold."""
    return expr(f"CAST(if({freight} >= {threshold}, {freight} * {rate}, 0) AS {dtype})")


def freight_tax_amounts(freight: str, dtype: str = TAX) -> dict[str, Column]:
    """Return the `freight_tax` and `freight_with_tax` columns. The latter is null if the freight is null."""
    tax = freight_tax(freight, dtype=dtype)
    return {"freight_tax": tax, "freight_with_tax": (expr(freight) + tax).cast(dtype)}
