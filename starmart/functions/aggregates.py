"""Sums and ratios for reports, where an empty sum or a division by zero yields 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide

from starmart.schema import MONEY_TOTAL

# The only doubles in the warehouse are rates, which have four decimal places.
_FIXED_POINT_SCALE = 10_000


def exact_sum(value: Column | str, dtype: str = MONEY_TOTAL) -> Column:
    """Sum the non-null values, returning null if there are none. The result is independent of row order."""
    if dtype == "double":
        rate = col(value) if isinstance(value, str) else value
        return F.sum(rint(rate * _FIXED_POINT_SCALE)) / _FIXED_POINT_SCALE
    return F.sum(value).cast(dtype)


def total(value: Column | str, dtype: str = MONEY_TOTAL) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(exact_sum(value, dtype), lit(0))


def ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return scale * numerator / denominator as a double, or null if the denominator is 0."""
    return try_divide((numerator * scale).cast("double"), denominator.cast("double"))


def safe_ratio(
    numerator: Column, denominator: Column, scale: int = 1, digits: int | None = None
) -> Column:
    """Like `ratio`, but return 0 instead of null, and round half to even if `digits` is given.

    The numerator is scaled by 10**digits before dividing, so rounding ties are exact in floating point.
    """
    if digits is None:
        return coalesce(ratio(numerator, denominator, scale), lit(0.0))
    return rint(safe_ratio(numerator, denominator, scale * 10**digits)) / 10**digits
