"""Exact integer arithmetic without floating-point conversion."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when
from pyspark.sql.types import DecimalType

Widen = Callable[[Column], Column]


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down even for negative dividends."""
    return truncating_div(dividend - pmod(dividend, lit(divisor)), divisor)


def wide(number: Column) -> Column:
    """Cast an integer to a 38-digit decimal."""
    return number.cast(DecimalType(38, 0))


def evaluate_without_overflow(
    magnitude: Column, formula: Callable[[Widen], Column]
) -> Column:
    """Evaluate ``formula`` with 64-bit integers, falling back to much slower decimals if it could overflow.

    ``magnitude`` is a floating-point upper bound on the intermediate results. ``formula`` receives a
    widening function, which it must apply to one factor of each product that can reach that bound.
    """
    return when(magnitude < 2.0**62, formula(lambda number: number)).otherwise(
        formula(wide)
    )
