"""Rounding and division helpers that are robust to floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, lit, pmod, rint, signum, when

# Floating-point sums vary slightly with row order. Values within this tolerance of a rounding
# midpoint are treated as ties, so that the rounded result does not depend on partitioning.
_HALF_TOLERANCE = 1e-9


def round_half_away(value: Column, decimals: int = 2) -> Column:
    """Round `value` to `decimals` places, with ties rounded away from zero."""
    return F.round(value + signum(value) * _HALF_TOLERANCE, decimals)


def to_hundredths(value: Column) -> Column:
    """Convert `value` to the nearest integer number of hundredths, with ties rounded up."""
    return floor(value * 100 + (0.5 + _HALF_TOLERANCE))


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def whole_number(value: Column) -> Column:
    """Cast a double to a long, returning null if it is not an integer or would overflow."""
    return when(value == rint(value), value.try_cast("long"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
