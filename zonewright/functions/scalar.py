"""Scalar functions for readings and area codes."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, rint, substring, try_divide, upper, when


def clip(
    value: Column, low: Column | float, high: Column | float | None = None
) -> Column:
    """Move a value into the range from `low` to `high`. Null stays null."""
    clipped = when(value < low, low)
    if high is not None:
        clipped = clipped.when(value > high, high)
    return clipped.otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale in double arithmetic, then round halves to even.

    Neither built-in agrees with that: `round` differs on 0.125 and `bround` on 1.015.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """The quotient cut toward zero; null if an operand is missing, the divisor is 0 or it overflows."""
    ratio = try_divide(numerator.cast("double"), denominator.cast("double"))
    return when((ratio >= -(2.0**63)) & (ratio < 2.0**63), ratio.cast("bigint"))


def area_code(zone: Column, area_id: Column) -> Column:
    """A code such as 'COM-2417' from the zone's first three letters and the id; null without a zone."""
    return concat(upper(substring(zone, 1, 3)), lit("-"), area_id.cast("string"))
