"""Row-wise arithmetic. Undefined results, such as division by zero, are null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MICROS_PER_DOLLAR = 1e6
MICROS_TYPE = DecimalType(38, 0)


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round as NumPy and pandas do: scale the double, round half to even and scale back.

    Spark's ``round`` and ``bround`` use the decimal string representation and differ on ties.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return try_divide(numerator, denominator) * 100


def percent_change(before: Column | str, after: Column | str) -> Column:
    """Return the percentage change from ``before`` to ``after``."""
    return percent(as_column(after) - as_column(before), before)


def clip(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def bucketize(value: Column | str, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound is at or above the value, preserving nulls."""
    value = as_column(value)
    return coalesce(
        *(when(value <= bound, label) for label, bound in upper_bounds.items())
    )


def shift_decimals(value: Column | str, decimals: int) -> Column:
    """Scale by ``10 ** decimals`` so that values with that many decimals become exact integers.

    Values with more decimal places are scaled without rounding.
    """
    value, scale = as_column(value), 10.0**decimals
    rounded = rint(value * scale)
    return when(rounded / scale == value, rounded).otherwise(value * scale)


def to_micro_dollars(amount: Column | str) -> Column:
    """Convert an amount to integer microdollars for exact sums; null becomes 0."""
    micros = rint(as_column(amount) * MICROS_PER_DOLLAR)
    # Casting double to decimal goes through a string, so use the faster cast via long if it fits.
    micros_long = when(F.abs(micros) < 2.0**63, micros.cast("long"))
    return coalesce(micros_long.cast(MICROS_TYPE), micros.cast(MICROS_TYPE), lit(0))


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))
