"""Aggregate expressions that support map-side combining and use constant memory per group."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from callmetry.functions.numbers import as_column, shift_decimals

_EXACT_DECIMAL_PLACES = 6


def stable_sum(value: Column | str) -> Column:
    """Sum doubles deterministically, regardless of row order or partitioning.

    Logged costs and latencies have at most six decimal places, so they sum exactly once scaled to
    integer millionths. Reruns and incremental runs therefore round to the same result.
    Higher-precision values, and sums beyond 2**53 millionths, have the accuracy of an ordinary sum.
    """
    return (
        F.sum(shift_decimals(value, _EXACT_DECIMAL_PLACES))
        / 10.0**_EXACT_DECIMAL_PLACES
    )


def stable_mean(value: Column | str) -> Column:
    """Return the mean of the non-null values, using :func:`stable_sum`."""
    return try_divide(stable_sum(value), count(value))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean, or null if any value is null."""
    weighted_sum = F.sum(
        shift_decimals(value, _EXACT_DECIMAL_PLACES) * as_column(weight)
    )
    mean = try_divide(weighted_sum / 10.0**_EXACT_DECIMAL_PLACES, F.sum(weight))
    return when(count(value) == count("*"), mean)


def has_multiple_values(value: Column | str) -> Column:
    """Check for multiple distinct values with min/max, as variance is prone to rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    both_not_null = col(x).isNotNull() & col(y).isNotNull()
    is_defined = has_multiple_values(when(both_not_null, col(x))) & has_multiple_values(
        when(both_not_null, col(y))
    )
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    return when(is_defined, try_divide(regr_sxy(y, x), denominator))


def sum_partials(partials: DataFrame, columns: Iterable[str]) -> list[Column]:
    """Return expressions that merge the partial counts and sums in ``columns``, keeping names."""
    dtypes = dict(partials.dtypes)
    return [
        (stable_sum(name) if dtypes[name] == "double" else F.sum(name)).alias(name)
        for name in columns
    ]


def sum_by_keys(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that groups by ``keys`` and sums all other columns."""

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*keys).agg(
            *sum_partials(partials, partials.drop(*keys).columns)
        )

    return merge_partials
