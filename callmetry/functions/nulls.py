"""Null checks and default values for reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, e.g. for a sum over no values."""
    return coalesce(value, lit(0))


def or_unknown(name: str) -> Column:
    """Replace null with ``unknown``, keeping the column name."""
    return coalesce(name, lit("unknown")).alias(name)


def or_all(name: str) -> Column:
    """Replace a cube dimension's subtotal nulls with ``all``, keeping the column name."""
    return coalesce(name, lit("all")).alias(name)
