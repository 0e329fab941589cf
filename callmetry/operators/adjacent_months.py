"""Add the previous calendar month's totals to monthly aggregates without a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, when

from callmetry.functions.nulls import zero_if_null


def with_previous_month(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``month`` and ``keys`` with data in that month or the previous one.

    Every other column gets a ``previous_`` counterpart. Values for a missing month default to 0.
    """
    month_offset = col("_months_ago")
    sums = [
        zero_if_null(F.sum(when(month_offset == months_ago, col(name)))).alias(
            prefix + name
        )
        for name in monthly.drop("month", *keys).columns
        for months_ago, prefix in enumerate(("", "previous_"))
    ]
    exploded = monthly.withColumn("_months_ago", explode(lit([0, 1])))
    return exploded.groupBy(
        add_months("month", month_offset).alias("month"), *keys
    ).agg(*sums)
