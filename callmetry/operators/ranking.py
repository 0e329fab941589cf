"""Row numbering for small reports and per-group mode aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct, when


def with_position(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report and add a one-based row number as ``position``.

    The window runs in a single task, so use this only for low-cardinality or top-k reports.
    Rank tables that grow with the data using :mod:`callmetry.operators.scans`.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return report.withColumn("position", position).orderBy("position")


def most_frequent(value_col: str, count_col: str, first_seen_col: str) -> Column:
    """Return an aggregate that selects the non-null value with the highest count.

    Ties are broken by the smallest ``first_seen_col``.
    """
    sort_key = struct(-col(count_col), first_seen_col)
    return min_by(value_col, when(col(value_col).isNotNull(), sort_key))
