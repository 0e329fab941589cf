"""Density histograms with equal-width bins, and gap filling for integer-indexed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from callmetry.functions.nulls import zero_if_null, all_not_null


def fill_missing_cells(
    df: DataFrame, keys: Sequence[str], index_col: str, size: int
) -> DataFrame:
    """Fill gaps so that every group has one row per ``index_col`` value from 0 to ``size - 1``.

    ``df`` must have at most one row per group and index. Added rows are null in the other columns.
    """
    value_columns = [name for name in df.columns if name not in (*keys, index_col)]
    values_by_index = map_from_entries(
        collect_list(struct(index_col, struct(*value_columns)))
    )
    return (
        df.groupBy(*keys)
        .agg(values_by_index.alias("_cells"))
        .withColumn(index_col, explode(sequence(lit(0), lit(size - 1))))
        .withColumn("_cell", try_element_at("_cells", index_col))
        .select(*keys, index_col, "_cell.*")
    )


def compute_density_histogram(
    df: DataFrame, series_col: str, value_col: str, num_bins: int
) -> DataFrame:
    """Compute a histogram per series, with ``num_bins`` equal-width bins spanning its range.

    Bins include their left edge, the last also its right edge, and empty bins are kept. A
    constant series spans its value plus or minus 0.5. Returns the series column, ``bin``,
    ``bin_left``, ``bin_right``, ``count`` and ``density``.

    The input is read once and aggregated to counts per distinct value, which one task per series
    then bins. This suits low-cardinality values, such as rounded scores.
    """
    series_window = Window.partitionBy(series_col)
    low = F.min(value_col).over(series_window)
    high = F.max(value_col).over(series_window)
    margin = when(low == high, 0.5).otherwise(0.0)
    series_stats = {
        "_low": low - margin,
        "_high": high + margin,
        "_n": F.sum("count").over(series_window),
    }
    bin_width = (col("_high") - col("_low")) / num_bins

    def left_edge(bin_index: Column) -> Column:
        return bin_index * bin_width + col("_low")

    # Floating-point division can be off by one bin, so correct it against the output bin edges.
    estimated_bin = floor((col(value_col) - col("_low")) / bin_width)
    corrected_bin = (
        when(col(value_col) < left_edge(estimated_bin), estimated_bin - 1)
        .when(col(value_col) >= left_edge(estimated_bin + 1), estimated_bin + 1)
        .otherwise(estimated_bin)
    )
    counts = (
        df.filter(all_not_null(value_col))
        .groupBy(series_col, value_col)
        .count()
        .withColumns(series_stats)
        .groupBy(
            series_col,
            *series_stats,
            least(corrected_bin, lit(num_bins - 1)).cast("int").alias("bin")
        )
        .agg(F.sum("count").alias("count"))
    )
    bin_index = col("bin")
    return fill_missing_cells(
        counts, [series_col, *series_stats], "bin", num_bins
    ).select(
        series_col,
        "bin",
        left_edge(bin_index).alias("bin_left"),
        when(bin_index == num_bins - 1, col("_high"))
        .otherwise(left_edge(bin_index + 1))
        .alias("bin_right"),
        zero_if_null("count").alias("count"),
        (zero_if_null("count") / (col("_n") * bin_width)).alias("density"),
    )
