"""Running totals, lag/lead and forward fill over groups too large for one window partition.

A window function sends an entire group to one task. A scan splits the sorted group into *blocks*,
evaluates the window within each block, and propagates one summary row per block to the others.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from callmetry.functions.nulls import zero_if_null
from callmetry.sources.scratch import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed for block-wise evaluation.

    Attributes:
        within: Evaluates the function over the ordered rows of one block.
        summary: Builds the aggregate that summarises a block, given its rows' sort key.
        across: Computes a block's carry-in value from the ordered block summaries.
        combine: Merges the block-local value with the carry-in value to produce the result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum, including the current row."""
    return _build_running_scan(
        F.sum, value, lambda local, carry: zero_if_null(local) + zero_if_null(carry)
    )


def running_min(value: Column) -> Scan:
    """Build a scan for the cumulative minimum, including the current row."""
    return _build_running_scan(F.min, value, least)


def running_max(value: Column) -> Scan:
    """Build a scan for the cumulative maximum, including the current row."""
    return _build_running_scan(F.max, value, greatest)


def group_sum(value: Column) -> Scan:
    """Build a scan for the sum over the entire group."""
    return Scan(
        within=lambda _: lit(None),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
    )


def last_non_null(value: Column) -> Scan:
    """Build a forward-fill scan that returns the last non-null value at or before each row."""
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


def lag_value(value: Column) -> Scan:
    """Build a scan for the previous row's value. Wrap nullable values in a struct."""
    return Scan(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda summary, window: lag(summary).over(window),
    )


def lead_value(value: Column) -> Scan:
    """Build a scan for the next row's value. Wrap nullable values in a struct."""
    return Scan(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: lead(summary).over(window),
    )


def with_even_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks, identified by :data:`BLOCK_COLUMN`.

    Spark resamples range boundaries for each job, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``df`` must have blocks assigned by :func:`with_even_blocks` with the same keys and ordering,
    and is read twice. Null keys are grouped like any other value.
    """
    # Wrap the keys in a struct to make the join null-safe.
    df = df.withColumn("_group", struct(*keys) if keys else lit(0))
    block_keys = ["_group", BLOCK_COLUMN]
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    summary_window = Window.partitionBy("_group").orderBy(BLOCK_COLUMN)

    summary_aggs = [
        spec.summary(struct(*order_by)).alias(name) for name, spec in scans.items()
    ]
    carry_exprs = [
        spec.across(col(name), summary_window).alias(name)
        for name, spec in scans.items()
    ]
    carry_df = (
        df.groupBy(*block_keys)
        .agg(*summary_aggs)
        .select(*block_keys, struct(*carry_exprs).alias("_carry"))
    )

    local_exprs = {name: spec.within(block_window) for name, spec in scans.items()}
    result_exprs = {
        name: spec.combine(col(name), col("_carry")[name])
        for name, spec in scans.items()
    }
    # Each block was written as one file and gets its own task. Hash partitioning would assign
    # multiple blocks to some tasks.
    num_partitions = max(1, len(df.inputFiles()))
    return (
        df.repartitionById(num_partitions, BLOCK_COLUMN)
        .withColumns(local_exprs)
        .join(carry_df.repartitionById(num_partitions, BLOCK_COLUMN), block_keys)
        .withColumns(result_exprs)
        .drop("_group", "_carry")
    )


def _build_running_scan(
    aggregate: Callable[[Column], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
) -> Scan:
    return Scan(
        within=lambda window: aggregate(value).over(_cumulative_window(window, 0)),
        summary=lambda _: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            _cumulative_window(window, -1)
        ),
        combine=combine,
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
