"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module
uses two passes instead. The first builds a fine-grained histogram per group and finds the band
(histogram bin) containing the target rank, called the *bracket*. The second processes only the
values in that bracket, about 1% of the rows. Both passes use map-side aggregation, so the raw
input is never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lead,
    log1p,
    signum,
    struct,
    when,
    width_bucket,
)

from callmetry.functions.aggregates import sum_partials
from callmetry.functions.nulls import all_not_null
from callmetry.operators.lookups import broadcast_if_small, estimate_size_in_bytes
from callmetry.sources.scratch import materialize

MAX_SORTED_VALUES = 1_000_000

_BANDS_PER_LOG_UNIT = 16
_BANDS_PER_BRACKET = 1024
_BRACKET = ("_low", "_high", "_position")


class _SearchState(NamedTuple):
    """Materialized groups, their size in bytes, and the row count of the largest open bracket."""

    groups: DataFrame
    size: int
    widest: int


def aggregate_with_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fraction: float,
    output_col: str,
    *,
    totals: Sequence[Column] = (),
    weight: str | None = None,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return one row per group with its keys, ``totals`` and the percentile as ``output_col``.

    The percentile is linearly interpolated over the n sorted non-null values at zero-based position
    ``fraction * (n - 1)``, or null if there are none. ``df`` is read twice, once eagerly.

    Args:
        keys: Grouping columns, which must not be null.
        totals: Aliased count and sum aggregates to compute during the first pass.
        weight: Optional column holding the frequency of each row's value. The default weight is 1.
        max_sorted_values: Maximum number of values a task may sort per group. Larger brackets
            are narrowed first, which does not affect the result.
    """
    value = col(value_col)
    occurrences = when(value.isNotNull(), col(weight) if weight else 1)
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    band_aggs = _band_aggregates(value, occurrences)
    bands = df.groupBy(*keys, band.alias("_band")).agg(*band_aggs, *totals)
    total_cols = bands.columns[len(bands.columns) - len(totals) :]

    position = fraction * (F.sum("_weight").over(Window.partitionBy(*keys)) - 1)
    state = _materialize_search_state(
        bands.withColumn("_position", position)
        .withColumn("_bracket", _bracket(keys))
        .groupBy(*keys)
        .agg(F.max("_bracket").alias("_bracket"), *sum_partials(bands, total_cols))
    )

    values = df.select(*keys, value.alias("_value"), occurrences.alias("_weight"))
    while state.widest > max_sorted_values:
        values = materialize(_get_values_in_brackets(values, state, keys))
        band = width_bucket("_value", "_low", "_high", _BANDS_PER_BRACKET)
        state = _materialize_search_state(
            _narrow_brackets(state.groups, values, keys, band)
        )
    values = _get_values_in_brackets(values, state, keys)
    resolved_df = _narrow_brackets(state.groups, values, keys, band=col("_value"))
    return resolved_df.select(
        *keys, *total_cols, col("_bracket._low").alias(output_col)
    )


def _band_aggregates(value: Column, weight: Column) -> list[Column]:
    return [
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        F.sum(weight).alias("_weight"),
        count(value).alias("_entries"),
    ]


def _bracket(keys: Sequence[str]) -> Column:
    """Return the bracket for the band containing ``_position``, or null for other bands.

    A bracket with equal bounds is closed, and that bound is the percentile. This happens when
    the band has a single distinct value or the position falls between two bands.
    """
    band_window = Window.partitionBy(*keys).orderBy("_low")
    offset = col("_position") - (F.sum("_weight").over(band_window) - col("_weight"))
    gap_fraction = offset - (col("_weight") - 1)
    gap = lead("_low").over(band_window) - col("_high")
    interpolated = when(gap_fraction > 0, col("_high") + gap_fraction * gap)
    bracket = struct(
        coalesce(interpolated, "_low").alias("_low"),
        coalesce(interpolated, "_high").alias("_high"),
        offset.alias("_position"),
        "_entries",
    )
    return when((offset >= 0) & (offset < col("_weight")), bracket)


def _is_bracket_open() -> Column:
    return col("_bracket._low") < col("_bracket._high")


def _materialize_search_state(groups: DataFrame) -> _SearchState:
    observation = Observation()
    max_entries = F.max(when(_is_bracket_open(), col("_bracket._entries"))).alias(
        "widest"
    )
    materialized_df = materialize(
        groups.observe(observation, estimate_size_in_bytes(groups), max_entries)
    )
    return _SearchState(
        materialized_df, observation.get["size"], observation.get["widest"] or 0
    )


def _get_values_in_brackets(
    values: DataFrame, state: _SearchState, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct values in each open bracket, with their weights and bracket fields."""
    brackets = state.groups.filter(_is_bracket_open()).select(*keys, "_bracket.*")
    return (
        values.select(*keys, "_value", "_weight")
        .join(broadcast_if_small(brackets, state.size), list(keys))
        .filter(col("_value").between(col("_low"), col("_high")))
        .groupBy(*keys, "_value")
        .agg(
            F.sum("_weight").alias("_weight"),
            *(F.max(field).alias(field) for field in _BRACKET),
        )
    )


def _narrow_brackets(
    groups: DataFrame, values: DataFrame, keys: Sequence[str], band: Column
) -> DataFrame:
    """Split each open bracket into bands and narrow it to the one containing the target rank."""
    band_aggs = _band_aggregates(col("_value"), col("_weight"))
    narrowed_df = (
        values.groupBy(*keys, band.alias("_band"))
        .agg(*band_aggs, F.max("_position").alias("_position"))
        .select(*keys, _bracket(keys).alias("_narrower"))
        .filter(all_not_null("_narrower"))
    )
    return (
        groups.join(narrowed_df, list(keys), "left")
        .withColumn("_bracket", coalesce("_narrower", "_bracket"))
        .drop("_narrower")
    )
