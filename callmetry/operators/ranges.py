"""Sums over many overlapping ranges, without a range join.

A range join pairs each range with every point inside it. This module instead pre-aggregates points
into aligned spans of 1, 2, 4, ... positions, as in a segment tree. Each range is decomposed into at
most two spans per level and matched with an equi-join. Unlike subtracting prefix sums, this loses
no precision to large values outside the range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    explode,
    lit,
    log2,
    sequence,
    when,
)

from callmetry.functions.aggregates import sum_partials
from callmetry.functions.nulls import all_not_null
from callmetry.operators.lookups import computed_lookup

_MAX_LEVEL = 22
MAX_RANGE_LENGTH = 2**_MAX_LEVEL


def compute_range_totals(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each range, sum ``sum_cols`` over the points that match its keys and fall within it.

    Args:
        ranges: Distinct rows with ``keys`` and integer bounds ``start`` (inclusive) and ``end``
            (exclusive). Each length must be between 1 and :data:`MAX_RANGE_LENGTH`.
        points: Rows with ``keys``, the integer position ``at`` and ``sum_cols``.

    Totals are null for ranges that contain no points.
    """
    spans = (
        points.withColumn("_level", explode(sequence(lit(0), lit(_MAX_LEVEL))))
        .groupBy(*keys, "_level", _span_index(col("at")).alias("_span"))
        .agg(*sum_partials(points, sum_cols))
    )
    # At each level, spans in [start_span, end_span) lie fully within the range. The next level
    # covers them in pairs, leaving at most one unpaired span at each end.
    start_span = -_span_index(-col("start"))
    end_span = _span_index(col("end"))
    unpaired_spans = array(
        when((start_span < end_span) & (start_span.bitwiseAND(1) == 1), start_span),
        when((start_span < end_span) & (end_span.bitwiseAND(1) == 1), end_span - 1),
    )
    max_level = ceil(log2(col("end") - col("start"))).cast("int")
    return (
        ranges.withColumn("_level", explode(sequence(lit(0), max_level)))
        .withColumn("_span", explode(unpaired_spans))
        .filter(all_not_null("_span"))
        .join(computed_lookup(spans), [*keys, "_level", "_span"], "left")
        .groupBy(*ranges.columns)
        .agg(*sum_partials(spans, sum_cols))
    )


def _span_index(position: Column) -> Column:
    return call_function("shiftright", position.cast("long"), col("_level"))
