"""Find combinations of month, model, use case and customer attributes with high failure rates."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    col,
    every,
    explode,
    grouping_id,
    isnull,
    when,
)

from callmetry.functions import measures
from callmetry.functions.aggregates import sum_partials, sum_by_keys
from callmetry.functions.calendar import month_label, month_of
from callmetry.functions.nulls import or_all, all_not_null
from callmetry.functions.numbers import percent
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.lookups import broadcast_if_small
from callmetry.sources.scratch import materialize

_CALL_ATTRIBUTES = ("month", "model", "use_case")
_CUSTOMER_ATTRIBUTES = ("plan", "region", "industry")
ATTRIBUTES = (*_CALL_ATTRIBUTES, *_CUSTOMER_ATTRIBUTES)


def failure_hotspots(
    logs: DataFrame,
    profiles: DataFrame,
    min_failures: int = 20,
    min_ratio: Fraction = Fraction(3, 2),
    max_conditions: int = 3,
) -> DataFrame:
    """Find slices whose failure rate is elevated relative to all of their parent slices.

    A *slice* filters on up to ``max_conditions`` attributes; each *parent* drops one condition.
    A hotspot has at least ``min_failures`` failures and at least ``min_ratio`` times the failure
    rate of every parent. Only distinct calls with an ``is_success`` of 0 or 1 are counted.
    """
    # Safe to filter early: a parent always has at least as many failures as its child slice.
    slices = _aggregate_slices(logs, profiles, max_conditions)
    slices = materialize(slices.filter(col("failures") >= min_failures))
    parents = slices.select(
        *(
            col(name).alias(f"parent_{name}")
            for name in (*ATTRIBUTES, "calls", "failures")
        )
    )
    join_conditions = [
        when(col("dropped") != name, col(name)).eqNullSafe(col(f"parent_{name}"))
        for name in ATTRIBUTES
    ]
    scaled_rate = (
        _multiply_as_decimal("failures", "parent_calls") * min_ratio.denominator
    )
    scaled_threshold = (
        _multiply_as_decimal("parent_failures", "calls") * min_ratio.numerator
    )
    slice_attributes = array_compact(
        array(*(when(all_not_null(name), name) for name in ATTRIBUTES))
    )
    return (
        slices.withColumn("dropped", explode(slice_attributes))
        .join(broadcast_if_small(parents), join_conditions)
        .groupBy(*slices.columns)
        .agg(
            every(scaled_rate >= scaled_threshold).alias("stands_out"),
            F.max(percent("parent_failures", "parent_calls")).alias("parent_rate_pct"),
        )
        .filter("stands_out")
        .select(
            array_join(slice_attributes, "+").alias("attributes"),
            *map(or_all, ATTRIBUTES),
            "calls",
            "failures",
            percent("failures", "calls").alias("error_rate_pct"),
            "parent_rate_pct",
        )
    )


def _aggregate_slices(
    logs: DataFrame, profiles: DataFrame, max_conditions: int
) -> DataFrame:
    """Count calls and failures per slice, plus a grand total. Rolled-up attributes are null.

    Calls are pre-aggregated by customer before the join, and by all attributes before the
    grouping sets expand them.
    """
    valid_logs = logs.filter(col("is_success").isin(0, 1)).withColumn(
        "month", month_of("timestamp")
    )
    base_counts = (
        deduplicate_calls(valid_logs, "customer_id", *_CALL_ATTRIBUTES, "is_success")
        .groupBy("customer_id", *_CALL_ATTRIBUTES)
        .agg(measures.calls(), measures.failures())
        .join(
            profiles.select("customer_id", *_CUSTOMER_ATTRIBUTES), "customer_id", "left"
        )
        .drop("customer_id")
        .transform(sum_by_keys(ATTRIBUTES))
        .withColumn("month", when(all_not_null("month"), month_label("month")))
    )
    grouping_sets = [
        list(keys)
        for n in range(max_conditions + 1)
        for keys in combinations(ATTRIBUTES, n)
    ]
    null_count = sum(isnull(name).cast("int") for name in ATTRIBUTES)
    return (
        base_counts.groupingSets(grouping_sets, *ATTRIBUTES)
        .agg(
            bit_count(grouping_id()).alias("open"),
            *sum_partials(base_counts, ["calls", "failures"]),
        )
        .filter(null_count == col("open"))
        .drop("open")
    )


def _multiply_as_decimal(left: str, right: str) -> Column:
    return col(left).cast("decimal(38,0)") * col(right)
