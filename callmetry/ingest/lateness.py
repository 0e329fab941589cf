"""Profile late-arriving calls to show how long daily metrics keep changing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
)

from callmetry.functions import measures
from callmetry.functions.calendar import day_of, month_of
from callmetry.functions.nulls import all_not_null
from callmetry.functions.numbers import percent
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.key_ranges import compute_range_bounds, find_range_index


def late_call_profile(logs: DataFrame, neighbours: int = 10) -> DataFrame:
    """Count distinct calls by month and arrival delay in days.

    Logs have no arrival timestamp, but ids are assigned in delivery order. A call's arrival day is
    estimated as the median day over that call and ``neighbours`` rows on either side in id order,
    which is robust to a few late or misdated calls. ``complete_pct`` is the cumulative percentage
    of the month's calls that arrived within ``days_late`` days.

    The window is partitioned into ranges of about two million ids, so calls near a boundary have
    fewer neighbours. It never has more following than preceding rows, as that could make a call
    look late.
    """
    calls = deduplicate_calls(
        logs.filter(all_not_null("timestamp")), day_of("timestamp").alias("day")
    )
    calls = calls.withColumn(
        "range", find_range_index("log_id", compute_range_bounds(calls, "log_id"))
    )
    delivery_window = Window.partitionBy("range").orderBy("log_id")
    window_days = collect_list("day").over(
        delivery_window.rowsBetween(-neighbours, neighbours)
    )
    trimmed_days = F.slice(
        window_days,
        1,
        2 * least(row_number().over(delivery_window), lit(neighbours + 1)) - 1,
    )
    arrival_day = col("days")[shiftright(size("days") - 1, 1)]

    month_window = Window.partitionBy("month")
    cumulative_calls = F.sum("calls").over(month_window.orderBy("days_late"))
    return (
        calls.withColumn("days", sort_array(trimmed_days))
        .withColumn("days_late", greatest(datediff(arrival_day, "day"), lit(0)))
        .groupBy(month_of("day").alias("month"), "days_late")
        .agg(measures.calls())
        .withColumn(
            "complete_pct", percent(cumulative_calls, F.sum("calls").over(month_window))
        )
    )
