"""Detect month-over-month distribution drift in each model's calls, which averages can hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, struct

from callmetry.functions import measures
from callmetry.functions.calendar import month_of
from callmetry.functions.nulls import all_not_null
from callmetry.operators import scans
from callmetry.operators.adjacent_months import with_previous_month
from callmetry.operators.deduplication import deduplicate_calls

MEASURES = ("input_tokens", "output_tokens", "latency_ms", "cost_usd", "csat_score")

# Critical value of the Kolmogorov distribution at the 1% significance level.
CRITICAL_VALUE = 1.63


def model_drift(logs: DataFrame, critical_value: float = CRITICAL_VALUE) -> DataFrame:
    """Compute the exact month-over-month Kolmogorov-Smirnov distance per model and measure.

    ``shift_at`` is the smallest value at which the two empirical CDFs differ most, and ``drifted``
    indicates whether the difference is statistically significant. Calls are deduplicated and
    aggregated to counts per value, whose cumulative sums are also distributed across tasks.
    """
    valid_logs = logs.filter(all_not_null("timestamp", "model")).withColumn(
        "month", month_of("timestamp")
    )
    measure_cols = [col(name).cast("double") for name in MEASURES]
    group_keys = ["month", "model", "measure"]
    value_counts = (
        deduplicate_calls(valid_logs, "month", "model", *measure_cols)
        .unpivot(["month", "model"], list(MEASURES), "measure", "value")
        .filter(all_not_null("value"))
        .groupBy(*group_keys, "value")
        .agg(measures.calls())
    )
    paired_counts = with_previous_month(value_counts, ["model", "measure", "value"])
    cumulative_counts = scans.scan(
        scans.with_even_blocks(paired_counts, group_keys, ["value"]),
        group_keys,
        ["value"],
        n=scans.group_sum(col("calls")),
        m=scans.group_sum(col("previous_calls")),
        n_below=scans.running_sum(col("calls")),
        m_below=scans.running_sum(col("previous_calls")),
    )
    # Scale both CDFs by the common denominator n * m so they can be compared exactly.
    n, m = (col(name).cast("decimal(38,0)") for name in "nm")
    scaled_cdf_diff = F.abs(col("n_below") * m - col("m_below") * n)
    denominator = col("n").cast("double") * col("m")
    distance = F.abs("widest.order").cast("double") / denominator
    drift_threshold = critical_value * sqrt((col("n") + col("m")) / denominator)
    return (
        cumulative_counts.filter(denominator > 0)
        .groupBy(*group_keys, "n", "m")
        .agg(F.min(struct((-scaled_cdf_diff).alias("order"), "value")).alias("widest"))
        .select(
            *group_keys,
            col("n").alias("calls"),
            col("m").alias("previous_calls"),
            distance.alias("distance"),
            col("widest.value").alias("shift_at"),
            (distance > drift_threshold).alias("drifted"),
        )
    )
