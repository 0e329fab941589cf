"""Validate reported experiment results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from callmetry.functions.numbers import percent_change
from callmetry.operators import scans
from callmetry.sources.scratch import materialize

HIGHER_IS_BETTER = ("csat",)
LOWER_IS_BETTER = ("latency", "cost", "error_rate")


def build_scorecard(
    experiments: DataFrame, significance_level: float = 0.05
) -> DataFrame:
    """Compute lift, direction and q-value, and validate the manually set ``significant`` flag."""
    metric, baseline, treatment = map(
        col, ("metric", "baseline_value", "treatment_value")
    )
    improved = when(metric.isin(*HIGHER_IS_BETTER), treatment > baseline).when(
        metric.isin(*LOWER_IS_BETTER), treatment < baseline
    )
    valid_p_value = when(col("p_value").between(0, 1), col("p_value"))
    flag_agrees = (col("significant") == 1) == (valid_p_value < significance_level)
    results = experiments.select(
        "experiment_id",
        "metric",
        percent_change(baseline, treatment).alias("lift_pct"),
        improved.alias("improved"),
        valid_p_value.alias("p_value"),
        flag_agrees.alias("flag_agrees"),
    )
    return _with_q_values(results).select(
        "experiment_id", "metric", "lift_pct", "improved", "q_value", "flag_agrees"
    )


def _with_q_values(results: DataFrame) -> DataFrame:
    """Adjust the p-values of each metric for multiple testing (Benjamini and Hochberg, 1995).

    With the m p-values in descending order, q is the running minimum of p * m / rank. Among tied
    p-values the first has the highest rank, so they all get its q-value.
    """
    keys = ["metric"]
    order_cols = ["largest_first", "experiment_id"]
    with_sort_key = results.withColumn("largest_first", -col("p_value"))
    has_p_value = isnotnull("p_value").cast("long")
    ranked = scans.scan(
        scans.with_even_blocks(with_sort_key, keys, order_cols),
        keys,
        order_cols,
        seen=scans.running_sum(has_p_value),
        tests=scans.group_sum(has_p_value),
    )
    rank = col("tests") - col("seen") + 1
    adjusted_p = col("p_value") * col("tests") / rank
    # Null p-values sort first, so the running minimum is still null for those rows.
    return scans.scan(
        materialize(ranked), keys, order_cols, q_value=scans.running_min(adjusted_p)
    )
