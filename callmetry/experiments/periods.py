"""Metric impact and overlap counts over each experiment's date range.

Only experiments with a model, a start date and a positive duration are included. Log metrics
include failed calls and duplicate rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
)

from callmetry.curated.model_metrics import prepare_daily_logs
from callmetry.functions.aggregates import stable_sum
from callmetry.functions.nulls import zero_if_null, all_not_null
from callmetry.operators.lookups import computed_lookup
from callmetry.operators.ranges import MAX_RANGE_LENGTH, compute_range_totals


def compute_window_impact(experiments: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute each experiment's metric from its model's logs, before and during the experiment.

    Both periods are as long as the experiment. The logs are scanned once and pre-aggregated by day.
    """
    metric_exprs = _metric_values()
    agg_exprs = [
        struct(
            lit(metric).alias("metric"),
            count(value).alias("calls"),
            stable_sum(value).alias("total"),
        )
        for metric, value in metric_exprs.items()
    ]
    daily_totals = (
        prepare_daily_logs(logs)
        .groupBy("model", unix_date("date").alias("at"))
        .agg(array(*agg_exprs).alias("sums"))
        .select("model", "at", inline("sums"))
    )
    offset = when(col("period") == "before", col("end") - col("start")).otherwise(0)
    periods = (
        _get_experiment_intervals(experiments)
        .filter(col("metric").isin(*metric_exprs))
        .withColumn("period", explode(lit(["before", "during"])))
        .withColumns({"start": col("start") - offset, "end": col("end") - offset})
    )

    def build_period_aggs(period: str) -> list[Column]:
        calls, total = (
            F.max(when(col("period") == period, col(name)))
            for name in ("calls", "total")
        )
        return [
            zero_if_null(calls).alias(f"calls_{period}"),
            try_divide(total, calls).alias(f"mean_{period}"),
        ]

    totals = compute_range_totals(
        periods, daily_totals, ["model", "metric"], ["calls", "total"]
    )
    return totals.groupBy("experiment_id").agg(
        *build_period_aggs("before"), *build_period_aggs("during")
    )


def count_overlapping_experiments(experiments: DataFrame) -> DataFrame:
    """Count each experiment's overlaps with others on the same model, and same model and metric.

    Uses running counts by day to avoid a pairwise self-join. An experiment's overlap count is the
    number of others that start before it ends, minus those that have ended by its start.
    """
    # Wrap the metric in a struct to make the join key null-safe.
    boundaries = _get_experiment_intervals(experiments).select(
        "experiment_id",
        "model",
        struct("metric").alias("topic"),
        posexplode(array("start", "end")).alias("is_end", "day"),
    )

    def build_overlap_terms(window: WindowSpec) -> Column:
        """Return the overlap count contributions of a start and of an end on each day."""
        day_window = window.orderBy("day")
        ended = F.sum("ends").over(day_window)
        started = F.sum("starts").over(
            day_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        return array(-ended, started - 1)

    join_keys = ["model", "topic", "day"]
    counts = (
        boundaries.groupBy(*join_keys)
        .agg(F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
        .select(
            *join_keys,
            build_overlap_terms(Window.partitionBy("model")).alias("of_model"),
            build_overlap_terms(Window.partitionBy("model", "topic")).alias(
                "of_metric"
            ),
        )
    )
    metric_term = when(isnotnull("topic.metric"), get("of_metric", "is_end")).otherwise(
        0
    )
    return (
        boundaries.join(computed_lookup(counts), join_keys)
        .groupBy("experiment_id", "model")
        .agg(
            F.sum(get("of_model", "is_end")).alias("model_overlaps"),
            F.sum(metric_term).alias("same_metric_overlaps"),
        )
    )


def _metric_values() -> dict[str, Column]:
    """Return the per-call expression for each metric that an experiment can target."""
    return {
        "latency": col("latency_ms"),
        "csat": col("csat_score").cast("double"),
        "cost": col("cost_usd"),
        "error_rate": (1.0 - col("is_success")) * 100,
    }


def _get_experiment_intervals(experiments: DataFrame) -> DataFrame:
    """Return each experiment's half-open interval ``[start, end)`` in days since the epoch."""
    start = unix_date("start_date").cast("long")
    # MAX_RANGE_LENGTH exceeds the full date range, so capping the duration does not affect results.
    end = start + least("duration_days", lit(MAX_RANGE_LENGTH))
    return (
        experiments.filter(all_not_null("model", "start_date"))
        .filter(col("duration_days") > 0)
        .select(
            "experiment_id", "model", "metric", start.alias("start"), end.alias("end")
        )
    )
