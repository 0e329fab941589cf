"""Model performance fact tables by day, week and use case.

Failed calls and duplicate rows are included. Rows with a null grouping key are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, extract, lit, try_divide, weekofyear

from callmetry.functions import measures
from callmetry.functions.aggregates import stable_sum
from callmetry.functions.calendar import day_of
from callmetry.functions.nulls import zero_if_null, all_not_null
from callmetry.functions.numbers import percent, round_half_even
from callmetry.operators.percentiles import aggregate_with_percentile

DAILY_KEYS = ("date", "model")
USECASE_KEYS = ("use_case", "model")

# The log columns from which the daily and weekly metrics are computed.
METRIC_INPUT_COLUMNS = (
    "timestamp",
    "model",
    "total_tokens",
    "latency_ms",
    "cost_usd",
    "csat_score",
    "is_success",
)

# Maps each use-case average to its source column and sum function.
_USECASE_MEANS = {
    "avg_input_tokens": ("input_tokens", F.sum),
    "avg_output_tokens": ("output_tokens", F.sum),
    "avg_latency_ms": ("latency_ms", stable_sum),
    "avg_cost_usd": ("cost_usd", stable_sum),
    "avg_csat": ("csat_score", F.sum),
    "success_rate": ("is_success", F.sum),
}


def prepare_daily_logs(logs: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp or model, and add a ``date`` column."""
    return logs.filter(all_not_null("timestamp", "model")).withColumn(
        "date", day_of("timestamp")
    )


def call_aggregates() -> list[Column]:
    """Return the additive counts and sums from which the model metrics are derived."""
    return [
        count("*").alias("total_calls"),
        F.sum("is_success").alias("success_calls"),
        F.sum("total_tokens").alias("total_tokens"),
        stable_sum("latency_ms").alias("latency_sum"),
        count("latency_ms").alias("timed_calls"),
        stable_sum("cost_usd").alias("cost_sum"),
        *measures.csat_partial_aggregates(),
    ]


def aggregate_with_p95_latency(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``agg_exprs`` grouped by ``keys`` and add the exact, unrounded ``p95_latency_ms``."""
    return aggregate_with_percentile(
        df, keys, "latency_ms", 0.95, "p95_latency_ms", totals=agg_exprs, weight=weight
    )


def compute_metrics_from_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive the published, rounded metrics from :func:`call_aggregates` and the p95 latency.

    A call with a null success flag counts as an error.
    """
    successes = zero_if_null("success_calls")
    error_rate = percent(col("total_calls") - successes.cast("double"), "total_calls")
    return totals.select(
        *keys,
        "total_calls",
        successes.alias("success_calls"),
        zero_if_null("total_tokens").alias("total_tokens"),
        round_half_even(try_divide("latency_sum", "timed_calls"), 3).alias(
            "avg_latency_ms"
        ),
        round_half_even("p95_latency_ms", 3).alias("p95_latency_ms"),
        round_half_even(zero_if_null("cost_sum"), 3).alias("total_cost_usd"),
        round_half_even(try_divide("csat_sum", "ratings"), 3).alias("avg_csat"),
        round_half_even(error_rate, 2).alias("error_rate_pct"),
    )


def daily_model_metrics(logs: DataFrame) -> DataFrame:
    """Compute calls, tokens, mean and p95 latency, cost, CSAT and error rate by day and model."""
    totals = aggregate_with_p95_latency(
        prepare_daily_logs(logs), DAILY_KEYS, call_aggregates()
    )
    return compute_metrics_from_totals(totals, DAILY_KEYS)


def compute_daily_model_averages(logs: DataFrame) -> DataFrame:
    """Compute :func:`daily_model_metrics` without the p95, avoiding a second scan of the logs."""
    totals = prepare_daily_logs(logs).groupBy(*DAILY_KEYS).agg(*call_aggregates())
    with_null_p95 = totals.withColumn("p95_latency_ms", lit(None))
    return compute_metrics_from_totals(with_null_p95, DAILY_KEYS).drop("p95_latency_ms")


def weekly_model_metrics(logs: DataFrame) -> DataFrame:
    """Compute model metrics by ISO year and week from raw logs, as a p95 cannot be rolled up."""
    keys = ("iso_year", "week", "model")
    logs_with_week = prepare_daily_logs(logs).withColumns(
        {"iso_year": extract(lit("YEAROFWEEK"), "date"), "week": weekofyear("date")}
    )
    return compute_metrics_from_totals(
        aggregate_with_p95_latency(logs_with_week, keys, call_aggregates()), keys
    )


def usecase_performance(logs: DataFrame) -> DataFrame:
    """Compute mean tokens, latency, cost, CSAT and success rate by use case and model."""
    return compute_usecase_metrics_from_totals(aggregate_usecase_totals(logs))


def aggregate_usecase_totals(logs: DataFrame, *period_cols: Column) -> DataFrame:
    """Compute partial counts and sums by use case, model and any ``period_cols``."""
    agg_exprs = []
    for name, (source_col, sum_fn) in _USECASE_MEANS.items():
        total = sum_fn(col(source_col).cast("double"))
        agg_exprs += [
            total.alias(f"{name}_sum"),
            count(source_col).alias(f"{name}_count"),
        ]
    valid_logs = logs.filter(all_not_null(*USECASE_KEYS))
    return valid_logs.groupBy(*period_cols, *USECASE_KEYS).agg(
        measures.calls(), *agg_exprs
    )


def compute_usecase_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_usecase_totals` across periods and compute the rounded means."""
    mean_exprs = [
        round_half_even(
            try_divide(sum_fn(f"{name}_sum"), F.sum(f"{name}_count")), 4
        ).alias(name)
        for name, (_, sum_fn) in _USECASE_MEANS.items()
    ]
    return totals.groupBy(*USECASE_KEYS).agg(F.sum("calls").alias("calls"), *mean_exprs)
