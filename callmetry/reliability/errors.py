"""Error analysis by model: timing, error types, affected customers and retry outcomes.

The hourly profile and error type breakdown include duplicate rows; the rest deduplicate calls.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    row_number,
    struct,
    when,
)

from callmetry.curated.model_metrics import (
    prepare_daily_logs,
    aggregate_with_p95_latency,
)
from callmetry.functions import measures
from callmetry.functions.aggregates import sum_partials
from callmetry.functions.calendar import (
    HOUR,
    MINUTE,
    month_of,
    time_bucket,
    time_bucket_start,
)
from callmetry.functions.nulls import all_not_null
from callmetry.functions.numbers import percent
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.histograms import fill_missing_cells
from callmetry.operators.lookups import computed_lookup
from callmetry.operators.neighbours import Timeline
from callmetry.schemas import ERROR_TYPES

RETRY_WINDOW = MINUTE


def hourly_error_profile(logs: DataFrame) -> DataFrame:
    """Compute call volume, error rate and exact p95 latency per model for all 24 hours of day."""
    prepared_logs = prepare_daily_logs(logs).withColumn("hour", hour("timestamp"))
    hourly = aggregate_with_p95_latency(
        prepared_logs, ["model", "hour"], [measures.calls(), measures.failures()]
    )
    return (
        fill_missing_cells(hourly, ["model"], "hour", 24)
        .fillna(0, subset=["calls", "failures"])
        .withColumn("error_rate_pct", percent("failures", "calls"))
        .select(
            "model", "hour", "calls", "failures", "error_rate_pct", "p95_latency_ms"
        )
    )


def error_type_breakdown(logs: DataFrame) -> DataFrame:
    """Aggregate error frequency, cost and CSAT by month, model and error type.

    Unrecognised error types are grouped as ``other``.
    """
    error_type = col("error_type")
    error_kind = when(error_type.isin(*ERROR_TYPES), error_type).when(
        error_type.isNotNull(), "other"
    )
    by_error_kind = (
        prepare_daily_logs(logs)
        .groupBy(
            month_of("date").alias("month"), "model", error_kind.alias("error_kind")
        )
        .agg(
            measures.calls(),
            # Non-error rows only contribute to the total, so avoid shuffling their customer IDs.
            count_distinct(when(error_type.isNotNull(), col("customer_id"))).alias(
                "customers"
            ),
            measures.spend(),
            avg("csat_score").alias("avg_csat"),
        )
    )
    total_calls = F.sum("calls").over(Window.partitionBy("month", "model"))
    return by_error_kind.select(
        "month",
        "model",
        "error_kind",
        col("calls").alias("errors"),
        percent("calls", total_calls).alias("rate_pct"),
        "customers",
        col("spend_usd").alias("wasted_cost_usd"),
        "avg_csat",
    ).filter(all_not_null("error_kind"))


def detect_error_incidents(
    logs: DataFrame, min_calls: int = 5, min_failure_pct: int = 20
) -> DataFrame:
    """Group each model's consecutive degraded hours into incidents and count affected customers.

    A clock hour is degraded if it has at least ``min_calls`` distinct calls and at least
    ``min_failure_pct`` percent of them fail. Only customers with a failed call are counted.
    """
    prepared_logs = prepare_daily_logs(logs).withColumn(
        "hour", time_bucket("timestamp", HOUR)
    )
    calls = col("calls")
    failures = col("failures")
    # Gaps and islands: hour minus row number is constant across consecutive degraded hours.
    island_id = col("hour") - row_number().over(
        Window.partitionBy("model").orderBy("hour")
    )
    incident_window = Window.partitionBy("model", "run")
    degraded_hours = (
        deduplicate_calls(prepared_logs, "model", "hour", "is_success")
        .groupBy("model", "hour")
        .agg(measures.calls(), measures.failures())
        .filter((calls >= min_calls) & (failures * 100 >= calls * min_failure_pct))
        .withColumn("run", island_id)
        .select(
            "model",
            "hour",
            time_bucket_start(F.min("hour").over(incident_window), HOUR).alias(
                "started_at"
            ),
            time_bucket_start(F.max("hour").over(incident_window) + 1, HOUR).alias(
                "ended_at"
            ),
            F.sum(calls).over(incident_window).alias("calls"),
            F.sum(failures).over(incident_window).alias("failures"),
        )
    )
    return (
        prepared_logs.filter(measures.is_failure())
        .join(computed_lookup(degraded_hours), ["model", "hour"])
        .groupBy(*degraded_hours.drop("hour").columns)
        .agg(count_distinct("customer_id").alias("customers_hit"))
    )


def error_budget_burn(logs: DataFrame, allowed_error_pct: float = 5.0) -> DataFrame:
    """Compute each model's monthly error budget usage and the date it was exhausted.

    The budget is ``allowed_error_pct`` percent of the month's distinct calls.
    """
    daily = (
        deduplicate_calls(prepare_daily_logs(logs), "date", "model", "is_success")
        .groupBy("date", "model")
        .agg(measures.calls(), measures.failures())
        .withColumn("month", month_of("date"))
    )
    month_window = Window.partitionBy("month", "model")
    cumulative_failures = F.sum("failures").over(month_window.orderBy("date"))
    is_over_budget = (
        cumulative_failures * 100
        > F.sum("calls").over(month_window) * allowed_error_pct
    )
    budget = F.sum("calls") * allowed_error_pct / 100
    return (
        daily.withColumn("overdrawn", is_over_budget)
        .groupBy("month", "model")
        .agg(
            *sum_partials(daily, ["calls", "failures"]),
            percent(F.sum("failures"), budget).alias("budget_used_pct"),
            F.min(when(col("overdrawn"), col("date"))).alias("exhausted_on"),
        )
    )


def match_failures_to_retries(
    logs: DataFrame, retry_window: timedelta = RETRY_WINDOW, *, has_copies: bool = True
) -> DataFrame:
    """Return failed calls with a ``retry`` struct of the retry's ``model`` and ``is_success``.

    A retry is the next call for the same customer and use case, if it starts within
    ``retry_window``. Pass ``has_copies=False`` for deduplicated input to avoid a shuffle.
    """
    caller_keys = ["customer_id", "use_case"]
    valid_logs = logs.filter(all_not_null(*caller_keys, "timestamp", "model"))
    calls = valid_logs.select(
        "log_id", *caller_keys, "timestamp", "model", "is_success"
    )
    calls = calls.distinct() if has_copies else calls
    timeline = Timeline(caller_keys, "timestamp", "log_id", reach=retry_window)
    outcome = struct("model", "is_success")
    with_retries = timeline.with_next(
        calls, outcome, "retry", crowded=timeline.is_crowded(valid_logs)
    )
    return with_retries.filter(measures.is_failure())


def summarize_retry_outcomes(
    logs: DataFrame, retry_window: timedelta = RETRY_WINDOW, *, has_copies: bool = True
) -> DataFrame:
    """Count retries and recovered failures per model, split into same-model and fallback."""
    is_same_model = col("retry.model") == col("model")
    is_recovered = col("retry.is_success") == 1
    return (
        match_failures_to_retries(logs, retry_window, has_copies=has_copies)
        .groupBy("model")
        .agg(
            count("*").alias("failures"),
            count_if(is_same_model).alias("same_model_retries"),
            count_if(is_same_model & is_recovered).alias("same_model_recovered"),
            count_if(~is_same_model).alias("fallback_retries"),
            count_if(~is_same_model & is_recovered).alias("fallback_recovered"),
            percent(count_if(is_recovered), count("*")).alias("error_reduction_pct"),
        )
    )
