"""Customer health metrics for the account team.

All log rows are counted, including failed calls and duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_sub,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from callmetry.curated.calls import list_price
from callmetry.curated.model_metrics import prepare_daily_logs
from callmetry.functions import measures
from callmetry.functions.aggregates import stable_mean
from callmetry.functions.calendar import day_of, week_of
from callmetry.functions.nulls import is_true, or_unknown, zero_if_null, all_not_null
from callmetry.functions.numbers import percent
from callmetry.operators.lookups import computed_lookup
from callmetry.reports.whatif import HIGH_ERROR_RATE, LOW_CSAT

# A customer needs outreach when mean CSAT over the rolling window is below the threshold.
OUTREACH_WINDOW_DAYS = 7
OUTREACH_CSAT_THRESHOLD = 3.0

# Interactive use cases, and the number of lowest-latency models that count as fast.
LATENCY_SENSITIVE_USE_CASES = ("code_gen", "qa")
NUM_FAST_MODELS = 2


def aggregate_daily_customer_metrics(logs: DataFrame) -> DataFrame:
    """Compute call counts and partial CSAT aggregates per customer and active day."""
    return (
        logs.filter(all_not_null("customer_id", "timestamp"))
        .groupBy("customer_id", day_of("timestamp").alias("date"))
        .agg(measures.calls(), *measures.csat_partial_aggregates())
    )


def low_csat_outreach(
    logs: DataFrame, threshold: float = OUTREACH_CSAT_THRESHOLD
) -> DataFrame:
    """Compute each customer's CSAT over the seven calendar days ending on each active day.

    Rows with CSAT below ``threshold`` are flagged for outreach.
    """
    window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - OUTREACH_WINDOW_DAYS, 0)
    )
    rolling_metrics = aggregate_daily_customer_metrics(logs).select(
        "customer_id",
        "date",
        F.sum("calls").over(window).alias("calls_7d"),
        try_divide(F.sum("csat_sum").over(window), F.sum("ratings").over(window)).alias(
            "csat_7d"
        ),
    )
    return rolling_metrics.withColumn(
        "needs_outreach", is_true(col("csat_7d") < threshold)
    )


def weekly_account_report(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute weekly metrics by model for each customer with a profile.

    Includes the previous week's calls and CSAT, and the model's CSAT across all callers.
    """
    calls = prepare_daily_logs(logs).withColumn("week_start", week_of("date"))
    model_csat = calls.groupBy("week_start", "model").agg(
        avg("csat_score").alias("model_csat")
    )
    account_metrics = calls.groupBy("customer_id", "week_start", "model").agg(
        measures.calls(),
        measures.failures(),
        measures.spend(),
        avg("csat_score").alias("avg_csat"),
    )
    window = Window.partitionBy("customer_id", "model").orderBy("week_start")

    def lag_one_week(column_name: str) -> Column:
        is_consecutive = lag("week_start").over(window) == date_sub("week_start", 7)
        return when(is_consecutive, lag(column_name).over(window))

    previous_week_columns = {
        "previous_calls": zero_if_null(lag_one_week("calls")),
        "previous_csat": lag_one_week("avg_csat"),
    }
    return (
        account_metrics.join(profiles.select("customer_id"), "customer_id")
        .withColumns(previous_week_columns)
        .join(computed_lookup(model_csat), ["week_start", "model"])
        .select(*account_metrics.columns, *previous_week_columns, "model_csat")
    )


def churn_by_experience(customers: DataFrame) -> DataFrame:
    """Compute churn rates by plan, CSAT band and error rate band from the customer table."""
    csat = col("avg_csat")
    error_rate = col("error_rate")
    csat_band = (
        when(csat.isNull(), "none").when(csat < LOW_CSAT, "low").otherwise("good")
    )
    error_band = (
        when(error_rate.isNull(), "none")
        .when(error_rate > HIGH_ERROR_RATE, "high")
        .otherwise("normal")
    )
    return (
        customers.filter(col("is_churned").isin(0, 1))
        .groupBy(
            or_unknown("plan"),
            csat_band.alias("csat_band"),
            error_band.alias("error_band"),
        )
        .agg(count("*").alias("customers"), F.sum("is_churned").alias("churned"))
        .withColumn("churn_pct", percent("churned", "customers"))
    )


def get_fastest_models(catalog: DataFrame) -> DataFrame:
    """Return the catalogue models with the lowest nominal latency, regardless of usage."""
    return catalog.orderBy("avg_latency_ms", "model").limit(NUM_FAST_MODELS)


def find_routing_candidates(
    logs: DataFrame,
    catalog: DataFrame,
    use_cases: Sequence[str] = LATENCY_SENSITIVE_USE_CASES,
) -> DataFrame:
    """Find low-CSAT customers' latency-sensitive traffic on slow models and suggest a target model.

    Fast models are those with the lowest nominal latency. The target for each use case is the fast
    model with the highest mean CSAT for that use case across all callers.
    """
    fast_models = get_fastest_models(catalog)
    fast_flags = broadcast(fast_models.select("model", lit(True).alias("is_fast")))
    is_candidate = (
        isnotnull("model") & isnull("is_fast") & col("use_case").isin(*use_cases)
    )
    traffic = (
        logs.filter(all_not_null("customer_id"))
        .join(fast_flags, "model", "left")
        .groupBy("customer_id", when(is_candidate, col("use_case")).alias("use_case"))
        .agg(
            measures.calls(),
            stable_mean("latency_ms").alias("avg_latency_ms"),
            measures.spend(),
            zero_if_null(F.sum("total_tokens")).alias("tokens"),
            *measures.csat_partial_aggregates(),
        )
    )
    window = Window.partitionBy("customer_id")
    overall_csat = try_divide(
        F.sum("csat_sum").over(window), F.sum("ratings").over(window)
    )
    return (
        traffic.withColumn("overall_csat", overall_csat)
        .filter(col("overall_csat") < LOW_CSAT)
        .join(
            broadcast(_select_routing_targets(logs, fast_models, use_cases)), "use_case"
        )
        .select(
            "customer_id",
            "use_case",
            "calls",
            "avg_latency_ms",
            "spend_usd",
            "target_model",
            "target_latency_ms",
            list_price("cost_per_1k", "tokens").alias("target_cost_usd"),
        )
    )


def _select_routing_targets(
    logs: DataFrame, fast_models: DataFrame, use_cases: Sequence[str]
) -> DataFrame:
    """Return the highest-rated fast model for each use case, with its latency and list rate."""
    scores = (
        logs.filter(col("use_case").isin(*use_cases))
        .groupBy("use_case", "model")
        .agg(avg("csat_score").alias("score"))
    )
    rank_window = Window.partitionBy("use_case").orderBy(
        desc_nulls_last("score"), "model"
    )
    return (
        fast_models.withColumn("use_case", explode(lit(list(use_cases))))
        .join(scores, ["use_case", "model"], "left")
        .withColumn("choice", row_number().over(rank_window))
        .filter(col("choice") == 1)
        .select(
            "use_case",
            col("model").alias("target_model"),
            col("avg_latency_ms").alias("target_latency_ms"),
            "cost_per_1k",
        )
    )
