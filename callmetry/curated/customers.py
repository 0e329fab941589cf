"""Usage per customer, including failed calls and duplicate rows.

Calls are first pre-aggregated by customer, model and use case (``tallies``). Even the largest
customer has only a few dozen of these partial aggregates. They provide the totals, favourite
model and top use case from a single scan, and can be merged across batches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from callmetry.functions import measures
from callmetry.functions.aggregates import sum_partials, stable_sum
from callmetry.functions.nulls import zero_if_null, all_not_null
from callmetry.functions.numbers import round_half_even
from callmetry.operators.ranking import most_frequent

USAGE_AGGREGATE_KEYS = ("customer_id", "model", "use_case")


def usage_tallies(logs: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate usage and the minimum ``log_id`` by customer, model, use case and any periods."""
    return (
        logs.filter(all_not_null("customer_id"))
        # min() on a string forces a sort aggregate, fastest with a high-cardinality first key.
        .groupBy(*USAGE_AGGREGATE_KEYS, *period_cols).agg(
            F.min("log_id").alias("first_log_id"),
            measures.calls(),
            F.sum("total_tokens").alias("total_tokens"),
            measures.spend(),
            *measures.csat_partial_aggregates(),
            F.sum(col("is_success").cast("double")).alias("success_sum"),
            count("is_success").alias("flagged_calls"),
        )
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates from multiple batches by customer, model and use case."""
    sum_exprs = sum_partials(
        tallies, tallies.drop(*USAGE_AGGREGATE_KEYS, "first_log_id").columns
    )
    return tallies.groupBy(*USAGE_AGGREGATE_KEYS).agg(
        F.min("first_log_id").alias("first_log_id"), *sum_exprs
    )


def compute_usage_from_aggregates(tallies: DataFrame) -> DataFrame:
    """Compute each customer's totals, CSAT, error rate, favourite model and top use case.

    Ties for favourite model and top use case are broken by the lowest ``log_id``.
    """
    call_count_exprs = {
        f"{dimension}_calls": F.sum("calls").over(
            Window.partitionBy("customer_id", dimension)
        )
        for dimension in ("model", "use_case")
    }
    success_rate = try_divide(F.sum("success_sum"), F.sum("flagged_calls"))
    return (
        # One shuffle by customer serves both windows, the aggregate and a join to the profiles.
        tallies.repartition("customer_id")
        .withColumns(call_count_exprs)
        .groupBy("customer_id")
        .agg(
            F.sum("calls").alias("total_calls"),
            zero_if_null(F.sum("total_tokens")).alias("total_tokens"),
            round_half_even(stable_sum("spend_usd"), 3).alias("total_spend_usd"),
            *_experience_columns(measures.pooled_csat(), success_rate),
            most_frequent("model", "model_calls", "first_log_id").alias(
                "favourite_model"
            ),
            most_frequent("use_case", "use_case_calls", "first_log_id").alias(
                "top_use_case"
            ),
        )
    )


def join_profiles_with_usage(profiles: DataFrame, usage: DataFrame) -> DataFrame:
    """Left join profiles to usage, rounding spend to cents. Usage with no profile is dropped."""
    return profiles.join(usage, "customer_id", "left").withColumns(
        {
            "total_calls": zero_if_null("total_calls"),
            "total_tokens": zero_if_null("total_tokens"),
            "total_spend_usd": round_half_even(zero_if_null("total_spend_usd"), 2),
        }
    )


def build_customer_usage(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the customer usage table for all profiles, including those without calls."""
    return join_profiles_with_usage(
        profiles, compute_usage_from_aggregates(usage_tallies(logs))
    )


def build_customer_experience(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add only ``avg_csat`` and ``error_rate`` to the profiles, skipping pre-aggregation."""
    agg_exprs = _experience_columns(avg("csat_score"), avg("is_success"))
    return profiles.join(
        logs.groupBy("customer_id").agg(*agg_exprs), "customer_id", "left"
    )


def usage_by_customer(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute usage per customer; ``has_profile`` is false for those the customer table omits."""
    usage = compute_usage_from_aggregates(usage_tallies(logs))
    profile_flags = profiles.select("customer_id", lit(True).alias("has_profile"))
    return profile_flags.join(usage, "customer_id", "right").fillna(
        {"has_profile": False}
    )


def _experience_columns(avg_csat: Column, success_rate: Column) -> list[Column]:
    return [
        round_half_even(avg_csat, 3).alias("avg_csat"),
        round_half_even((1 - success_rate) * 100, 3).alias("error_rate"),
    ]
