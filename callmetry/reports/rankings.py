"""Rankings of models, use cases and customers. Ties are broken by ascending name or ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from callmetry.functions.aggregates import (
    correlation,
    stable_mean,
    stable_sum,
    weighted_mean,
)
from callmetry.functions.numbers import round_half_even
from callmetry.operators.ranking import with_position


def model_leaderboard(
    daily: DataFrame, *, rank_before_rounding: bool = False
) -> DataFrame:
    """Rank models by CSAT, weighting each day equally regardless of call volume.

    The report ranks by the displayed, rounded score. The chart sets ``rank_before_rounding``,
    which can distinguish models with the same rounded score.
    """
    metrics = {
        "avg_latency_ms": stable_mean("avg_latency_ms"),
        "avg_csat": stable_mean("avg_csat"),
        "total_cost_usd": stable_sum("total_cost_usd"),
        "avg_error_rate_pct": stable_mean("error_rate_pct"),
    }
    summary = daily.groupBy("model").agg(
        F.sum("total_calls").alias("total_calls"),
        *(round_half_even(metric, 3).alias(name) for name, metric in metrics.items()),
        metrics["avg_csat"].alias("exact_csat"),
    )
    sort_col = "exact_csat" if rank_before_rounding else "avg_csat"
    return with_position(summary, desc_nulls_last(sort_col), "model").drop("exact_csat")


def latency_csat_correlation(daily: DataFrame) -> DataFrame:
    """Rank models by the Pearson correlation of daily latency and CSAT, in ascending order."""
    corr_col = "pearson_corr_latency_csat"
    pearson = round_half_even(correlation("avg_latency_ms", "avg_csat"), 4)
    by_model = daily.groupBy("model").agg(pearson.alias(corr_col))
    return with_position(by_model, asc_nulls_last(corr_col), "model")


def compute_usecase_scores(usecases: DataFrame) -> DataFrame:
    """Compute unrounded, call-weighted CSAT per use case across models."""
    weighted_csat = weighted_mean("avg_csat", "calls").alias("weighted_csat")
    return usecases.groupBy("use_case").agg(weighted_csat)


def csat_by_usecase(usecases: DataFrame) -> DataFrame:
    """Rank use cases by rounded CSAT."""
    scores = compute_usecase_scores(usecases)
    rounded = scores.withColumn("weighted_csat", round_half_even("weighted_csat", 3))
    return with_position(rounded, desc_nulls_last("weighted_csat"), "use_case")


def sort_usecases_by_csat(usecases: DataFrame) -> DataFrame:
    """Sort use cases by ascending unrounded CSAT to match the bar chart order."""
    return with_position(
        compute_usecase_scores(usecases), asc_nulls_last("weighted_csat"), "use_case"
    )


def top_customers_by_spend(customers: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by spend without a full sort of the customer table."""
    sort_keys = (desc("total_spend_usd"), "customer_id")
    report_df = customers.select(
        "customer_id",
        "company",
        "industry",
        "plan",
        "total_calls",
        "total_spend_usd",
        "avg_csat",
        "favourite_model",
    )
    return with_position(report_df.orderBy(*sort_keys).limit(n), *sort_keys)
