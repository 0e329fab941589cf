"""Regression analysis of the factors that affect a call's CSAT score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from callmetry.functions.measures import is_valid_csat
from callmetry.functions.nulls import all_not_null
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.least_squares import fit_least_squares


def fit_csat_regression(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Regress CSAT on latency (seconds), failure and tokens (thousands) per catalogue model."""
    has_required_fields = all_not_null("model", "latency_ms", "total_tokens")
    valid_logs = logs.filter(
        has_required_fields & is_valid_csat() & col("is_success").isin(0, 1)
    )
    calls = deduplicate_calls(
        valid_logs, "model", "csat_score", "latency_ms", "is_success", "total_tokens"
    )
    features = {
        "per_second": col("latency_ms") / 1000,
        "per_failure": 1 - col("is_success"),
        "per_1k_tokens": col("total_tokens") / 1000,
    }
    fits = fit_least_squares(calls, ["model"], col("csat_score"), features)
    return fits.join(catalog.select("model"), "model").withColumnRenamed(
        "rows", "calls"
    )
