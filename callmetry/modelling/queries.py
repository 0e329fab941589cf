"""Queries that each fit a model on a data directory and return its estimates or predictions."""

from pyspark.sql import DataFrame, SparkSession

from callmetry.modelling import (
    causal,
    churn,
    expected_latency,
    failure_risk,
    forecast,
    ratings,
    satisfaction,
    segments,
    unusual_behaviour,
)
from callmetry.sources.inputs import (
    read_all_traffic,
    read_catalog,
    read_input,
    read_logs,
    read_profiles,
)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn risk for every customer, holding out 20% of the labels from training."""
    return churn.predict_churn_risk(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )


def call_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure risk for each call after the training period, from request-time features."""
    return failure_risk.predict_failure_risk(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )


def latency_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict latency for each call after the training period, from its model and output size."""
    return expected_latency.predict_latency(read_logs(spark, data_dir))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's forecast and actual daily calls for the last four weeks of the logs."""
    return forecast.forecast_volume(
        read_logs(spark, data_dir), read_catalog(spark, data_dir)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by their use case mix."""
    return segments.segment_customers(read_logs(spark, data_dir))


def adjusted_model_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's CSAT, adjusted for its customers' rater bias."""
    return ratings.adjusted_csat(
        read_logs(spark, data_dir), read_catalog(spark, data_dir)
    )


def model_preference_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model strengths from pairwise comparisons among customers who rated both models."""
    return ratings.preference_ranking(
        read_logs(spark, data_dir), read_catalog(spark, data_dir)
    )


def model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's rating of each model and recommend the best one."""
    return ratings.recommendations(
        read_logs(spark, data_dir), read_catalog(spark, data_dir)
    )


def csat_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of latency, failure and call size on CSAT for each model."""
    return satisfaction.fit_csat_regression(
        read_logs(spark, data_dir), read_catalog(spark, data_dir)
    )


def routing_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the measured uplift of faster routing and fallback with the what-if assumptions."""
    logs = read_logs(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    return causal.estimate_intervention_effects(
        logs, profiles, read_catalog(spark, data_dir)
    )


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's most anomalous week, flagging possible abuse or a faulty client."""
    logs = read_logs(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    return unusual_behaviour.detect_unusual_accounts(logs, profiles)


def account_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's most anomalous week and review status, over direct and partner calls."""
    traffic = read_all_traffic(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    accounts = unusual_behaviour.detect_unusual_accounts(traffic, profiles)
    return unusual_behaviour.build_review_queue(
        accounts, read_input(spark, data_dir, "account_reviews")
    )
