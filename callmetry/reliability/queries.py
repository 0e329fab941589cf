"""Entry points for running reliability analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from callmetry.curated.model_metrics import usecase_performance
from callmetry.reliability import anomalies, capacity, drift, errors, hotspots, latency
from callmetry.sources.inputs import read_catalog, read_logs, read_profiles


def hourly_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call volume, error rate and tail latency by model and hour of day."""
    return errors.hourly_error_profile(read_logs(spark, data_dir))


def error_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate error frequency, cost and CSAT by month, model and error type."""
    return errors.error_type_breakdown(read_logs(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive hours of high failure rates per model and count affected customers."""
    return errors.detect_error_incidents(read_logs(spark, data_dir))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage and exhaustion date of each model's five percent error budget."""
    return errors.error_budget_burn(read_logs(spark, data_dir))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures recovered by a retry on the same model or a fallback model."""
    return errors.summarize_retry_outcomes(read_logs(spark, data_dir))


def slow_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that exceed their model's daily p95 latency."""
    return latency.find_slow_calls(read_logs(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per model and day."""
    return capacity.compute_peak_concurrency(read_logs(spark, data_dir))


def latency_cost_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's call distribution by latency tier and cost bucket."""
    return latency.latency_cost_mix(read_logs(spark, data_dir))


def model_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the models on each use case's Pareto frontier of CSAT, latency and cost."""
    usecases = usecase_performance(read_logs(spark, data_dir))
    return latency.model_frontier(usecases, read_catalog(spark, data_dir))


def daily_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each model's daily latency, CSAT and error rate."""
    return anomalies.daily_metric_anomalies(read_logs(spark, data_dir))


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slices by month, model, use case and customer attributes with high failure rates."""
    return hotspots.failure_hotspots(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly distribution drift in each model's call sizes, latency, cost and CSAT."""
    return drift.model_drift(read_logs(spark, data_dir))
