"""Detect daily model metric anomalies against a rolling baseline. Logs are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, unix_date, when

from callmetry.curated.model_metrics import DAILY_KEYS, prepare_daily_logs
from callmetry.functions.aggregates import stable_mean
from callmetry.functions.nulls import is_true, all_not_null

# Baselines with a standard deviation this small are effectively constant and cannot flag anomalies.
_ZERO_SPREAD_TOLERANCE = 1e-9


def daily_metric_anomalies(
    logs: DataFrame, history_days: int = 28, min_days: int = 7, z_threshold: float = 3.0
) -> DataFrame:
    """Compare each model's daily latency, CSAT and error rate with its rolling baseline.

    A value is an anomaly if it is more than ``z_threshold`` standard deviations from the mean of
    the preceding ``history_days`` calendar days, at least ``min_days`` of which must have a value.
    """
    daily_metrics = (
        prepare_daily_logs(logs)
        .groupBy(*DAILY_KEYS)
        .agg(
            stable_mean("latency_ms").alias("latency"),
            avg("csat_score").alias("csat"),
            ((1 - avg("is_success")) * 100).alias("error_rate"),
        )
        .unpivot(list(DAILY_KEYS), None, "metric", "value")
        .filter(all_not_null("value"))
    )
    history_window = (
        Window.partitionBy("model", "metric")
        .orderBy(unix_date("date"))
        .rangeBetween(-history_days, -1)
    )
    day_count = count("value").over(history_window)
    baseline_df = daily_metrics.withColumns(
        {
            "history_days": day_count,
            "history_mean": when(
                day_count >= min_days, avg("value").over(history_window)
            ),
            "history_stddev": when(
                day_count >= min_days, stddev_samp("value").over(history_window)
            ),
        }
    )
    stddev = col("history_stddev")
    exceeds_threshold = F.abs(col("value") - col("history_mean")) > z_threshold * stddev
    return baseline_df.withColumn(
        "is_anomaly", is_true((stddev > _ZERO_SPREAD_TOLERANCE) & exceeds_threshold)
    )
