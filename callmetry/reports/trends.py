"""CSAT, error rate and call volume trends. Periods without data are not gap-filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, min_by, when

from callmetry.functions.aggregates import stable_mean, weighted_mean
from callmetry.functions.calendar import month_label, month_of
from callmetry.functions.nulls import zero_if_null
from callmetry.functions.numbers import percent_change, round_half_even

MONTHS_OF_YEAR = range(1, 13)


def csat_trend(daily: DataFrame) -> DataFrame:
    """Compute monthly call-weighted CSAT across all models, sorted by month (``yyyy-MM``)."""
    return (
        daily.groupBy(month_label("date").alias("month"))
        .agg(_weighted_csat())
        .orderBy("month")
    )


def csat_trend_by_model(daily: DataFrame) -> DataFrame:
    """Compute call-weighted CSAT by model and month start date."""
    return daily.groupBy(month_of("date").alias("month"), "model").agg(_weighted_csat())


def csat_trend_lift(trend: DataFrame) -> DataFrame:
    """Return one row with the change between the first and last months of :func:`csat_trend`."""
    endpoints = trend.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        min_by("weighted_csat", "month").alias("first_csat"),
        max_by("weighted_csat", "month").alias("last_csat"),
    )
    return endpoints.withColumn("lift_pct", percent_change("first_csat", "last_csat"))


def error_rate_heatmap(daily: DataFrame) -> DataFrame:
    """Pivot each model's mean daily error rate into the columns ``month_1`` to ``month_12``.

    Each calendar month is aggregated across years. Months without data default to 0.
    """

    def build_month_column(month: int) -> Column:
        error_rate = when(F.month("date") == month, col("error_rate_pct"))
        return zero_if_null(round_half_even(stable_mean(error_rate), 2)).alias(
            f"month_{month}"
        )

    return daily.groupBy("model").agg(*map(build_month_column, MONTHS_OF_YEAR))


def heatmap_of_months_with_facts(daily: DataFrame) -> DataFrame:
    """Return the report heatmap: a row per model and a numbered column per month with data."""
    months = sorted(daily.agg(collect_set(F.month("date"))).first()[0])
    month_cols = [col(f"month_{month}").alias(str(month)) for month in months]
    return error_rate_heatmap(daily).select("model", *month_cols).orderBy("model")


def daily_volume(daily: DataFrame) -> DataFrame:
    """Sum calls per day across all models."""
    return daily.groupBy("date").agg(F.sum("total_calls").alias("total_calls"))


def _weighted_csat() -> Column:
    return weighted_mean("avg_csat", "total_calls").alias("weighted_csat")
