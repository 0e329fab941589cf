"""Forecast each model's daily call volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from callmetry.curated.model_metrics import DAILY_KEYS, prepare_daily_logs
from callmetry.functions import measures
from callmetry.functions.nulls import zero_if_null, all_not_null
from callmetry.functions.numbers import clip
from callmetry.sources.scratch import materialize

# Clip outliers (holidays, spikes) to within this many mean absolute errors of an initial fit.
_ERROR_MULTIPLIER = 2


def forecast_volume(
    logs: DataFrame,
    catalog: DataFrame,
    end_date: date | None = None,
    horizon_days: int = 28,
    half_life_days: float = 84,
) -> DataFrame:
    """Forecast each catalogue model's daily calls for the ``horizon_days`` ending on ``end_date``.

    ``end_date`` defaults to the last date in the logs, which backtests the forecast against
    actuals; pass a later date to forecast ahead. Training uses all days before the horizon, padded
    to at least ``horizon_days``. Days without calls count as 0, and weights decay exponentially
    with a half-life of ``half_life_days``.

    The forecast is a day-of-week seasonality shared by all models, times a linear trend per model.
    """
    daily_counts = materialize(
        prepare_daily_logs(logs)
        .groupBy(*DAILY_KEYS)
        .agg(measures.calls())
        .join(catalog.select("model"), "model")
    )
    min_date, max_date = daily_counts.agg(F.min("date"), F.max("date")).first()
    horizon_end = end_date or max_date
    history_days = max(
        horizon_days,
        (horizon_end - min_date).days + 1 - horizon_days if min_date else 0,
    )

    # Day 0 is the first day of the horizon, so training days have negative indices.
    day = col("day")
    actual = col("actual_calls")
    fitted = col("forecast_calls")
    day_indices = sequence(lit(-history_days), lit(horizon_days - 1))
    grid = (
        catalog.select("model", explode(day_indices).alias("day"))
        .withColumn(
            "date", date_add(lit(horizon_end).cast("date"), day - (horizon_days - 1))
        )
        .filter(all_not_null("date"))
        .join(daily_counts, list(DAILY_KEYS), "left")
        .withColumn("actual_calls", zero_if_null("calls"))
        .withColumn("weight", when(day < 0, F.pow(2.0, day / half_life_days)))
    )
    max_error = _ERROR_MULTIPLIER * _recency_weighted_mean(
        F.abs(actual - fitted), Window.partitionBy("model")
    )
    clipped = _add_fitted_forecast(grid, actual).withColumn(
        "usual", clip(actual, fitted - max_error, fitted + max_error)
    )
    return (
        _add_fitted_forecast(clipped, col("usual"))
        .filter(day >= 0)
        .select("model", "date", actual, fitted)
    )


def _add_fitted_forecast(grid: DataFrame, call_count: Column) -> DataFrame:
    """Set ``forecast_calls`` to the weighted least-squares fit of ``call_count``."""
    model_window = Window.partitionBy("model")
    level = col("level")
    offset = col("offset")
    valid_day = when(level.isNotNull(), col("day"))
    slope = try_divide(
        _recency_weighted_mean(offset * level, model_window),
        _recency_weighted_mean(offset * valid_day, model_window),
    )
    trend = _recency_weighted_mean(level, model_window) + zero_if_null(slope) * offset
    return (
        grid.withColumn(
            "pattern",
            _recency_weighted_mean(call_count, Window.partitionBy(weekday("date"))),
        )
        .withColumn("level", try_divide(call_count, "pattern"))
        .withColumn(
            "offset", col("day") - _recency_weighted_mean(valid_day, model_window)
        )
        .withColumn("forecast_calls", greatest(trend * col("pattern"), lit(0.0)))
    )


def _recency_weighted_mean(value: Column, window: WindowSpec) -> Column:
    weight = when(value.isNotNull(), col("weight"))
    return try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))
