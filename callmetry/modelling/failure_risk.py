"""Predict a call's failure probability using only features available before it runs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, greatest, lit, log2

from callmetry.functions import measures
from callmetry.functions.calendar import HOUR, MINUTE, day_of, time_bucket
from callmetry.functions.nulls import zero_if_null, all_not_null
from callmetry.functions.numbers import clip, round_half_even
from callmetry.modelling import TRAINING_END
from callmetry.modelling.logistic import fit_logistic_regression, one_hot_encode_plan
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.lookups import computed_lookup, left_join_skewed
from callmetry.sources.scratch import materialize

# A call's features use its model's history only up to the start of the call's time slot.
_SLOT_DURATION = 15 * MINUTE

# Failure rates are smoothed with a prior weighted as this many pseudo-observations.
_PRIOR_RATE = 0.03
_PRIOR_CALLS = 20

# Long prompts overflow the context. Risk may rise with each doubling from 2**10 to 2**16 tokens.
_PROMPT_LOG2_THRESHOLDS = range(10, 16)


def predict_failure_risk(
    logs: DataFrame, profiles: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Score calls on or after ``training_end`` with a model trained on earlier calls.

    Failures cluster in incidents, so the strongest features are the model's failure rates over the
    trailing one and six hours. The others are its long-run rate, the prompt size and the plan.
    """
    columns = ("timestamp", "customer_id", "model", "input_tokens", "is_success")
    calls = materialize(
        deduplicate_calls(logs.filter(all_not_null("timestamp")), *columns)
    )
    calls = calls.withColumn("slot", time_bucket("timestamp", _SLOT_DURATION))
    features = _build_features()
    calls_with_features = (
        left_join_skewed(calls, profiles.select("customer_id", "plan"), ["customer_id"])
        .join(
            computed_lookup(_compute_historical_failure_rates(calls)),
            ["model", "slot"],
            "left",
        )
        .withColumns(features)
    )
    is_training = day_of("timestamp") < training_end
    # The features are low-cardinality, so any call volume aggregates to a small weighted dataset.
    training_data = (
        calls_with_features.filter(is_training & col("is_success").isin(0, 1))
        .groupBy(*features, (1 - col("is_success")).alias("label"))
        .agg(count("*").alias("weight"))
    )
    probability = fit_logistic_regression(materialize(training_data), list(features))
    return calls_with_features.filter(~is_training).select(
        "log_id", "is_success", probability.alias("failure_probability")
    )


def _compute_historical_failure_rates(calls: DataFrame) -> DataFrame:
    """Compute each model's failure rates as of the start of each slot in which it has calls."""
    model_window = Window.partitionBy("model").orderBy("slot")

    def compute_smoothed_rate(
        lookback: timedelta | None, prior: Column | float
    ) -> Column:
        start = -(lookback // _SLOT_DURATION) if lookback else Window.unboundedPreceding
        failure_count, outcome_count = (
            zero_if_null(F.sum(name).over(model_window.rangeBetween(start, -1)))
            for name in ("failures", "known")
        )
        return (failure_count + prior * _PRIOR_CALLS) / (outcome_count + _PRIOR_CALLS)

    long_run_rate = compute_smoothed_rate(None, _PRIOR_RATE)
    return (
        calls.groupBy("model", "slot")
        .agg(measures.failures(), count("is_success").alias("known"))
        .select(
            "model",
            "slot",
            long_run_rate.alias("long_run"),
            compute_smoothed_rate(HOUR, long_run_rate).alias("past_hour"),
            compute_smoothed_rate(6 * HOUR, long_run_rate).alias("past_six_hours"),
        )
    )


def _build_features() -> dict[str, Column]:
    log2_tokens = floor(2 * log2(greatest("input_tokens", lit(1)))) / 2
    return {
        **{
            name: round_half_even(coalesce(name, lit(_PRIOR_RATE)), 2)
            for name in ("long_run", "past_hour", "past_six_hours")
        },
        **{
            f"prompt_over_{power}": clip(log2_tokens - power, 0, 1)
            for power in _PROMPT_LOG2_THRESHOLDS
        },
        **one_hot_encode_plan(),
    }
