"""Predict customer churn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnull,
    lit,
    log1p,
    pmod,
    sqrt,
)

from callmetry.functions import measures
from callmetry.functions.calendar import day_of
from callmetry.functions.nulls import zero_if_null
from callmetry.functions.numbers import clip
from callmetry.modelling.logistic import fit_logistic_regression, one_hot_encode_plan
from callmetry.sources.scratch import materialize

# Smoothing prior: shrink low-volume customers towards a typical score and a zero failure rate by
# adding this many pseudo-observations.
_PRIOR_SCORE = 4.0
_PRIOR_CALLS = 5


def predict_churn_risk(
    logs: DataFrame, profiles: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Predict a churn probability for every profile from its plan and usage.

    Customers whose ID is divisible by ``holdout_modulus`` are flagged as ``held_out``. They are
    scored but excluded from training, so they can be used for evaluation.
    """
    logs_with_day = logs.withColumn("day", day_of("timestamp"))
    usage = logs_with_day.groupBy("customer_id").agg(
        measures.calls(),
        measures.failures(),
        *measures.csat_partial_aggregates(),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    features = _build_features()
    is_holdout = pmod("customer_id", holdout_modulus) == 0
    customers = materialize(
        profiles.join(usage, "customer_id", "left")
        .withColumn("today", logs_with_day.agg(F.max("day")).scalar())
        .withColumns(features)
        .select("customer_id", "is_churned", is_holdout.alias("held_out"), *features)
    )
    training_data = customers.filter(
        ~col("held_out") & col("is_churned").isin(0, 1)
    ).withColumns({"label": col("is_churned"), "weight": lit(1)})
    probability = fit_logistic_regression(training_data, list(features)).alias(
        "churn_probability"
    )
    return customers.select("customer_id", "is_churned", "held_out", probability)


def _build_features() -> dict[str, Column]:
    call_count = zero_if_null("calls")
    idle_days = zero_if_null(datediff("today", "last_day"))
    calls_per_day = call_count / (zero_if_null(datediff("last_day", "first_day")) + 30)
    smoothed_csat = (zero_if_null("csat_sum") + _PRIOR_SCORE * _PRIOR_CALLS) / (
        zero_if_null("ratings") + _PRIOR_CALLS
    )
    return {
        "never_called": isnull("last_day").cast("double"),
        "volume": log1p(call_count),
        "idleness": sqrt(idle_days),
        "calls_missed": log1p(idle_days * calls_per_day),
        "satisfaction": clip(
            smoothed_csat, measures.MIN_CSAT_SCORE, measures.MAX_CSAT_SCORE
        ),
        "failure_share": zero_if_null("failures") / (call_count + _PRIOR_CALLS),
        "tenure": log1p(greatest(datediff("today", "signup_date"), lit(0))),
        "tenure_unknown": isnull("signup_date").cast("double"),
        **one_hot_encode_plan(),
    }
