"""Estimate the causal effects of faster routing and fallback, replacing the what-if assumptions.

A naive comparison of fast and slow calls is confounded by which customers use which model. Calls
are therefore compared only within a *stratum*: the same customer, use case and month. This controls
for rater bias, task difficulty and drift over time. The estimate is causal provided that no other
confounder determines which calls are fast and which fail within a stratum.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from callmetry.accounts.health import LATENCY_SENSITIVE_USE_CASES, get_fastest_models
from callmetry.curated.calls import LATENCY_TIERS
from callmetry.curated.customers import build_customer_experience
from callmetry.functions.calendar import month_of
from callmetry.functions.measures import is_valid_csat
from callmetry.functions.nulls import or_all, or_unknown, zero_if_null, all_not_null
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.reliability.errors import summarize_retry_outcomes
from callmetry.reports.whatif import UpliftAssumptions
from callmetry.sources.scratch import materialize

ROUTING = "routing"
SPEED = "speed"
FALLBACK = "fallback"


def estimate_intervention_effects(
    logs: DataFrame, profiles: DataFrame, catalog: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Return each intervention's measured and assumed uplift, by plan and for ``all`` plans.

    ``routing`` moves latency-sensitive calls to the catalogue's two fastest models. Its effect
    includes any loss in response quality, so it can be negative. ``speed`` isolates the effect of
    latency, as if the same model served those calls within a second. ``fallback`` retries a failed
    call on another model, at the success rate observed for such retries in the logs.

    Columns:
        customers: Number of customers with a profile and rated calls.
        effect_per_call: CSAT points gained per treated call.
        effect_low, effect_high: Confidence interval, with standard errors clustered by customer.
        reach_pct: Mean percentage of a customer's calls that the intervention would affect.
        measured_uplift: Effect times reach, which is the gain in a customer's mean CSAT.
        assumed_uplift: Uplift that the what-if analysis assumes for the same customers.
    """
    fast_models = [row.model for row in get_fastest_models(catalog).collect()]
    keys = ("customer_id", "timestamp", "model", "use_case")
    outcomes = ("latency_ms", "is_success", "csat_score")
    calls = materialize(
        deduplicate_calls(logs.filter(all_not_null(*keys)), *keys, *outcomes)
    )
    fallback_success = _fallback_success_rate(calls)
    assumptions = UpliftAssumptions()
    is_fallback = col("intervention") == FALLBACK
    success_rate = when(is_fallback, fallback_success).otherwise(1.0)
    gain, weight = col("gain"), col("weight")
    plan_stats = (
        _compute_customer_contrasts(calls, fast_models)
        .join(build_customer_experience(logs, profiles), "customer_id")
        .withColumn("plan", or_unknown("plan"))
        .withColumn(
            "assumed",
            when(is_fallback, assumptions.fallback()).otherwise(assumptions.routing()),
        )
        .withColumn("reach", col("untreated_share") * success_rate)
        .groupingSets(
            [["intervention", "plan"], ["intervention"]], "intervention", "plan"
        )
        .agg(
            count("*").alias("customers"),
            try_divide(F.sum(gain), F.sum(weight)).alias("effect"),
            count_if(weight > 0).alias("clusters"),
            F.sum(weight).alias("weight"),
            F.sum(gain * gain).alias("gain_squares"),
            F.sum(gain * weight).alias("products"),
            F.sum(weight * weight).alias("weight_squares"),
            avg("reach").alias("reach"),
            avg("assumed").alias("assumed_uplift"),
        )
    )
    effect = col("effect")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * _clustered_standard_error()
    return plan_stats.select(
        "intervention",
        or_all("plan"),
        "customers",
        effect.alias("effect_per_call"),
        (effect - margin).alias("effect_low"),
        (effect + margin).alias("effect_high"),
        (col("reach") * 100).alias("reach_pct"),
        (col("reach") * effect).alias("measured_uplift"),
        "assumed_uplift",
    )


def _compute_customer_contrasts(calls: DataFrame, fast_models: list[str]) -> DataFrame:
    """Sum the weighted within-stratum contrasts for each customer and intervention.

    A stratum's contrast is the mean score of its treated calls minus that of its untreated
    calls. It is weighted by n1 * n0 / (n1 + n0), as in a regression with stratum fixed effects.
    """
    valid_calls = calls.filter(is_valid_csat() & col("is_success").isin(0, 1))
    stratum_keys = ["customer_id", "use_case", "month"]
    treated = col("treated")
    treated_score, untreated_score = (
        when(in_group, col("csat_score")) for in_group in (treated, ~treated)
    )
    weight = try_divide(count(treated_score), count(treated)) * count(untreated_score)
    return (
        valid_calls.withColumn("month", month_of("timestamp"))
        .select(
            *stratum_keys,
            "csat_score",
            inline(_build_treatment_indicators(fast_models))
        )
        .groupBy(*stratum_keys, "intervention", "same_model")
        .agg(
            count("*").alias("calls"),
            count(untreated_score).alias("untreated"),
            zero_if_null(weight).alias("weight"),
            zero_if_null(weight * (avg(treated_score) - avg(untreated_score))).alias(
                "gain"
            ),
        )
        .groupBy("customer_id", "intervention")
        .agg(
            F.sum("gain").alias("gain"),
            F.sum("weight").alias("weight"),
            (F.sum("untreated") / F.sum("calls")).alias("untreated_share"),
        )
    )


def _build_treatment_indicators(fast_models: list[str]) -> Column:
    """Build a treatment indicator for each intervention, null where the call is not eligible.

    Speed and success are compared only among calls to the same model.
    """

    def build_indicator(
        intervention: str, treated: Column, model_key: Column
    ) -> Column:
        return struct(
            lit(intervention).alias("intervention"),
            treated.alias("treated"),
            model_key.alias("same_model"),
        )

    model = col("model")
    succeeded = col("is_success") == 1
    is_latency_sensitive = col("use_case").isin(*LATENCY_SENSITIVE_USE_CASES)
    is_low_latency = col("latency_ms") <= LATENCY_TIERS["normal"]
    return array(
        build_indicator(
            ROUTING, when(is_latency_sensitive, model.isin(fast_models)), lit(None)
        ),
        build_indicator(
            SPEED, when(is_latency_sensitive & succeeded, is_low_latency), model
        ),
        build_indicator(FALLBACK, succeeded, model),
    )


def _clustered_standard_error() -> Column:
    """Return the cluster-robust standard error of ``effect``, from per-customer residuals."""
    effect = col("effect")
    num_clusters = col("clusters")
    squared_residuals = (
        col("gain_squares")
        - 2 * effect * col("products")
        + effect * effect * col("weight_squares")
    )
    corrected_sum = greatest(squared_residuals, lit(0.0)) * try_divide(
        num_clusters, num_clusters - 1
    )
    return try_divide(sqrt(corrected_sum), "weight")


def _fallback_success_rate(calls: DataFrame) -> float | None:
    """Return the success rate of retries on another model, or None if there are none."""
    rate = try_divide(F.sum("fallback_recovered"), F.sum("fallback_retries"))
    return summarize_retry_outcomes(calls, has_copies=False).agg(rate).first()[0]
