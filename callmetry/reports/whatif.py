"""What-if simulation of CSAT with faster routing and a fallback model on errors.

Results are projected from assumed uplifts. To estimate the uplifts from the logs instead, see
:mod:`callmetry.modelling.causal`.
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_samp,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from callmetry.functions.aggregates import stable_mean
from callmetry.functions.measures import MAX_CSAT_SCORE, MIN_CSAT_SCORE
from callmetry.functions.nulls import or_unknown
from callmetry.functions.numbers import clip, percent_change, round_half_even
from callmetry.operators.histograms import compute_density_histogram

WHATIF_TABLE = "csat_intervention_simulation"

# Exclusive thresholds for flagging customers with a low mean CSAT or high error rate (percent).
LOW_CSAT = 3.5
HIGH_ERROR_RATE = 5.0


@dataclass(frozen=True)
class UpliftAssumptions:
    """Each intervention's targeting threshold and CSAT uplift for targeted and other customers."""

    unrated_csat: float = 3.5
    low_csat: float = LOW_CSAT
    routing_uplift: float = 0.4
    routing_uplift_others: float = 0.1
    high_error_rate: float = HIGH_ERROR_RATE
    fallback_uplift: float = 0.3
    fallback_uplift_others: float = 0.05

    def routing(self) -> Column:
        """Return the CSAT uplift from faster routing, based on a customer's ``avg_csat``."""
        has_low_csat = col("avg_csat") < self.low_csat
        return when(has_low_csat, self.routing_uplift).otherwise(
            self.routing_uplift_others
        )

    def fallback(self) -> Column:
        """Return the CSAT uplift from a fallback model, based on a customer's ``error_rate``."""
        has_high_error_rate = col("error_rate") > self.high_error_rate
        return when(has_high_error_rate, self.fallback_uplift).otherwise(
            self.fallback_uplift_others
        )


def score_customers(
    customers: DataFrame, assumptions: UpliftAssumptions = UpliftAssumptions()
) -> DataFrame:
    """Add ``baseline_csat``, ``improved_csat`` and ``csat_lift_pct`` to the customer table.

    The smaller uplift applies when the CSAT or error rate is null, or when the ``error_rate``
    column is missing.
    """
    has_error_rate = "error_rate" in customers.columns
    fallback_uplift = (
        assumptions.fallback() if has_error_rate else assumptions.fallback_uplift_others
    )
    baseline = coalesce("avg_csat", lit(assumptions.unrated_csat))
    capped = least(
        baseline + assumptions.routing() + fallback_uplift, lit(MAX_CSAT_SCORE)
    )
    improved = round_half_even(capped, 3)
    return customers.withColumns(
        {
            "baseline_csat": baseline,
            "improved_csat": improved,
            "csat_lift_pct": round_half_even(percent_change(baseline, improved), 2),
        }
    )


def summarise(scores: DataFrame) -> DataFrame:
    """Return one row with the mean baseline and improved CSAT, and the lift between the means.

    The ``overall_`` metrics use raw scores; ``clipped_`` metrics clip them to the CSAT range first.
    """
    means = scores.agg(
        count("*").alias("customers"),
        stable_mean("baseline_csat").alias("overall_baseline"),
        stable_mean("improved_csat").alias("overall_improved"),
        stable_mean(_clip_score("baseline_csat")).alias("clipped_baseline"),
        stable_mean(_clip_score("improved_csat")).alias("clipped_improved"),
    )
    return means.select(
        "customers",
        "overall_baseline",
        "overall_improved",
        percent_change("overall_baseline", "overall_improved").alias("overall_lift"),
        "clipped_baseline",
        "clipped_improved",
        percent_change("clipped_baseline", "clipped_improved").alias("clipped_lift"),
    )


def score_histogram(scores: DataFrame, bins: int = 50) -> DataFrame:
    """Compute density histograms of clipped scores for the ``baseline`` and ``improved`` series."""
    unpivoted_scores = scores.select(
        _clip_score("baseline_csat").alias("baseline"),
        _clip_score("improved_csat").alias("improved"),
    ).unpivot([], None, "series", "score")
    return compute_density_histogram(unpivoted_scores, "series", "score", bins)


def lift_interval(
    scores: DataFrame, confidence: float = 0.95, min_customers: int = 30
) -> DataFrame:
    """Estimate each plan's lift and confidence interval, with customers as the sampling unit.

    The lift is a ratio of two means. Its standard error uses the delta method, which matches a
    customer-level bootstrap asymptotically but needs one aggregation instead of resampling.
    The interval is null for plans with fewer than ``min_customers`` customers.
    """
    baseline = col("baseline_csat")
    gain = col("improved_csat") - baseline
    plan_stats = scores.groupBy(or_unknown("plan")).agg(
        count("*").alias("customers"),
        percent_change(stable_mean(baseline), stable_mean("improved_csat")).alias(
            "lift_pct"
        ),
        stable_mean(baseline).alias("baseline_mean"),
        var_samp(baseline).alias("baseline_variance"),
        var_samp(gain).alias("gain_variance"),
        covar_samp(gain, baseline).alias("covariance"),
    )
    lift = col("lift_pct") / 100
    residual_variance = (
        col("gain_variance")
        - 2 * lift * col("covariance")
        + lift * lift * col("baseline_variance")
    )
    residual_std_error = sqrt(greatest(residual_variance, lit(0.0)) / col("customers"))
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    margin = when(
        col("customers") >= min_customers,
        100 * z_score * try_divide(residual_std_error, F.abs("baseline_mean")),
    )
    return plan_stats.select(
        "plan",
        "customers",
        "lift_pct",
        (col("lift_pct") - margin).alias("lift_low"),
        (col("lift_pct") + margin).alias("lift_high"),
    )


def _clip_score(score_col: str) -> Column:
    return clip(score_col, MIN_CSAT_SCORE, MAX_CSAT_SCORE)
