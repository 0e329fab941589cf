"""Predict call latency as a baseline for routing and slowdown detection."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    lit,
    log,
    log2,
    try_subtract,
    when,
)

from callmetry.curated.model_metrics import prepare_daily_logs
from callmetry.functions import measures
from callmetry.functions.nulls import zero_if_null
from callmetry.modelling import TRAINING_END
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.lookups import broadcast_if_small, estimate_size_in_bytes
from callmetry.sources.scratch import materialize

# Effects are fitted in order. Each is its group's mean residual after the preceding effects.
_EFFECTS = {
    "model_effect": ["model"],
    "size_effect": ["size"],
    "joint_effect": ["model", "size"],
}

# Shrink each effect towards zero by adding this many zero-residual pseudo-observations per group.
_PRIOR_CALLS = 2

_DEFAULT_LATENCY_MS = 1000.0


def predict_latency(logs: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Predict latency for successful calls on or after ``training_end``, training on earlier ones.

    Latency is modelled as a baseline multiplied by factors for the model, the output length and
    their interaction. The factors are fitted on the log scale, which approximates the median and
    is robust to outliers. No factor is applied for an unseen model or output length.
    """
    valid_logs = prepare_daily_logs(logs).filter(
        (col("is_success") == 1) & (col("latency_ms") > 0)
    )
    calls = deduplicate_calls(
        valid_logs, "date", "model", "latency_ms", _output_size_bucket().alias("size")
    )
    is_training = col("date") < training_end
    group_stats = materialize(
        calls.filter(is_training)
        .groupBy("model", "size")
        .agg(measures.calls(), F.sum(log("latency_ms")).alias("log_sum"))
    )
    mean_log_latency = F.sum("log_sum") / F.sum("calls")
    intercept, lookup_size = group_stats.agg(
        mean_log_latency, estimate_size_in_bytes(group_stats)
    ).first()
    prediction = lit(math.log(_DEFAULT_LATENCY_MS) if intercept is None else intercept)

    scored = calls.filter(~is_training)
    for name, keys in _EFFECTS.items():
        window = Window.partitionBy(*keys)
        residual_sum = F.sum(col("log_sum") - col("calls") * prediction).over(window)
        group_stats = group_stats.withColumn(
            name, residual_sum / (F.sum("calls").over(window) + _PRIOR_CALLS)
        )
        effects = group_stats.groupBy(*keys).agg(F.max(name).alias(name))
        scored = scored.join(broadcast_if_small(effects, lookup_size), keys, "left")
        prediction += zero_if_null(name)
    return scored.select(
        "log_id", "model", "latency_ms", exp(prediction).alias("expected_latency_ms")
    )


def _output_size_bucket() -> Column:
    """Bucket the output token count in log2 steps of 0.5, using -1 if unknown or non-positive."""
    tokens = coalesce("output_tokens", try_subtract("total_tokens", "input_tokens"))
    return when(tokens > 0, floor(2 * log2(tokens))).otherwise(-1)
