"""Per-call feature enrichment and pricing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, month, try_add, try_divide, weekofyear

from callmetry.functions.calendar import day_of
from callmetry.functions.numbers import as_column, bucketize, round_half_even
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.lookups import broadcast_if_small

# Inclusive upper bound of each bucket: USD per call for cost, milliseconds for latency.
COST_BUCKETS = {"micro": 0.001, "low": 0.01, "medium": 0.1, "high": math.inf}
LATENCY_TIERS = {"fast": 300.0, "normal": 1000.0, "slow": 3000.0, "timeout": math.inf}


def cost_bucket() -> Column:
    """Return the cost bucket of a call."""
    return bucketize("cost_usd", COST_BUCKETS)


def latency_tier() -> Column:
    """Return the latency tier of a call; the ``timeout`` tier is independent of ``error_type``."""
    return bucketize("latency_ms", LATENCY_TIERS)


def token_efficiency() -> Column:
    """Return the ratio of output tokens to total tokens."""
    return try_divide("output_tokens", "total_tokens")


def with_list_rate(calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the model's ``cost_per_1k``, which is null for models missing from the catalog."""
    return calls.join(
        broadcast_if_small(catalog.select("model", "cost_per_1k")), "model", "left"
    )


def list_price(cost_per_1k: Column | str, tokens: Column | str) -> Column:
    """Return the cost of ``tokens`` at the given rate per 1,000 tokens."""
    return as_column(cost_per_1k) * as_column(tokens) / 1000


def enrich_logs(logs: DataFrame) -> DataFrame:
    """Add date parts, the cost bucket, the latency tier and token efficiency to every row."""
    day = day_of("timestamp")
    return logs.withColumns(
        {
            "date": day,
            "hour": hour("timestamp"),
            "week": weekofyear(day),
            "month": month(day),
            "cost_bucket": cost_bucket(),
            "latency_tier": latency_tier(),
            "token_efficiency": round_half_even(token_efficiency(), 4),
        }
    )


def price_calls(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the list price and the logged cost of each deduplicated call.

    The token total and the success flag are derived from the raw fields, since the logged ones
    may be wrong. Failed calls are charged too. Models missing from the catalog get a null price.
    """
    calls = deduplicate_calls(
        logs,
        "model",
        try_add("input_tokens", "output_tokens").alias("total_tokens"),
        col("error_type").isNull().cast("long").alias("is_success"),
        col("cost_usd").alias("logged_cost_usd"),
    )
    return with_list_rate(calls, catalog).select(
        "log_id",
        "model",
        "total_tokens",
        "is_success",
        round_half_even(list_price("cost_per_1k", "total_tokens"), 6).alias("cost_usd"),
        "logged_cost_usd",
    )
