"""Find each model's heavy-hitter customers in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit

from callmetry.functions.nulls import all_not_null

# Sketch counters per possible heavy hitter. Bounds count error to a tenth of the share threshold.
_COUNTERS_PER_CANDIDATE = 40


def find_heavy_hitters(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers with at least ``min_share`` of a model's rows and estimate their calls.

    Each task keeps a frequent-items sketch per model, which avoids shuffling per-customer counts.
    The cutoff of 75% of ``min_share`` leaves ample margin for sketch error on both sides: all
    customers at or above ``min_share`` are included, and all below half of it are excluded.
    """
    max_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(_COUNTERS_PER_CANDIDATE / min_share)
    frequent_items = call_function(
        "approx_top_k", col("customer_id"), lit(max_candidates), lit(max_items_tracked)
    )
    customer_counts = inline("frequent").alias("customer_id", "estimated_calls")
    return (
        logs.filter(all_not_null("model", "customer_id"))
        .groupBy("model")
        .agg(count("*").alias("model_calls"), frequent_items.alias("frequent"))
        .select("model", customer_counts, "model_calls")
        .filter(col("estimated_calls") >= 0.75 * min_share * col("model_calls"))
    )
