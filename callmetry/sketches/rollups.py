"""Percentile and distinct count rollups, merged from one sketch per day and model.

Exact percentiles and distinct counts are not additive across days, but sketches are mergeable. Each
takes at most a few dozen kilobytes, regardless of call volume. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from callmetry.curated.model_metrics import DAILY_KEYS, prepare_daily_logs
from callmetry.functions import measures
from callmetry.functions.calendar import month_label
from callmetry.functions.nulls import or_all, all_not_null

# A KLL sketch of this size has a rank error of at most 0.14% with 99% confidence.
LATENCY_SKETCH_SIZE = 2048

# A HyperLogLog sketch with 2**14 buckets has a standard error of about 0.8%.
CUSTOMER_SKETCH_LOG_SIZE = 14

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def build_latency_sketches(logs: DataFrame) -> DataFrame:
    """Aggregate calls with a non-null latency into a count and a KLL sketch per day and model."""
    sketch = kll_sketch_agg_double("latency_ms", LATENCY_SKETCH_SIZE).alias("sketch")
    with_latency = prepare_daily_logs(logs).filter(all_not_null("latency_ms"))
    return with_latency.groupBy(*DAILY_KEYS).agg(measures.calls(), sketch)


def estimate_latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate each model's latency percentiles per month (``yyyy-MM``) and for ``all`` time."""
    merged = (
        sketches.withColumn("period", month_label("date"))
        .groupingSets([["model", "period"], ["model"]], "model", "period")
        .agg(
            F.sum("calls").alias("calls"),
            kll_merge_agg_double("sketch", LATENCY_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in PERCENTILES.items()
    ]
    return merged.select("model", or_all("period"), "calls", *estimates)


def build_customer_sketches(logs: DataFrame) -> DataFrame:
    """Aggregate calls with a customer ID into a count and an HLL sketch per day and model."""
    sketch = hll_sketch_agg("customer_id", CUSTOMER_SKETCH_LOG_SIZE).alias("sketch")
    with_customer = prepare_daily_logs(logs).filter(all_not_null("customer_id"))
    return with_customer.groupBy(*DAILY_KEYS).agg(measures.calls(), sketch)


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by model and month, by model, by month and in total."""
    level = get(
        lit(["model_month", "model", "month", "total"]), grouping_id().cast("int")
    )
    return (
        sketches.withColumn("month", month_label("date"))
        .cube("model", "month")
        .agg(
            level.alias("level"),
            F.sum("calls").alias("calls"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"),
        )
        .select("level", or_all("model"), or_all("month"), "calls", "active_customers")
    )
