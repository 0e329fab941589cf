"""Tail latency analysis and trade-offs between latency, cost and CSAT.

Metrics are computed over all input rows, including failed calls and duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, size, struct

from callmetry.curated.calls import cost_bucket, latency_tier, token_efficiency
from callmetry.curated.model_metrics import (
    DAILY_KEYS,
    prepare_daily_logs,
    aggregate_with_p95_latency,
)
from callmetry.functions import measures
from callmetry.functions.nulls import or_unknown, all_not_null
from callmetry.functions.numbers import percent
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.operators.lookups import computed_lookup


def find_slow_calls(logs: DataFrame) -> DataFrame:
    """Return distinct calls with latency strictly above the p95 for their date and model."""
    valid_logs = prepare_daily_logs(logs).filter(all_not_null("latency_ms"))
    thresholds = computed_lookup(aggregate_with_p95_latency(valid_logs, DAILY_KEYS))
    slow_calls = valid_logs.join(thresholds, list(DAILY_KEYS)).filter(
        col("latency_ms") > col("p95_latency_ms")
    )
    return deduplicate_calls(
        slow_calls, *DAILY_KEYS, "customer_id", "latency_ms", "p95_latency_ms"
    )


def latency_cost_mix(logs: DataFrame) -> DataFrame:
    """Compute each model's call distribution by latency tier and cost bucket."""
    model_calls = F.sum(count("*")).over(Window.partitionBy("model"))
    return (
        logs.filter(all_not_null("model"))
        .withColumns({"latency_tier": latency_tier(), "cost_bucket": cost_bucket()})
        .groupBy("model", or_unknown("latency_tier"), or_unknown("cost_bucket"))
        .agg(
            measures.calls(),
            percent(count("*"), model_calls).alias("share_pct"),
            avg("csat_score").alias("avg_csat"),
            avg(token_efficiency()).alias("avg_token_efficiency"),
        )
    )


def model_frontier(usecases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag the catalog models on each use case's Pareto frontier of CSAT, latency and cost.

    A model dominates another if it is no worse on all three metrics and better on at least one.
    Joining to the catalog bounds the size of the competitor array collected for each row.
    """
    metric_cols = ("avg_csat", "avg_latency_ms", "avg_cost_usd")

    def dominates_current_model(competitor: Column) -> Column:
        return (
            (competitor["avg_csat"] >= col("avg_csat"))
            & (competitor["avg_latency_ms"] <= col("avg_latency_ms"))
            & (competitor["avg_cost_usd"] <= col("avg_cost_usd"))
            & (competitor != struct(*metric_cols))
        )

    competitors = collect_list(struct(*metric_cols)).over(
        Window.partitionBy("use_case")
    )
    return (
        usecases.join(catalog.select("model"), "model")
        .filter(all_not_null(*metric_cols))
        .select("use_case", "model", *metric_cols, competitors.alias("rivals"))
        .withColumn(
            "beaten_by", size(F.filter("rivals", dominates_current_model)).cast("long")
        )
        .withColumn("on_frontier", col("beaten_by") == 0)
        .drop("rivals")
    )
