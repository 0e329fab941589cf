"""Billing and budget utilisation. Calls are deduplicated so that each is charged only once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, rint, when

from callmetry.curated.calls import list_price, with_list_rate
from callmetry.functions import measures
from callmetry.functions.calendar import day_of, month_of
from callmetry.functions.nulls import or_unknown, zero_if_null, all_not_null
from callmetry.functions.numbers import MICROS_PER_DOLLAR, to_micro_dollars, percent
from callmetry.operators.deduplication import deduplicate_calls


def billing_lines(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate actual charges and list-price cost by customer, month and model.

    Calls with no token total, or whose model is not in the catalogue, count as ``unpriced_calls``.
    """
    calls = deduplicate_calls(
        logs.filter(all_not_null("customer_id", "timestamp")),
        "customer_id",
        month_of("timestamp").alias("month"),
        "model",
        "total_tokens",
        "cost_usd",
    )
    priced_tokens = when(all_not_null("cost_per_1k"), col("total_tokens"))
    return (
        with_list_rate(calls, catalog)
        .groupBy("customer_id", "month", or_unknown("model"))
        .agg(
            measures.calls(),
            zero_if_null(F.sum("total_tokens")).alias("total_tokens"),
            measures.spend().alias("charged_usd"),
            zero_if_null(list_price(F.max("cost_per_1k"), F.sum(priced_tokens))).alias(
                "list_usd"
            ),
            count_if(priced_tokens.isNull()).alias("unpriced_calls"),
        )
    )


def is_over_budget(spend_micros: Column) -> Column:
    """Return whether micro-dollar spend exceeds ``monthly_budget_usd``, or null if no budget."""
    return spend_micros > rint(col("monthly_budget_usd") * MICROS_PER_DOLLAR)


def compute_budget_utilisation(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute monthly budget utilisation and the first over-budget date per profiled customer."""
    calls = deduplicate_calls(
        logs.filter(all_not_null("customer_id", "timestamp")),
        "customer_id",
        day_of("timestamp").alias("date"),
        to_micro_dollars("cost_usd").alias("micros"),
    )
    daily_spend = calls.groupBy("customer_id", "date").agg(
        F.sum("micros").alias("micros")
    )
    running_spend = F.sum("micros").over(
        Window.partitionBy("customer_id", "month").orderBy("date")
    )
    spend = F.sum("micros") / MICROS_PER_DOLLAR
    budget = F.max("monthly_budget_usd")
    return (
        daily_spend.join(
            profiles.select("customer_id", "monthly_budget_usd"), "customer_id"
        )
        .withColumn("month", month_of("date"))
        .withColumn("exceeded", is_over_budget(running_spend))
        .groupBy("customer_id", "month")
        .agg(
            spend.alias("spend_usd"),
            budget.alias("monthly_budget_usd"),
            when(budget > 0, percent(spend, budget)).alias("utilisation_pct"),
            F.min(when(col("exceeded"), col("date"))).alias("exceeded_on"),
        )
    )
