"""Customer plan and budget history.

A profile is the initial state and has no start time. Updates are applied in ``changed_at`` order.
If a customer has several at the same timestamp, only the one with the highest ``update_id`` is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    equal_null,
    isnull,
    least,
    lit,
    struct,
    when,
)

from callmetry.functions import measures
from callmetry.functions.aggregates import stable_sum
from callmetry.functions.calendar import month_of
from callmetry.functions.nulls import or_unknown, all_not_null
from callmetry.maintenance.change_feeds import is_deletion
from callmetry.operators import scans
from callmetry.operators.deduplication import deduplicate_calls, get_latest_per_key
from callmetry.operators.lookups import left_join_skewed
from callmetry.sources.scratch import materialize

_CUSTOMER_KEY = ["customer_id"]


def build_plan_history(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a customer's plan and budget.

    ``valid_from`` is null for the initial profile version. ``valid_to`` is exclusive, and null for
    the current version. A deletion closes a version without opening a new one. Updates that change
    neither plan nor budget are ignored.
    """
    states = scans.with_even_blocks(
        _build_plan_states(profiles, updates), _CUSTOMER_KEY, ["at"]
    )
    lagged = scans.scan(
        states, _CUSTOMER_KEY, ["at"], earlier=scans.lag_value(col("terms"))
    )
    changes = materialize(
        lagged.filter(~equal_null("terms", "earlier")).drop("earlier")
    )
    versions = scans.scan(
        changes,
        _CUSTOMER_KEY,
        ["at"],
        version=scans.running_sum(col("terms.exists").cast("int")),
        valid_to=scans.lead_value(col("at")),
    )
    return versions.filter(col("terms.exists")).select(
        "customer_id",
        col("version").cast("int"),
        "terms.plan",
        "terms.monthly_budget_usd",
        col("at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def compute_spend_by_plan(
    logs: DataFrame, profiles: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly distinct calls, customers and revenue by the plan in effect at call time.

    This as-of join unions calls and plan changes into one timeline and forward-fills the plan,
    which avoids a fan-out between a customer's calls and updates.
    """
    plans = _build_plan_states(profiles, updates).select(
        "customer_id", "at", "terms.plan"
    )
    timeline = _aggregate_usage_between_updates(logs, updates).unionByName(
        plans.withColumn("plan", or_unknown("plan")), allowMissingColumns=True
    )
    # Nulls sort first, so profiles precede updates and updates precede calls at the same timestamp.
    sort_keys = ["at", "calls"]
    blocks = scans.with_even_blocks(timeline, _CUSTOMER_KEY, sort_keys)
    return (
        scans.scan(
            blocks, _CUSTOMER_KEY, sort_keys, plan=scans.last_non_null(col("plan"))
        )
        .filter(all_not_null("calls"))
        .groupBy(month_of("at").alias("month"), or_unknown("plan"))
        .agg(
            F.sum("calls").alias("calls"),
            count_distinct("customer_id").alias("customers"),
            stable_sum("spend_usd").alias("spend_usd"),
        )
    )


def _build_plan_states(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each customer's ``terms`` with the effective timestamp ``at`` (null for profiles)."""
    exists = ~is_deletion()
    terms = struct(
        exists.alias("exists"),
        *(
            when(exists, col(name)).alias(name)
            for name in ("plan", "monthly_budget_usd")
        ),
    ).alias("terms")
    initial_states = profiles.withColumn("is_deleted", lit(0)).select(
        "customer_id", terms
    )
    changes = updates.select(
        "customer_id", col("changed_at").alias("at"), "update_id", terms
    )
    deduplicated = get_latest_per_key(
        changes, ["customer_id", "at"], ["update_id"]
    ).drop("update_id")
    return deduplicated.unionByName(initial_states, allowMissingColumns=True)


def _aggregate_usage_between_updates(logs: DataFrame, updates: DataFrame) -> DataFrame:
    """Pre-aggregate calls and spend by customer and a timestamp ``at`` preserving plan and month.

    Most customer-months have no updates, so their calls collapse to a single row. Only calls
    between two updates in the same month keep their original timestamp.
    """
    update_bounds = materialize(
        updates.groupBy("customer_id", month_of("changed_at").alias("month")).agg(
            F.min("changed_at").alias("first_update"),
            F.max("changed_at").alias("last_update"),
        )
    )
    as_of_timestamp = when(
        col("timestamp") >= col("first_update"), least("timestamp", "last_update")
    ).otherwise(col("month").cast("timestamp_ntz"))
    valid_logs = logs.filter(all_not_null("timestamp")).withColumn(
        "month", month_of("timestamp")
    )
    calls = deduplicate_calls(
        valid_logs, "customer_id", "month", "timestamp", "cost_usd"
    )
    return (
        left_join_skewed(
            calls, update_bounds, ["customer_id", "month"], traffic=valid_logs
        )
        .groupBy("customer_id", as_of_timestamp.alias("at"))
        .agg(measures.calls(), measures.spend())
    )
