"""Verify that every raw call was either loaded or dropped for a known reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from callmetry.curated import (
    CALL_TABLES,
    CUSTOMER_USAGE_TABLE,
    DAILY_METRICS_TABLE,
    USECASE_PERFORMANCE_TABLE,
)
from callmetry.functions import measures
from callmetry.functions.aggregates import stable_sum
from callmetry.functions.nulls import zero_if_null
from callmetry.plans.load import compute_control_totals
from callmetry.sources.erased_customers import exclude_erased_customers
from callmetry.sources.scratch import materialize
from callmetry.sources.warehouse import Warehouse


class ReconciliationError(RuntimeError):
    """Raised when a table's loaded and dropped calls do not sum to the raw call count."""


def reconcile(logs: DataFrame, profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reconcile each stored call table against the raw call count, raising on any mismatch."""
    control_totals = compute_control_totals(warehouse, CALL_TABLES)
    reconciliation_df = materialize(
        _count_expected_drops(logs, exclude_erased_customers(profiles, warehouse))
        .join(control_totals, "table_name")
        .select(
            "table_name",
            "raw_calls",
            col("calls").alias("loaded_calls"),
            "missing_key_calls",
            "no_profile_calls",
            "dropped_cost_usd",
        )
    )
    accounted_calls = (
        col("loaded_calls") + col("missing_key_calls") + col("no_profile_calls")
    )
    if mismatches := reconciliation_df.filter(accounted_calls != col("raw_calls")).take(
        len(CALL_TABLES)
    ):
        raise ReconciliationError(f"calls are unaccounted for: {mismatches}")
    return reconciliation_df


def _count_expected_drops(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the calls each table is expected to drop, using only the raw inputs."""
    customer_totals = (
        logs.groupBy(
            "customer_id",
            (isnull("timestamp") | isnull("model")).alias("no_daily_key"),
            (isnull("use_case") | isnull("model")).alias("no_usecase_key"),
        )
        .agg(measures.calls(), measures.spend())
        .join(
            profiles.select("customer_id", lit(True).alias("profiled")),
            "customer_id",
            "left",
        )
    )
    missing_profile = isnotnull("customer_id") & isnull("profiled")
    drop_counts = array(
        _drop_counts_struct(DAILY_METRICS_TABLE, col("no_daily_key"), lit(False)),
        _drop_counts_struct(
            CUSTOMER_USAGE_TABLE, isnull("customer_id"), missing_profile
        ),
        _drop_counts_struct(
            USECASE_PERFORMANCE_TABLE, col("no_usecase_key"), lit(False)
        ),
    )
    return customer_totals.agg(drop_counts.alias("tables")).select(inline("tables"))


def _drop_counts_struct(
    table_name: str, missing_key: Column, missing_profile: Column
) -> Column:
    dropped_cost = stable_sum(when(missing_key | missing_profile, col("spend_usd")))
    return struct(
        lit(table_name).alias("table_name"),
        zero_if_null(F.sum("calls")).alias("raw_calls"),
        zero_if_null(F.sum(when(missing_key, col("calls")))).alias("missing_key_calls"),
        zero_if_null(F.sum(when(missing_profile, col("calls")))).alias(
            "no_profile_calls"
        ),
        zero_if_null(dropped_cost).alias("dropped_cost_usd"),
    )
