"""Validate typed log rows against data quality rules."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_add,
    when,
)

from callmetry.concurrency import run_concurrently
from callmetry.functions.measures import is_valid_csat
from callmetry.functions.nulls import is_true, all_not_null
from callmetry.operators.lookups import broadcast_if_small
from callmetry.sources.warehouse import Warehouse

CLEAN_TABLE = "inference_logs_clean"
QUARANTINE_TABLE = "inference_logs_quarantine"

_KEY_COLUMNS = ("timestamp", "customer_id", "model", "use_case")
_TOKEN_COUNT_COLUMNS = ("input_tokens", "output_tokens", "total_tokens")
_MEASURE_COLUMNS = (*_TOKEN_COUNT_COLUMNS, "latency_ms", "cost_usd")


def split_by_rules(logs: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and the invalid rows, the latter with a ``broken_rules`` column."""
    conditions = _violation_conditions()
    catalog_models = catalog.select("model", lit(True).alias("_in_catalog"))
    joined = logs.join(broadcast_if_small(catalog_models), "model", "left")
    has_violation = is_true(reduce(or_, conditions.values()))
    broken_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in conditions.items()))
    )
    return (
        joined.filter(~has_violation).select(*logs.columns),
        joined.filter(has_violation).select(
            *logs.columns, broken_rules.alias("broken_rules")
        ),
    )


def validate_logs(
    logs: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish the clean and quarantine tables, and return violation counts per rule.

    A row may violate several rules; ``any_rule`` counts it once.
    """
    valid, invalid = split_by_rules(logs, catalog)
    clean, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(CLEAN_TABLE, valid),
        lambda: warehouse.publish(QUARANTINE_TABLE, invalid),
    )
    counts = quarantined.unionByName(clean, allowMissingColumns=True).agg(
        count("*").alias("checked"),
        *(
            count_if(array_contains("broken_rules", rule)).alias(rule)
            for rule in _violation_conditions()
        ),
        count("broken_rules").alias("any_rule"),
    )
    counts_by_rule = counts.unpivot("checked", None, "rule", "violations")
    return counts_by_rule.select("rule", "violations", "checked")


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to a condition that is true for rows that violate it."""
    token_total_matches = col("total_tokens").eqNullSafe(
        try_add("input_tokens", "output_tokens")
    )
    return {
        "missing_key": ~all_not_null(*_KEY_COLUMNS),
        "unknown_model": isnotnull("model") & isnull("_in_catalog"),
        "negative_measure": reduce(or_, (col(name) < 0 for name in _MEASURE_COLUMNS)),
        "token_mismatch": all_not_null(*_TOKEN_COUNT_COLUMNS) & ~token_total_matches,
        "csat_range": ~is_valid_csat(),
        "flag_mismatch": ~col("is_success").eqNullSafe(
            isnull("error_type").cast("long")
        ),
    }
