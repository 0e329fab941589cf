"""Entry points that each build one curated table from a data directory.

Tables are written under ``output_dir``, or to scratch space if none is given. Reports can read
them there, and other warehouse tables are unaffected.
"""

from pyspark.sql import DataFrame, SparkSession

from callmetry.curated import (
    CUSTOMER_USAGE_TABLE,
    DAILY_METRICS_TABLE,
    USECASE_PERFORMANCE_TABLE,
    calls,
    customers,
    model_metrics,
)
from callmetry.curated.tables import CuratedTables
from callmetry.sources.inputs import read_catalog, read_logs, read_profiles
from callmetry.sources.warehouse import Warehouse


def enriched_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs enriched with date parts, cost bucket, latency tier and token efficiency."""
    return calls.enrich_logs(read_logs(spark, data_dir))


def priced_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list price and the logged cost of each call."""
    return calls.price_calls(read_logs(spark, data_dir), read_catalog(spark, data_dir))


def daily_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the daily model metrics fact table."""
    metrics = model_metrics.daily_model_metrics(read_logs(spark, data_dir))
    return _get_curated_tables(spark, output_dir).publish(DAILY_METRICS_TABLE, metrics)


def weekly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics by model and ISO week."""
    return model_metrics.weekly_model_metrics(read_logs(spark, data_dir))


def usecase_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the fact table of model performance by use case."""
    metrics = model_metrics.usecase_performance(read_logs(spark, data_dir))
    return _get_curated_tables(spark, output_dir).publish(
        USECASE_PERFORMANCE_TABLE, metrics
    )


def customer_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the customer table: every profile with its usage metrics."""
    usage = customers.build_customer_usage(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )
    return _get_curated_tables(spark, output_dir).publish(CUSTOMER_USAGE_TABLE, usage)


def usage_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage for every customer in the logs, with or without a profile."""
    return customers.usage_by_customer(
        read_logs(spark, data_dir), read_profiles(spark, data_dir)
    )


def _get_curated_tables(spark: SparkSession, output_dir: str | None) -> CuratedTables:
    return CuratedTables(Warehouse.at(spark, output_dir))
