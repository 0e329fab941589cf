"""Entry points for running approximate queries and sampling on a data directory.

Daily sketches are stored under ``output_dir``, or in a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from callmetry.sketches import heavy_hitters, rollups, sampling
from callmetry.sources.inputs import read_logs
from callmetry.sources.warehouse import Warehouse


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily latency sketches, and roll them up into monthly and all-time percentiles."""
    sketches = rollups.build_latency_sketches(read_logs(spark, data_dir))
    stored_sketches = Warehouse.at(spark, output_dir).publish(
        "daily_latency_sketches", sketches
    )
    return rollups.estimate_latency_percentiles(stored_sketches)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches, and roll them up into distinct counts by model and month."""
    sketches = rollups.build_customer_sketches(read_logs(spark, data_dir))
    stored_sketches = Warehouse.at(spark, output_dir).publish(
        "daily_customer_sketches", sketches
    )
    return rollups.active_customers(stored_sketches)


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who account for at least one percent of a model's calls."""
    return heavy_hitters.find_heavy_hitters(read_logs(spark, data_dir))


def stratified_call_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 100 calls per model and use case, with sampling weights."""
    return sampling.stratified_sample(read_logs(spark, data_dir))
