"""Readers for the input tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from callmetry import schemas

INPUT_SCHEMAS = {
    "inference_logs": schemas.INFERENCE_LOGS,
    "customer_profiles": schemas.CUSTOMER_PROFILES,
    "model_experiments": schemas.MODEL_EXPERIMENTS,
    "model_catalog": schemas.MODEL_CATALOG,
    "log_revisions": schemas.LOG_REVISIONS,
    "profile_updates": schemas.PROFILE_UPDATES,
    "partner_calls": schemas.PARTNER_CALLS,
    "account_reviews": schemas.ACCOUNT_REVIEWS,
    "log_csv_lines": schemas.CSV_LINES,
    "profile_csv_lines": schemas.CSV_LINES,
    "experiment_csv_lines": schemas.CSV_LINES,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw inference logs. Rows that share a ``log_id`` are duplicates of one call."""
    return read_input(spark, data_dir, "inference_logs")


def read_all_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union direct and partner gateway calls, prefixing each ``log_id`` with its source."""
    partner_calls = read_input(spark, data_dir, "partner_calls").withColumnRenamed(
        "call_id", "log_id"
    )
    direct_traffic, partner_traffic = (
        calls.withColumn("log_id", concat(lit(prefix), col("log_id").cast("string")))
        for prefix, calls in (
            ("direct/", read_logs(spark, data_dir)),
            ("partner/", partner_calls),
        )
    )
    return direct_traffic.unionByName(partner_traffic)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer profiles, one row per customer."""
    return read_input(spark, data_dir, "customer_profiles")


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model experiments, one row per A/B experiment."""
    return read_input(spark, data_dir, "model_experiments")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, one row per available model with its list price and nominal latency."""
    return read_input(spark, data_dir, "model_catalog")
