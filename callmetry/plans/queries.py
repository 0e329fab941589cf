"""Entry points that run end-to-end jobs on a data directory.

The warehouse is written to ``output_dir``, or to scratch storage if omitted. CSV reports are
written to its ``reports`` subdirectory.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from callmetry.concurrency import run_concurrently
from callmetry.curated import CALL_TABLES
from callmetry.curated import queries as curated
from callmetry.plans.analysis import (
    HEADLINE_METRICS,
    get_headline_metrics,
    headlines_of,
    run_analysis,
)
from callmetry.plans.dashboard import refresh_dashboard
from callmetry.plans.load import LoadInputs, compute_control_totals, load_tables
from callmetry.plans.reconciliation import reconcile
from callmetry.plans.requests import run_report
from callmetry.sources.inputs import read_experiments, read_logs, read_profiles
from callmetry.sources.warehouse import Warehouse

# An extended customer list for account managers, and a what-if with a stricter low-CSAT threshold.
_EXTRA_REQUESTS = (
    ("top_customers_by_spend", "n=100"),
    ("csat_whatif_summary", "low_csat=3"),
)


def trend_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the call tables, write all reports from them and return the headline metrics."""
    warehouse = Warehouse.at(spark, output_dir)
    load_tables(
        LoadInputs(read_logs(spark, data_dir), read_profiles(spark, data_dir)),
        warehouse,
    )
    return get_headline_metrics(
        run_analysis(spark, warehouse.root, warehouse.path("reports"))
    )


def warehouse_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each call table separately, then run each report independently from the warehouse."""
    warehouse = Warehouse.at(spark, output_dir)
    for load_table in (
        curated.daily_model_metrics,
        curated.customer_usage,
        curated.usecase_performance,
    ):
        load_table(spark, data_dir, warehouse.root)

    def run_request(name: str, *settings: str) -> DataFrame:
        label = " ".join(settings) or "default"
        report_dir = warehouse.path(f"reports/{label.replace('=', '-')}")
        metrics_df = headlines_of(
            name, run_report(warehouse, report_dir, name, *settings)
        )
        return metrics_df.select(
            "report", lit(label).alias("parameters"), "row_key", "value"
        )

    requests = [*zip(HEADLINE_METRICS), *_EXTRA_REQUESTS]
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(run_request, *request) for request in requests)
        ),
    )


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load and analysis, then return the data points for the five dashboard charts."""
    warehouse = Warehouse.at(spark, output_dir)
    inputs = LoadInputs(
        read_logs(spark, data_dir),
        read_profiles(spark, data_dir),
        read_experiments(spark, data_dir),
    )
    return refresh_dashboard(inputs, warehouse, warehouse.path("reports"))


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the call tables and reconcile their call counts against the raw logs."""
    warehouse = Warehouse.at(spark, output_dir)
    logs = read_logs(spark, data_dir)
    profiles = read_profiles(spark, data_dir)
    load_tables(LoadInputs(logs, profiles), warehouse)
    return reconcile(logs, profiles, warehouse)


def table_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the call tables and return row counts for each table and for the raw logs."""
    warehouse = Warehouse.at(spark, output_dir)
    logs = read_logs(spark, data_dir)
    load_tables(LoadInputs(logs, read_profiles(spark, data_dir)), warehouse)
    raw_count_df = logs.agg(
        lit("inference_logs").alias("table_name"), count("*").alias("row_count")
    )
    return raw_count_df.unionByName(
        compute_control_totals(warehouse, CALL_TABLES).select(*raw_count_df.columns)
    )
