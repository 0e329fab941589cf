"""Data quality queries for the delivered files and logs in a data directory.

Output and quarantine tables are written under ``output_dir``, or to scratch space if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from callmetry.ingest import deliveries, lateness, validation
from callmetry.sources.inputs import read_catalog, read_input, read_logs
from callmetry.sources.warehouse import Warehouse


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, and invalid lines by reason, for each delivered log file."""
    return deliveries.audit_log_files(read_input(spark, data_dir, "log_csv_lines"))


def validate_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the logs into clean and quarantined rows, and count violations per rule."""
    logs = read_logs(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return validation.validate_logs(logs, catalog, Warehouse.at(spark, output_dir))


def late_call_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call counts and cumulative completeness by month and arrival delay in days."""
    return lateness.late_call_profile(read_logs(spark, data_dir))
