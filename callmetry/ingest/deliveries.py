"""Load CSV feeds into typed tables, quarantining malformed lines instead of coercing them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from callmetry import schemas
from callmetry.concurrency import run_concurrently
from callmetry.sources import csv_lines
from callmetry.sources.scratch import scratch_scope
from callmetry.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """A CSV source, defined by its input dataset name and declared schema."""

    name: str
    schema: StructType

    @property
    def table(self) -> str:
        """The table of typed records, named so that its parent can serve as a data directory."""
        return f"{self.name}.parquet"

    @property
    def quarantine(self) -> str:
        """The table of rejected lines, with their file, line number, text and reason."""
        return f"{self.name}_rejected_lines"


LOG_FEED = Feed("inference_logs", schemas.INFERENCE_LOGS)
PROFILE_FEED = Feed("customer_profiles", schemas.CUSTOMER_PROFILES)
EXPERIMENT_FEED = Feed("model_experiments", schemas.MODEL_EXPERIMENTS)


@scratch_scope()
def ingest_files(path: str, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Load the CSV files (with headers) under ``path`` and return the stored records."""
    raw_lines = warehouse.spark.read.text(path, recursiveFileLookup=True)
    validated = csv_lines.validate_file_lines(
        csv_lines.add_file_metadata(raw_lines), feed.schema
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(feed.table, validated.accepted),
        lambda: warehouse.overwrite(feed.quarantine, validated.rejected),
    )
    return warehouse.read(feed.table, feed.schema)


def audit_log_files(lines: DataFrame) -> DataFrame:
    """Count each log file's lines by outcome, and report the time range of its accepted calls."""
    outcome = col("outcome")
    accepted_timestamp = when(outcome == csv_lines.ACCEPTED, col("timestamp"))
    return (
        csv_lines.parse_lines(lines, LOG_FEED.schema)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *(count_if(outcome == name).alias(name) for name in csv_lines.OUTCOMES),
            F.min(accepted_timestamp).alias("first_call"),
            F.max(accepted_timestamp).alias("last_call"),
        )
    )
