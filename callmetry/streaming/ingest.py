"""Streaming ingestion of CSV log files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from callmetry import schemas
from callmetry.concurrency import run_concurrently
from callmetry.curated import DAILY_METRICS_TABLE
from callmetry.curated.tables import CuratedTables
from callmetry.ingest.archive import LOG_DAY_COLUMN, LogArchive
from callmetry.maintenance.live_warehouse import LiveWarehouse
from callmetry.sources import csv_lines
from callmetry.streaming.job import StreamJob

_QUARANTINE_TABLE = "rejected_lines"


class LogIngestStream(StreamJob):
    """Archive deduplicated calls, partitioned by day, and quarantine malformed lines.

    Calls are deduplicated against the archive itself, so the stream needs no unbounded state and
    duplicates are detected no matter how late they arrive.
    """

    name = "log_ingest"

    def stream(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return csv_lines.add_file_metadata(reader.text(landing_dir))

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        validation_result = csv_lines.validate_file_lines(
            batch_df, schemas.INFERENCE_LOGS
        )
        run_concurrently(
            self.spark,
            lambda: self.store(batch_id, validation_result.accepted),
            lambda: self.home.overwrite(
                f"{_QUARANTINE_TABLE}/batch={batch_id}", validation_result.rejected
            ),
        )

    def store(self, batch_id: str, calls: DataFrame) -> None:
        """Write the valid calls from one micro-batch."""
        LogArchive(self.warehouse).add_new(calls)

    def read(self) -> DataFrame:
        return LogArchive(self.warehouse).read().drop(LOG_DAY_COLUMN)

    def rejected_lines(self) -> DataFrame:
        """Return the quarantined lines with their file, line number, text and rejection reason."""
        return self.home.read_or_empty(_QUARANTINE_TABLE, csv_lines.REJECTED_LINES)


class WarehouseStream(LogIngestStream):
    """Load calls from CSV log files into the curated tables of a :class:`LiveWarehouse`."""

    name = "warehouse"

    def store(self, batch_id: str, calls: DataFrame) -> None:
        LiveWarehouse(self.warehouse).add_calls(batch_id, calls)

    def read(self) -> DataFrame:
        return CuratedTables(self.warehouse).read(DAILY_METRICS_TABLE)
