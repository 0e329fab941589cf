"""The log archive: a table of deduplicated calls, partitioned by day."""

import json
import math
from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring_index
from pyspark.sql.types import StructType

from callmetry import schemas
from callmetry.functions.calendar import day_of, is_on_days
from callmetry.operators.deduplication import find_new_calls
from callmetry.sources.erased_customers import anonymise_erased_customers
from callmetry.sources.rewrites import StagedRewrite
from callmetry.sources.warehouse import Warehouse, get_partition_values

ARCHIVE_TABLE = "inference_logs_by_day"
LOG_DAY_COLUMN = "log_day"
UNDATED_PARTITION = "undated"

_SCHEMA = StructType(
    [*schemas.INFERENCE_LOGS, *schemas.build_schema(log_day=schemas.STRING)]
)

# A partition is compacted if its average file size is below this threshold.
_SMALL_FILE_BYTES = 8 * 2**20


def log_day() -> Column:
    """Return a call's partition value: its date as ``yyyy-MM-dd``, or ``undated``."""
    return coalesce(day_of("timestamp").cast("string"), lit(UNDATED_PARTITION)).alias(
        LOG_DAY_COLUMN
    )


def filter_by_days(logs: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter logs to ``days``, using partition pruning when they come from the archive."""
    if LOG_DAY_COLUMN in logs.columns:
        return logs.filter(col(LOG_DAY_COLUMN).isin([day.isoformat() for day in days]))
    return logs.filter(is_on_days("timestamp", days))


class LogArchive:
    """Calls partitioned by event date, regardless of how late they arrive.

    Calls of erased customers are stored without their ``customer_id``. Files are identified by
    their relative path, ``log_day=<day>/<file>``.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._home = warehouse.below(ARCHIVE_TABLE)
        self._rewrite = StagedRewrite(warehouse, ARCHIVE_TABLE, LOG_DAY_COLUMN)
        self._retired = warehouse.below(f"{ARCHIVE_TABLE}_retired")

    def read(self, without: Collection[str] = ()) -> DataFrame:
        """Read the archive, skipping files in ``without``; ``log_day`` filters prune partitions."""
        calls = self._warehouse.read_or_empty(ARCHIVE_TABLE, _SCHEMA)
        excluded_files = [*without, *self.retired_files()]
        return (
            calls.filter(~_file_name().isin(excluded_files))
            if excluded_files
            else calls
        )

    def rebuild(self, logs: DataFrame) -> None:
        """Overwrite the whole archive with the distinct rows of ``logs``."""
        self._warehouse.overwrite(
            ARCHIVE_TABLE, self._filed(logs).distinct(), LOG_DAY_COLUMN
        )

    def reload_days(self, logs: DataFrame) -> None:
        """Overwrite the day partitions present in ``logs``, leaving all others untouched."""
        self._warehouse.replace_partitions(
            ARCHIVE_TABLE, self._filed(logs).distinct(), LOG_DAY_COLUMN
        )

    def add_new(self, logs: DataFrame) -> None:
        """Append the rows that are not archived yet, reading only the affected partitions.

        Rows are compared on all columns. The append is idempotent: a retry, even after a partial
        failure, adds only the missing rows.
        """
        incoming = self._filed(logs)
        existing = self.read().filter(
            col(LOG_DAY_COLUMN).isin(get_partition_values(incoming, LOG_DAY_COLUMN))
        )
        new_calls = find_new_calls(
            incoming,
            existing,
            compared=logs.drop("log_id").columns,
            part=LOG_DAY_COLUMN,
        )
        self._warehouse.append(ARCHIVE_TABLE, new_calls, LOG_DAY_COLUMN)

    def rewrite_days(self, days: Collection[str]) -> None:
        """Rewrite the given partitions, compacting files and removing erased customer IDs."""
        if days:
            self.finish_rewrite()
            self._rewrite.run(
                self._filed(self.read().filter(col(LOG_DAY_COLUMN).isin(list(days))))
            )

    def finish_rewrite(self) -> None:
        """Complete an interrupted :meth:`rewrite_days`; every write does this first."""
        self._rewrite.finish()

    def compact(self) -> None:
        """Compact the partitions that contain multiple small files."""
        self.finish_rewrite()
        file_counts = Counter(map(_parse_partition_day, self._files()))

        def target_file_count(day: str) -> int:
            return math.ceil(
                self._home.location(f"{LOG_DAY_COLUMN}={day}").size()
                / _SMALL_FILE_BYTES
            )

        self.rewrite_days(
            [
                day
                for day, n in file_counts.items()
                if n > 1 and n > target_file_count(day)
            ]
        )

    def files_before(self, day: date) -> list[str]:
        """List the files in partitions before ``day``, excluding the ``undated`` partition."""
        self.finish_rewrite()
        return [
            name
            for name in self._files()
            if _parse_partition_day(name) < day.isoformat()
        ]

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the calls in the given archive files."""
        return self.read().filter(_file_name().isin(list(files)))

    def retire(self, files: Collection[str]) -> None:
        """Remove files from the archive.

        Files written by this run are deleted, along with any directories left empty. Files from
        earlier runs are tombstoned: reads skip them and :meth:`retired_files` lists them for
        deletion.
        """
        remaining_files = [
            name for name in files if not self._home.location(name).remove_if_own()
        ]
        for partition_dir in {name.partition("/")[0] for name in files}:
            if not self._home.location(partition_dir).names():
                self._home.location(partition_dir).remove_if_own()
        if newly_retired := sorted({*remaining_files} - {*self.retired_files()}):
            manifest_id = len(self._retired.location("").names())
            self._retired.location(f"{manifest_id:09d}.json").write_text(
                json.dumps(newly_retired)
            )

    def retired_files(self) -> list[str]:
        """List the tombstoned files that still exist in storage."""
        manifests = (
            self._retired.location(name).read_text()
            for name in self._retired.location("").names()
        )
        retired = {
            name for manifest in manifests for name in json.loads(manifest or "[]")
        }
        return sorted(retired.intersection(self._stored_files())) if retired else []

    def compare_with(self, logs: DataFrame) -> DataFrame:
        """Return daily row counts of ``logs`` alongside archived call counts and token totals."""
        source_counts = logs.groupBy(log_day()).agg(count("*").alias("delivered"))
        archive_totals = (
            self.read()
            .groupBy(LOG_DAY_COLUMN)
            .agg(
                count("*").alias("archived"),
                F.sum("total_tokens").alias("total_tokens"),
            )
        )
        return source_counts.join(archive_totals, LOG_DAY_COLUMN, "full").fillna(0)

    def _filed(self, logs: DataFrame) -> DataFrame:
        self.finish_rewrite()
        return anonymise_erased_customers(logs, self._warehouse).withColumn(
            LOG_DAY_COLUMN, log_day()
        )

    def _files(self) -> list[str]:
        return sorted({*self._stored_files()} - {*self.retired_files()})

    def _stored_files(self) -> list[str]:
        paths = self._warehouse.read_or_empty(ARCHIVE_TABLE, _SCHEMA).inputFiles()
        return ["/".join(path.split("/")[-2:]) for path in paths]


def _file_name() -> Column:
    return substring_index("_metadata.file_path", "/", -2)


def _parse_partition_day(name: str) -> str:
    return name.partition("/")[0].partition("=")[2]
