"""Single access point for reports to read the curated tables, whichever job wrote them.

Multiple tables cannot be replaced atomically, so the warehouse records a *load ID* when a load or
update starts, and each table is marked with that ID once complete. Reads require a matching ID.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from callmetry import schemas
from callmetry.curated import (
    CUSTOMER_USAGE_TABLE,
    DAILY_METRICS_TABLE,
    EXPERIMENTS_TABLE,
    USECASE_PERFORMANCE_TABLE,
)
from callmetry.sources.batch_tables import UpsertTable
from callmetry.sources.erased_customers import exclude_erased_customers
from callmetry.sources.filesystem import HadoopPath
from callmetry.sources.rewrites import StagedRewrite
from callmetry.sources.warehouse import LOAD_ID_MARKER, Warehouse

logger = logging.getLogger(__name__)

_SCHEMAS_AND_KEYS = {
    DAILY_METRICS_TABLE: (schemas.DAILY_METRICS, ("date", "model")),
    CUSTOMER_USAGE_TABLE: (schemas.CUSTOMER_USAGE, ("customer_id",)),
    USECASE_PERFORMANCE_TABLE: (schemas.USECASE_PERFORMANCE, ("use_case", "model")),
    EXPERIMENTS_TABLE: (schemas.MODEL_EXPERIMENTS, ("experiment_id",)),
}


class UnfinishedLoadError(RuntimeError):
    """Raised when a curated table is missing, partially written or stale from an earlier load."""


@dataclass(frozen=True)
class CuratedTables:
    """A warehouse's curated tables, stored as plain Parquet or maintained by batch upserts."""

    warehouse: Warehouse

    def read(self, name: str) -> DataFrame:
        """Read a table, raising if the latest load or update has not completed it."""
        if not self.is_finished(name):
            load_id = self._stamp_file().read_text()
            raise UnfinishedLoadError(
                f"the latest load ({load_id}) has not finished {name}"
            )
        table = self.maintained(name)
        return (
            table.read() if table.exists() else self.warehouse.read(name, table.schema)
        )

    def is_finished(self, name: str) -> bool:
        """Return whether the table is marked with the warehouse's current load ID."""
        load_id = self._stamp_file().read_text()
        return bool(load_id) and self._stamp_file(name).read_text() == load_id

    def begin(self, load_id: str) -> None:
        """Start or resume a multi-table load. Tables without this load ID become unreadable."""
        self._stamp_file().write_text(load_id)

    def finish(self, name: str) -> None:
        """Mark a table complete under the current load ID, starting a load if there is none."""
        if not self._stamp_file().read_text():
            self.begin(uuid.uuid4().hex)
        self._stamp_file(name).write_text(self._stamp_file().read_text())

    def write(self, name: str, build_fn: Callable[[], DataFrame]) -> int:
        """Overwrite a table as plain Parquet, excluding erased customers; return the row count."""
        self._stamp_file(name).write_text("")
        StagedRewrite(self.warehouse, name).close()
        df = exclude_erased_customers(build_fn(), self.warehouse)
        observation = Observation()
        self.warehouse.overwrite(
            name, df.observe(observation, count("*").alias("rows"))
        )
        self.finish(name)
        logger.info("wrote %d rows to %s", observation.get["rows"], name)
        return observation.get["rows"]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and read it back. Other tables remain readable."""
        self.write(name, lambda: df)
        return self.read(name)

    def maintained(self, name: str, *extra_columns: StructField) -> UpsertTable:
        """Return the table as an :class:`UpsertTable`, which readers prefer once it exists."""
        schema, keys = _SCHEMAS_AND_KEYS[name]
        return UpsertTable(
            self.warehouse, name, StructType([*schema, *extra_columns]), keys
        )

    def _stamp_file(self, table: str | None = None) -> HadoopPath:
        return self.warehouse.location(
            f"{table}/{LOAD_ID_MARKER}" if table else LOAD_ID_MARKER
        )
