"""Update customer usage incrementally, without rereading earlier logs."""

from pyspark.sql import DataFrame

from callmetry import schemas
from callmetry.curated import CUSTOMER_USAGE_TABLE
from callmetry.curated.customers import (
    merge_tallies,
    join_profiles_with_usage,
    compute_usage_from_aggregates,
    usage_tallies,
)
from callmetry.curated.tables import CuratedTables
from callmetry.sources.batch_tables import AppendTable, UpsertTable
from callmetry.sources.warehouse import Warehouse, create_empty_df


class IncrementalUsage:
    """Maintains per-caller usage, equivalent to a full rebuild from all batches added so far.

    Means and modes cannot be updated from their published values, so the underlying partial
    aggregates are stored too. Callers without a profile are kept in case it arrives later.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._curated = CuratedTables(warehouse)
        aggregates = usage_tallies(
            create_empty_df(warehouse.spark, schemas.INFERENCE_LOGS)
        )
        self._tallies = AppendTable(
            warehouse, "usage_tallies", aggregates.schema, merge_tallies
        )
        self._usage = UpsertTable(
            warehouse, "caller_usage", schemas.CALLER_USAGE, ["customer_id"]
        )

    def add(self, batch_id: str, logs: DataFrame) -> bool:
        """Aggregate a batch and upsert its callers' usage; return ``False`` if already applied."""
        if self._usage.has(batch_id):
            return False
        self._catch_up_with_tallies()
        self._tallies.add(batch_id, usage_tallies(logs))
        self._catch_up_with_tallies()
        return True

    def callers(self) -> DataFrame:
        """Return the stored usage of every caller."""
        return self._usage.read()

    def read(self, profiles: DataFrame) -> DataFrame:
        """Join ``profiles`` with their stored usage, matching the customer table's schema."""
        return join_profiles_with_usage(profiles, self.callers())

    def publish(self, profiles: DataFrame) -> DataFrame:
        """Publish the result of :meth:`read` as the customer table that the reports query."""
        return self._curated.publish(CUSTOMER_USAGE_TABLE, self.read(profiles))

    def _catch_up_with_tallies(self) -> None:
        """Upsert usage for the callers in the latest aggregate batch, unless already applied."""
        if (
            batch_id := self._tallies.latest_batch()
        ) is not None and not self._usage.has(batch_id):
            caller_ids = self._tallies.added_by(batch_id).select("customer_id")
            caller_aggregates = self._tallies.read().join(
                caller_ids, "customer_id", "left_semi"
            )
            self._usage.upsert(
                batch_id, compute_usage_from_aggregates(caller_aggregates)
            )
