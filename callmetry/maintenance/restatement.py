"""Restate the daily facts for late and corrected calls, rewriting only the affected days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from callmetry import schemas
from callmetry.curated import DAILY_METRICS_TABLE
from callmetry.curated.model_metrics import METRIC_INPUT_COLUMNS, daily_model_metrics
from callmetry.curated.tables import CuratedTables
from callmetry.functions.calendar import day_of, is_on_days
from callmetry.ingest.archive import filter_by_days
from callmetry.maintenance.change_feeds import CALL_REVISIONS, VersionedTable
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.sources.scratch import materialize, scratch_scope
from callmetry.sources.warehouse import Warehouse, get_partition_values


class RestatableFacts:
    """Maintains daily model metrics over deduplicated calls, with support for corrections.

    A p95 cannot be updated incrementally, so each affected day is recomputed from its calls.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._curated = CuratedTables(warehouse)
        flag_schema = schemas.build_schema(restated=schemas.BOOLEAN)
        self._facts = self._curated.maintained(DAILY_METRICS_TABLE, *flag_schema)
        feed = CALL_REVISIONS.only(*METRIC_INPUT_COLUMNS)
        self._revisions = VersionedTable(warehouse, "restated_calls", feed)

    def read(self) -> DataFrame:
        """Return the stored facts, with ``restated`` flagging the days affected by revisions."""
        return self._facts.read()

    @scratch_scope()
    def initialise(self, logs: DataFrame) -> None:
        """Compute and store the facts for all calls, unless the table already exists."""
        if not self._facts.exists():
            self._facts.initialise(
                _build_daily_facts(self._revised(logs), restated=False)
            )
        self._curated.finish(DAILY_METRICS_TABLE)

    @scratch_scope()
    def restate(
        self, batch_id: str, logs: DataFrame, revisions: DataFrame
    ) -> list[date]:
        """Apply a batch of revisions to the unrevised ``logs`` and return the rewritten days.

        Previous batches are persisted, so stale and duplicate revisions have no effect. A revision
        affects both the call's previous date and its new one. Facts for the affected days are
        replaced atomically, and those with no remaining calls are deleted.
        """
        if (previous_batch_id := self._revisions.latest_batch()) not in (
            None,
            batch_id,
        ):
            self._rewrite_days(previous_batch_id, logs)
        self._revisions.apply(batch_id, revisions)
        return self._rewrite_days(batch_id, logs)

    def _rewrite_days(self, batch_id: str, logs: DataFrame) -> list[date]:
        if self._facts.has(batch_id):
            return []
        days = get_partition_values(
            self._revisions.touched_by(batch_id, logs), day_of("timestamp")
        )
        calls = self._revised(filter_by_days(logs, days)).filter(
            is_on_days("timestamp", days)
        )
        stale_facts = self.read().filter(is_on_days("date", days))
        self._facts.replace(
            batch_id, stale_facts, _build_daily_facts(calls, restated=True)
        )
        return days

    def _revised(self, logs: DataFrame) -> DataFrame:
        return self._revisions.laid_over(deduplicate_calls(logs, *METRIC_INPUT_COLUMNS))


def _build_daily_facts(calls: DataFrame, restated: bool) -> DataFrame:
    # The p95 scans its input twice, so materialize it to run the deduplication shuffle only once.
    facts = daily_model_metrics(materialize(calls.drop("log_id")))
    return facts.withColumn("restated", lit(restated))
