"""Incremental job that applies log files, revisions and profile updates to the curated tables."""

from pyspark.sql import DataFrame

from callmetry.maintenance.change_feeds import batch_by_id_range
from callmetry.maintenance.live_warehouse import LiveWarehouse
from callmetry.sources.warehouse import Warehouse
from callmetry.streaming.ingest import WarehouseStream


def run_update(
    warehouse: Warehouse,
    landing_dir: str | None = None,
    revisions: DataFrame | None = None,
    profile_updates: DataFrame | None = None,
    max_batches: int = 1,
) -> None:
    """Update an initialised :class:`LiveWarehouse` from the provided feeds.

    CSV log files under ``landing_dir`` are read as a stream, and each change feed's backlog is
    applied in up to ``max_batches`` batches. Rerunning after an interruption or after new data
    arrives applies only the pending changes.
    """
    live_warehouse = LiveWarehouse(warehouse)
    if landing_dir is not None:
        WarehouseStream(warehouse).catch_up(landing_dir)
    if revisions is not None:
        for batch_name, batch in batch_by_id_range(
            revisions, "revision_id", max_batches
        ):
            live_warehouse.revise_calls(batch_name, batch)
    if profile_updates is not None:
        for batch_name, batch in batch_by_id_range(
            profile_updates, "update_id", max_batches
        ):
            live_warehouse.update_profiles(batch_name, batch)
