"""Apply pending changes from a data directory.

Tables are written under ``output_dir``, or to scratch space if none is given. To resume an
interrupted run, rerun it with the same ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from callmetry.maintenance import change_feeds
from callmetry.maintenance.change_feeds import VersionedTable
from callmetry.maintenance.restatement import RestatableFacts
from callmetry.sources.inputs import read_input, read_logs, read_profiles
from callmetry.sources.warehouse import Warehouse

NUM_PROFILE_BATCHES = 3


def merge_log_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deduplicated calls, then merge late calls, ratings, refunds and deletes by day."""
    calls = VersionedTable(
        Warehouse.at(spark, output_dir), "calls", change_feeds.CALL_REVISIONS
    )
    calls.initialise(read_logs(spark, data_dir).distinct())
    revisions = read_input(spark, data_dir, "log_revisions")
    for batch_id, batch in change_feeds.batch_by_day(
        revisions, "received_at", "revision_id"
    ):
        calls.apply(batch_id, batch)
    return calls.read()


def upsert_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the profiles, then apply inserts, updates and deletes in arrival order."""
    warehouse = Warehouse.at(spark, output_dir)
    profiles = VersionedTable(warehouse, "profiles", change_feeds.PROFILE_UPDATES)
    profiles.initialise(read_profiles(spark, data_dir))
    updates = read_input(spark, data_dir, "profile_updates")
    for batch_id, batch in change_feeds.batch_by_id_range(
        updates, "update_id", NUM_PROFILE_BATCHES
    ):
        profiles.apply(batch_id, batch)
    return profiles.read()


def restate_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily facts, then restate the days affected by late or corrected calls."""
    facts = RestatableFacts(Warehouse.at(spark, output_dir))
    logs = read_logs(spark, data_dir)
    facts.initialise(logs)
    revisions = read_input(spark, data_dir, "log_revisions")
    batch_id = revisions.agg(change_feeds.content_digest("revision_id")).first()[0]
    facts.restate(batch_id, logs, revisions)
    return facts.read()
