"""Erase deleted customers from the log archive and the customer tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, explode, isnull, lit

from callmetry import schemas
from callmetry.curated import CUSTOMER_USAGE_TABLE
from callmetry.curated.tables import CuratedTables
from callmetry.functions.aggregates import sum_by_keys
from callmetry.ingest.archive import ARCHIVE_TABLE, LOG_DAY_COLUMN, LogArchive
from callmetry.maintenance.change_feeds import (
    PROFILE_UPDATES,
    content_digest,
    is_deletion,
)
from callmetry.operators.deduplication import get_latest_per_key
from callmetry.operators.lookups import broadcast_if_small
from callmetry.reports.whatif import WHATIF_TABLE
from callmetry.sources.batch_tables import AppendTable
from callmetry.sources.erased_customers import (
    erased_customers,
    exclude_erased_customers,
)
from callmetry.sources.rewrites import StagedRewrite
from callmetry.sources.scratch import materialize, scratch_scope
from callmetry.sources.warehouse import Warehouse, get_partition_values

CUSTOMER_TABLES = (CUSTOMER_USAGE_TABLE, WHATIF_TABLE)

_PART_KEY = ["table_name", "part"]
_AUDIT_SCHEMA = schemas.build_schema(
    table_name=schemas.STRING, part=schemas.STRING, erased_rows=schemas.LONG
)


def find_deleted_customers(updates: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each customer whose latest profile update is a deletion."""
    version_cols = PROFILE_UPDATES.version.names
    latest_updates = get_latest_per_key(
        updates.select("customer_id", "is_deleted", *version_cols),
        ["customer_id"],
        version_cols,
    )
    return latest_updates.filter(is_deletion()).select("customer_id")


class CustomerErasure:
    """Erases customers from a warehouse.

    Their archived calls are retained with a null ``customer_id``, so model totals stay correct,
    and their rows are deleted from the customer tables. The ids are first added to an erasure
    list. Later loads respect that list, and each run reconciles the tables with it, which also
    completes an interrupted run.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._archive = LogArchive(warehouse)
        self._erased = erased_customers(warehouse)
        self._audit = AppendTable(
            warehouse, "erasure_audit", _AUDIT_SCHEMA, sum_by_keys(_PART_KEY)
        )

    @scratch_scope()
    def erase(self, customers: DataFrame) -> None:
        """Erase each ``customer_id``, rewriting only the affected day partitions and tables."""
        if CuratedTables(self._warehouse).maintained(CUSTOMER_USAGE_TABLE).exists():
            raise RuntimeError(
                "a live warehouse keeps old versions of rows; load it anew instead"
            )
        self._archive.finish_rewrite()
        for name in CUSTOMER_TABLES:
            StagedRewrite(self._warehouse, name).finish()

        self._count_newly_listed()
        requested_ids = customers.select("customer_id").dropna().distinct()
        new_ids = materialize(
            requested_ids.join(self._erased.read(), "customer_id", "left_anti")
        )
        self._erased.add(new_ids.agg(content_digest("customer_id")).first()[0], new_ids)
        self._count_newly_listed()

        erased_ids = broadcast_if_small(self._erased.read())
        affected_logs = self._archive.read().join(
            erased_ids, "customer_id", "left_semi"
        )
        self._archive.rewrite_days(get_partition_values(affected_logs, LOG_DAY_COLUMN))
        for name, df in self._customer_tables().items():
            if not df.join(erased_ids, "customer_id", "left_semi").isEmpty():
                StagedRewrite(self._warehouse, name).run(
                    exclude_erased_customers(df, self._warehouse)
                )

    def audit(self) -> DataFrame:
        """Return erased and remaining row counts for each archived day and customer table."""
        stored_counts = (
            self._stored_ids()
            .groupBy(*_PART_KEY)
            .agg(
                count("*").alias("stored_rows"),
                count_if(isnull("customer_id")).alias("anonymous_rows"),
                count_distinct("customer_id").alias("customers"),
            )
        )
        return (
            self._audit.merge(self._audit.read())
            .join(stored_counts, _PART_KEY, "full")
            .fillna(0)
        )

    def _count_newly_listed(self) -> None:
        """Record audit row counts for the latest erasure batch, before its rows are modified."""
        if (batch_id := self._erased.latest_batch()) and not self._audit.has(batch_id):
            new_ids = broadcast_if_small(self._erased.added_by(batch_id))
            affected_rows = self._stored_ids().join(new_ids, "customer_id", "left_semi")
            counts = affected_rows.groupBy(*_PART_KEY).agg(
                count("*").alias("erased_rows")
            )
            # Add zero counts so that even empty tables appear in the audit.
            table_names = explode(
                lit(list(self._customer_tables())).cast("array<string>")
            )
            zero_counts = self._warehouse.spark.range(1).select(
                table_names, lit("all"), "id"
            )
            self._audit.add(batch_id, counts.union(zero_counts))

    def _stored_ids(self) -> DataFrame:
        """Return the table name, partition and ``customer_id`` of every stored row."""
        tables = {
            ARCHIVE_TABLE: self._archive.read().withColumnRenamed(
                LOG_DAY_COLUMN, "part"
            )
        }
        for name, df in self._customer_tables().items():
            tables[name] = df.withColumn("part", lit("all"))
        labelled_dfs = (
            df.select(lit(name).alias("table_name"), "part", "customer_id")
            for name, df in tables.items()
        )
        return reduce(DataFrame.union, labelled_dfs)

    def _customer_tables(self) -> dict[str, DataFrame]:
        existing = (
            name for name in CUSTOMER_TABLES if self._warehouse.location(name).exists()
        )
        return {name: self._warehouse.read(name) for name in existing}
