"""Apply full-row change (CDC) feeds whose events may be late, duplicated or out of order."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from callmetry import schemas
from callmetry.functions.calendar import day_of, is_on_days
from callmetry.operators.deduplication import (
    get_latest_per_key,
    prefilter_by_ids,
    exclude_ids,
)
from callmetry.operators.key_ranges import compute_range_bounds, find_range_index
from callmetry.operators.lookups import broadcast_if_small
from callmetry.sources.batch_tables import UpsertTable
from callmetry.sources.warehouse import Warehouse

NamedBatches = Iterator[tuple[str, DataFrame]]


@dataclass(frozen=True)
class ChangeFeed:
    """The schema of a change feed: the ``record`` and ``version`` columns plus ``is_deleted``.

    Attributes:
        record: The record schema, with the key as its first column.
        version: The columns that order changes to a record; the highest version wins.
    """

    record: StructType
    version: StructType

    def only(self, *columns: str) -> "ChangeFeed":
        """Return a feed whose record schema has only the key and the given columns."""
        fields = [self.record[name] for name in (self.record.names[0], *columns)]
        return ChangeFeed(StructType(fields), self.version)


CALL_REVISIONS = ChangeFeed(
    schemas.INFERENCE_LOGS, schemas.build_schema(revision_id=schemas.LONG)
)
PROFILE_UPDATES = ChangeFeed(
    schemas.CUSTOMER_PROFILES,
    schemas.build_schema(changed_at=schemas.TIMESTAMP, update_id=schemas.LONG),
)


class VersionedTable:
    """A table kept up to date by a change feed.

    Each record is stored with its version, and deleted records are retained as tombstones. A stale
    change therefore cannot overwrite a newer one or restore a deleted record, and the result does
    not depend on how changes are batched or on the order of the batches.

    The table is range-partitioned by key, and a batch reads and compacts only the partitions it
    affects. An uninitialised table holds only the changes; use :meth:`laid_over` to merge them
    with base records stored elsewhere.
    """

    def __init__(self, warehouse: Warehouse, name: str, feed: ChangeFeed) -> None:
        self._warehouse = warehouse
        self._name = name
        self._feed = feed
        self._key = feed.record.names[0]
        self._bounds = warehouse.location(f"{name}/_key_bounds")
        self._table = self._open()

    def initialise(self, records: DataFrame) -> None:
        """Seed a new table with one row per key, each treated as older than any change."""
        if self._table.exists():
            return
        self._bounds.write_text(json.dumps(compute_range_bounds(records, self._key)))
        self._table = self._open()
        null_versions = {
            field.name: lit(None).cast(field.dataType) for field in self._feed.version
        }
        snapshot = records.withColumns(
            {**null_versions, "is_deleted": lit(0).cast("long")}
        )
        self._table.initialise(snapshot)

    def apply(self, batch_id: str, changes: DataFrame) -> DataFrame:
        """Apply a batch idempotently and return its effective changes (see :meth:`changed_by`)."""
        if self._table.has(batch_id):
            return self.changed_by(batch_id)
        version_cols = self._feed.version.names
        stored_versions = (
            self._table.recent_versions(self._table.parts_of(changes))
            .filter(isnotnull(version_cols[0]))
            .select(
                col(self._key).alias("_key"), struct(*version_cols).alias("_version")
            )
        )
        is_stale = (col(self._key) == col("_key")) & (
            struct(*version_cols) <= col("_version")
        )
        latest = get_latest_per_key(
            changes.select(*self._table.schema.names), [self._key], version_cols
        )
        return self._table.upsert(
            batch_id, latest.join(stored_versions, is_stale, "left_anti")
        )

    def latest_batch(self) -> str | None:
        """Return the id of the most recently applied batch, if any."""
        return self._table.latest_batch()

    def changed_by(self, batch_id: str) -> DataFrame:
        """Return the batch's changes that took effect, including deletions.

        The result is empty unless ``batch_id`` is the latest batch.
        """
        return self._table.upserted_by(batch_id)

    def replaced_by(self, batch_id: str) -> DataFrame:
        """Return the previous versions of the records that the batch updated or deleted.

        The result is empty unless ``batch_id`` is the latest batch.
        """
        changed_keys = self.changed_by(batch_id).select(self._key)
        previous = self._records(
            self._table.read(self._table.parts_of(changed_keys), before=batch_id)
        )
        return previous.join(broadcast_if_small(changed_keys), self._key, "left_semi")

    def read(self) -> DataFrame:
        """Return the current records, excluding tombstones."""
        return self._records(self._table.read())

    def laid_over(self, base_records: DataFrame) -> DataFrame:
        """Return ``base_records`` with the stored inserts, updates and deletions applied."""
        changed_keys = self._table.recent_versions().select(self._key)
        unchanged = exclude_ids(
            base_records.select(*self._feed.record.names), changed_keys
        )
        return unchanged.unionByName(self.read())

    def touched_by(self, batch_id: str, base_records: DataFrame) -> DataFrame:
        """Return the base, previous and new versions of the records the latest batch changed."""
        changes = self.changed_by(batch_id)
        changed_keys = changes.select(self._key)
        candidates = prefilter_by_ids(
            base_records.select(*self._feed.record.names), changed_keys
        )
        matched_base = candidates.join(changed_keys, self._key, "left_semi")
        return matched_base.unionByName(self.replaced_by(batch_id)).unionByName(
            self._records(changes)
        )

    def _records(self, versioned_rows: DataFrame) -> DataFrame:
        return versioned_rows.filter(~is_deletion()).select(*self._feed.record.names)

    def _open(self) -> UpsertTable:
        tombstone_schema = schemas.build_schema(is_deleted=schemas.LONG)
        schema = StructType(
            [*self._feed.record, *self._feed.version, *tombstone_schema]
        )
        bounds = json.loads(self._bounds.read_text() or "[]")
        range_index = find_range_index(self._key, bounds) if bounds else None
        return UpsertTable(
            self._warehouse, self._name, schema, [self._key], partition_by=range_index
        )


def is_deletion() -> Column:
    """Return a predicate that matches changes that delete their record."""
    return col("is_deleted") == 1


def content_digest(id_col: str) -> Column:
    """Return an order-independent aggregate digest of ``id_col``, for use as a batch id.

    A batch is then treated as a replay only if it contains exactly the same changes.
    """
    return concat_ws("+", count("*"), F.sum(xxhash64(id_col).cast("decimal(38,0)")))


def batch_by_day(changes: DataFrame, time_col: str, id_col: str) -> NamedBatches:
    """Split a backlog into daily batches, earliest first, each identified by its content digest."""
    for day, digest in sorted(
        changes.groupBy(day_of(time_col)).agg(content_digest(id_col)).collect()
    ):
        yield digest, changes.filter(is_on_days(time_col, [day]))


def batch_by_id_range(
    changes: DataFrame, id_col: str, num_batches: int
) -> NamedBatches:
    """Split a backlog into up to ``num_batches`` id ranges, identified by their content digests."""
    min_id, max_id = changes.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return
    width = (max_id - min_id) // num_batches + 1
    start_ids = range(min_id, max_id + 1, width)
    digests = changes.groupBy(find_range_index(id_col, start_ids) - 1).agg(
        content_digest(id_col)
    )
    for range_index, digest in sorted(digests.collect()):
        end_id = min(start_ids[range_index] + width - 1, max_id)
        yield digest, changes.filter(
            col(id_col).between(start_ids[range_index], end_id)
        )
