"""Incrementally updated Parquet tables with exactly-once batch commits.

A batch adds one *layer* (a directory of Parquet files) to each partition it touches, and is
committed once the manifest lists those layers. Write cost therefore scales with the batch rather
than the table, an interrupted write leaves the table unchanged, and a replayed batch is detected by
its ID::

    table/_manifest-0, table/_manifest-1     table/000000000/part=2024-06-01/*.parquet
    table/_batches/NAME                      table/000000001/part=2024-06-01/*.parquet

When a partition has many layers, the newest are compacted. An older layer is included only once the
newer ones together reach its size, so each row is rewritten a logarithmic number of times, and
untouched partitions are never rewritten. Concurrent writers are not supported.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import KW_ONLY, asdict, dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, rank
from pyspark.sql.types import StructType

from callmetry import schemas
from callmetry.functions.nulls import is_true
from callmetry.functions.numbers import as_column
from callmetry.operators.deduplication import get_latest_per_key
from callmetry.sources.filesystem import HadoopPath
from callmetry.sources.warehouse import Warehouse, create_empty_df, get_partition_values

# Spark config key for the number of layers that triggers compaction of a partition.
COMPACT_AFTER = "spark.callmetry.compactAfter"

# Holds rows with a null partition value, and all rows of an unpartitioned table.
DEFAULT_PARTITION = "default"

_PARTITION_COLUMN = "part"
_CHANGE_METADATA_SCHEMA = schemas.build_schema(
    _commit=schemas.LONG, _deleted=schemas.BOOLEAN
)

PartitionFilter = Collection[str] | None


@dataclass(frozen=True)
class _Manifest:
    """Table state. Commits alternate between two files, so the prior state survives a torn write.

    Attributes:
        batch: ID of the batch added by this commit, if any.
        parts: For each partition, the size in bytes of each layer, oldest first.
        superseded: Layers replaced by the latest compaction.
    """

    commit: int = -1
    batch: str | None = None
    parts: dict[str, dict[str, int]] = field(default_factory=dict)
    superseded: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, table: Warehouse) -> "_Manifest":
        manifests = [cls()]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    cls(
                        **json.loads(
                            table.location(f"_manifest-{slot}").read_text() or ""
                        )
                    )
                )
        return max(manifests, key=lambda manifest: manifest.commit)

    def save(self, table: Warehouse) -> None:
        table.location(f"_manifest-{self.commit % 2}").write_text(
            json.dumps(asdict(self))
        )

    def layers(self, partitions: PartitionFilter = None) -> list[list[str]]:
        return [
            list(sizes)
            for partition, sizes in self.parts.items()
            if partitions is None or partition in partitions
        ]

    def is_latest(self, layer: str) -> bool:
        return int(_get_layer_folder(layer)) == self.commit


@dataclass(frozen=True)
class BatchTable(ABC):
    """Base class that manages layers, commits and compaction for append and upsert tables.

    Attributes:
        partition_by: Partition column or expression, such as the month of a row.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    _: KW_ONLY
    partition_by: Column | str | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest().commit >= 0

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self.latest_batch() == batch_id or self._marker(batch_id).exists()

    def latest_batch(self) -> str | None:
        """Return the last committed batch ID, unless the table has been compacted since."""
        return self._manifest().batch

    def parts_of(self, df: DataFrame) -> PartitionFilter:
        """Return the partitions that ``df`` touches, for partition pruning."""
        return (
            None
            if self.partition_by is None
            else get_partition_values(df, self._part())
        )

    def initialise(self, df: DataFrame, clustered: bool = False) -> None:
        """Write the initial rows of a new table. Do nothing if the table exists.

        Set ``clustered`` to skip the shuffle when each task already holds few table partitions.
        """
        if not self.exists():
            self._commit(self._as_layer(df), clustered=clustered)

    def compact(self) -> None:
        """Compact each partition to one layer and delete superseded layers written by this run."""
        self._merge_from(
            {
                partition: 0
                for partition, sizes in self._manifest().parts.items()
                if len(sizes) > 1
            }
        )
        self._remove_superseded()

    @property
    def _layer_schema(self) -> StructType:
        return self.schema

    def _as_layer(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    @abstractmethod
    def _merged(self, df: DataFrame, is_full_compaction: Column) -> DataFrame:
        """Merge the rows of several layers into a single layer."""

    def _write_batch(self, batch_id: str, layer: Callable[[], DataFrame]) -> None:
        """Write a batch unless it has already been committed.

        Compaction runs first, so a batch can be read on its own until the next one. Superseded
        layers are deleted one batch later, so in-flight reads can finish.
        """
        if self.has(batch_id):
            return
        self._remove_superseded()
        threshold = max(2, int(self.warehouse.spark.conf.get(COMPACT_AFTER, "16")))
        to_compact = {
            partition: sizes
            for partition, sizes in self._manifest().parts.items()
            if len(sizes) >= threshold
        }
        self._merge_from(
            {
                partition: _find_compaction_start([*sizes.values()])
                for partition, sizes in to_compact.items()
            }
        )
        self._commit(layer(), batch_id)

    def _merge_from(self, start_indices: Mapping[str, int]) -> None:
        if start_indices:
            partitions = self._manifest().parts
            layers = [
                layer
                for partition, start in start_indices.items()
                for layer in list(partitions[partition])[start:]
            ]
            is_full_compaction = self._part().isin(
                [partition for partition, start in start_indices.items() if not start]
            )
            self._commit(
                self._merged(self._read(layers), is_full_compaction), replaced=layers
            )

    def _commit(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        replaced: Sequence[str] = (),
        clustered: bool = False,
    ) -> None:
        previous = self._manifest()
        folder = f"{previous.commit + 1:09d}"
        if self.partition_by is None:
            self._home.overwrite(folder, df)
            new_layers = {DEFAULT_PARTITION: folder}
        else:
            self._home.overwrite(
                folder,
                df.withColumn(_PARTITION_COLUMN, self._part()),
                _PARTITION_COLUMN,
                clustered,
            )
            partition_dirs = (
                name for name in self._home.location(folder).names() if "=" in name
            )
            new_layers = {
                unquote(name.partition("=")[2]): f"{folder}/{name}"
                for name in partition_dirs
            }

        replaced_layers = set(replaced)
        partitions = {
            partition: {
                layer: size
                for layer, size in sizes.items()
                if layer not in replaced_layers
            }
            for partition, sizes in previous.parts.items()
        }
        for partition, layer in new_layers.items():
            partitions.setdefault(partition, {})[layer] = self._home.location(
                layer
            ).size()
        if previous.batch is not None:
            self._marker(previous.batch).write_text("")
        superseded = [
            *(previous.superseded if previous.batch is None else []),
            *replaced,
        ]
        _Manifest(previous.commit + 1, batch_id, partitions, superseded).save(
            self._home
        )

    def _remove_superseded(self) -> None:
        manifest = self._manifest()
        in_use = {
            _get_layer_folder(layer) for layers in manifest.layers() for layer in layers
        }
        for layer in manifest.superseded:
            folder = _get_layer_folder(layer)
            self._home.location(layer if folder in in_use else folder).remove_if_own()

    def _read(self, layers: Iterable[str]) -> DataFrame:
        paths = list(map(self._home.path, layers))
        spark = self.warehouse.spark
        if not paths:
            return create_empty_df(spark, self._layer_schema)
        return spark.read.schema(self._layer_schema).parquet(*paths)

    def _read_batch(self, batch_id: str) -> DataFrame:
        manifest = self._manifest()
        latest_layers = [
            layers[-1] for layers in manifest.layers() if manifest.batch == batch_id
        ]
        return self._read(filter(manifest.is_latest, latest_layers))

    def _part(self) -> Column:
        value = lit(None) if self.partition_by is None else as_column(self.partition_by)
        return coalesce(value.cast("string"), lit(DEFAULT_PARTITION))

    @property
    def _home(self) -> Warehouse:
        return self.warehouse.below(self.name)

    def _manifest(self) -> _Manifest:
        return _Manifest.of(self._home)

    def _marker(self, batch_id: str) -> HadoopPath:
        return self._home.location(f"_batches/batch-{quote(batch_id, safe='')}")


@dataclass(frozen=True)
class AppendTable(BatchTable):
    """An append-only table of partial aggregates or plain rows.

    Attributes:
        merge: Combines partial aggregates into fewer, equivalent rows during compaction.
    """

    merge: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)

    def add(self, batch_id: str, df: DataFrame) -> DataFrame:
        """Append a batch idempotently and return its rows (see :meth:`added_by`)."""
        self._write_batch(batch_id, lambda: self._as_layer(df))
        return self.added_by(batch_id)

    def added_by(self, batch_id: str) -> DataFrame:
        """Return a batch's rows if it is still the latest, so an interrupted job can resume."""
        return self._read_batch(batch_id)

    def read(self, partitions: PartitionFilter = None) -> DataFrame:
        """Read some or all partitions without merging, so callers can filter first."""
        return self._read(
            layer for layers in self._manifest().layers(partitions) for layer in layers
        )

    def _merged(self, df: DataFrame, is_full_compaction: Column) -> DataFrame:
        return self._as_layer(self.merge(df))


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, supporting inserts, updates and deletes.

    Keys must be non-null and must never move between partitions.
    """

    keys: Sequence[str]

    def upsert(
        self, batch_id: str, df: DataFrame, delete_if: Column | None = None
    ) -> DataFrame:
        """Upsert a batch idempotently and return its rows (see :meth:`upserted_by`).

        ``df`` must have at most one row per key. Rows matching ``delete_if`` delete their key.
        """
        self._write_batch(batch_id, lambda: self._as_layer(df, delete_if))
        return self.upserted_by(batch_id)

    def replace(self, batch_id: str, old: DataFrame, new: DataFrame) -> None:
        """Upsert the ``new`` rows and delete keys that are in ``old`` but not in ``new``."""
        keys = list(self.keys)
        changes = new.withColumn("_new", lit(True)).join(
            old.select(*keys), keys, "full"
        )
        self.upsert(batch_id, changes, delete_if=isnull("_new"))

    def keep_where(self, batch_id: str, df: DataFrame, condition: Column) -> None:
        """Upsert the rows of ``df`` that match ``condition`` and delete the keys of the others.

        Tombstones are written only for keys that exist in the table.
        """
        existing = self.read().select(*self.keys, lit(True).alias("_listed"))
        changes = df.join(existing, list(self.keys), "left").filter(
            condition | col("_listed")
        )
        self.upsert(batch_id, changes, delete_if=~is_true(condition))

    def upserted_by(self, batch_id: str) -> DataFrame:
        """Return a batch's upserts if it is still the latest, so an interrupted job can resume."""
        return self._live(self._read_batch(batch_id))

    def read(
        self, partitions: PartitionFilter = None, before: str | None = None
    ) -> DataFrame:
        """Read some or all partitions. Pass the latest batch ID as ``before`` to exclude it."""
        manifest = self._manifest()
        partition_layers = manifest.layers(partitions)
        if before is not None and before == manifest.batch:
            partition_layers = [
                [layer for layer in layers if not manifest.is_latest(layer)]
                for layers in partition_layers
            ]
        base = self._read(layers[0] for layers in partition_layers if layers)
        changes = self._read(
            layer for layers in partition_layers for layer in layers[1:]
        )
        unchanged = base.join(changes, list(self.keys), "left_anti")
        if any(len(layers) > 2 for layers in partition_layers):
            changes = get_latest_per_key(changes, self.keys, ["_commit"])
        return self._live(changes.unionByName(unchanged))

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Read the current rows matching ``groups``, whose columns are a subset of the keys.

        Rows are shuffled once by those columns, so a per-group aggregation can reuse the shuffle.
        """
        df = self._read(
            layer for layers in self._manifest().layers() for layer in layers
        )
        versions = df.join(groups, groups.columns, "left_semi").repartition(
            *groups.columns
        )
        key_window = Window.partitionBy(*dict.fromkeys([*groups.columns, *self.keys]))
        version_rank = rank().over(key_window.orderBy(desc("_commit")))
        return self._live(
            versions.withColumn("_age", version_rank).filter(col("_age") == 1)
        )

    def recent_versions(self, partitions: PartitionFilter = None) -> DataFrame:
        """Read current rows and any older versions not yet compacted, without a shuffle."""
        partition_layers = self._manifest().layers(partitions)
        return self._live(
            self._read(layer for layers in partition_layers for layer in layers)
        )

    @property
    def _layer_schema(self) -> StructType:
        return StructType([*self.schema, *_CHANGE_METADATA_SCHEMA])

    def _as_layer(self, df: DataFrame, delete_if: Column | None = None) -> DataFrame:
        commit = lit(self._manifest().commit + 1).cast("long").alias("_commit")
        is_deleted = lit(False) if delete_if is None else is_true(delete_if)
        return df.select(*self.schema.names, commit, is_deleted.alias("_deleted"))

    def _merged(self, df: DataFrame, is_full_compaction: Column) -> DataFrame:
        # A tombstone must be retained while an older layer may still contain its key.
        latest = get_latest_per_key(df, self.keys, ["_commit"])
        return latest.filter(~(col("_deleted") & is_full_compaction))

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_deleted")).select(*self.schema.names)


def list_superseded_paths(table: Warehouse) -> list[str]:
    """List unreferenced data paths left by earlier runs that are safe to delete."""
    manifest = _Manifest.of(table)
    live_layers = {layer for layers in manifest.layers() for layer in layers}
    in_use = {*map(_get_layer_folder, live_layers), f"{manifest.commit + 1:09d}"}

    def list_data_paths(folder: str) -> list[str]:
        names = table.location(folder).names()
        return [folder + name for name in names if not name.startswith(("_", "."))]

    folders = list_data_paths("") if manifest.commit >= 0 else []
    layers = [
        layer
        for name in {*map(_get_layer_folder, live_layers)} - live_layers
        for layer in list_data_paths(f"{name}/")
    ]
    return sorted(map(table.path, {*folders, *layers} - in_use - live_layers))


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest layer that is no larger than all newer layers combined.

    Defaults to the second-newest layer, so at least two layers are always merged.
    """
    candidates = (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :]))
    return next(candidates, len(sizes) - 2)


def _get_layer_folder(layer: str) -> str:
    return layer.partition("/")[0]
