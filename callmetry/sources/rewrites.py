"""Overwrite a plain Parquet table, or some of its partitions, with data derived from itself."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from callmetry.sources.filesystem import HadoopPath
from callmetry.sources.warehouse import LOAD_ID_MARKER, Warehouse


@dataclass(frozen=True)
class StagedRewrite:
    """A table rewrite that can be interrupted at any point without data loss.

    Spark deletes old files before the new ones are in place, so the new rows are staged first.
    A pending marker records that staging is complete, and is cleared once the rows are copied.
    """

    warehouse: Warehouse
    table: str
    partition_by: str | None = None

    def run(self, df: DataFrame) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in ``df``."""
        self.warehouse.overwrite(self._staged, df)
        metadata = {"schema": df.schema.jsonValue(), "stamp": self._stamp.read_text()}
        self._note.write_text(json.dumps(metadata))
        self.finish()

    def finish(self) -> None:
        """Complete any pending rewrite. Call this before reading the table."""
        if not (text := self._note.read_text()):
            return
        metadata = json.loads(text)
        staged = self.warehouse.read(
            self._staged, StructType.fromJson(metadata["schema"])
        )
        if self.partition_by:
            self.warehouse.replace_partitions(self.table, staged, self.partition_by)
        else:
            self.warehouse.overwrite(self.table, staged)
        if metadata["stamp"]:
            self._stamp.write_text(metadata["stamp"])
        self.close()

    def close(self) -> None:
        """Clear the pending marker and discard staged data after a rewrite or a full reload."""
        if self._note.exists():
            self._note.write_text("")
            self.warehouse.location(self._staged).remove_if_own()

    @property
    def _staged(self) -> str:
        return f"rewrites/{self.table}"

    @property
    def _note(self) -> HadoopPath:
        return self.warehouse.location(f"{self._staged}.pending")

    @property
    def _stamp(self) -> HadoopPath:
        return self.warehouse.location(f"{self.table}/{LOAD_ID_MARKER}")
