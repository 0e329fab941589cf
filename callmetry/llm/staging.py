"""Materialize an operator's narrow intermediate tables with a file count suited to their size."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from callmetry.operators.lookups import computed_lookup, get_shuffle_partitions
from callmetry.sources.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class Staging:
    """Writes tables to shared scratch space, in at most ``files`` files.

    This avoids the small files problem. A cluster's shuffle partition count is tuned for full
    texts, so with one file per partition, a table of ids would take longer to create and open than
    to compute.
    """

    files: int

    @classmethod
    def for_rows(cls, row_count: int, rows_per_file: int) -> "Staging":
        """Create an instance sized for tables that scale with ``row_count``."""
        return cls(max(1, math.ceil(row_count / rows_per_file)))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and return the stored result."""
        return materialize(self._in_files(df))

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also return an aggregate metric over the rows."""
        return materialize_with_metric(self._in_files(df), metric)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Like :meth:`store`, but add a broadcast hint if the result is small enough."""
        return computed_lookup(self._in_files(df))

    def _in_files(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.files)
            if self.files < get_shuffle_partitions(df)
            else df
        )
